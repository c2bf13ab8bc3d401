"""Corpus table readers, and shared handling of nulls and duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.names import quoted
from tillworks.operators.joins import broadcast_if_few
from tillworks.operators.partitioning import repartition_for_parallelism
from tillworks.sources.tables import get_table_path


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        spark.read.parquet(get_table_path(data_dir, "documents"))
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions in operators. Null text becomes an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Apply `select_id_and_text` and deduplicate by `doc_id`, for operators that use it as a key.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    The check for duplicates scans only the id column.
    """
    valid_docs = select_id_and_text(docs).where("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = broadcast_if_few(duplicate_ids)
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return valid_docs.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_tiebreaker(df: DataFrame) -> Column:
    """Build a deterministic sort key for breaking ties between rows with any column types."""
    return F.struct(*map(quoted, df.columns)).cast("string")
