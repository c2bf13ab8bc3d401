"""The data lake layout within an output directory.

lake/raw/guest_checks/store=/year=/month=          flattened export rows
lake/raw/guest_checks_stream/store=/year=/month=   flattened export rows from the streaming job
lake/raw/responses/<endpoint>/bus_dt=              API records, sorted by store
lake/raw/response_pages/month=                     the currently stored response for each page
lake/raw/archive/api=/year=/month=/store=          every response, unmodified
lake/raw/archive_manifest/year=/month=             size and digest of each archived body
lake/gold/<table>/year=/month=/store=              typed tables for analysts
lake/quarantine/<source>                           rejected input, unmodified
"""

from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import year_and_month
from tillworks.operators.results import create_literal_df
from tillworks.session import cached
from tillworks.sinks.lake import NULL_PARTITION, LakeTable
from tillworks.sources.schemas import FLAT_SCHEMA

CHECK_PARTITION_COLUMNS = ("store", "year", "month")
GOLD_PARTITION_COLUMNS = ("year", "month", "store")
STORE_DAY_KEY = ("loc_ref", "cur_utc")

# A value of this length fits any file system's name limit, regardless of how its characters are encoded.
MAX_PARTITION_VALUE_LENGTH = 60


def get_lake_path(output_dir: str, zone: str, name: str) -> str:
    return f"{output_dir}/lake/{zone}/{name}"


def to_partition_value(column: str) -> Column:
    """Return the partition value for a store or endpoint: its name, or a hash if that isn't a valid directory name.

    The original name is kept as a data column, since partition values can't distinguish an empty string from null.
    """
    is_valid = (
        (F.length(column) <= MAX_PARTITION_VALUE_LENGTH)
        & ~F.col(column).contains("\0")
        & (F.col(column) != NULL_PARTITION)
    )
    return F.when(is_valid, F.nullif(column, F.lit(""))).otherwise(F.md5(column))


def read_store(
    table: LakeTable, name: str | None, store_column: str = "loc_ref"
) -> DataFrame:
    """Read the rows whose store exactly matches `name`, scanning only its partitions, even if their value is hashed."""
    partition_df = create_literal_df(table.spark, [(name,)], "name string").select(
        to_partition_value("name").alias("store")
    )
    return table.read_folders_of(partition_df).where(
        F.col(store_column).eqNullSafe(name)
    )


def get_batch_check_table(spark: SparkSession, output_dir: str) -> LakeTable:
    """Return the table of flattened exports ingested by the batch jobs."""
    schema = f"{FLAT_SCHEMA}, export_id bigint, store string, year int, month int"
    return LakeTable(
        spark,
        get_lake_path(output_dir, "raw", "guest_checks"),
        schema,
        CHECK_PARTITION_COLUMNS,
    )


def get_streaming_check_table(spark: SparkSession, output_dir: str) -> LakeTable:
    """Return the table of flattened exports ingested by the streaming job."""
    return replace(
        get_batch_check_table(spark, output_dir),
        path=get_lake_path(output_dir, "raw", "guest_checks_stream"),
    )


def with_check_partition_columns(flat_df: DataFrame) -> DataFrame:
    """Add the CHECK_PARTITION_COLUMNS, using the export date. An empty store name is treated as null."""
    normalized_df = flat_df.withColumn("loc_ref", F.expr("nullif(loc_ref, '')"))
    return normalized_df.withColumns(
        {"store": to_partition_value("loc_ref"), **year_and_month("cur_utc")}
    )


def _prepare_gold_write(
    df: DataFrame, output_dir: str, name: str, store_column: str
) -> tuple[DataFrame, LakeTable]:
    output_df = df.withColumn("store", to_partition_value(store_column))
    return output_df, LakeTable(
        df.sparkSession,
        get_lake_path(output_dir, "gold", name),
        output_df.schema,
        GOLD_PARTITION_COLUMNS,
    )


def overwrite_gold_months(
    df: DataFrame, output_dir: str, name: str, store_column: str
) -> DataFrame:
    """Fully overwrite each month of a gold table that appears in `df`, and return the stored table."""
    output_df, table = _prepare_gold_write(df, output_dir, name, store_column)
    with nullcontext() if table.is_new() else cached(output_df):
        table.replace_folders(output_df, output_df.select("year", "month"))
    return table.read().select(*df.columns)


def overwrite_gold_days(
    df: DataFrame, output_dir: str, name: str, store_column: str
) -> DataFrame:
    """Fully overwrite each business day of a gold table that appears in `df`, and return the stored table."""
    output_df, table = _prepare_gold_write(
        df.withColumns(year_and_month("bus_dt")), output_dir, name, store_column
    )
    table.recover()
    stale_df = table.read_folders_of(output_df.select("year", "month")).join(
        output_df.select("bus_dt"), "bus_dt", "semi"
    )
    table.replace_groups(output_df, ["bus_dt"], groups=output_df.unionByName(stale_df))
    return table.read().select(*df.columns)
