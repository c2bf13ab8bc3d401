"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks import files
from tillworks.sources.schemas import TABLE_SCHEMAS

BASE_TABLE = "raw_guest_checks"


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def table_as_delivered(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table with the schema inferred from its files, or return None if it doesn't exist."""
    path = get_table_path(data_dir, name)
    return spark.read.parquet(path) if files.exists(spark, path) else None


def read_documents(
    spark: SparkSession, path: str, partition_schema: str | None = None
) -> DataFrame:
    """Read one row per `*.json` file under `path`, with `body`, `source_file`, `file_id` and `modified_at` in UTC.

    `partition_schema` declares the columns of Hive-style partition directories such as `store_id=0013`.
    """
    reader = spark.read.schema(
        f"body string, {partition_schema}" if partition_schema else "body string"
    )
    documents_df = reader.text(
        path,
        wholetext=True,
        pathGlobFilter="*.json",
        recursiveFileLookup=not partition_schema,
    )
    return documents_df.selectExpr(
        "*",
        "_metadata.file_path AS source_file",
        "xxhash64(_metadata.file_path) AS file_id",
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970') AS modified_at",
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a file stream with its declared schema, including files that arrive later."""
    # The file stream source requires a directory unless the path is a glob; this glob also matches a single file.
    path_glob = get_table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path_glob)
    )
