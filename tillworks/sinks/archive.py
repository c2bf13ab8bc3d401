"""Raw API response archive: a byte-for-byte copy of every attempt, plus a manifest of the contents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import year_and_month
from tillworks.operators.results import create_literal_df
from tillworks.sinks.lake import LakeTable
from tillworks.sinks.zones import to_partition_value, get_lake_path
from tillworks.sources.responses import PAGE_KEY
from tillworks.sources.schemas import TABLE_SCHEMAS

PARTITION_COLUMNS = ("api", "year", "month", "store")
BODY_SCHEMA = (
    f"{TABLE_SCHEMAS['api_responses']}, api string, year int, month int, store string"
)
MANIFEST_SCHEMA = (
    "response_id bigint, endpoint string, year int, month int, store_id string, bus_dt date, page_token string,"
    " fetched_at timestamp_ntz, http_status int, body_bytes bigint, body_sha256 string"
)
MANIFEST_COLUMNS = [column.split()[0] for column in MANIFEST_SCHEMA.split(",")]


def _with_partition_columns(requests: DataFrame) -> DataFrame:
    partition_exprs = {
        "api": to_partition_value("endpoint"),
        **year_and_month("bus_dt"),
        "store": to_partition_value("store_id"),
    }
    return requests.withColumns(partition_exprs)


class ResponseArchive:
    """Append-only response archive under an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._bodies = LakeTable(
            spark,
            get_lake_path(output_dir, "raw", "archive"),
            BODY_SCHEMA,
            PARTITION_COLUMNS,
            ["bus_dt"],
        )
        path = get_lake_path(output_dir, "raw", "archive_manifest")
        self._manifest = LakeTable(spark, path, MANIFEST_SCHEMA, ["year", "month"])

    def add(self, responses: DataFrame) -> None:
        """Archive responses with new IDs, then read them back to update the manifest. Safe to retry if interrupted."""
        incoming = _with_partition_columns(
            responses.select(
                "response_id", *PAGE_KEY, "fetched_at", "http_status", "body"
            )
        )
        self._bodies.add_missing(incoming, "response_id")
        body_metadata = {
            "body_bytes": F.octet_length("body").cast("bigint"),
            "body_sha256": F.sha2("body", 256),
        }
        archived = self._bodies.read_folders_of(incoming).withColumns(body_metadata)
        self._manifest.add_missing(archived.select(MANIFEST_COLUMNS), "response_id")

    def manifest(self) -> DataFrame:
        return self._manifest.read().select(MANIFEST_COLUMNS)

    def replay(self, endpoint: str, store_id: str, day: date) -> DataFrame:
        """Return the raw responses for all attempts of a request. Only the matching partition is read."""
        schema = "endpoint string, store_id string, bus_dt date"
        request = create_literal_df(
            self._bodies.spark, [(endpoint, store_id, day)], schema
        )
        archived = self._bodies.read_folders_of(_with_partition_columns(request)).drop(
            *PARTITION_COLUMNS
        )
        return archived.where(
            (F.col("endpoint") == endpoint)
            & (F.col("store_id") == store_id)
            & (F.col("bus_dt") == day)
        )
