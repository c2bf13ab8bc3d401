"""Lake storage for API responses: each page's records, a ledger of landed pages, and quarantined responses."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.session import checkpoint_dataframe, run_concurrently, get_checkpoint_dir
from tillworks.sinks.lake import LakeTable
from tillworks.sinks.records import RecordDataset, discover_fields
from tillworks.sinks.zones import get_lake_path
from tillworks.sources.responses import (
    ENDPOINTS,
    HAS_SUCCESS_STATUS,
    PAGE_KEY,
    RESPONSE_ORDER,
    explode_records,
    with_records,
    drop_superseded_responses,
)
from tillworks.sources.schemas import TABLE_SCHEMAS

# Each known endpoint has its own dataset. All unknown endpoints share a single one.
ENDPOINT_DATASETS = {
    endpoint: endpoint.strip("/").replace("/", "_") for endpoint in ENDPOINTS
}
OTHER_ENDPOINTS = "other_endpoints"
REJECTED = "rejected"

LEDGER_SCHEMA = (
    "endpoint string, store_id string, bus_dt date, page_token string,"
    " fetched_at timestamp_ntz, response_id bigint, records bigint, month date"
)
MONTH_EXPR = "trunc(bus_dt, 'month') AS month"


def _get_target_dataset() -> Column:
    endpoint_dataset = F.create_map(
        *(F.lit(item) for entry in ENDPOINT_DATASETS.items() for item in entry)
    )[F.col("endpoint")]
    return F.when(
        F.col("is_good"), F.coalesce(endpoint_dataset, F.lit(OTHER_ENDPOINTS))
    ).otherwise(REJECTED)


class ResponseLake:
    """Landed responses under an output directory, written at page granularity."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._folder = spark, output_dir
        self.ledger = LakeTable(
            spark,
            get_lake_path(output_dir, "raw", "response_pages"),
            LEDGER_SCHEMA,
            ["month"],
        )
        schema = f"{TABLE_SCHEMAS['api_responses']}, reason string, month date"
        self.quarantine = LakeTable(
            spark,
            get_lake_path(output_dir, "quarantine", "responses"),
            schema,
            ["month"],
        )

    def records(self, endpoint: str) -> RecordDataset:
        """Return the dataset that stores an endpoint's records."""
        return self._data_set(ENDPOINT_DATASETS.get(endpoint, OTHER_ENDPOINTS))

    def _data_set(self, name: str) -> RecordDataset:
        return RecordDataset(
            self._spark, get_lake_path(self._folder, "raw", f"responses/{name}")
        )

    def set_aside(self, rejected: DataFrame) -> None:
        """Quarantine invalid responses unmodified, with a rejection reason. Skip any already quarantined."""
        reason = f"if({HAS_SUCCESS_STATUS}, 'bad_body', 'bad_status') AS reason"
        quarantine_df = rejected.selectExpr(
            "response_id",
            *PAGE_KEY,
            "fetched_at",
            "http_status",
            "body",
            reason,
            MONTH_EXPR,
        )
        self.quarantine.add_missing(quarantine_df, "response_id")

    def _due(self, pages: DataFrame, again: bool) -> DataFrame:
        """Return pages that are missing from the ledger or newer than their entry. `again` also includes equal ones."""
        if self.ledger.is_new():
            return pages.withColumn("was_held", F.lit(False))
        ledger_entries = self.ledger.read_folders_of(pages.selectExpr(MONTH_EXPR))
        existing_versions = ledger_entries.select(
            *PAGE_KEY, F.struct(*RESPONSE_ORDER).alias("held")
        )
        is_newer = f"struct({', '.join(RESPONSE_ORDER)}) {'>=' if again else '>'} held"
        pending_pages = pages.join(existing_versions, list(PAGE_KEY), "left").where(
            f"held IS NULL OR {is_newer}"
        )
        return checkpoint_dataframe(
            pending_pages.withColumn("was_held", F.isnotnull("held")).drop("held")
        )

    def land(self, responses: DataFrame, again: bool = False) -> DataFrame:
        """Upsert each page from its latest valid response, leaving other pages unchanged.

        Returns the new ledger rows, with `was_held` indicating whether the page already existed.
        Responses older than the stored one are ignored, and the same response is rewritten only with
        `again`. Bodies are parsed once and staged by destination, so each writer reads only its own partition.
        The ledger is written last, so retrying an interrupted call lands any pages it does not yet list.
        """
        spark = self._spark
        self.ledger.recover()
        parsed_df = with_records(responses).withColumn(
            "body", F.expr("if(is_good, NULL, body)")
        )
        routed_df = drop_superseded_responses(parsed_df).withColumn(
            "destination", _get_target_dataset()
        )
        with files.staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
            routed_df.write.parquet(f"{staging_dir}/pages", partitionBy="destination")
            staged_df = files.read_parquet(
                spark, routed_df.schema, f"{staging_dir}/pages"
            )
            pages = self._due(staged_df.where(F.col("destination") != REJECTED), again)
            records = explode_records(pages, *PAGE_KEY, "response_id", "destination")
            fields = checkpoint_dataframe(discover_fields(records, by="destination"))

            def write_dataset(name: str) -> None:
                in_dataset = F.col("destination") == name
                self._data_set(name).replace_pages(
                    pages.where(in_dataset),
                    records.where(in_dataset),
                    fields.where(in_dataset),
                )

            dataset_names = [
                name for (name,) in pages.select("destination").distinct().collect()
            ]
            quarantine_rejected = partial(
                self.set_aside, staged_df.where(F.col("destination") == REJECTED)
            )
            run_concurrently(
                spark,
                [
                    quarantine_rejected,
                    *(partial(write_dataset, name) for name in dataset_names),
                ],
            )
            entries = pages.selectExpr(
                *PAGE_KEY,
                *RESPONSE_ORDER,
                "bigint(size(records)) AS records",
                MONTH_EXPR,
                "was_held",
            )
            landed_pages = checkpoint_dataframe(entries)
            self.ledger.replace_groups(landed_pages.drop("was_held"), PAGE_KEY)
        return landed_pages
