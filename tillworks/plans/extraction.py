"""Jobs that land and archive API responses and identify requests to refetch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.files import resolve_output_folder
from tillworks.functions.arithmetic import MONEY_SUM_TYPE, money_sum
from tillworks.functions.documents import as_type, fitting
from tillworks.functions.names import string_array_literal
from tillworks.operators.series import with_date_spine
from tillworks.operators.union import union_all
from tillworks.plans.period import END_DATE, START_DATE
from tillworks.session import cached, checkpoint_dataframe
from tillworks.sinks.archive import ResponseArchive
from tillworks.sinks.responses import ResponseLake
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.exports import flat_rows, parse_exports, get_rejected_exports
from tillworks.sources.responses import (
    AMOUNT_PATHS,
    ENDPOINTS,
    GUEST_CHECKS,
    PAGE_KEY,
    REQUEST_KEY,
    get_latest_valid_pages,
    explode_records,
    filter_by_business_days,
    read_responses,
    explode_record_leaves,
    with_records,
)
from tillworks.sources.tables import read_table

LANDING_FILENAME_EXPR = "concat(replace(trim(BOTH '/' FROM endpoint), '/', '_'), '_', store_id, '_', bus_dt, '.parquet')"
LEAF_TYPES = {"string": "string", "number": "double", "boolean": "boolean"}


def land_api_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Land the responses for the given business days (default: all) in per-endpoint datasets.

    The latest valid response for each page replaces the stored version, unless the stored one is newer. Pages with
    no valid response are unchanged, and invalid responses are quarantined. Returns the landed page and record
    counts per request.
    """
    lake = ResponseLake(spark, resolve_output_folder(spark, output_dir))
    pages = lake.land(
        filter_by_business_days(read_responses(spark, data_dir), days), again=True
    )
    request_counts = pages.groupBy(*REQUEST_KEY).agg(
        F.expr("count(*) AS pages"), F.expr("sum(records) AS records")
    )
    return request_counts.selectExpr(
        *REQUEST_KEY, f"{LANDING_FILENAME_EXPR} AS landing_name", "pages", "records"
    )


def land_and_list_pages(lake: ResponseLake, responses: DataFrame) -> DataFrame:
    """Land responses and return every page in the lake with its `amount` and `action` (kept, replaced or added)."""
    actions = lake.land(responses).selectExpr(
        *PAGE_KEY, "if(was_held, 'replaced', 'added') AS action"
    )
    values = union_all(
        lake.records(endpoint).read_field(*path.split("."))
        for endpoint, path in AMOUNT_PATHS.items()
    )
    amounts = values.groupBy(*PAGE_KEY).agg(
        money_sum(fitting("value", MONEY_SUM_TYPE)).alias("amount")
    )
    pages = (
        lake.ledger.read()
        .join(amounts, list(PAGE_KEY), "left")
        .join(actions, list(PAGE_KEY), "left")
    )
    return pages.select(*PAGE_KEY, "response_id", "records", "amount", "action").fillna(
        {"action": "kept"}
    )


def land_refetched_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: str | None = None,
    store: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Upsert refetched pages into an existing lake and return all of the lake's pages.

    The input can be filtered by endpoint, store or day. Failed retries, stale responses and previously landed
    responses leave the stored pages unchanged.
    """
    responses = read_responses(spark, data_dir)
    for column, filter_value in zip(REQUEST_KEY, (endpoint, store, day)):
        responses = (
            responses
            if filter_value is None
            else responses.where(F.col(column) == filter_value)
        )
    return land_and_list_pages(
        ResponseLake(spark, resolve_output_folder(spark, output_dir)), responses
    )


def archive_raw_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every response unmodified, including failures, and return the full archive manifest."""
    archive = ResponseArchive(spark, resolve_output_folder(spark, output_dir))
    archive.add(read_responses(spark, data_dir))
    return archive.manifest()


def normalize_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses of any schema into one row per JSON leaf, with its dotted path."""
    records = explode_records(
        with_records(read_responses(spark, data_dir)), "response_id"
    )
    value_columns = (
        F.when(F.col("kind") == kind, as_type("leaf", data_type)).alias(f"{kind}_value")
        for kind, data_type in LEAF_TYPES.items()
    )
    path = F.array_join("keys", ".").alias("path")
    return explode_record_leaves(records).select(
        "response_id", "record_no", path, "kind", *value_columns, "list_length"
    )


def flatten_api_guest_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the guest checks fetched from the API into the same row format as the exports.

    Each record in a page's latest valid response is parsed as an export. Records that fail validation are
    written to `quarantined_api_checks` with their rejection reason.
    """
    pages = get_latest_valid_pages(
        with_records(read_responses(spark, data_dir, GUEST_CHECKS))
    )
    # Extract records from the raw JSON text to preserve key order, which determines the list used for a check's taxes.
    raw_records_expr = (
        r"if(body RLIKE r'^\s*\[', from_json(body, 'array<string>'), array(body))"
    )
    documents = pages.selectExpr(
        "response_id AS export_id",
        *PAGE_KEY,
        f"posexplode({raw_records_expr}) AS (record_no, body)",
    )
    with cached(
        parse_exports(documents.withColumn("record_no", F.expr("record_no + 1")))
    ) as parsed:
        rejected = get_rejected_exports(parsed).withColumnRenamed(
            "export_id", "response_id"
        )
        Warehouse(spark, output_dir).replace("quarantined_api_checks", rejected)
        return checkpoint_dataframe(
            flat_rows(parsed).withColumnRenamed("export_id", "response_id")
        )


def refetch_missing_responses(
    spark: SparkSession, data_dir: str, start: date = START_DATE, end: date = END_DATE
) -> DataFrame:
    """Return requests for open stores, from `start` up to `end`, that were never made or still have failed pages."""
    store_days = with_date_spine(
        read_table(spark, data_dir, "stores"), "day", start, end
    )
    expected_requests = store_days.where(
        "closed_on IS NULL OR date_day < closed_on"
    ).select(
        F.explode(string_array_literal(ENDPOINTS)).alias("endpoint"),
        F.expr("loc_ref AS store_id"),
        F.expr("date_day AS bus_dt"),
    )
    pages = (
        with_records(read_responses(spark, data_dir))
        .groupBy(*PAGE_KEY)
        .agg(F.expr("NOT any(is_good) AS has_failed"), F.expr("count(*) AS attempts"))
    )
    attempted_requests = pages.groupBy(*REQUEST_KEY).agg(
        F.expr("count_if(has_failed) AS failed"), F.expr("sum(attempts) AS attempts")
    )
    return (
        expected_requests.join(attempted_requests, list(REQUEST_KEY), "left")
        .where("attempts IS NULL OR failed > 0")
        .selectExpr(
            *REQUEST_KEY,
            "if(attempts IS NULL, 'never_requested', 'failed_pages') AS reason",
            "coalesce(failed, 0) AS failed_pages",
            "coalesce(attempts, 0) AS attempts",
        )
    )
