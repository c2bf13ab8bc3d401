"""Read, validate and deduplicate stored POS API responses, and extract their records."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.functions.documents import (
    ANY_OBJECT,
    extract_content,
    fitting,
    list_length,
    get_member,
    parse_document,
    scalar_kind,
)
from tillworks.operators.columns import with_columns_evaluated_once
from tillworks.operators.deduplicate import deduplicate
from tillworks.operators.nested import explode_leaves
from tillworks.operators.partitioning import repartition_for_parallelism
from tillworks.session import configure_json_parsing
from tillworks.sources.schemas import FLAG, MONEY, TEXT, TIME, WHOLE
from tillworks.sources.tables import read_documents, read_table, get_table_path

# API endpoints.
INVOICES = "/bi/getFiscalInvoice"
GUEST_CHECKS = "/res/getGuestChecks"
CHARGEBACKS = "/org/getChargeBack"
TRANSACTIONS = "/trans/getTransactions"
CASH_MANAGEMENT = "/inv/getCashManagementDetails"
ENDPOINTS = (INVOICES, GUEST_CHECKS, CHARGEBACKS, TRANSACTIONS, CASH_MANAGEMENT)

REQUEST_KEY = ("endpoint", "store_id", "bus_dt")
PAGE_KEY = (*REQUEST_KEY, "page_token")
HAS_SUCCESS_STATUS = "http_status BETWEEN 200 AND 299"

# Ordering columns for a page's fetch attempts; the highest value is the latest.
RESPONSE_ORDER = ("fetched_at", "response_id")

# Maps each column name to its dotted JSON path in the record and its data type.
RecordSchema = Mapping[str, tuple[str, str]]

INVOICE_SCHEMA: RecordSchema = {
    "invoice_id": ("invoiceId", WHOLE),
    "guest_check_id": ("guestCheckId", WHOLE),
    "issued_utc": ("issuedUTC", TIME),
    "status": ("status", TEXT),
    "gross": ("totals.gross", MONEY),
    "tax": ("totals.tax", MONEY),
    "buyer_city": ("buyer.address.city", TEXT),
}
TRANSACTION_SCHEMA: RecordSchema = {
    "guest_check_id": ("guestCheckId", WHOLE),
    "settled": ("settled", FLAG),
    "payment": ("payment.amount", MONEY),
}
CHARGEBACK_SCHEMA: RecordSchema = {"chargeback": ("amount", MONEY)}

# JSON path of the monetary amount, for the endpoints whose records have one.
AMOUNT_PATHS = {
    INVOICES: "totals.gross",
    TRANSACTIONS: "payment.amount",
    CHARGEBACKS: "amount",
}


def _read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read bodies saved as `endpoint=/store_id=/bus_dt=/<page>.json`, treating each as a successful response."""
    return read_documents(
        spark, path, "endpoint string, store_id string, bus_dt date"
    ).selectExpr(
        "file_id AS response_id",
        *REQUEST_KEY,
        "substring_index(source_file, '/', -1) AS page_token",
        "modified_at AS fetched_at",
        "200 AS http_status",
        "body",
    )


def read_responses(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    """Read responses for `endpoints` (all by default) from the responses table, falling back to saved JSON files."""
    configure_json_parsing(spark)
    if files.exists(spark, get_table_path(data_dir, "api_responses")):
        responses_df = repartition_for_parallelism(
            read_table(spark, data_dir, "api_responses")
        )
    else:
        responses_df = _read_response_files(spark, f"{data_dir}/api_responses")
    return (
        responses_df.where(F.col("endpoint").isin(*endpoints))
        if endpoints
        else responses_df
    )


def filter_by_business_days(
    responses_df: DataFrame, days: Sequence[date] | None
) -> DataFrame:
    """Return the responses for the given business days, or all responses if `days` is None."""
    return (
        responses_df
        if days is None
        else responses_df.where(F.col("bus_dt").isin(list(days)))
    )


def with_records(responses_df: DataFrame) -> DataFrame:
    """Add the `is_good` validity flag and `records`, the array of JSON objects in a valid response.

    A response is valid if its status is 2xx and its body is an object or an array of objects.
    """

    def extract_as_array(data_type: str) -> Column:
        return F.coalesce(
            extract_content("document", f"array<{data_type}>"),
            F.array(extract_content("document", data_type)),
        )

    parsed_df = with_columns_evaluated_once(
        responses_df,
        document=parse_document(F.expr(f"if({HAS_SUCCESS_STATUS}, body, NULL)")),
    )
    validated_df = with_columns_evaluated_once(
        parsed_df, is_good=F.forall(extract_as_array(ANY_OBJECT), F.isnotnull)
    )
    return validated_df.withColumn(
        "records", F.when(F.col("is_good"), extract_as_array("variant"))
    ).drop("document")


def get_latest_valid_pages(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid response per page from the output of `with_records`, ignoring failed retries."""
    return deduplicate(
        validated_df.where("is_good"),
        PAGE_KEY,
        [F.desc(column) for column in RESPONSE_ORDER],
    )


def drop_superseded_responses(validated_df: DataFrame) -> DataFrame:
    """Return the rows of `get_latest_valid_pages` plus all invalid responses, in a single pass."""
    invalid_response_id = F.expr("if(is_good, NULL, response_id)")
    return deduplicate(
        validated_df,
        [*PAGE_KEY, invalid_response_id],
        [F.desc(column) for column in RESPONSE_ORDER],
    )


def _with_typed_records(
    responses_df: DataFrame, schema: RecordSchema, columns: Sequence[str]
) -> DataFrame:
    """Apply `with_records`, then add `typed`: the records cast to the given schema `columns`, or to all if empty.

    Missing or invalid values become null.
    """
    selected_fields = {name: schema[name] for name in columns or schema}

    def cast_record(record: Column) -> Column:
        return F.struct(
            *(
                fitting(get_member(record, path), data_type).alias(name)
                for name, (path, data_type) in selected_fields.items()
            )
        )

    return with_columns_evaluated_once(
        with_records(responses_df), typed=F.transform("records", cast_record)
    )


def extract_typed_records(
    responses_df: DataFrame, schema: RecordSchema, *columns: str
) -> DataFrame:
    """Return typed records and request keys from the latest valid pages. Records are projected before the shuffle."""
    return get_latest_valid_pages(
        _with_typed_records(responses_df, schema, columns)
    ).select(*REQUEST_KEY, F.inline("typed"))


def extract_typed_pages(responses_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return one row per page: its request key, whether any response `is_good`, and the latest valid `typed` records."""
    order_by = [F.desc(column) for column in ("is_good", *RESPONSE_ORDER)]
    return deduplicate(
        _with_typed_records(responses_df, schema, ()), PAGE_KEY, order_by
    ).select(*REQUEST_KEY, "is_good", "typed")


def explode_records(validated_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode to one row per `record`, with its 1-based position as `record_no`."""
    exploded_df = validated_df.selectExpr(
        *passthrough_columns, "posexplode_outer(records) AS (place, record)"
    ).where("place IS NOT NULL")
    return exploded_df.selectExpr(
        *passthrough_columns, "place + 1 AS record_no", "record"
    )


def explode_record_leaves(records_df: DataFrame) -> DataFrame:
    """Explode each `record` to one row per leaf, with its `keys`, its `kind` and, for arrays, `list_length`."""
    leaves_df = explode_leaves(records_df, "record").withColumn(
        "list_length", list_length("leaf")
    )
    return leaves_df.withColumn(
        "kind", F.when(F.isnull("list_length"), scalar_kind("leaf")).otherwise("list")
    )
