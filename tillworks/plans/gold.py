"""Jobs for the lake's gold zone: typed tables partitioned by year, month and store.

Monthly jobs write all months by default. With `since`, they write from the month containing that date onward.
Reruns overwrite the existing data for the periods they write.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.files import resolve_output_folder
from tillworks.functions.arithmetic import money_sum_or_zero
from tillworks.functions.dates import year_and_month
from tillworks.models.daily_close import compute_daily_closes, with_daily_metrics
from tillworks.models.versions import get_current_checks
from tillworks.session import cached, checkpoint_dataframe
from tillworks.sinks.responses import ResponseLake
from tillworks.sinks.zones import overwrite_gold_days, overwrite_gold_months
from tillworks.sources.responses import (
    ENDPOINTS,
    INVOICE_SCHEMA,
    INVOICES,
    filter_by_business_days,
    read_responses,
    extract_typed_records,
)
from tillworks.sources.tables import BASE_TABLE, read_table


def _filter_from_month(
    df: DataFrame, date_column: str, since: date | None
) -> DataFrame:
    return df if since is None else df.where(F.col(date_column) >= since.replace(day=1))


def gold_fiscal_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write typed fiscal invoices, including cancelled ones, from the latest valid response for each page."""
    responses = _filter_from_month(
        read_responses(spark, data_dir, INVOICES), "bus_dt", since
    )
    invoices = extract_typed_records(responses, INVOICE_SCHEMA)
    gold_invoices = invoices.withColumns(year_and_month("bus_dt")).select(
        "store_id", "bus_dt", "year", "month", *INVOICE_SCHEMA
    )
    return overwrite_gold_months(
        gold_invoices,
        resolve_output_folder(spark, output_dir),
        "invoices",
        store_column="store_id",
    )


def gold_store_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Aggregate deduplicated checks and their guests, revenue, discounts and payments by store and business month."""
    flat_checks = read_table(spark, data_dir, BASE_TABLE)
    checks = get_current_checks(
        flat_checks, "loc_ref", "opn_bus_dt", "gst_cnt", "chk_ttl", "dsc_ttl", "pay_ttl"
    )
    checks_with_month = _filter_from_month(checks, "opn_bus_dt", since).withColumns(
        year_and_month("opn_bus_dt")
    )
    monthly_revenue = checks_with_month.groupBy("loc_ref", "year", "month").agg(
        F.count("*").alias("num_guest_checks"),
        F.zeroifnull(F.sum("gst_cnt")).alias("guests"),
        money_sum_or_zero("chk_ttl").alias("revenue"),
        money_sum_or_zero("dsc_ttl").alias("discounts"),
        money_sum_or_zero("pay_ttl").alias("paid"),
    )
    return overwrite_gold_months(
        monthly_revenue,
        resolve_output_folder(spark, output_dir),
        "revenue",
        store_column="loc_ref",
    )


def responses_to_daily_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write each store's sales, invoices, payments, chargebacks and cash for the given business days (default: all).

    A metric is null if its endpoint returned no valid page, and `is_complete` is true when no data is missing.
    Invalid responses are quarantined. Other days in the gold table are unchanged.
    """
    folder = resolve_output_folder(spark, output_dir)
    with cached(
        with_daily_metrics(
            filter_by_business_days(read_responses(spark, data_dir, *ENDPOINTS), days)
        )
    ) as responses:
        daily_closes = checkpoint_dataframe(compute_daily_closes(responses))
        ResponseLake(spark, folder).set_aside(responses.where("NOT is_good"))
    return overwrite_gold_days(
        daily_closes, folder, "daily_close", store_column="store_id"
    )
