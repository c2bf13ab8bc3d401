"""Reconcile point-of-sale (POS) amounts against each other, fiscal invoices and card payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import (
    MONEY_SUM_TYPE,
    money_sum,
    money_sum_or_zero,
    safe_divide,
    safe_subtract,
)
from tillworks.functions.dates import year_and_month
from tillworks.models.versions import (
    CHECK_KEY,
    get_current_checks,
    get_current_checks_with_totals,
)
from tillworks.operators.joins import broadcast_if_small, join_lookup
from tillworks.session import checkpoint_dataframe
from tillworks.sources.responses import (
    CHARGEBACK_SCHEMA,
    CHARGEBACKS,
    INVOICE_SCHEMA,
    INVOICES,
    TRANSACTION_SCHEMA,
    TRANSACTIONS,
    read_responses,
    extract_typed_pages,
    extract_typed_records,
)
from tillworks.sources.tables import BASE_TABLE, read_table

TOLERANCE = "0.01"

INVOICE_FINDING_EXPR = """CASE
    WHEN clsd_flag IS NULL THEN 'no_check'
    WHEN num_invoices IS NULL THEN 'no_invoice'
    WHEN num_invoices > 1 THEN 'several_invoices'
    WHEN invoiced IS DISTINCT FROM chk_ttl THEN 'amount_differs'
END"""
PAYMENT_FINDING_EXPR = """CASE
    WHEN version IS NULL THEN 'no_check'
    WHEN num_transactions IS NULL THEN if(is_fetched, 'no_transaction', 'not_fetched')
    WHEN transacted IS DISTINCT FROM pay_ttl THEN 'amount_differs'
    WHEN NOT all_settled THEN 'unsettled'
END"""


def reconcile_check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checks whose total differs by more than a cent from the sum of their lines or from payments plus balance due."""
    flat_df = read_table(spark, data_dir, BASE_TABLE)
    columns = "loc_ref", "chk_ttl", "pay_ttl", "bal_due_ttl"
    diffs_df = get_current_checks_with_totals(
        flat_df, columns, ["dsp_ttl"], lines_total=money_sum_or_zero("dsp_ttl")
    ).select(
        CHECK_KEY,
        "loc_ref",
        "chk_ttl",
        "lines_total",
        safe_subtract(["chk_ttl", "lines_total"])
        .cast(MONEY_SUM_TYPE)
        .alias("lines_gap"),
        safe_subtract(["chk_ttl", "pay_ttl", "bal_due_ttl"])
        .cast(MONEY_SUM_TYPE)
        .alias("payment_gap"),
    )
    return diffs_df.where(
        f"abs(lines_gap) > {TOLERANCE} OR abs(payment_gap) > {TOLERANCE}"
    )


def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed checks with no invoice, multiple invoices or an amount mismatch, and invoices without a closed check."""
    invoices_df = extract_typed_records(
        read_responses(spark, data_dir, INVOICES),
        INVOICE_SCHEMA,
        CHECK_KEY,
        "status",
        "gross",
    )
    issued_df = invoices_df.where(f"status = 'issued' AND {CHECK_KEY} IS NOT NULL")
    totals_df = issued_df.groupBy(CHECK_KEY).agg(
        F.count("*").alias("num_invoices"), money_sum("gross").alias("invoiced")
    )
    closed_checks_df = get_current_checks(
        read_table(spark, data_dir, BASE_TABLE), "clsd_flag", "chk_ttl"
    ).where("clsd_flag")
    findings_df = totals_df.join(closed_checks_df, CHECK_KEY, "full").selectExpr(
        CHECK_KEY,
        f"{INVOICE_FINDING_EXPR} AS finding",
        "coalesce(num_invoices, 0) AS num_invoices",
        "invoiced",
        "chk_ttl",
    )
    return findings_df.where("finding IS NOT NULL")


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checks whose transactions are unsettled or don't sum to the POS payment total, and checks missing from the POS.

    A closed and paid check without transactions is flagged 'no_transaction' if all requested pages for its store and
    business day were fetched. Otherwise it is flagged 'not_fetched', and the extraction should be rerun first.
    """
    pages_df = checkpoint_dataframe(
        extract_typed_pages(
            read_responses(spark, data_dir, TRANSACTIONS), TRANSACTION_SCHEMA
        )
    )
    transactions_df = pages_df.select(F.inline("typed")).dropna(subset=CHECK_KEY)
    payments_df = transactions_df.groupBy(CHECK_KEY).agg(
        F.count("*").alias("num_transactions"),
        money_sum("payment").alias("transacted"),
        F.expr("every(settled IS TRUE) AS all_settled"),
    )
    store_day_key = ["loc_ref", "opn_bus_dt"]
    fetch_status_df = (
        pages_df.groupBy("store_id", "bus_dt")
        .agg(F.every("is_good"))
        .toDF(*store_day_key, "is_fetched")
    )
    checks_df = get_current_checks(
        read_table(spark, data_dir, BASE_TABLE), *store_day_key, "clsd_flag", "pay_ttl"
    )
    joined_df = payments_df.join(checks_df, CHECK_KEY, "full").where(
        "num_transactions IS NOT NULL OR clsd_flag AND pay_ttl != 0"
    )
    findings_df = join_lookup(
        joined_df, broadcast_if_small(fetch_status_df), store_day_key
    ).selectExpr(
        CHECK_KEY,
        f"{PAYMENT_FINDING_EXPR} AS finding",
        "nvl(num_transactions, 0) AS num_transactions",
        "transacted",
        "pay_ttl",
    )
    return findings_df.where("finding IS NOT NULL")


def chargeback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payments, chargebacks and the chargeback rate by amount for each store and month."""
    responses_df = read_responses(spark, data_dir, TRANSACTIONS, CHARGEBACKS)
    records_df = extract_typed_records(
        responses_df,
        {**TRANSACTION_SCHEMA, **CHARGEBACK_SCHEMA},
        "payment",
        "chargeback",
    )
    is_payment = F.col("endpoint") == TRANSACTIONS
    by_store_month = records_df.withColumns(year_and_month("bus_dt")).groupBy(
        "store_id", "year", "month"
    )
    return by_store_month.agg(
        F.count_if(is_payment).alias("num_transactions"),
        money_sum_or_zero(F.when(is_payment, F.col("payment"))).alias("paid"),
        F.count_if(~is_payment).alias("num_chargebacks"),
        money_sum_or_zero(F.when(~is_payment, F.col("chargeback"))).alias(
            "charged_back"
        ),
    ).withColumn("chargeback_rate", safe_divide("charged_back", "paid"))
