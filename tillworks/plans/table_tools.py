"""Common table operations on guest checks: unions, surrogate keys, deduplication and value lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import boundaries_between
from tillworks.functions.text import surrogate_key
from tillworks.operators.results import (
    columns_as_lists,
    first_value,
    rank_distinct_values,
)
from tillworks.operators.union import union_tables
from tillworks.sources.feed import get_latest_updates
from tillworks.sources.schemas import MONEY, WHOLE
from tillworks.sources.tables import BASE_TABLE, read_table, table_as_delivered

SESSION_UNITS = ("hour", "day", "month", "year")


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the back-office, POS and web shop rows with a non-null store, tagging each with its source."""
    return union_tables(
        {
            name: read_table(spark, data_dir, name)
            for name in ("backoffice_checks", BASE_TABLE, "web_orders")
        },
        include=[
            "guest_check_id",
            "loc_ref",
            "bus_dt",
            "chk_num",
            "gst_cnt",
            "chk_ttl",
            "tip_amt",
        ],
        column_types={"gst_cnt": WHOLE, "chk_ttl": MONEY},
        where="loc_ref IS NOT NULL",
    )


def deduplicate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each check in the change feed, with its line and tax counts."""
    # Compute array sizes before the shuffle, using one nested field each so that the others are pruned.
    updates = read_table(spark, data_dir, "check_updates").selectExpr(
        "guest_check_id",
        "update_id",
        "received_at",
        "loc_ref",
        "last_updated_utc",
        "clsd_flag",
        "chk_ttl",
        "bal_due_ttl",
        "coalesce(array_size(detail_lines.line_num), 0) AS num_lines",
        "coalesce(array_size(taxes.tax_num), 0) AS num_taxes",
    )
    return get_latest_updates(updates)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic hash key per store, check, line and tax, along with the legacy key it replaces."""
    grain = ["loc_ref", "guest_check_id", "guest_check_line_item_id", "tax_num"]
    natural_keys = read_table(spark, data_dir, BASE_TABLE).select(*grain).distinct()
    # The two keys differ only where a field is null, so other rows are hashed once.
    has_null = F.expr(" OR ".join(f"{field} IS NULL" for field in grain))
    legacy_key = F.when(has_null, surrogate_key(grain, nulls_as_empty=True)).otherwise(
        F.col("surrogate_key")
    )
    return natural_keys.withColumn("surrogate_key", surrogate_key(grain)).withColumn(
        "legacy_key", legacy_key
    )


def intervals_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hour, day, month and year boundaries that each drawer session crosses."""
    intervals = (
        boundaries_between(unit, "opened_at", "closed_at").alias(f"{unit}s")
        for unit in SESSION_UNITS
    )
    return read_table(spark, data_dir, "drawer_sessions").select(
        "session_id", *intervals
    )


def top_column_values(
    spark: SparkSession,
    data_dir: str,
    top: int = 25,
    default: Sequence[int] | None = None,
) -> DataFrame:
    """Return the top menu items by row count in closed checks, or `default` if none exist or the table is missing."""
    raw_checks = table_as_delivered(spark, data_dir, BASE_TABLE)
    return rank_distinct_values(
        spark, raw_checks, "mi_num", top=top, where="clsd_flag", default=default
    )


def query_results_as_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the back-office checks in a single row for downstream steps.

    The row holds arrays of stores, row counts and maximum totals, plus the first store overall and
    the first with a cheque payment.
    """

    def aggregate_by_store(df: DataFrame) -> DataFrame:
        by_store = df.groupBy(F.col("loc_ref").alias("loc_refs"))
        return by_store.agg(
            F.count("*").alias("row_counts"), F.max("chk_ttl").alias("max_totals")
        )

    checks = read_table(spark, data_dir, "backoffice_checks")
    first_value_sources = {
        "first_loc_ref": checks,
        "first_cheque_loc_ref": checks.where("pay_type = 'cheque'"),
    }
    return columns_as_lists(
        aggregate_by_store(checks), order_by=["loc_refs"]
    ).withColumns(
        {
            name: first_value(df.select("loc_ref"), default="none")
            for name, df in first_value_sources.items()
        }
    )
