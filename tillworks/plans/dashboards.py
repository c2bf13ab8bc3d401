"""Per-store sales aggregates for dashboards."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import (
    bucket_number,
    money_sum,
    money_sum_or_zero,
    safe_divide,
)
from tillworks.functions.dates import (
    calendar_period,
    is_weekend,
    timestamp_ntz_literal,
    year_and_month,
)
from tillworks.models.baskets import product_pairs
from tillworks.models.versions import CHECK_KEY, get_current_checks
from tillworks.operators.pivot import count_by_value, pivot_columns, unpivot
from tillworks.operators.series import with_date_spine, with_number_series
from tillworks.plans.period import END_DATE, START_DATE
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.feed import UPDATE_ORDER, get_latest_updates
from tillworks.sources.tables import BASE_TABLE, read_table

PAY_TYPES = ("cash", "credit card", "owner's tab", "cheque")
CHECK_TOTAL_THRESHOLDS = (0, 100, 250, 1000)

# Source columns for the label and amount of each line type.
LINE_TYPES = {
    "menu_item": (None, "dsp_ttl"),
    "discount": ("discount.reason", "discount.amount"),
    "service_charge": ("service_charge.charge_id", "service_charge.amount"),
    "tender_media": ("tender_media.media_type", "tender_media.amount"),
    "error_code": ("error_code.code", None),
}

# An HLL sketch with 2^14 registers has a standard error of 0.8 percent.
SKETCH_BITS = 14
# A quantile's maximum rank error is the row count divided by this value.
QUANTILE_ACCURACY = 1000


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute check count, revenue and average check total per store and hour, split by weekday and weekend."""
    checks_df = get_current_checks(
        read_table(spark, data_dir, BASE_TABLE), "loc_ref", "opn_utc", "chk_ttl"
    )
    by_hour = checks_df.where("opn_utc IS NOT NULL").groupBy(
        "loc_ref",
        is_weekend("opn_utc").alias("is_weekend"),
        F.hour("opn_utc").alias("hour"),
    )
    return by_hour.agg(
        F.count("*").alias("num_guest_checks"),
        money_sum("chk_ttl").alias("total_revenue"),
        safe_divide(F.sum("chk_ttl"), F.count("chk_ttl")).alias("avg_check_total"),
    )


def _line_type_struct(kind: str) -> Column:
    """Build a (`line_type`, `label`, `amount`) struct for a line's `kind` object, or null if it has none."""
    label, amount = (
        F.col(source) if source else F.lit(None) for source in LINE_TYPES[kind]
    )
    entry = F.struct(
        F.lit(kind).alias("line_type"),
        label.cast("string").alias("label"),
        amount.alias("amount"),
    )
    return F.when(F.isnotnull(kind), entry)


def line_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize menu sales, discounts, service charges, payments and errors per store from each check's latest update."""
    # Prune the line fields so that only these are read and shuffled to find each check's latest update.
    line_fields = ("dsp_ttl", *LINE_TYPES)
    updates_df = read_table(spark, data_dir, "check_updates")
    pruned_df = updates_df.select(
        CHECK_KEY,
        *UPDATE_ORDER,
        "loc_ref",
        *(f"detail_lines.{field}" for field in line_fields),
    )
    return (
        get_latest_updates(pruned_df)
        .select(CHECK_KEY, "loc_ref", F.inline(F.arrays_zip(*line_fields)))
        .select(
            CHECK_KEY, "loc_ref", F.inline(F.array(*map(_line_type_struct, LINE_TYPES)))
        )
        .where("line_type IS NOT NULL")
        .groupBy("loc_ref", "line_type", "label")
        .agg(
            F.count("*").alias("num_entries"),
            F.count_distinct(CHECK_KEY).alias("num_checks"),
            money_sum("amount").alias("amount"),
        )
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of products on the same check."""
    return product_pairs(read_table(spark, data_dir, BASE_TABLE))


def date_spine_daily_sales(
    spark: SparkSession,
    data_dir: str,
    start: date = START_DATE,
    end: date = END_DATE,
    unit: str = "day",
) -> DataFrame:
    """Compute sales per period from `start` to `end` (exclusive) for each store in `stores`, zero-filling gaps.

    Checks are bucketed by business date, or by opening time if the unit is shorter than a day. The last
    period ends at `end`, so the totals are the same for every unit of a day or more.
    """
    time_column = "opn_utc" if unit in ("second", "minute", "hour") else "opn_bus_dt"
    checks_df = get_current_checks(
        read_table(spark, data_dir, BASE_TABLE), "loc_ref", time_column, "chk_ttl"
    )
    checks_df = checks_df.where(F.col(time_column) < timestamp_ntz_literal(end))
    stores_df = read_table(spark, data_dir, "stores").select("loc_ref")
    spine_df = with_date_spine(stores_df, unit, start, end, partial_last=True)
    period_field = spine_df.schema[f"date_{unit}"]
    by_period = checks_df.groupBy(
        "loc_ref",
        calendar_period(unit, start, time_column)
        .cast(period_field.dataType)
        .alias(period_field.name),
    )
    totals_df = by_period.agg(
        F.count("*").alias("num_guest_checks"),
        money_sum_or_zero("chk_ttl").alias("revenue"),
    )
    return spine_df.join(totals_df, spine_df.columns, "left").fillna(0)


def series_table_usage(
    spark: SparkSession, data_dir: str, upper_bound: int = 60
) -> DataFrame:
    """Count checks per store in `stores` and table number from 1 through `upper_bound`, including unused tables."""
    seated_df = read_table(spark, data_dir, BASE_TABLE).where(
        F.col("tbl_num").between(1, upper_bound)
    )
    by_table = seated_df.groupBy("loc_ref", F.col("tbl_num").alias("generated_number"))
    store_tables_df = with_number_series(
        read_table(spark, data_dir, "stores").select("loc_ref"), upper_bound
    )
    counts_df = by_table.agg(F.count_distinct(CHECK_KEY).alias("num_checks"))
    return store_tables_df.join(
        counts_df, ["loc_ref", "generated_number"], "left"
    ).fillna(0, "num_checks")


def bucket_check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-store histogram of back-office check totals: ten buckets from 0 to 500, plus underflow and overflow."""
    backoffice_df = read_table(spark, data_dir, "backoffice_checks")
    by_bucket = backoffice_df.groupBy(
        "loc_ref", bucket_number("chk_ttl", 0, 500, 10).alias("bucket")
    )
    return by_bucket.agg(
        F.count("*").alias("num_rows"), F.sum("chk_ttl").alias("total")
    )


def pivot_pay_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot check counts and amounts by the main pay types, per store and day."""
    counts = pivot_columns("pay_type", PAY_TYPES, prefix="n_")
    amounts = pivot_columns("pay_type", PAY_TYPES, then=F.col("chk_ttl"), suffix="_ttl")
    return (
        read_table(spark, data_dir, "backoffice_checks")
        .groupBy("loc_ref", "bus_dt")
        .agg(*counts, *amounts)
    )


def pivot_discovered_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `pay_type_counts` table with a column for every pay type in the data, and return it unpivoted."""
    wide_df = count_by_value(
        read_table(spark, data_dir, "backoffice_checks"),
        ["loc_ref"],
        "pay_type",
        prefix="n_",
    )
    stored_df = Warehouse(spark, output_dir).replace("pay_type_counts", wide_df)
    return unpivot(
        stored_df,
        keep=["loc_ref"],
        value_type="bigint",
        name_column="column_name",
        value_column="num_rows",
    )


def pivot_distinct_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checks per store whose total ever reached each threshold.

    Taking each check's maximum total first replaces a distinct count per threshold with a plain count.
    """
    checks_df = (
        read_table(spark, data_dir, BASE_TABLE)
        .groupBy("loc_ref", CHECK_KEY)
        .agg(F.max("chk_ttl").alias("highest"))
    )
    return checks_df.groupBy("loc_ref").agg(
        *pivot_columns("highest", CHECK_TOTAL_THRESHOLDS, compare=">=", prefix="from_")
    )


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct checks, employees and products per month, with yearly rollups where `month` is null.

    Only fixed-size HLL sketches are shuffled, and yearly estimates merge the monthly sketches.
    """
    metric_columns = {
        "approx_checks": CHECK_KEY,
        "approx_employees": "emp_num",
        "approx_products": "mi_num",
    }
    dated_df = (
        read_table(spark, data_dir, BASE_TABLE)
        .where("opn_utc IS NOT NULL")
        .withColumns(year_and_month("opn_utc"))
    )
    sketches = (
        F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in metric_columns.items()
    )
    sketches_df = (
        dated_df.groupBy("year", "month")
        .agg(*sketches)
        .withColumn("month", F.expr("explode(array(month, NULL))"))
    )
    return sketches_df.groupBy("year", "month").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in metric_columns
        )
    )


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's 1st, 50th and 99th percentile back-office check total, for use as range test bounds."""
    backoffice_df = read_table(spark, data_dir, "backoffice_checks").where(
        "chk_ttl IS NOT NULL"
    )
    quantiles = F.percentile_approx("chk_ttl", [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    quantiles_df = backoffice_df.groupBy("loc_ref").agg(
        F.count("*").alias("num_rows"), quantiles.alias("at")
    )
    return quantiles_df.selectExpr(
        "loc_ref", "num_rows", "at[0] AS p01", "at[1] AS p50", "at[2] AS p99"
    )
