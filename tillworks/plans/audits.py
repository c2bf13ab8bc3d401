"""Data quality tests for the chain. Each job returns the rows or groups that violate an expectation."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.union import union_all
from tillworks.plans.period import AS_OF
from tillworks.quality import comparisons, groups, rows, sequences
from tillworks.quality.suite import DataTest, run_suite, run_test, store_results
from tillworks.quality.thresholds import above
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.tables import BASE_TABLE, read_table

COMPLETED_FILTER = "status = 'completed'"
STORE_DAY_KEYS = ("loc_ref", "bus_dt")

WEB_ORDER_TESTS = (
    DataTest("unique_order_id", groups.unique, {"column": "order_id"}),
    DataTest(
        "unique_guest_check_id",
        groups.unique,
        {"column": "guest_check_id"},
        where=COMPLETED_FILTER,
    ),
    DataTest(
        "not_null_guest_check_id",
        rows.not_null,
        {"column": "guest_check_id"},
        where=COMPLETED_FILTER,
        error_if=above(10),
    ),
    DataTest(
        "not_null_loc_ref", rows.not_null, {"column": "loc_ref"}, error_if=above(10)
    ),
    DataTest(
        "accepted_status",
        rows.accepted_values,
        {"column": "status", "values": ["completed", "cancelled", "abandoned"]},
        severity="warn",
    ),
    DataTest(
        "not_empty_promo_code",
        rows.not_empty_string,
        {"column": "promo_code", "trim": False},
    ),
)

DRAWER_RULES = {
    "cash_adds_up": "closing_amt = opening_amt + cash_in - cash_out",
    "closed_after_opened": "closed_at > opened_at",
    "cash_in_covers_out": "cash_in >= cash_out",
}

FORBIDDEN_VALUES = {
    (BASE_TABLE, "tbl_name"): ["TEST", "N/A", "DEMO"],
    (BASE_TABLE, "gst_cnt"): [-1, 99],
    ("backoffice_checks", "pay_type"): ["TEST", "void", "owner's tab"],
}


def run_data_test_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
    more_tests: Iterable[DataTest] = (),
) -> DataFrame:
    """Run the web order tests and any `more_tests`, writing each test's failing rows to a table."""
    orders_df = read_table(spark, data_dir, "web_orders")
    results_df = run_suite(
        Warehouse(spark, output_dir),
        "web_orders",
        orders_df,
        (*WEB_ORDER_TESTS, *more_tests),
        enforce,
    )
    return results_df.drop("message")


def _value_by_column_name(columns: Iterable[str], data_type: str) -> Column:
    """Return the value of the column named by each row's `column_name`, cast to `data_type`."""
    return F.coalesce(
        *(
            F.when(F.col("column_name") == name, F.col(name).cast(data_type))
            for name in columns
        )
    )


def dq_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find base table rows with an out-of-range tax rate, price level or guest count, or a payment above the total."""
    range_rules = {
        "tax_rate": rows.within("tax_rate", 0, 100),
        "prc_lvl": rows.within("prc_lvl", 1, 5),
        "gst_cnt": rows.within("gst_cnt", 0, 99, inclusive=False),
        "pay_ttl": rows.within("pay_ttl", high=F.col("chk_ttl")),
    }
    violations_df = rows.find_rule_violations(
        read_table(spark, data_dir, BASE_TABLE), range_rules, "column_name"
    )
    bad_value = _value_by_column_name(range_rules, "decimal(26,6)").alias("bad_value")
    return violations_df.select(
        "column_name", "guest_check_id", "guest_check_line_item_id", bad_value
    )


def dq_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty or space-only strings in web orders, flagging those that are empty before trimming."""
    text_rules = {
        name: rows.has_text(name)
        for name in ("status", "referrer_url", "promo_code", "guest_note")
    }
    violations_df = rows.find_rule_violations(
        read_table(spark, data_dir, "web_orders"), text_rules, "column_name"
    )
    return violations_df.select(
        "order_id",
        "column_name",
        (_value_by_column_name(text_rules, "string") == "").alias("fails_untrimmed"),
    )


def dq_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drawer sessions that don't reconcile, have more cash out than in, or close at or before opening."""
    sessions_df = read_table(spark, data_dir, "drawer_sessions")
    return rows.find_rule_violations(sessions_df, DRAWER_RULES).select(
        "rule_name", "session_id", "drawer_id"
    )


def dq_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test entries and placeholder values in the POS and back-office records."""
    return union_all(
        rows.not_accepted_values(
            read_table(spark, data_dir, table_name), column, values
        ).selectExpr(
            f"'{column}' AS column_name",
            "string(value_field) AS value_field",
            "num_rows",
        )
        for (table_name, column), values in FORBIDDEN_VALUES.items()
    )


def dq_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-days where the table number, employee or guest count is null in every row."""
    base_df = read_table(spark, data_dir, BASE_TABLE)
    return groups.at_least_one(
        base_df, ["tbl_num", "emp_num", "gst_cnt"], group_by=["loc_ref", "opn_bus_dt"]
    )


def dq_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who always enter the same guest count."""
    return groups.not_constant(
        read_table(spark, data_dir, BASE_TABLE),
        "gst_cnt",
        group_by=["loc_ref", "emp_num"],
    )


def dq_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores whose non-null rate for guest count, employee or table number is out of bounds."""
    bounds = {"gst_cnt": (0.95, 1), "chk_emp_id": (0.98, 1), "tbl_num": (0.5, 0.9)}
    return groups.not_null_proportion(
        read_table(spark, data_dir, BASE_TABLE), bounds, group_by=["loc_ref"]
    )


def dq_recency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find workstations with no activity in the three days before `as_of`, both by timestamp and by date."""
    base_df = read_table(spark, data_dir, BASE_TABLE)

    def find_stale_workstations(ignore_time: bool) -> DataFrame:
        stale_df = groups.recency(
            base_df, "detail_utc", "day", 3, ignore_time, ["loc_ref", "ws_num"], as_of
        )
        return stale_df.select(F.lit(ignore_time).alias("ignore_time"), "*")

    return find_stale_workstations(False).union(find_stale_workstations(True))


def dq_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (check, line item, tax) keys in the base table."""
    grain = ["guest_check_id", "guest_check_line_item_id", "tax_num"]
    return groups.unique_combination(read_table(spark, data_dir, BASE_TABLE), grain)


def dq_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose check counts differ between the POS (side a) and the back office (side b)."""
    pos_df = (
        read_table(spark, data_dir, BASE_TABLE)
        .select("guest_check_id", "emp_num")
        .distinct()
    )
    return comparisons.cardinality_equality(
        pos_df, "emp_num", read_table(spark, data_dir, "backoffice_checks")
    )


def dq_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed web orders whose check ID has no matching closed check."""
    orders_df = read_table(spark, data_dir, "web_orders")
    base_df = read_table(spark, data_dir, BASE_TABLE)
    orphans_df = comparisons.relationships(
        orders_df,
        "guest_check_id",
        base_df,
        where=COMPLETED_FILTER,
        parent_where="clsd_flag",
    )
    return orphans_df.select("order_id", "guest_check_id")


def _run_scored_test(
    df: DataFrame, test: DataTest, output_dir: str | None
) -> DataFrame:
    """Run a test with a custom score instead of a row count, store its rows and score, and return the rows."""
    warehouse = Warehouse(df.sparkSession, output_dir)
    store_results(warehouse, test.name, [run_test(warehouse, df, test)])
    return warehouse.table(test.failures_table)


def dq_equal_rowcount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare POS and back-office check counts per store and day; the score is the sum of the differences."""
    pos_df = read_table(spark, data_dir, BASE_TABLE).selectExpr(
        "loc_ref", "opn_bus_dt AS bus_dt", "guest_check_id"
    )
    test_args = {
        "b": read_table(spark, data_dir, "backoffice_checks"),
        "group_by": STORE_DAY_KEYS,
    }
    test = DataTest(
        "equal_rowcount",
        comparisons.equal_rowcount,
        test_args,
        score=comparisons.EQUAL_ROWCOUNT_SCORE,
    )
    return _run_scored_test(pos_df.distinct(), test, output_dir)


def dq_fewer_rows_than(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test that each store-day has fewer web orders than back-office checks; the score sums the excess orders."""
    orders_df = read_table(spark, data_dir, "web_orders").selectExpr(
        "loc_ref", "date(placed_at) AS bus_dt"
    )
    test_args = {
        "b": read_table(spark, data_dir, "backoffice_checks"),
        "group_by": STORE_DAY_KEYS,
    }
    test = DataTest(
        "fewer_rows_than",
        comparisons.fewer_rows_than,
        test_args,
        score=comparisons.FEWER_ROWS_SCORE,
    )
    return _run_scored_test(orders_df, test, output_dir)


def dq_equality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find closed checks that differ between the POS (a) and the back office (b); the score adds their imbalance."""
    pos_df = read_table(spark, data_dir, BASE_TABLE).withColumn(
        "bus_dt", F.col("opn_bus_dt")
    )
    compare_columns = ["guest_check_id", "loc_ref", "bus_dt", "emp_num", "chk_ttl"]
    test_args = {
        "b": read_table(spark, data_dir, "backoffice_checks"),
        "columns": compare_columns,
    }
    test = DataTest(
        "equality",
        comparisons.equality,
        test_args,
        where="clsd_flag",
        score=comparisons.EQUALITY_SCORE,
    )
    return _run_scored_test(pos_df, test, output_dir)


def dq_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each drawer's sessions for overlaps under every gap rule: allowed, not allowed and required."""
    sessions_df = read_table(spark, data_dir, "drawer_sessions")
    return sequences.exclusive_ranges(
        sessions_df, "opened_at", "closed_at", ["drawer_id"], list(sequences.GAP_RULES)
    )


def dq_exclusive_ranges_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and gaps between consecutive receipt number ranges across all stores."""
    sessions_df = read_table(spark, data_dir, "drawer_sessions")
    return sequences.exclusive_ranges(
        sessions_df,
        "receipt_from",
        "receipt_to",
        gaps="not_allowed",
        zero_length_allowed=True,
    ).drop("gaps")


def dq_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each drawer's closing counter."""
    return sequences.sequential_values(
        read_table(spark, data_dir, "drawer_sessions"), "z_num", group_by=["drawer_id"]
    )


def dq_sequential_values_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in back-office check IDs, treating all stores as one sequence."""
    return sequences.sequential_values(
        read_table(spark, data_dir, "backoffice_checks"), "guest_check_id"
    )


def dq_sequential_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each drawer's business dates."""
    sessions_df = read_table(spark, data_dir, "drawer_sessions")
    return sequences.sequential_values(
        sessions_df, "bus_dt", unit="day", group_by=["drawer_id"]
    )
