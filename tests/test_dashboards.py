"""Tests for dashboard jobs with non-default options and with rows that would fan out in a naive join."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.samples import at_hour, make_flat_row
from tests.support import as_multiset, data_folder, append_input_rows, values
from tillworks.models.star import build_model_query
from tillworks.plans import dashboards, star_schema, table_tools
from tillworks.quality.comparisons import relationships
from tillworks.sources.tables import BASE_TABLE, read_table

JANUARY_31 = date(2025, 1, 31)
FEBRUARY_28 = date(2025, 2, 28)


@pytest.mark.parametrize(
    ("unit", "start", "end", "expected"),
    [
        ("hour", at_hour(8), at_hour(10), {at_hour(8): 0, at_hour(9): 5}),
        (
            "week",
            JANUARY_31,
            date(2025, 2, 21),
            {JANUARY_31: 2, date(2025, 2, 7): 1, date(2025, 2, 14): 0},
        ),
        ("month", JANUARY_31, date(2025, 3, 31), {JANUARY_31: 3, FEBRUARY_28: 1}),
        (
            "year",
            datetime(2024, 1, 31),
            datetime(2026, 1, 31),
            {datetime(2024, 1, 31): 1, datetime(2025, 1, 31): 4},
        ),
    ],
)
def test_date_spine_buckets_checks_by_inclusive_period_start(
    spark, tmp_path, unit, start, end, expected
):
    days = [
        date(2025, 1, 30),
        JANUARY_31,
        date(2025, 2, 6),
        date(2025, 2, 7),
        FEBRUARY_28,
    ]
    append_input_rows(
        tmp_path,
        BASE_TABLE,
        [make_flat_row(check_id, opn_bus_dt=day) for check_id, day in enumerate(days)],
    )
    data_dir = append_input_rows(tmp_path, "stores", [{"loc_ref": "north"}])
    result_df = dashboards.date_spine_daily_sales(spark, data_dir, start, end, unit)
    assert as_multiset(result_df) == as_multiset(
        ("north", period, num_checks, 10 * num_checks)
        for period, num_checks in expected.items()
    )


@pytest.mark.parametrize("unit", ["day", "week", "month", "year"])
def test_total_check_count_is_consistent_across_time_grains(spark, tmp_path, unit):
    start, end = date(2024, 1, 1), date(2025, 2, 14)
    days = [date(2023, 12, 31), start, date(2025, 2, 13), end]
    append_input_rows(
        tmp_path,
        BASE_TABLE,
        [make_flat_row(check_id, opn_bus_dt=day) for check_id, day in enumerate(days)],
    )
    data_dir = append_input_rows(tmp_path, "stores", [{"loc_ref": "north"}])
    assert (
        sum(
            values(
                dashboards.date_spine_daily_sales(spark, data_dir, start, end, unit),
                "num_guest_checks",
            )
        )
        == 2
    )


def test_lines_with_sparse_ids_use_latest_check_version_and_attributes(spark, tmp_path):
    rows = [
        make_flat_row(1, 1, emp_num=5, opn_utc=None, dsp_qty=Decimal(1)),
        make_flat_row(1, 10**6, emp_num=4),
        make_flat_row(1, 10**9, emp_num=9, last_updated_utc=at_hour(11)),
    ]
    result_df = star_schema.fct_guest_check_lines(
        spark, append_input_rows(tmp_path, BASE_TABLE, rows)
    )
    assert as_multiset(result_df) == as_multiset(
        [
            (1, 1, at_hour(9), 5, None, 1, None),
            (1, 10**6, at_hour(9), 5, None, None, None),
        ]
    )


def test_mart_joins_each_check_to_its_dining_table_without_fan_out(spark, tmp_path):
    rows = [
        make_flat_row(1, emp_num=5, chk_emp_id=51, tbl_num=2, tbl_name="Window"),
        make_flat_row(
            2, loc_ref="south", emp_num=5, chk_emp_id=50, tbl_num=2, tbl_name="Terrace"
        ),
        make_flat_row(3, tbl_name="Nowhere"),
        make_flat_row(4, tbl_num=2, tbl_name="Window"),
    ]
    mart_df = star_schema.mart_guest_checks(
        spark, append_input_rows(tmp_path, BASE_TABLE, rows)
    )
    result_df = mart_df.select(
        "guest_check_id", "check_employee_id", "table_name", "latest_check_at_table"
    )
    expected = [
        (1, 50, "Window", 4),
        (2, 50, "Terrace", 2),
        (3, None, None, None),
        (4, None, "Window", 4),
    ]
    assert as_multiset(result_df) == as_multiset(expected)


@pytest.mark.parametrize(
    "subject", ["datetime", "restaurant", "employee", "tax", "table"]
)
def test_fact_foreign_keys_exist_in_dimension(spark, subject):
    base_df = read_table(spark, data_folder("sf0.01"), BASE_TABLE)
    fact_df = build_model_query("fct_guest_checks", base_df)
    dimension_df = build_model_query(f"dim_{subject}", base_df)
    assert relationships(fact_df, f"{subject}_id", dimension_df).isEmpty()


def test_top_values_of_missing_table_returns_default_or_raises(spark, tmp_path):
    assert as_multiset(
        table_tools.top_column_values(spark, str(tmp_path), default=[7, 3])
    ) == as_multiset([(1, 7, 0), (2, 3, 0)])
    with pytest.raises(ValueError, match="doesn't exist"):
        table_tools.top_column_values(spark, str(tmp_path))
