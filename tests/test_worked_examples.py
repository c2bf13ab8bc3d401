"""Tests for dimensions, reports and quality gates on small inputs with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.samples import at_hour, make_flat_row, make_response, update
from tests.support import as_multiset, append_input_rows
from tillworks.models import baskets
from tillworks.plans import (
    dashboards,
    gates,
    ingest,
    reconciliation,
    star_schema,
    web_shop,
)
from tillworks.sources.responses import CHARGEBACKS, TRANSACTIONS
from tillworks.sources.schemas import FLAT_TYPES, MONEY
from tillworks.sources.tables import BASE_TABLE

OLDER = {"last_updated_utc": at_hour(11)}


def make_base_row(check_id, line_id=1, **fields):
    """Build a base table row, converting numeric money fields to Decimal."""
    money_columns = (
        name
        for name, value in fields.items()
        if FLAT_TYPES[name] == MONEY and value is not None
    )
    return make_flat_row(
        check_id,
        line_id,
        **fields | {name: Decimal(str(fields[name])) for name in money_columns},
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *rows: job(spark, append_input_rows(tmp_path, BASE_TABLE, rows))


def test_dim_product_averages_distinct_prices(run):
    result_df = run(
        star_schema.dim_product,
        *(
            make_base_row(
                check_id,
                mi_num=7,
                incl_tax=1,
                prc_lvl=1,
                active_taxes="9",
                mod_flag=False,
            )
            for check_id in range(3)
        ),
        make_base_row(
            4,
            mi_num=7,
            incl_tax=4,
            prc_lvl=3,
            active_taxes="10",
            mod_flag=True,
            **OLDER,
        ),
        make_base_row(5, mi_num=8),
        make_base_row(6, incl_tax=9),
    )
    assert as_multiset(result_df.drop("name", "category")) == as_multiset(
        [(7, 2.5, 3, "9", True), (8, None, None, None, None)]
    )


def test_dim_tax_counts_each_tax_once_per_check_version(run):
    original = {
        "tax_num": "1",
        "txbl_sls_ttl": 10,
        "tax_coll_ttl": 1,
        "tax_rate": 10,
        "tax_type": 1,
    }
    amended = original | {"txbl_sls_ttl": 5, "tax_rate": 40, "tax_type": 3} | OLDER
    rows = (
        make_base_row(1, 1, **original),
        make_base_row(1, 2, **original),
        make_base_row(1, **amended),
        make_base_row(2, **original),
        make_base_row(3, tax_num="2"),
        make_base_row(4),
    )
    assert as_multiset(run(star_schema.dim_tax, *rows)) == as_multiset(
        [("1", 20.0, 25, 3, 3), ("2", None, None, None, None)]
    )


def test_dim_table_has_one_row_per_name_variant(run):
    check_tables = [(9, "T1"), (10, "T1"), (3, "t1"), (4, ""), (5, None)]
    result_df = run(
        star_schema.dim_table,
        *(make_base_row(n, tbl_num=1, tbl_name=name) for n, name in check_tables),
        make_base_row(6, tbl_name="T1"),
    )
    assert as_multiset(result_df) == as_multiset(
        [(1, "T1", 10), (1, "t1", 3), (1, "", 4), (1, None, 5)]
    )


def test_tied_tax_versions_resolve_to_max_of_each_field(run):
    rows = (
        make_base_row(1, tax_num="1", tax_rate=5, tax_coll_ttl=2),
        make_base_row(1, 2, tax_num="1", tax_rate=7),
        make_base_row(1, 3),
    )
    result_df = run(
        star_schema.fct_guest_check_taxes, *rows, make_base_row(1, tax_num="2", **OLDER)
    )
    assert as_multiset(result_df) == as_multiset([(1, "1", None, 2, 7, None)])


def test_top_ten_products_break_ties_by_lowest_id(run):
    sold = [
        make_base_row(n, mi_num=n, dsp_qty=2, dsp_ttl=n, tax_num=tax)
        for n in range(20, 29)
        for tax in "12"
    ]
    voided = [
        make_base_row(1, 1, mi_num=5, dsp_qty=9, dsp_ttl=9),
        make_base_row(1, 2, mi_num=5, dsp_qty=-9, dsp_ttl=-9),
    ]
    result_df = run(
        star_schema.report_product_guest_checks,
        *sold,
        *voided,
        make_base_row(2, mi_num=4),
        make_base_row(3, dsp_qty=99),
    )
    assert as_multiset(
        result_df.drop("product_name", "product_category")
    ) == as_multiset([*((n, 2, n) for n in range(20, 29)), (4, 0, 0)])


def test_top_ten_employees_break_ties_by_lowest_id(run):
    top_rows = [
        make_base_row(n, line, emp_num=n, chk_emp_id=line, dsp_ttl=3)
        for n in range(20, 29)
        for line in (1, 2)
    ]
    tied_rows = (
        make_base_row(1, emp_num=5, dsp_ttl=0),
        make_base_row(2, emp_num=4),
        make_base_row(3, emp_num=4),
        make_base_row(4, dsp_ttl=99),
    )
    result_df = run(star_schema.report_employee_guest_checks, *top_rows, *tied_rows)
    assert as_multiset(result_df.drop("position")) == as_multiset(
        [*((n, 1, 6) for n in range(20, 29)), (4, 2, 0)]
    )


def test_unmatched_stores_group_under_null_region_and_gate_fails_on_zero_items(
    run, spark, tmp_path
):
    append_input_rows(
        tmp_path, "stores", [{"loc_ref": "north", "region": "N"}, {"loc_ref": "blank"}]
    )
    rows = [
        make_base_row(n, loc_ref=store, dsp_qty=1)
        for n, store in enumerate(["blank", "NORTH", None], 2)
    ]
    result_df = run(
        star_schema.report_region_guest_checks,
        *[make_base_row(1, chk_ttl=None, dsp_qty=-3)] * 2,
        *rows,
    )
    assert as_multiset(result_df) == as_multiset([("N", 1, -3, 0), (None, 3, 3, 30)])
    assert as_multiset(
        gates.gate_region_report(spark, str(tmp_path)).select(
            "metric", "observed", "outcome"
        )
    ) == as_multiset(
        [
            ("row_count", 2, "pass"),
            ("min_checks", 1, "pass"),
            ("sum_items", 0, "fail"),
            ("sum_revenue", 30, "pass"),
            ("distinct_regions", 1, "pass"),
        ]
    )


def test_sales_by_hour_skips_null_totals_but_counts_their_checks(run):
    saturday = (
        make_base_row(1, 1),
        make_base_row(1, 2),
        make_base_row(2, chk_ttl=20),
        make_base_row(2, chk_ttl=99, **OLDER),
        make_base_row(3, chk_ttl=None),
    )
    monday = make_base_row(
        4, loc_ref=None, opn_utc=datetime(2025, 2, 3, 0, 59), chk_ttl=None
    )
    result_df = run(
        dashboards.sales_by_hour, *saturday, monday, make_base_row(5, opn_utc=None)
    )
    assert as_multiset(result_df) == as_multiset(
        [("north", True, 9, 3, 30, 15.0), (None, False, 0, 1, None, None)]
    )


def test_line_type_summary_counts_each_line_object_in_latest_update(spark, tmp_path):
    discount = {"reason": "staff", "amount": Decimal(-1)}
    lines = [
        {"dsp_ttl": Decimal(8), "menu_item": {}, "discount": discount},
        {"discount": discount},
        None,
    ]
    error_update = update(3, 2, detail_lines=[{"error_code": {"code": 4}}])
    feed = [update(1, 1), *[update(2, 1, detail_lines=lines)] * 2, error_update]
    result_df = dashboards.line_type_summary(
        spark, append_input_rows(tmp_path, "check_updates", feed)
    ).drop("loc_ref")
    expected = [
        ("menu_item", None, 1, 1, 8),
        ("discount", "staff", 2, 1, -2),
        ("error_code", "4", 1, 1, None),
    ]
    assert as_multiset(result_df) == as_multiset(expected)


def test_reconciliation_tolerates_difference_of_exactly_one_cent(run):
    result_df = run(
        reconciliation.reconcile_check_totals,
        make_base_row(1, dsp_ttl=9.99, pay_ttl=10.01),
        make_base_row(2, dsp_ttl=9.989, pay_ttl=4, bal_due_ttl=6),
        make_base_row(3, chk_ttl=None, pay_ttl=1),
        make_base_row(4, chk_ttl=None),
    )
    assert as_multiset(result_df.drop("loc_ref")) == as_multiset(
        [(2, 10, Decimal("9.989"), Decimal("0.011"), 0), (3, None, 0, 0, -1)]
    )


def test_chargeback_rate_is_null_without_payments(spark, tmp_path):
    payments = [{"payment": {"amount": amount}} for amount in (30, 30, "9", None, 20)]
    rows = [
        make_response(1, payments, endpoint=TRANSACTIONS),
        make_response(2, [{"amount": 4}, {}], endpoint=CHARGEBACKS),
        make_response(3, {"amount": 5}, endpoint=CHARGEBACKS, store_id="south"),
        make_response(4, [], endpoint=TRANSACTIONS, store_id="quiet"),
    ]
    result_df = reconciliation.chargeback_rates(
        spark, append_input_rows(tmp_path, "api_responses", rows)
    )
    assert as_multiset(result_df) == as_multiset(
        [("north", 2025, 1, 5, 80, 2, 4, 0.05), ("south", 2025, 1, 0, 0, 1, 5, None)]
    )


def test_campaign_revenue_includes_only_completed_orders(run, tmp_path):
    email_campaign = {
        "landing_url": "shop/?utm_source=mail&x=1",
        "referrer_url": "https://inbox.example/a",
    }
    order_statuses = enumerate(
        [(1, "completed"), (1, "completed"), (1, "cancelled"), (404, "completed")]
    )
    orders = [
        {"order_id": n, "guest_check_id": check_id, "status": status} | email_campaign
        for n, (check_id, status) in order_statuses
    ]
    append_input_rows(
        tmp_path,
        "web_orders",
        [*orders, {"order_id": 9, "landing_url": "shop/?utm_source="}],
    )
    result_df = run(
        web_shop.campaign_attribution,
        make_base_row(1, 1),
        make_base_row(1, 2),
        make_base_row(1, chk_ttl=99, **OLDER),
    )
    assert as_multiset(result_df) == as_multiset(
        [("mail", "inbox.example", 4, 3, 0.75, 20), (None, None, 1, 0, 0.0, 0)]
    )


INVALID_ROWS = [
    make_base_row(
        1,
        emp_num=5,
        chk_emp_id=1,
        tbl_num=1,
        tbl_name="A",
        mi_num=7,
        incl_tax=-2,
        prc_lvl=6,
    ),
    make_base_row(1, tax_num="1", tax_rate=150),
    make_base_row(
        2,
        emp_num=5,
        tbl_num=1,
        tax_num="2",
        txbl_sls_ttl=-1,
        opn_utc=datetime(1999, 1, 1),
        chk_ttl=None,
        dsp_ttl=4,
    ),
]


def test_load_gate_reports_metric_for_each_violation(run):
    results = {
        (row.source_column, row.metric): row[-2:]
        for row in run(gates.gate_source_models, *INVALID_ROWS * 2).collect()
    }
    assert {key: observed for key, (observed, passed) in results.items() if passed} == {
        **{(column, "uniqueness"): 100 for column in ("opn_utc", "mi_num", "tax_num")},
        ("tax_rate", "min"): 150,
    }
    assert {
        key: observed for key, (observed, passed) in results.items() if not passed
    } == {
        ("emp_num", "uniqueness"): 50,
        ("tbl_num", "uniqueness"): 50,
        ("rvc_num", "uniqueness"): None,
        ("rvc_num", "missing_percent"): 100,
        ("chk_emp_id", "missing_percent"): 50,
        ("active_taxes", "missing_percent"): 100,
        ("tbl_name", "missing_percent"): 50,
        ("incl_tax", "min"): -2,
        ("txbl_sls_ttl", "min"): -1,
        ("tax_coll_ttl", "min"): None,
        ("opn_utc", "min"): 1999,
        ("tax_rate", "max"): 150,
    }


def test_transform_gate_counts_each_violation_once(run):
    expected = {
        "dim_datetime": ["year"],
        "dim_employee": ["duplicates"],
        "dim_table": ["duplicates", "missing_name"],
        "dim_product": ["price", "price_level"],
        "dim_tax": ["rate", "missing_rate", "taxable"],
    }
    violations_df = run(gates.gate_dimensions, *INVALID_ROWS * 2).where(
        "NOT passed OR violations != 0"
    )
    assert as_multiset(violations_df) == as_multiset(
        (model, name, 1, False) for model, names in expected.items() for name in names
    )


def test_report_gate_computes_fact_and_report_metrics(run):
    results = run(gates.gate_reports, *INVALID_ROWS * 2).collect()
    fact_metrics = {
        "row_count": 2,
        "avg_check_total": 10,
        "sum_quantity": 0,
        "sum_sales": 4,
        "valid_percent": 50,
    }
    expected = {
        "fct_guest_checks": fact_metrics | {"age_days": 0.125},
        "report_year_guest_checks": {
            "row_count": 2,
            "min_checks": 1,
            "sum_revenue": 10,
            "distinct_years": 2,
        },
        "report_employee_guest_checks": {"row_count": 1, "sum_revenue": 4},
        "report_product_guest_checks": {"row_count": 1},
    }
    assert as_multiset(row[:3] for row in results) == as_multiset(
        (model, *metric) for model in expected for metric in expected[model].items()
    )
    failed = {row.metric: row.outcome for row in results if row.outcome != "pass"}
    assert failed == {"sum_quantity": "fail", "valid_percent": "fail"}


def test_check_history_is_contiguous_within_and_across_hours_and_prefers_warehouse(
    run, tmp_path
):
    timestamps = [
        at_hour(10),
        at_hour(10).replace(minute=5),
        at_hour(10).replace(minute=9),
        at_hour(12),
        at_hour(15),
    ]
    feed = [
        update(1, 1, last_updated_utc=timestamps[0], chk_ttl=Decimal(99)),
        *[
            update(
                3,
                1,
                last_updated_utc=timestamps[2],
                chk_ttl=None,
                clsd_flag=None,
                detail_lines=None,
            )
        ]
        * 2,
        update(2, 1, last_updated_utc=timestamps[2]),
        update(
            4, 1, last_updated_utc=timestamps[4], chk_ttl=Decimal(4), clsd_flag=False
        ),
    ]
    append_input_rows(tmp_path, "check_updates", feed)
    warehouse_versions = [
        (timestamps[0], False, 5),
        (timestamps[1], True, 6),
        (timestamps[1], None, 8),
        (timestamps[3], False, 7),
    ]
    rows = (
        make_base_row(1, last_updated_utc=updated_at, clsd_flag=closed, chk_ttl=total)
        for updated_at, closed, total in warehouse_versions
    )
    assert as_multiset(
        run(star_schema.check_history, *rows).drop("guest_check_id", "loc_ref")
    ) == as_multiset(
        [
            (timestamps[0], timestamps[1], 1, "warehouse", False, 5, None, False),
            (timestamps[1], timestamps[2], 2, "warehouse", True, 8, 3, False),
            (timestamps[2], timestamps[3], 3, "feed", None, None, None, True),
            (timestamps[3], timestamps[4], 4, "warehouse", False, 7, None, True),
            (timestamps[4], None, 5, "feed", False, 4, -3, True),
        ]
    )


def test_voided_items_are_excluded_and_large_baskets_yield_all_pairs(run, monkeypatch):
    monkeypatch.setattr(baskets, "PRODUCTS_PER_TASK", 2)
    orders = {1: [1, 2, 3, 4], 2: [1, 2, 2], 3: [1, 2, 3, -3], 4: [1], 5: [2, -2]}
    rows = [
        make_base_row(check_id, line, mi_num=abs(item), dsp_qty=1 if item > 0 else -1)
        for check_id, items in orders.items()
        for line, item in enumerate(items)
    ]
    result_df = run(
        dashboards.products_bought_together,
        *rows * 2,
        make_base_row(4, 9, mi_num=2, dsp_qty=1, **OLDER),
    )
    assert as_multiset(result_df) == as_multiset(
        [
            (1, 2, 3, 4, 3, 0.75, 1.0),
            *((1, product_id, 1, 4, 1, 0.25, 1.0) for product_id in (3, 4)),
            *((2, product_id, 1, 3, 1, 0.25, 4 / 3) for product_id in (3, 4)),
            (3, 4, 1, 1, 1, 0.25, 4.0),
        ]
    )


def test_staff_directory_uses_latest_non_null_roster_value_per_field(run, tmp_path):
    # The staff records are synthetic.
    rosters = [
        "5,Ada,cook,2020-01-02,9.5,true\n6,Bo,,,,",
        '5,"Ada, Jr",,,,FALSE\n5,Aba,,,,\n6,Cy,host,never,,\n,Di,,,,',
    ]
    uploads = [
        {"file_id": n, "file_name": "staff", "content": f"header\n{text}"}
        for n, text in enumerate(rosters)
    ]
    append_input_rows(tmp_path, "roster_files", uploads)
    assert as_multiset(
        run(
            ingest.staff_directory,
            make_base_row(1, emp_num=5),
            make_base_row(2, emp_num=7),
            make_base_row(3),
        )
    ) == as_multiset(
        [
            (5, "Ada, Jr", "cook", date(2020, 1, 2), False, True, True),
            (6, "Bo", "Position Placeholder", None, None, True, False),
            (
                7,
                "Employee Name Placeholder",
                "Position Placeholder",
                None,
                None,
                False,
                True,
            ),
        ]
    )
