"""Tests for data quality metrics, checks and quality gates."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.samples import NOON, make_flat_row
from tests.support import as_multiset, append_input_rows, table, values
from tillworks.plans import gates, ingest
from tillworks.quality import metrics
from tillworks.quality.checks import (
    MetricCheck,
    GateFailure,
    RequiredColumn,
    run_table_checks,
    run_gate,
)
from tillworks.quality.profile import profile_table
from tillworks.quality.thresholds import above, at_most
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.tables import BASE_TABLE, read_table, get_table_path


@pytest.fixture
def sample(spark):
    rows = [
        (1, datetime(2025, 1, 29)),
        (1, None),
        (4, datetime(1999, 1, 1)),
        (10, None),
        (None, None),
    ]
    return table(spark, "n int, at timestamp_ntz", rows)


EXPECTED_METRICS = {
    metrics.row_count(): (5, 0),
    metrics.missing_count("n"): (1, 0),
    metrics.missing_percent("n"): (20, None),
    metrics.valid_percent("n"): (80, None),
    metrics.valid_percent("n", 2, 10): (40, None),
    metrics.invalid_count("n", high=4): (1, 0),
    metrics.minimum("n"): (1, None),
    metrics.maximum("n"): (10, None),
    metrics.total("n"): (16, None),
    metrics.average("n"): (4, None),
    metrics.age_days("at"): (3.5, None),
    metrics.distinct_count("n"): (3, 0),
    metrics.distinct_count("n", "at"): (2, 0),
    metrics.duplicate_count("n"): (1, 0),
    metrics.unique_count("n"): (2, 0),
    metrics.uniqueness("n"): (75, None),
}


def test_computes_metrics_for_populated_and_empty_tables(sample):
    populated_metrics, empty_metrics = (
        metrics.compute_metrics(df, EXPECTED_METRICS, NOON)
        for df in (sample, sample.limit(0))
    )
    assert {
        metric: (populated_metrics[metric], empty_metrics[metric])
        for metric in EXPECTED_METRICS
    } == EXPECTED_METRICS


def test_check_on_missing_column_errors_without_blocking_other_checks(sample):
    checks = [
        RequiredColumn("N", "int"),
        RequiredColumn("n", "string"),
        RequiredColumn("absent", severity="warn"),
        MetricCheck(metrics.row_count(), above(0)),
        MetricCheck(metrics.total("absent"), above(0)),
        MetricCheck(metrics.age_days("at"), at_most(2), warns=at_most(5)),
        MetricCheck(metrics.minimum("n"), above(1)),
    ]
    results = run_table_checks("sample", sample, checks, NOON)
    assert [result.outcome for result in results] == [
        "pass",
        "pass",
        "fail",
        "warn",
        "pass",
        "error",
        "warn",
        "fail",
    ]
    assert "absent" in results[5].message
    assert (results[6].observed, results[6].expected) == (3.5, "<= 2")


def test_null_metric_fails_check(sample):
    assert (
        run_table_checks(
            "sample", sample.limit(0), [MetricCheck(metrics.maximum("n"), at_most(9))]
        )[-1].outcome
        == "fail"
    )


def test_enforced_gate_stores_results_then_raises_on_warning(spark, sample):
    warehouse = Warehouse(spark)
    checks_by_table = {"sample": [RequiredColumn("absent", severity="warn")]}
    warehouse.replace("sample", sample)
    with pytest.raises(GateFailure, match="sample.absent required_column: warn"):
        run_gate(warehouse, "demo", checks_by_table, enforce=True)
    assert values(spark.table("retail.gate_demo"), "outcome") == ["pass", "warn"]


def test_missing_table_fails_gate(spark, tmp_path):
    data_dir = append_input_rows(tmp_path, BASE_TABLE, [make_flat_row(1)])
    outcome_counts_df = (
        gates.gate_required_columns(spark, data_dir)
        .groupBy("table_name", "outcome")
        .count()
    )
    missing_table_counts = [
        ("backoffice_checks", "fail", 6),
        ("backoffice_checks", "warn", 52),
    ]
    assert as_multiset(outcome_counts_df) == as_multiset(
        [(BASE_TABLE, "pass", 58), *missing_table_counts]
    )
    with pytest.raises(GateFailure, match="table_exists: fail"):
        gates.gate_required_columns(spark, data_dir, enforce=True)


def test_load_detects_column_missing_from_source_files(spark, tmp_path):
    complete_df = read_table(
        spark,
        append_input_rows(tmp_path / "complete", BASE_TABLE, [make_flat_row(1)]),
        BASE_TABLE,
    )
    complete_df.drop("dsp_ttl").write.parquet(get_table_path(str(tmp_path), BASE_TABLE))
    assert values(
        ingest.load_warehouse_table(spark, str(tmp_path)), "control_total"
    ) == [None]
    with pytest.raises(GateFailure, match="dsp_ttl"):
        ingest.load_warehouse_table(spark, str(tmp_path), enforce=True)


def test_freshness_thresholds_use_exact_age(spark, tmp_path):
    expected_by_store = {
        "future": (datetime(2025, 3, 1), "pass"),
        "two days": (datetime(2025, 1, 30, 12), "pass"),
        "a moment more": (datetime(2025, 1, 30, 11, 59, 59, 999_999), "warn"),
        "five days": (datetime(2025, 1, 27, 12), "warn"),
        "six days": (datetime(2025, 1, 26, 12), "fail"),
        None: (None, "fail"),
    }
    data_dir = append_input_rows(
        tmp_path,
        BASE_TABLE,
        [
            make_flat_row(1, loc_ref=store, opn_utc=opened_at)
            for store, (opened_at, _) in expected_by_store.items()
        ],
    )
    result_df = gates.store_freshness(spark, data_dir, NOON).select(
        "loc_ref", "latest_opened", "outcome"
    )
    assert as_multiset(result_df) == as_multiset(
        (store, *expected) for store, expected in expected_by_store.items()
    )


def test_profile_handles_special_column_names_and_sums_without_overflow(spark):
    max_bigint = 2**63 - 1
    rows = [
        (max_bigint, Decimal("1.5"), "", None),
        (max_bigint, None, "a", None),
        (2, Decimal("2.5"), "A", None),
    ]
    profile_df = profile_table(
        table(
            spark,
            "`it's.id` bigint, value decimal(5,1), position string, nothing double",
            rows,
        )
    )
    assert {row[0]: row[1:] for row in profile_df.collect()} == {
        "it's.id": (3, 0, 2, 1, 1, 2, float(max_bigint), 2.0**64 / 3, 2.0**64),
        "value": (3, 1, 2, 0, 2, 1.5, 2.5, 2, 4),
        "position": (3, 0, 3, 0, 3, None, None, None, None),
        "nothing": (3, 3, 0, 0, 0, None, None, None, None),
    }
