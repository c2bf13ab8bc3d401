"""Tests that each data test returns exactly its failing rows, and that the suite scores and stores the results."""

import random
from datetime import date, datetime
from itertools import groupby
from operator import eq, le, lt

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, table, values
from tillworks.quality import comparisons, groups, rows, sequences
from tillworks.quality.checks import GateFailure
from tillworks.quality.suite import DataTest, run_suite
from tillworks.quality.thresholds import above, below
from tillworks.sinks.warehouse import Warehouse


@pytest.fixture
def numbers(spark):
    return table(
        spark,
        "g string, n int",
        [("a", 0), ("a", 5), ("a", 5), ("b", 9), ("b", None), (None, None)],
    )


class TestRows:
    @pytest.mark.parametrize(
        ("bounds", "failing"),
        [
            ((0, 9), []),
            ((0, 9, False), [0, 9]),
            ((1, None), [0]),
            ((None, 4), [5, 5, 9]),
            ((None, None), []),
        ],
    )
    def test_accepted_range(self, numbers, bounds, failing):
        assert values(rows.accepted_range(numbers, "n", *bounds), "n") == failing

    def test_accepted_range_ignores_null_bound_and_enforces_other_bound(self, numbers):
        assert values(rows.accepted_range(numbers, "n", 1, F.lit(None)), "n") == [0]

    def test_only_false_expressions_fail(self, numbers):
        assert values(rows.expression_is_true(numbers, "n < 9"), "n") == [9]
        assert values(rows.expression_is_true(numbers, "> 0", column="n"), "n") == [0]
        assert values(rows.columns_equal(numbers, "n", F.lit(5)), "n") == [0, 9]

    def test_not_empty_string_trims_only_spaces(self, spark):
        df = table(spark, "a string", ["", "  ", "\t", " x", None])
        assert values(rows.not_empty_string(df, "a")) == ["", "  "]
        assert values(rows.not_empty_string(df, "a", trim=False)) == [""]

    def test_accepted_and_not_accepted_values(self, numbers):
        assert as_multiset(rows.accepted_values(numbers, "n", [0])) == as_multiset(
            [(5, 2), (9, 1)]
        )
        assert as_multiset(
            rows.not_accepted_values(numbers, "n", [5, 6])
        ) == as_multiset([(5, 2)])

    def test_returns_one_row_per_rule_violation(self, numbers):
        violations_df = rows.find_rule_violations(
            numbers, {"small": "n < 9", "even": "n % 2 = 0"}
        ).select("n", "rule_name")
        assert as_multiset(violations_df) == as_multiset(
            [(5, "even"), (5, "even"), (9, "even"), (9, "small")]
        )


class TestGroups:
    def test_at_least_one(self, numbers):
        assert as_multiset(groups.at_least_one(numbers, ["n"], ["g"])) == as_multiset(
            [("n", None, 1)]
        )
        assert groups.at_least_one(numbers, ["n"]).isEmpty()
        assert as_multiset(groups.at_least_one(numbers.limit(0), ["n"])) == as_multiset(
            [("n", 0)]
        )

    def test_not_constant_ignores_nulls_and_passes_all_null_groups(self, numbers):
        assert as_multiset(groups.not_constant(numbers, "n", ["g"])) == as_multiset(
            [("b", 9)]
        )

    def test_not_null_proportion_bound_is_inclusive(self, numbers):
        failures_df = groups.not_null_proportion(numbers, {"n": (0.5, 0.9)}, ["g"])
        assert as_multiset(failures_df) == as_multiset(
            [("n", "a", 1.0), ("n", None, 0.0)]
        )

    def test_duplicate_nulls_fail_unique_combination_but_pass_unique(self, numbers):
        assert as_multiset(groups.unique_combination(numbers, ["n"])) == as_multiset(
            [(5, 2), (None, 2)]
        )
        assert as_multiset(groups.unique(numbers, "n")) == as_multiset([(5, 2)])

    @pytest.mark.parametrize(
        ("ignore_time", "stale"), [(False, {"eve", "morning"}), (True, {"eve"})]
    )
    def test_recency(self, spark, ignore_time, stale):
        timestamps = {
            "eve": datetime(2025, 1, 1, 23),
            "morning": datetime(2025, 1, 2, 8),
            "noon": datetime(2025, 1, 2, 12),
        }
        df = table(
            spark, "g string, at timestamp_ntz", [*timestamps.items(), ("never", None)]
        )
        assert (
            set(
                values(
                    groups.recency(
                        df, "at", "day", 1, ignore_time, ["g"], datetime(2025, 1, 3, 12)
                    )
                )
            )
            == stale
        )


class TestComparisons:
    @pytest.fixture
    def other(self, spark):
        return table(
            spark,
            "g string, n bigint",
            [("a", 5), ("b", 9), ("b", None), ("c", 1), (None, None)],
        )

    def test_equal_rowcount_scores_unmatched_groups_only_with_missing_as_zero(
        self, numbers, other
    ):
        lenient_df = comparisons.equal_rowcount(numbers, other, ["g"])
        unmatched_rows = [
            ("c", None, 1, None),
            (None, 1, None, None),
            (None, None, 1, None),
        ]
        assert as_multiset(lenient_df) == as_multiset(
            [("a", 3, 1, 2), ("b", 2, 2, 0), *unmatched_rows]
        )
        strict_df = comparisons.equal_rowcount(
            numbers, other, ["g"], missing_as_zero=True
        )
        assert [
            values(df, F.expr(comparisons.EQUAL_ROWCOUNT_SCORE))
            for df in (lenient_df, strict_df)
        ] == [[2], [3]]

    def test_fewer_rows_than_fails_on_equal_counts(self, numbers, other):
        deltas_df = (
            comparisons.fewer_rows_than(numbers, other, ["g"])
            .dropna(subset="g")
            .select("g", "row_count_delta")
        )
        assert as_multiset(deltas_df) == as_multiset([("a", 2), ("b", 1), ("c", 0)])
        assert as_multiset(
            comparisons.fewer_rows_than(numbers.limit(0), other.limit(0))
        ) == as_multiset([(0, 0, 1)])

    def test_equality_counts_duplicates_only_when_enabled(self, numbers, other):
        unmatched_rows = [("a_minus_b", "a", 0), ("b_minus_a", "c", 1)]
        assert as_multiset(comparisons.equality(numbers, other)) == as_multiset(
            unmatched_rows
        )
        strict_df = comparisons.equality(numbers, other, count_repeats=True)
        assert as_multiset(strict_df) == as_multiset(
            [*unmatched_rows, ("a_minus_b", "a", 5)]
        )
        assert values(strict_df, F.expr(comparisons.EQUALITY_SCORE)) == [4]

    def test_cardinality_equality(self, numbers, other):
        failures_df = comparisons.cardinality_equality(
            numbers, "g", other.withColumnRenamed("g", "h"), "h"
        )
        assert as_multiset(failures_df) == as_multiset(
            [("a", "a", 3), ("b", "a", 1), ("b", "c", 1)]
        )

    def test_relationships_filters_child_and_parent(self, numbers, other):
        orphans_df = comparisons.relationships(
            numbers, "n", other, where="n > 0", parent_where="g = 'b'"
        )
        assert values(orphans_df, "n") == [5, 5]

    def test_detects_column_name_and_type_mismatches(self, spark, numbers):
        assert as_multiset(
            comparisons.find_column_name_mismatches(numbers, ["G", "x"])
        ) == as_multiset([("N", "unexpected"), ("X", "missing")])
        differences_df = comparisons.find_column_differences(
            numbers, table(spark, "G date, N bigint, x array<int>", [])
        )
        assert as_multiset(differences_df) == as_multiset(
            [("G", "string", "date", "type_differs"), ("X", None, "other", "only_b")]
        )


def nulls_first(row):
    return [(value is not None, value or 0) for value in row]


def sorted_groups(input_rows, grouped):
    """Sort the rows and return one list per group."""
    sorted_rows = sorted(
        (row if grouped else (0, *row[1:]) for row in input_rows), key=nulls_first
    )
    return [
        list(group_rows)
        for _, group_rows in groupby(sorted_rows, key=lambda row: row[0])
    ]


@pytest.mark.parametrize("grouped", [True, False], ids=["grouped", "global"])
class TestSequencesAgainstSorting:
    """Compare with a Python sort on data with far more distinct values than range buckets, group and value skew, and nulls."""

    def test_sequential_values(self, spark, grouped):
        rng = random.Random(3)
        input_rows = [
            (rng.choice([1, 1, 1, 2, None]), rng.choice([*range(1500), None]))
            for _ in range(3000)
        ]
        input_rows += [(1, 700)] * 1500 + [(2, 2**63 - 1)] * 2
        expected = [
            (*(row[:1] if grouped else ()), row[1], prev_row[1])
            for group_rows in sorted_groups(
                [row for row in input_rows if row[1] is not None], grouped
            )
            for prev_row, row in zip(group_rows, group_rows[1:])
            if row[1] != prev_row[1] + 1
        ]
        failures_df = sequences.sequential_values(
            table(spark, "g int, n bigint", input_rows), "n", group_by=["g"] * grouped
        )
        assert as_multiset(failures_df) == as_multiset(expected)

    @pytest.mark.parametrize("zero_length_allowed", [True, False])
    def test_exclusive_ranges(self, spark, grouped, zero_length_allowed):
        rng = random.Random(4)
        starts = [rng.randrange(3000) for _ in range(2000)]
        input_rows = [
            (rng.choice([1, 1, None]), start, start + rng.randint(-1, 3))
            for start in starts
        ]
        input_rows += [(1, 50, 50)] * 500 + [
            (1, None, 5),
            (1, 5, None),
            (3, None, None),
            (3, None, None),
            (4, 1, 2),
        ]
        gap_modes = {"allowed": le, "not_allowed": eq, "required": lt}
        expected = []
        for group_rows in sorted_groups(input_rows, grouped):
            for (group, low, high), next_row in zip(
                group_rows, [*group_rows[1:], None]
            ):
                is_valid = None not in (low, high) and (
                    low <= high if zero_length_allowed else low < high
                )
                failed_modes = [
                    mode
                    for mode, compare in gap_modes.items()
                    if not is_valid or next_row and not compare(high, next_row[1])
                ]
                expected += [
                    (mode, *[group] * grouped, low, high, next_row and next_row[1])
                    for mode in failed_modes
                ]
        ranges_df = table(spark, "g int, a int, b int", input_rows)
        failures_df = sequences.exclusive_ranges(
            ranges_df, "a", "b", ["g"] * grouped, list(gap_modes), zero_length_allowed
        )
        assert as_multiset(failures_df) == as_multiset(expected)


def test_sequential_values_supports_calendar_units(spark):
    dates_df = table(
        spark, "d date", [date(2024, 1, 31), date(2024, 2, 29), date(2024, 4, 29)]
    )
    assert as_multiset(
        sequences.sequential_values(dates_df, "d", unit="month")
    ) == as_multiset([(date(2024, 4, 29), date(2024, 2, 29))])


def test_exclusive_ranges_rejects_unknown_gap_mode(numbers):
    with pytest.raises(ValueError, match="sometimes"):
        sequences.exclusive_ranges(numbers, "n", "n", gaps="sometimes")


def test_suite_evaluates_all_tests_and_overwrites_stored_failures(spark, numbers):
    warehouse = Warehouse(spark)
    column_args = {"column": "n"}
    tests = [
        DataTest("strict", rows.not_null, column_args),
        DataTest("filtered", rows.not_null, column_args, where="g = 'a'"),
        DataTest("mild", rows.not_null, column_args, severity="warn"),
        DataTest("tolerant", rows.not_null, column_args, error_if=above(2)),
        DataTest("expects_more", rows.not_null, column_args, error_if=below(3)),
        DataTest("broken", rows.not_null, {"column": "absent"}),
        DataTest(
            "own",
            lambda df: df.where("n > 1"),
            score="sum(n)",
            warn_if=above(19),
            error_if=above(50),
        ),
    ]
    results = {
        row.test_name: row[1:3]
        for row in run_suite(warehouse, "demo", numbers, tests).collect()
    }
    assert results == {
        "strict": (2, "error"),
        "filtered": (0, "pass"),
        "mild": (2, "warn"),
        "tolerant": (2, "warn"),
        "expects_more": (2, "error"),
        "broken": (None, "error"),
        "own": (19, "pass"),
    }
    assert as_multiset(spark.table("retail.failures_strict")) == as_multiset(
        [("b", None), (None, None)]
    )
    run_suite(warehouse, "demo", numbers.dropna(), tests[:1])
    assert spark.table("retail.failures_strict").isEmpty()


def test_enforced_suite_raises_on_errors_but_not_warnings(spark, numbers):
    warn_test, error_test = (
        DataTest(severity, rows.not_null, {"column": "n"}, severity=severity)
        for severity in ("warn", "error")
    )
    run_suite(Warehouse(spark), "demo", numbers, [warn_test], enforce=True)
    with pytest.raises(GateFailure):
        run_suite(
            Warehouse(spark), "demo", numbers, [warn_test, error_test], enforce=True
        )
    assert values(spark.table("retail.test_results_demo"), "outcome") == [
        "warn",
        "error",
    ]


def test_rejects_invalid_severity_and_duplicate_test_names(spark, numbers):
    with pytest.raises(ValueError, match="severity"):
        DataTest("a", rows.not_null, severity="fatal")
    with pytest.raises(ValueError, match="different names"):
        run_suite(
            Warehouse(spark),
            "demo",
            numbers,
            [DataTest("a", rows.not_null), DataTest("A", rows.not_null)],
        )
