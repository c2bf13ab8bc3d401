"""Tests for operators that select, union, pivot and generate rows and columns."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import as_multiset, table, values
from tillworks.operators import columns, nested, pivot, results, series
from tillworks.operators.deduplicate import deduplicate
from tillworks.operators.union import union_tables


@pytest.fixture
def sales(spark):
    rows = [
        ("a", "cash", 5),
        ("a", "cash", 5),
        ("a", "owner's tab", None),
        ("b", None, 7),
        (None, "Cash", 1),
    ]
    return table(spark, "store string, kind string, amount int", rows)


def test_select_except_ignores_case_and_renames_columns_with_special_characters(spark):
    df = table(spark, "Id int, `a.b` int, `with space` int", [(1, 2, 3)])
    assert columns.select_except(df, ["ID"], "x_", "!").first().asDict() == {
        "x_a.b!": 2,
        "x_with space!": 3,
    }
    assert columns.columns_except(df, df.columns) == []


def test_only_empty_strings_become_null(spark):
    df = table(spark, "a string, b string, c int", [("", "", 0), (" ", "x", 1)])
    assert as_multiset(columns.empty_strings_to_null(df)) == as_multiset(
        [(None, None, 0), (" ", "x", 1)]
    )
    assert as_multiset(columns.empty_strings_to_null(df, ["B", "c"])) == as_multiset(
        [("", None, 0), (" ", "x", 1)]
    )


def test_grouping_by_position(sales):
    assert as_multiset(columns.group_by_first_columns(sales, 1).count()) == as_multiset(
        [("a", 3), ("b", 1), (None, 1)]
    )
    with pytest.raises(ValueError, match="first 4"):
        columns.group_by_first_columns(sales, 4)


def test_deduplicate_preserves_entire_row_including_nulls(sales):
    deduplicated_df = deduplicate(sales, ["store"], [F.desc("kind")])
    assert as_multiset(deduplicated_df) == as_multiset(
        [("a", "owner's tab", None), ("b", None, 7), (None, "Cash", 1)]
    )


def test_flatten_structs_recurses_and_preserves_arrays(spark):
    df = spark.sql(
        "SELECT 1 AS id, struct(struct(2 AS b) AS a, array(struct(3 AS c)) AS list) AS s"
    )
    flattened_df = nested.flatten_structs(df)
    assert flattened_df.first().asDict(recursive=True) == {
        "id": 1,
        "s.a.b": 2,
        "s.list": [{"c": 3}],
    }


class TestUnion:
    @pytest.fixture
    def tables(self, spark):
        old_df = table(spark, "id string, note string", [("007", "x"), ("007", "x")])
        return {
            "old": old_df,
            "it's new": table(spark, "tip int, ID bigint", [(3, 8), (None, None)]),
        }

    def test_column_order_and_types_follow_first_occurrence(self, tables):
        union_df = union_tables(tables)
        assert union_df.dtypes == [
            ("source_relation", "string"),
            ("id", "string"),
            ("note", "string"),
            ("tip", "int"),
        ]
        new_rows = [("it's new", "8", None, 3), ("it's new", None, None, None)]
        assert as_multiset(union_df) == as_multiset(
            [("old", "007", "x", None)] * 2 + new_rows
        )

    def test_applies_column_and_filter_options(self, tables):
        union_df = union_tables(
            tables,
            ["Id"],
            column_types={"ID": "int"},
            source_column=None,
            where="id IS NOT NULL",
        )
        assert as_multiset(union_df) == as_multiset([(7,), (7,), (8,)])
        assert union_tables(
            tables, exclude=["NOTE"], source_column="origin"
        ).columns == ["origin", "id", "tip"]

    @pytest.mark.parametrize(
        "options",
        [
            {"include": ["id"], "exclude": ["tip"]},
            {"include": ["other"]},
            {"exclude": ["id", "note", "tip"]},
        ],
    )
    def test_rejects_conflicting_or_empty_column_selection(self, tables, options):
        with pytest.raises(ValueError):
            union_tables(tables, **options)


class TestPivot:
    def test_sanitizes_column_names_and_counts_missing_values_as_zero(self, sales):
        pivoted_df = sales.groupBy("store").agg(
            *pivot.pivot_columns("kind", ["cash", "owner's tab"], prefix="n ")
        )
        assert pivoted_df.columns == ["store", "n_cash", "n_owners_tab"]
        assert as_multiset(pivoted_df) == as_multiset(
            [("a", 2, 1), ("b", 0, 0), (None, 0, 0)]
        )

    def test_distinct_count_with_comparison_operator(self, sales):
        agg_exprs = pivot.pivot_columns(
            "amount",
            [1, 6],
            F.count_distinct,
            ">",
            F.col("store"),
            None,
            safe_names=False,
        )
        assert sales.agg(*agg_exprs).first().asDict() == {"1": 2, "6": 1}

    def test_values_with_same_slug_share_a_column(self, sales):
        pivoted_df = pivot.count_by_value(sales, ["store"], "kind", "n_")
        assert as_multiset(pivoted_df) == as_multiset(
            [("a", 2, 1), ("b", 0, 0), (None, 1, 0)]
        )
        assert as_multiset(
            pivot.count_by_value(sales.where("kind IS NULL"), ["store"], "kind", "n_")
        ) == as_multiset([("b",)])

    def test_unpivot_preserves_nulls_and_casts_booleans_to_strings(self, spark):
        df = table(
            spark, "id int, paid boolean, tip int, note string", [(1, True, None, "x")]
        )
        assert as_multiset(
            pivot.unpivot(df, keep=["ID"], remove=["Note"])
        ) == as_multiset([(1, "paid", "true"), (1, "tip", None)])
        assert pivot.unpivot(df, keep=df.columns).collect() == []


class TestSeries:
    def test_number_series_starts_at_one(self, spark):
        assert values(series.number_series(spark, 3)) == [1, 2, 3]

    def test_replicate_rows_generates_all_copies_across_chunks(self, spark):
        repeat_counts = [0, 1, series.CHUNK_ROWS, 2 * series.CHUNK_ROWS + 1, None]
        replicated_df = series.replicate_rows(
            table(spark, "n bigint", repeat_counts), "n", "k"
        )
        stats_df = replicated_df.groupBy("n").agg(
            F.count("*"), F.count_distinct("k"), F.min("k"), F.max("k")
        )
        assert as_multiset(stats_df) == as_multiset(
            (n, n, n, 1, n) for n in repeat_counts if n
        )

    def test_monthly_date_spine_preserves_month_end_and_excludes_end_date(self, spark):
        months_df = series.date_spine(
            spark, "month", date(2024, 1, 31), date(2024, 4, 1)
        )
        assert values(months_df, "date_month") == [
            date(2024, 1, 31),
            date(2024, 2, 29),
            date(2024, 3, 31),
        ]

    def test_hourly_date_spine_returns_timestamps(self, spark):
        hours_df = series.date_spine(
            spark, "hour", date(2024, 10, 6), date(2024, 10, 7)
        )
        assert values(hours_df, "date_hour") == [
            datetime(2024, 10, 6, hour) for hour in range(24)
        ]

    def test_rejects_empty_series(self, spark):
        with pytest.raises(ValueError, match="at least 1"):
            series.with_number_series(spark.range(1), 0)
        with pytest.raises(ValueError, match="no day"):
            series.date_spine(spark, "day", date(2024, 1, 1), date(2024, 1, 1))


class TestResults:
    def test_columns_as_lists_preserves_null_positions(self, sales):
        totals_df = sales.groupBy("kind").agg(F.sum("amount").alias("total"))
        column_lists = results.columns_as_lists(totals_df, ["kind"]).first()
        assert tuple(column_lists) == (
            [None, "Cash", "cash", "owner's tab"],
            [7, 1, 10, None],
        )
        assert tuple(
            results.columns_as_lists(totals_df.limit(0), ["kind"]).first()
        ) == ([], [])

    def test_raises_when_result_exceeds_row_limit(self, sales):
        with pytest.raises(SparkRuntimeException, match="more than 4 rows"):
            results.columns_as_lists(sales, ["kind"], max_rows=4).collect()
        with pytest.raises(ValueError, match="more than 4 sales"):
            results.collect_at_most(sales, 4, "sales")

    def test_first_value_uses_default_for_missing_row_but_not_for_null(
        self, spark, sales
    ):
        first_values = (
            results.first_value(
                sales.where(f"amount > {threshold}"), ["amount"], "none"
            )
            for threshold in (0, 1, 99)
        )
        assert tuple(spark.range(1).select(*first_values).first()) == (
            None,
            "a",
            "none",
        )

    def test_get_column_values_ranks_by_count_or_custom_aggregate(self, spark, sales):
        assert results.get_column_values(spark, sales, "kind") == [
            "cash",
            None,
            "Cash",
            "owner's tab",
        ]
        assert results.get_column_values(
            spark, sales, "store", rank_by="max(amount)", descending=False, top=2
        ) == [None, "a"]

    def test_get_column_values_uses_default_for_missing_table_or_empty_result(
        self, spark, sales
    ):
        assert results.get_column_values(
            spark, "no_such_table", "kind", default=["x", "y"]
        ) == ["x", "y"]
        assert results.get_column_values(
            spark, sales, "kind", where="amount > 99", default=["x"]
        ) == ["x"]
        assert (
            results.get_column_values(spark, sales, "kind", where="amount > 99") == []
        )
        with pytest.raises(ValueError, match="doesn't exist"):
            results.get_column_values(spark, "no_such_table", "kind")
