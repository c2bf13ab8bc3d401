"""Tests for column functions on typical inputs and edge cases."""

import hashlib
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import table, values
from tillworks.functions import arithmetic, dates, documents, geo, names, text, urls

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def test_safe_add_and_subtract_treat_null_as_zero(spark):
    df = table(
        spark, "a int, b int, c int", [(9, 2, 1), (None, 2, 1), (None, None, None)]
    )
    assert values(df, arithmetic.safe_add(["a", "b", "c"])) == [12, 3, 0]
    assert values(df, arithmetic.safe_subtract(["a", F.col("b") * 2, "c"])) == [
        4,
        -5,
        0,
    ]


@pytest.mark.parametrize("terms", ["a", []])
def test_safe_add_requires_non_empty_column_list(terms):
    with pytest.raises(ValueError, match="list of columns"):
        arithmetic.safe_add(terms)


def test_safe_divide_by_zero_or_null_returns_null(spark):
    df = table(spark, "a int, b int", [(1, 4), (1, 0), (0, 0), (None, 2), (2, None)])
    assert values(df, arithmetic.safe_divide("a", "b")) == [
        0.25,
        None,
        None,
        None,
        None,
    ]


def test_bucket_includes_lower_bound_and_excludes_upper_bound(spark):
    amounts = [
        *map(
            Decimal,
            ["-900", "-0.01", "0", "49.99", "50", "350", "499.99", "500", "9000"],
        ),
        None,
    ]
    buckets = values(
        table(spark, "a decimal(12,2)", amounts),
        arithmetic.bucket_number("a", 0, 500, 10),
    )
    assert buckets == [0, 0, 1, 1, 2, 8, 10, 11, 11, None]


def test_boundaries_between_counts_one_per_unit_across_new_year(spark):
    before = datetime(2022, 12, 31, 23, 59)
    after = datetime(2023, 1, 1, 0, 1)
    df = table(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(before, after), (after, before), (after, None)],
    )
    for unit in ("hour", "day", "week", "month", "quarter", "year"):
        assert values(df, dates.boundaries_between(unit, "a", "b")) == [
            1,
            -1,
            None,
        ], unit


@few_examples
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=5))
def test_boundaries_between_matches_calendar_arithmetic(spark, intervals):
    df = table(spark, "a timestamp_ntz, b timestamp_ntz", intervals)
    counts = F.array(
        *(
            dates.boundaries_between(unit, "a", "b")
            for unit in ("hour", "day", "month", "year")
        )
    )
    for (start, end), actual in zip(intervals, values(df, counts)):
        days = (end.date() - start.date()).days
        years = end.year - start.year
        assert actual == [
            24 * days + end.hour - start.hour,
            days,
            12 * years + end.month - start.month,
            years,
        ]


def test_preserves_timestamps_in_session_timezone_dst_gap(spark):
    df = table(spark, "a timestamp_ntz", [datetime(2024, 10, 6, 2, 40)])
    assert values(df, dates.period_start("hour", "a")) == [datetime(2024, 10, 6, 2)]
    assert values(df, dates.age_in_days("a", datetime(2024, 10, 7, 14, 40))) == [1.5]
    fields = df.select(*dates.calendar_fields("a").values()).first()
    assert tuple(fields) == (date(2024, 10, 6), 2024, 10, 6, 2, 40, True)


def test_timestamp_ntz_literal_converts_aware_datetime_to_utc(spark):
    timestamp = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=3)))
    assert values(spark.range(1), dates.timestamp_ntz_literal(timestamp)) == [
        datetime(2024, 12, 31, 22)
    ]


def test_rejects_unknown_units():
    with pytest.raises(ValueError, match="fortnight"):
        dates.add_periods("fortnight", 1, "a")
    with pytest.raises(ValueError, match="league"):
        geo.great_circle_distance("a", "b", "c", "d", "league")


def test_great_circle_distance_handles_equator_pole_and_antimeridian(spark):
    routes = [
        (0, 0, 0, 90),
        (80, 0, 80, 180),
        (0, 179.5, 0, -179.5),
        (12, 34, -12, -146),
        (5, 5, 5, 5),
    ]
    df = table(spark, "a double, b double, c double, d double", routes)
    expected_miles = [3961 * math.radians(degrees) for degrees in (90, 20, 1, 180, 0)]
    assert values(df, geo.great_circle_distance(*"abcd")) == pytest.approx(
        expected_miles
    )
    assert values(df, geo.great_circle_distance(*"abcd", "km")) == pytest.approx(
        [m * 1.60934 for m in expected_miles]
    )


def test_great_circle_distance_is_null_for_invalid_coordinates(spark):
    df = table(
        spark,
        "a double, b double",
        [(91, 0), (0, -181), (None, 0), (math.nan, 0), (0, math.inf)],
    )
    assert (
        values(df, geo.great_circle_distance("a", "b", F.lit(0), F.lit(0)))
        == [None] * 5
    )


def test_surrogate_key_distinguishes_null_from_empty_unless_nulls_as_empty(spark):
    df = table(spark, "a string, b int", [("Praça", 7), (None, 7), ("", 7)])
    value_hash, null_hash, empty_hash = (
        hashlib.md5(f"{a}-7".encode()).hexdigest()
        for a in ("Praça", text.KEY_NULL_PLACEHOLDER, "")
    )
    assert values(df, text.surrogate_key(["a", "b"])) == [
        value_hash,
        null_hash,
        empty_hash,
    ]
    assert values(df, text.surrogate_key(["a", "b"], nulls_as_empty=True)) == [
        value_hash,
        empty_hash,
        empty_hash,
    ]


def test_slugify(spark):
    expected = {
        "Happy - Hour": "happy_hour",
        "2 for 1!": "_2_for_1",
        "é1": "_1",
        "a\tb": "ab",
        "🍕": "",
        "İK": "ik",
    }
    assert values(table(spark, "a string", expected), text.slugify("a")) == list(
        expected.values()
    )


@few_examples
@given(st.lists(st.text(), min_size=10))
def test_slugify_matches_slugify_name_and_is_idempotent(spark, labels):
    slugs = values(table(spark, "a string", labels), text.slugify("a"))
    assert (
        slugs
        == [text.slugify_name(label) for label in labels]
        == [text.slugify_name(slug) for slug in slugs]
    )


@few_examples
@given(st.text("ab`'\\${}. \n", min_size=1))
def test_escapes_special_characters_in_sql_literals_and_identifiers(spark, label):
    row = (
        spark.range(1)
        .selectExpr(
            f"{names.text_literal(label)} AS {names.quoted(label.replace('$', ''))}"
        )
        .first()
    )
    assert row.asDict() == {label.replace("$", ""): label}


@pytest.mark.parametrize(
    ("url", "host", "path", "source"),
    [
        (
            "https://shop.example:8443/menu/a?src=mail&x=1",
            "shop.example:8443",
            "menu/a",
            "mail",
        ),
        ("shop.example?src=&x=1", "shop.example", "", None),
        ("shop.example?next=/cart", "shop.example", "cart", None),
        ("http://shop.example", "shop.example", "shop.example", None),
        (
            "android-app://example.app/start#top",
            "example.app",
            "/example.app/start#top",
            None,
        ),
        ("shop.example/?old_src=asrc=b", "shop.example", "", "a"),
        ("", "", "", None),
        (None, None, None, None),
    ],
)
def test_extracts_url_parts(spark, url, host, path, source):
    parts = urls.url_host("url"), urls.url_path("url"), urls.url_parameter("url", "src")
    assert tuple(table(spark, "url string", [url]).select(*parts).first()) == (
        host,
        path,
        source,
    )


def test_url_parameter_supports_exact_name_match(spark):
    df = table(
        spark, "url string", ["shop.example?old_src=a&src=b", "shop.example?old_src=a"]
    )
    assert values(df, urls.url_parameter("url", "src", whole_name=True)) == ["b", None]


def test_parse_document_requires_exactly_one_json_value(spark):
    # The malformed JSON strings are synthetic test data.
    expected = {
        " {}\n": True,
        "null": True,
        "{} x": False,
        "{}]": False,
        "{},{}": False,
        '{"a":': False,
        "": False,
    }
    assert values(
        table(spark, "a string", expected), documents.parse_document("a").isNotNull()
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("bigint", {"3": 3}),
        ("decimal(4,1)", {"3": 3, "3.7": Decimal("3.7")}),
        ("boolean", {"true": True}),
        (
            "string",
            {
                '"12"': "12",
                '"2024"': "2024",
                '"2024-02-29"': "2024-02-29",
                '"2023-02-29"': "2023-02-29",
            },
        ),
        ("date", {'"2024-02-29"': date(2024, 2, 29)}),
    ],
)
def test_variant_cast_returns_null_for_incompatible_values(spark, data_type, expected):
    json_values = [
        "3",
        "3.7",
        "1e30",
        "true",
        "null",
        "[1]",
        "{}",
        '"12"',
        '"2024"',
        '"2024-02-29"',
        '"2023-02-29"',
    ]
    actual = values(
        table(spark, "a string", json_values),
        documents.fitting(F.parse_json("a"), data_type),
    )
    assert actual == [expected.get(value) for value in json_values]
