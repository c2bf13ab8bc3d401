"""Tests for CSV uploads, CSV files and catalog table discovery. All staff records, valid or not, are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import as_multiset, append_input_rows, table
from tillworks.plans.ingest import load_roster_csv
from tillworks.sources.catalog import (
    find_tables,
    find_tables_by_prefix,
    union_matching_tables,
)
from tillworks.sources.delimited import read_csv_files

GOOD_RECORDS = {
    '1,"Doe, ""Jo""", cook ,2024-02-29,12.5,TRUE': (
        1,
        'Doe, "Jo"',
        " cook ",
        date(2024, 2, 29),
        Decimal("12.5"),
        True,
    ),
    r"-2,a\b,#1,,7,false": (-2, r"a\b", "#1", None, 7, False),
    ',"",,,,': (None,) * 6,
}
BAD_RECORDS = [
    "1,a,b,2024-01-01,1",
    "1,a,b,2024-01-01,1,true,",
    " 1,a,b,,,",
    "1.0,a,b,,,",
    f"{2**63},a,b,,,",
    "1,a,b,2023-02-29,,",
    "1,a,b,2024-1-1,,",
    '1,a,b,,"12,50",',
    "1,a,b,,,yes",
    " ",
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_loads_valid_records_and_quarantines_malformed_ones(spark, tmp_path, line_end):
    lines = [
        "\N{BYTE ORDER MARK}header",
        *BAD_RECORDS,
        "",
        *GOOD_RECORDS,
        *GOOD_RECORDS,
        "",
        "",
    ]
    contents = [line_end.join(lines), None, "", "header"]
    uploads = [
        {"file_id": file_id, "file_name": "staff.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]
    roster_df = load_roster_csv(
        spark, append_input_rows(tmp_path, "roster_files", uploads)
    )
    assert as_multiset(roster_df) == as_multiset(
        [(0, *record) for record in GOOD_RECORDS.values()] * 2
    )
    assert as_multiset(
        spark.table("retail.quarantined_roster").select("line_no", "line")
    ) == as_multiset(enumerate(BAD_RECORDS, 2))


def test_reads_csv_files_with_explicit_schema(spark, tmp_path):
    (tmp_path / "taxes.csv").write_text('code,rate\n007,""\n"a ""b""",1.5\n')
    df = read_csv_files(spark, str(tmp_path), "code string, rate decimal(4,1)")
    assert as_multiset(df) == as_multiset([("007", None), ('a "b"', 1.5)])


@pytest.fixture(scope="module")
def archives(spark):
    for database in ("archive_a", "archive_b"):
        spark.sql(f"CREATE DATABASE {database}")
        table(spark, "id int", [1]).write.saveAsTable(f"{database}.sales_2023")
    spark.sql("CREATE VIEW archive_a.sales_2024 AS SELECT 2 AS id, 'new' AS note")
    spark.sql("CREATE VIEW archive_a.sales_draft AS SELECT 3 AS id")
    spark.range(1).createOrReplaceTempView("sales_of_this_session")


def test_finds_tables_by_case_insensitive_pattern(spark, archives):
    assert find_tables(spark, "ARCHIVE%", "Sales_202_") == [
        ("archive_a", "sales_2023", "table"),
        ("archive_a", "sales_2024", "view"),
        ("archive_b", "sales_2023", "table"),
    ]
    assert [
        relation.name
        for relation in find_tables_by_prefix(spark, "archive_a", "sales", "%202%")
    ] == ["sales_draft"]


def test_unions_matching_tables(spark, archives):
    union_df = union_matching_tables(spark, "archive_a", "sales%", "%DRAFT")
    assert as_multiset(union_df) == as_multiset(
        [("sales_2023", "table", 1, None), ("sales_2024", "view", 2, "new")]
    )
    sources_df = union_matching_tables(spark, "archive%", "%2023").select(
        "source_relation"
    )
    assert as_multiset(sources_df) == as_multiset(
        [("archive_a.sales_2023",), ("archive_b.sales_2023",)]
    )
    with pytest.raises(ValueError, match="no table matches"):
        union_matching_tables(spark, "archive_a", "orders%")
