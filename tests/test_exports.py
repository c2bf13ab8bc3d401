"""Tests for export validation and flattening. The malformed documents are synthetic test data."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.samples import (
    make_check,
    export,
    make_export_rows,
    make_line,
    make_response,
    make_tax,
    omit_keys,
)
from tests.support import as_multiset, data_folder, append_input_rows, run_sql, values
from tillworks.plans import extraction, ingest
from tillworks.sources import schemas
from tillworks.sources.exports import REQUIRED_KEYS

INVALID_DATES = None, 20250228, "2025-02-30T00:00", "2025-2-28", " 2025-02-28"
REJECTED_EXPORTS = [
    (None, "not_json_object", None),
    ("", "not_json_object", None),
    ("<html>busy</html>", "not_json_object", None),
    ([export()], "not_json_object", None),
    (json.dumps(export(make_check()))[:-9], "not_json_object", None),
    (json.dumps(export()) + " and more", "not_json_object", None),
    ({}, "missing_key", "curUTC,guestChecks,locRef"),
    (omit_keys(export(locref="north"), "locRef"), "missing_key", "locRef"),
    (
        export(omit_keys(make_check(), "detailLines"), curUTC="never"),
        "missing_key",
        "detailLines",
    ),
    (
        export(
            make_check(detailLines=None),
            omit_keys(
                make_check(detailLines=[omit_keys(make_line(), "wsNum")] * 2), "chkNum"
            ),
        ),
        "missing_key",
        "chkNum,wsNum",
    ),
    (
        export(make_check(detailLines=[None])),
        "missing_key",
        ",".join(sorted(REQUIRED_KEYS["line"])),
    ),
    (export(7), "missing_key", ",".join(sorted(REQUIRED_KEYS["check"]))),
    (export(guestChecks=None), "not_a_list", None),
    (export(guestChecks=make_check()), "not_a_list", None),
    (
        export(make_check(), make_check(detailLines="[]"), curUTC=None),
        "not_a_list",
        None,
    ),
    *(
        (export(curUTC=invalid_date), "bad_date", None)
        for invalid_date in INVALID_DATES
    ),
]
ACCEPTED_EXPORTS = [
    export(),
    export(make_check(detailLines=[]), locRef=None, curUTC="2024-02-29 and more"),
    export(
        omit_keys(make_check(guestCheckId=None, gstCnt="n/a"), "taxes"),
        extra={"a": [1]},
    ),
    json.dumps(export(make_check()), indent=2),
    '{"locRef": "a", "locRef": "b", "curUTC": "2025-01-01", "guestChecks": []}',
]


def test_invalid_exports_are_quarantined_with_first_validation_error(spark, tmp_path):
    rows = make_export_rows(
        [*(document for document, *_ in REJECTED_EXPORTS), *ACCEPTED_EXPORTS]
    )
    result_df = ingest.quarantine_exports(
        spark, append_input_rows(tmp_path, "check_exports", rows)
    ).drop("received_at")
    assert as_multiset(result_df) == as_multiset(
        (export_id, *error_fields)
        for export_id, (_, *error_fields) in enumerate(REJECTED_EXPORTS, 1)
    )
    stored_df = spark.table("retail.quarantined_exports").select("export_id", "body")
    assert as_multiset(stored_df) == as_multiset(
        (row["export_id"], row["body"]) for row in rows[: len(REJECTED_EXPORTS)]
    )


def test_quarantine_is_idempotent_and_removes_repaired_exports(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    invalid_dir = append_input_rows(
        tmp_path / "broken", "check_exports", make_export_rows(["", {}])
    )
    repaired_dir = append_input_rows(
        tmp_path / "repaired", "check_exports", make_export_rows([export()])
    )
    ingest.quarantine_exports(spark, invalid_dir, output_dir)
    assert sorted(
        values(ingest.quarantine_exports(spark, invalid_dir, output_dir))
    ) == [1, 2]
    assert values(ingest.quarantine_exports(spark, repaired_dir, output_dir)) == [2]


def cast_json_value(value, data_type):
    """Cast a JSON value to its column type, returning None if it is incompatible."""
    if data_type in (schemas.DAY, schemas.TIME):
        try:
            timestamp = datetime.fromisoformat(value)
        except (TypeError, ValueError):
            return None
        return timestamp.date() if data_type == schemas.DAY else timestamp
    if data_type == schemas.TEXT:
        return value if isinstance(value, str) else None
    if data_type == schemas.MONEY:
        return (
            round(Decimal(str(value)), 6)
            if type(value) in (int, float) and abs(value) < 1e12
            else None
        )
    return (
        value
        if type(value) is (bool if data_type == schemas.FLAG else int)
        and abs(value) < 2**63
        else None
    )


def extract_columns(record, fields, absent=None):
    record = record if isinstance(record, dict) else {}
    return {
        column: cast_json_value(record[key], data_type) if key in record else absent
        for key, column, data_type in fields
    }


def extract_taxes(raw_check):
    candidate_lists = (
        value
        for value in raw_check.values()
        if isinstance(value, list) and value and isinstance(value[0], dict)
    )
    for raw_tax in next(
        (
            taxes
            for taxes in candidate_lists
            if {"taxNum", "txblSlsTtl", "taxCollTtl"} <= set(taxes[0])
        ),
        [{}],
    ):
        tax_row = extract_columns(raw_tax, schemas.TAX_FIELDS, absent=0)
        tax_num = None if tax_row["tax_num"] is None else str(tax_row["tax_num"])
        yield tax_row | {
            "tax_num": (
                tax_num
                if isinstance(raw_tax, dict) and "taxNum" in raw_tax
                else schemas.NOT_PROVIDED
            )
        }


def flatten_in_python(export_id, document):
    """Yield the flattened rows of a valid export, excluding the four JSON string columns."""
    store = cast_json_value(document["locRef"], schemas.TEXT) or None
    root = {"cur_utc": date.fromisoformat(document["curUTC"][:10]), "loc_ref": store}
    for raw_check in document["guestChecks"]:
        for raw_line in raw_check["detailLines"]:
            row = (
                root
                | extract_columns(raw_check, schemas.CHECK_FIELDS)
                | extract_columns(raw_line, schemas.LINE_FIELDS)
            )
            row |= extract_columns(raw_line.get("menuItem"), schemas.MENU_ITEM_FIELDS)
            for tax_row in extract_taxes(raw_check):
                yield *(
                    (row | tax_row)[column] for column in schemas.FLAT_COLUMNS[:-4]
                ), export_id


def flatten_with_spark(spark, data_dir):
    return ingest.flatten_guest_checks(spark, data_dir).drop(*schemas.FLAT_COLUMNS[-4:])


def test_flattened_exports_match_python_reference(spark):
    data_dir = data_folder("sf0.01")
    rejected_ids = set(values(ingest.quarantine_exports(spark, data_dir)))
    export_rows = run_sql(
        "SELECT export_id, body FROM check_exports", data_dir
    ).fetchall()
    valid_exports = [
        (export_id, json.loads(body))
        for export_id, body in export_rows
        if export_id not in rejected_ids
    ]
    assert as_multiset(flatten_with_spark(spark, data_dir)) == as_multiset(
        row for entry in valid_exports for row in flatten_in_python(*entry)
    )


def test_type_mismatch_yields_null_without_affecting_other_fields(spark, tmp_path):
    rng = random.Random(5)
    fuzz_values = [
        None,
        "",
        "n/a",
        "12,50",
        "2025",
        3.75,
        7,
        10**20,
        True,
        [],
        [{"a": [1]}],
        {"dspTtl": {"b": 2}},
    ]

    def corrupt_fields(record):
        keys = [key for key in record if key != "detailLines"]
        return record | {key: rng.choice(fuzz_values) for key in rng.sample(keys, 2)}

    def make_corrupt_check(check_id):
        lines = [
            corrupt_fields(
                make_line(n, menuItem=corrupt_fields(make_line()["menuItem"]))
            )
            for n in range(rng.randrange(3))
        ]
        return corrupt_fields(
            make_check(
                check_id,
                detailLines=lines,
                taxes=[corrupt_fields(make_tax(n)) for n in range(rng.randrange(3))],
            )
        )

    documents = [export(*map(make_corrupt_check, range(3))) for _ in range(200)]
    compact_bodies = [
        json.dumps(document, separators=(",", ":")) for document in documents
    ]
    result_df = flatten_with_spark(
        spark,
        append_input_rows(tmp_path, "check_exports", make_export_rows(compact_bodies)),
    )
    assert as_multiset(result_df) == as_multiset(
        row for entry in enumerate(documents, 1) for row in flatten_in_python(*entry)
    )


def test_non_string_loc_ref_becomes_null(spark, tmp_path):
    documents = [
        export(make_check(), locRef=store) for store in ({"a": 1}, True, [], 13, "13")
    ]
    result_df = ingest.flatten_guest_checks(
        spark, append_input_rows(tmp_path, "check_exports", make_export_rows(documents))
    )
    assert values(result_df.orderBy("export_id"), "loc_ref") == [
        None,
        None,
        None,
        None,
        "13",
    ]


def test_taxes_use_first_array_matching_tax_schema_regardless_of_key(spark, tmp_path):
    base_check = omit_keys(make_check(), "taxes")
    checks = [
        base_check | {'it\'s "renamed"': [make_tax(5)]},
        base_check
        | {"loyalty": [{"taxNum": 1}], "z": [make_tax(6)], "a": [make_tax(7)]},
        base_check | {"taxes": [], "later": [{}, make_tax(8)]},
        base_check
        | {
            "taxes": [
                make_tax(None, taxCollTtl=None),
                omit_keys(make_tax(), "taxNum", "taxCollTtl"),
            ]
        },
    ]
    data_dir = append_input_rows(
        tmp_path, "check_exports", make_export_rows(map(export, checks))
    )
    result_df = ingest.flatten_guest_checks(spark, data_dir).select(
        "export_id", "tax_num", "tax_coll_ttl"
    )
    default_tax = schemas.NOT_PROVIDED, 0
    assert as_multiset(result_df) == as_multiset(
        [
            (1, "5", 1.25),
            (2, "6", 1.25),
            (3, *default_tax),
            (4, None, None),
            (4, *default_tax),
        ]
    )


def test_line_discount_takes_precedence_over_menu_item_discount(spark, tmp_path):
    item_discount = {"discountId": 1}
    line_discount = {"discountId": 2, "reason": "regular"}
    lines = [
        make_line(1),
        make_line(2, menuItem={"discount": item_discount}),
        make_line(3, menuItem={"discount": item_discount}, discount=line_discount),
    ]
    data_dir = append_input_rows(
        tmp_path,
        "check_exports",
        make_export_rows([export(make_check(detailLines=lines))]),
    )
    absent, *present = values(
        ingest.flatten_guest_checks(spark, data_dir).orderBy(
            "guest_check_line_item_id"
        ),
        "discount",
    )
    assert (absent, *map(json.loads, present)) == (
        schemas.NOT_PROVIDED,
        item_discount,
        line_discount,
    )


def test_reads_exports_from_json_directory(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "good.json").write_text(
        json.dumps(export(make_check(1), make_check(2)), indent=2)
    )
    (tmp_path / "broken.json").write_text("{")
    (tmp_path / "notes.txt").write_text("not an export")
    assert sorted(
        values(ingest.flatten_guest_checks(spark, str(tmp_path)), "guest_check_id")
    ) == [1, 2]
    assert values(ingest.quarantine_exports(spark, str(tmp_path)), "reason") == [
        "not_json_object"
    ]
    assert values(spark.table("retail.quarantined_exports"), "source_file")[0].endswith(
        "broken.json"
    )


def test_ignores_other_json_files_when_exports_subdirectory_exists(spark, tmp_path):
    (tmp_path / "check_exports").mkdir()
    (tmp_path / "check_exports" / "good.json").write_text(
        json.dumps(export(make_check(1)))
    )
    (tmp_path / "other.json").write_text(json.dumps(export(make_check(2))))
    assert values(
        ingest.flatten_guest_checks(spark, str(tmp_path)), "guest_check_id"
    ) == [1]


def test_api_checks_are_flattened_from_latest_valid_response(spark, tmp_path):
    page = {"endpoint": "/res/getGuestChecks", "page_token": "first"}
    documents = (
        export(make_check(1)),
        export(make_check(2), make_check(3, detailLines=[make_line(1), make_line(2)])),
        "{",
    )
    rows = [
        *(
            make_response(response_id, document, **page)
            for response_id, document in enumerate(documents)
        ),
        make_response(9, export(make_check(9))),
    ]
    result_df = extraction.flatten_api_guest_checks(
        spark, append_input_rows(tmp_path, "api_responses", rows)
    )
    assert as_multiset(result_df.drop(*schemas.FLAT_COLUMNS[-4:])) == as_multiset(
        flatten_in_python(1, documents[1])
    )


def test_api_array_flattens_valid_records_and_quarantines_invalid_records(
    spark, tmp_path
):
    valid_exports = [
        export(make_check(1)),
        export(
            omit_keys(make_check(2), "taxes") | {"z": [make_tax(6)], "a": [make_tax(7)]}
        ),
    ]
    rows = [
        make_response(
            1,
            f"\n {json.dumps([valid_exports[0], {'curUTC': 5}, valid_exports[1]])}",
            endpoint="/res/getGuestChecks",
        )
    ]
    result_df = extraction.flatten_api_guest_checks(
        spark, append_input_rows(tmp_path, "api_responses", rows)
    )
    assert as_multiset(result_df.drop(*schemas.FLAT_COLUMNS[-4:])) == as_multiset(
        row for document in valid_exports for row in flatten_in_python(1, document)
    )
    [rejected_row] = spark.table("retail.quarantined_api_checks").collect()
    assert (
        rejected_row.record_no,
        rejected_row.reason,
        json.loads(rejected_row.body),
    ) == (2, "missing_key", {"curUTC": 5})


@pytest.mark.parametrize("copies", [1, 2])
def test_schema_drift_counts_keys_per_object_and_per_export(spark, tmp_path, copies):
    checks = [
        {
            "levies": [make_tax()],
            "detailLines": [{"a": None, "A": [make_tax()]}, {"a": 1}, 5],
        },
        {"levies": []},
        None,
    ]
    documents = [{"guestChecks": checks}] * copies + [
        {"guestChecks": {"a": 1}},
        [{"a": 1}],
        "{",
    ]
    result_df = ingest.detect_schema_drift(
        spark, append_input_rows(tmp_path, "check_exports", make_export_rows(documents))
    )
    assert {
        row[:2]: row[2:] for row in result_df.drop("first_received_at").collect()
    } == {
        ("root", "guestChecks"): (copies + 1, copies + 1, 0),
        ("check", "levies"): (2 * copies, copies, copies),
        ("check", "detailLines"): (copies, copies, 0),
        ("line", "a"): (2 * copies, copies, 0),
        ("line", "A"): (copies, copies, copies),
    }
