"""Tests for selecting, normalizing and landing API responses. The invalid responses are synthetic."""

import hashlib
import json
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import quote

import pytest

from tests.samples import at_hour, make_flat_row, make_response
from tests.support import (
    SimulatedCrash,
    as_multiset,
    list_data_files,
    append_input_rows,
    inject_crash,
    values,
)
from tillworks.plans import extraction, gold, reconciliation
from tillworks.sinks.archive import ResponseArchive
from tillworks.sinks.lake import LakeTable
from tillworks.sinks.responses import ResponseLake
from tillworks.sinks.zones import get_lake_path
from tillworks.sources.responses import (
    CASH_MANAGEMENT,
    CHARGEBACKS,
    ENDPOINTS,
    GUEST_CHECKS,
    INVOICES,
    TRANSACTIONS,
)

FIFTH, SIXTH = date(2025, 1, 5), date(2025, 1, 6)


def reference_json_leaves(value, key_path=()):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from reference_json_leaves(child, (*key_path, key))
        return
    json_type = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "list",
    }.get(type(value), "null")
    leaf_value = (
        len(value)
        if json_type == "list"
        else float(value) if json_type == "number" else value
    )
    typed_values = (
        leaf_value if json_type == column else None
        for column in ("string", "number", "boolean", "list")
    )
    yield ".".join(key_path), json_type, *typed_values


def test_normalization_handles_deep_nesting_and_arbitrary_keys(spark, tmp_path):
    nested_record = {"end": 1, "empty": {}}
    for level in range(12):
        nested_record = {"in": nested_record, "level": level}
    records = [
        {
            "a": {"b": None, "B": True, "": {"": "x"}},
            "list": [{"c": 1}, None],
            "none": [],
            "text": '{"é":\n"[1]"}',
        },
        {"numbers": {"huge": 10**30, "small": 1e-7, "quoted": "12", "negative": -0.5}},
        {},
        nested_record,
    ]
    invalid_rows = [
        make_response(3, [{"a": 1}, 2]),
        make_response(4, "7"),
        make_response(5, {"a": 1}, http_status=None),
        make_response(6, "{} {}"),
    ]
    input_dir = append_input_rows(
        tmp_path,
        "api_responses",
        [
            make_response(1, records),
            make_response(2, json.dumps(nested_record, indent=1)),
            *invalid_rows,
        ],
    )
    expected = [
        (1, position, *leaf)
        for position, record in enumerate(records, 1)
        for leaf in reference_json_leaves(record)
    ]
    expected += [(2, 1, *leaf) for leaf in reference_json_leaves(nested_record)]
    assert as_multiset(
        extraction.normalize_api_responses(spark, input_dir)
    ) == as_multiset(expected)


def test_lands_latest_valid_response_per_page_with_flattened_columns(spark, tmp_path):
    record = {
        "id": 2,
        "buyer": {"address": {"city": "Lund"}, "it's": True},
        "items": [{"n": 1}],
    }
    rows = [
        make_response(5, {"id": 1}, page_token="retried", fetched_at=at_hour(1)),
        make_response(1, [record], page_token="retried", fetched_at=at_hour(2)),
        make_response(
            2, {"id": 3}, page_token="retried", fetched_at=at_hour(3), http_status=503
        ),
        make_response(3, '[{"id":', page_token="retried", fetched_at=at_hour(4)),
        make_response(4, []),
    ]
    output_dir = str(tmp_path / "output")
    summary_df = extraction.land_api_responses(
        spark, append_input_rows(tmp_path, "api_responses", rows), output_dir
    )
    assert as_multiset(summary_df) == as_multiset(
        [
            (
                INVOICES,
                "north",
                FIFTH,
                "bi_getFiscalInvoice_north_2025-01-05.parquet",
                2,
                1,
            )
        ]
    )
    [landed_row] = ResponseLake(spark, output_dir).records(INVOICES).read().collect()
    assert (
        landed_row.id,
        landed_row["buyer.address.city"],
        landed_row["buyer.it's"],
    ) == (2, "Lund", True)
    assert [item.toPython() for item in landed_row["items"]] == record["items"]
    quarantined_df = spark.read.parquet(
        get_lake_path(output_dir, "quarantine", "responses")
    ).select("reason", "body")
    assert as_multiset(quarantined_df) == as_multiset(
        [("bad_status", rows[2]["body"]), ("bad_body", rows[3]["body"])]
    )


def test_landing_overwrites_only_requested_days_despite_schema_drift(spark, tmp_path):
    output_dir = str(tmp_path / "output")

    def land_and_read(batch_name, jan_5_body, jan_6_body, days):
        input_dir = append_input_rows(
            tmp_path / batch_name,
            "api_responses",
            [make_response(1, jan_5_body), make_response(2, jan_6_body, bus_dt=SIXTH)],
        )
        extraction.land_api_responses(spark, input_dir, output_dir, days)
        return ResponseLake(spark, output_dir).records(INVOICES).read()

    land_and_read("first", {"id": 1}, {"id": 2}, None)
    updated_df = land_and_read(
        "second", {"id": 9}, {"id": "B-2", "Store_ID": 4}, [SIXTH]
    )
    expected = [(FIFTH, "1", None), (SIXTH, '"B-2"', 4)]
    assert as_multiset(
        updated_df.selectExpr("bus_dt", "to_json(id)", "Store_ID_2")
    ) == as_multiset(expected)
    assert values(land_and_read("third", [], [], [SIXTH]), "bus_dt") == [FIFTH]


@pytest.fixture
def land(spark, tmp_path, tmp_path_factory):
    """Return a job runner that uses a fresh input directory per call and a shared output directory."""

    def run_job(job, *rows, **options):
        input_dir = append_input_rows(
            tmp_path_factory.mktemp("delivery"), "api_responses", rows
        )
        return job(spark, input_dir, str(tmp_path), **options)

    return run_job


def test_landing_failed_retry_or_other_store_preserves_existing_records(
    spark, tmp_path, land
):
    land(
        extraction.land_api_responses,
        make_response(1, {"id": 1}),
        make_response(2, {"id": 2}, store_id="south"),
    )
    assert land(
        extraction.land_api_responses,
        make_response(3, None, page_token="page 1", http_status=503),
    ).isEmpty()
    land(extraction.land_api_responses, make_response(4, {"id": 4}, store_id="east"))
    assert sorted(
        values(ResponseLake(spark, str(tmp_path)).records(INVOICES).read(), "id")
    ) == [1, 2, 4]


@pytest.mark.parametrize("order", [1, -1], ids=["whole number first", "fraction first"])
def test_type_drift_keeps_one_column_per_field_without_precision_loss(
    spark, tmp_path, land, order
):
    responses = make_response(1, {"amount": 10, "tags": None}), make_response(
        2, {"amount": 12.1, "tags": [1, "2"]}, bus_dt=SIXTH
    )
    for response in responses[::order]:
        land(extraction.land_api_responses, response)
    landed_df = ResponseLake(spark, str(tmp_path)).records(INVOICES).read()
    assert landed_df.columns[-3:] == ["amount", "tags", "other_fields"]
    assert as_multiset(landed_df.selectExpr("amount", "to_json(tags)")) == as_multiset(
        [(10, None), (Decimal("12.1"), '[1,"2"]')]
    )


def test_dynamic_keys_and_unknown_endpoints_land_without_data_loss(
    spark, tmp_path, land
):
    extra_fields = {f"k{i}": i for i in range(10_001)}
    unknown_endpoint_responses = [
        make_response(i, {"n": i}, endpoint=f"/new/{i}") for i in range(2, 1_100)
    ]
    wide_response = make_response(1, {"extra": extra_fields, "totals": {"gross": 2.5}})
    assert values(
        land(
            extraction.land_refetched_pages, wide_response, *unknown_endpoint_responses
        ).dropna(),
        "amount",
    ) == [2.5]
    lake = ResponseLake(spark, str(tmp_path))
    [row] = lake.records(INVOICES).read().collect()
    column_fields = {
        name: value for name, value in row.asDict().items() if name.startswith("extra.")
    }
    overflow_fields = {
        ".".join(field["keys"]): field.leaf.toPython() for field in row.other_fields
    }
    assert column_fields | overflow_fields == {
        f"extra.{key}": value for key, value in extra_fields.items()
    } | {"totals.gross": 2.5}
    assert column_fields and not column_fields.keys() & overflow_fields.keys()
    assert lake.records("/new/2").read().where(
        "endpoint = concat('/new/', n)"
    ).count() == len(unknown_endpoint_responses)


def test_refetched_pages_are_upserted_idempotently_after_crash(
    land, tmp_path, monkeypatch
):
    def make_page(response_id, token, gross_amounts, **overrides):
        return make_response(
            response_id,
            [{"totals": {"gross": amount}} for amount in gross_amounts],
            page_token=token,
            **overrides,
        )

    land(
        extraction.land_api_responses,
        make_page(1, "a", [1]),
        make_page(2, "b", [2]),
        make_page(3, "c", [3]),
        make_page(4, "d", [4]),
    )
    refetched_pages = [
        make_page(5, "a", [0.25, 0.25, "9"]),
        make_page(6, "b", []),
        make_page(7, "c", [7], fetched_at=at_hour(1)),
        make_page(8, "e", [8]),
        make_page(9, "d", [9], store_id="not asked for"),
    ]
    inject_crash(monkeypatch, LakeTable, "_swap_in")
    with pytest.raises(SimulatedCrash):
        land(extraction.land_refetched_pages, *refetched_pages, store="north")
    monkeypatch.undo()
    expected_pages = [
        ("a", 5, 3, 0.5),
        ("b", 6, 0, None),
        ("c", 3, 1, 3),
        ("d", 4, 1, 4),
        ("e", 8, 1, 8),
    ]
    pages_df = land(
        extraction.land_refetched_pages, *refetched_pages, store="north"
    ).drop("endpoint", "store_id", "bus_dt")
    assert as_multiset(pages_df) == as_multiset(
        (*row, action)
        for row, action in zip(
            expected_pages, "replaced replaced kept kept added".split()
        )
    )

    files_before_rerun = list_data_files(tmp_path)
    assert set(
        values(
            land(extraction.land_refetched_pages, *refetched_pages, store="north"),
            "action",
        )
    ) == {"kept"}
    assert list_data_files(tmp_path) == files_before_rerun


def test_archive_deduplicates_responses_and_replays_them_byte_for_byte(
    spark, tmp_path, land
):
    store_id = "0013/é" * 20
    bodies = [None, "", " {cut\r\n", "🍕"]
    rows = [
        make_response(response_id, body, store_id=store_id, http_status=None)
        for response_id, body in enumerate(bodies)
    ]
    land(extraction.archive_raw_responses, *rows[:3], make_response(9, "", store_id=""))
    manifest_df = land(
        extraction.archive_raw_responses, *rows[1:], make_response(9, "", store_id="")
    )
    body_metadata = [
        (len(body.encode()), hashlib.sha256(body.encode()).hexdigest())
        for body in bodies[1:]
    ]
    expected = [
        (store_id, None, None),
        *((store_id, *metadata) for metadata in body_metadata),
        ("", *body_metadata[0]),
    ]
    assert as_multiset(
        manifest_df.select("store_id", "body_bytes", "body_sha256")
    ) == as_multiset(expected)
    replayed_df = ResponseArchive(spark, str(tmp_path)).replay(
        INVOICES, store_id, FIFTH
    )
    assert as_multiset(replayed_df) == as_multiset(row.values() for row in rows)


def test_daily_close_distinguishes_missing_from_zero_and_rerun_preserves_other_days(
    spark, tmp_path, land
):
    invoices = [
        {"status": status, "totals": {"gross": 4}}
        for status in ("issued", "issued", "cancelled")
    ]
    cash_body = {
        "drawer": {"counted": {"opening": 50, "closing": "lost"}},
        "movements": [{"amount": -3}, 7, {"amount": 1}],
    }
    bodies = {
        GUEST_CHECKS: {"guestChecks": [{"chkTtl": 1.5}, {"chkTtl": True}]},
        INVOICES: invoices,
        TRANSACTIONS: [{"payment": {"amount": 9}}],
        CHARGEBACKS: [],
        CASH_MANAGEMENT: cash_body,
    }
    jan_5_responses = [
        make_response(response_id, body, endpoint=endpoint)
        for response_id, (endpoint, body) in enumerate(bodies.items())
    ]
    land(
        gold.responses_to_daily_close,
        *jan_5_responses,
        make_response(7, invoices, bus_dt=SIXTH, store_id="gone"),
    )
    jan_6_responses = make_response(8, [], bus_dt=SIXTH), make_response(
        9, "{", bus_dt=SIXTH, endpoint=TRANSACTIONS
    )
    daily_close_df = land(
        gold.responses_to_daily_close,
        *jan_6_responses,
        make_response(10, []),
        days=[SIXTH],
    )
    assert as_multiset(daily_close_df) == as_multiset(
        [
            ("north", FIFTH, 1.5, 8, 9, 0, 50, 0, -2, 0, True),
            ("north", SIXTH, None, 0, *[None] * 5, 1, False),
        ]
    )
    assert values(ResponseLake(spark, str(tmp_path)).quarantine.read(), "body") == ["{"]


def test_reads_responses_from_partitioned_json_files(spark, tmp_path):
    partition_dir = (
        tmp_path
        / "api_responses"
        / f"endpoint={quote(INVOICES, safe='')}"
        / "store_id=0013"
        / f"bus_dt={FIFTH}"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.json").write_text(json.dumps([{"id": 1}, {"id": 2}], indent=2))
    (partition_dir / "2.json").write_text(json.dumps({"id": 3}))
    summary_df = extraction.land_api_responses(spark, str(tmp_path))
    assert as_multiset(summary_df.drop("landing_name")) == as_multiset(
        [(INVOICES, "0013", FIFTH, 2, 3)]
    )


def test_refetch_lists_failed_and_missing_requests(spark, tmp_path):
    append_input_rows(tmp_path, "stores", [{"loc_ref": "north", "closed_on": SIXTH}])
    rows = [
        make_response(1, None, page_token="retried", http_status=500),
        make_response(2, [], page_token="retried"),
        make_response(3, [], endpoint=CHARGEBACKS),
        make_response(4, "<html>", endpoint=CHARGEBACKS),
        make_response(5, None, store_id="unlisted"),
    ]
    input_dir = append_input_rows(tmp_path, "api_responses", rows)
    refetch_df = extraction.refetch_missing_responses(
        spark, input_dir, FIFTH, date(2025, 1, 9)
    )
    never_requested = [
        (endpoint, "never_requested", 0, 0)
        for endpoint in ENDPOINTS
        if endpoint not in (INVOICES, CHARGEBACKS)
    ]
    assert as_multiset(refetch_df.drop("store_id", "bus_dt")) == as_multiset(
        [(CHARGEBACKS, "failed_pages", 1, 2), *never_requested]
    )


def test_gold_invoices_are_typed_and_rerun_overwrites_month_partitions(spark, tmp_path):
    output_dir = tmp_path / "output"
    invoice = {
        "invoiceId": 1,
        "guestCheckId": "7",
        "issuedUTC": "2025-01-05T10:00:00",
        "totals": {"gross": 2.5},
    }
    initial_rows = [
        make_response(1, {}, store_id="gone"),
        make_response(2, {}, store_id="", bus_dt=date(2024, 12, 1)),
    ]
    gold.gold_fiscal_invoices(
        spark,
        append_input_rows(tmp_path / "first", "api_responses", initial_rows),
        str(output_dir),
    )
    december_files = {
        path for path in list_data_files(output_dir) if "month=12" in path.parts
    }

    rerun_input_dir = append_input_rows(
        tmp_path / "second",
        "api_responses",
        [make_response(3, invoice, store_id="0013")],
    )
    assert as_multiset(
        gold.gold_fiscal_invoices(spark, rerun_input_dir, str(output_dir))
    ) == as_multiset(
        [
            (
                "0013",
                FIFTH,
                2025,
                1,
                1,
                None,
                datetime(2025, 1, 5, 10),
                None,
                2.5,
                None,
                None,
            ),
            ("", date(2024, 12, 1), 2024, 12, *[None] * 7),
        ]
    )
    assert december_files and december_files < list_data_files(output_dir)


def test_reconcile_invoices_reports_discrepancies(spark, tmp_path):
    checks = [
        make_flat_row(check_id, clsd_flag=check_id != 1) for check_id in range(1, 6)
    ]
    append_input_rows(tmp_path, "raw_guest_checks", checks)
    invoice_data = [(1, 10), (3, 5), (3, 5), (4, "x"), (5, 10)]
    invoices = [
        {"guestCheckId": check_id, "totals": {"gross": gross}, "status": "issued"}
        for check_id, gross in invoice_data
    ]
    invoices.append({"guestCheckId": 2, "totals": {"gross": 10}, "status": "cancelled"})
    findings_df = reconciliation.reconcile_invoices(
        spark,
        append_input_rows(tmp_path, "api_responses", [make_response(1, invoices)]),
    )
    expected = [
        (1, "no_check"),
        (2, "no_invoice"),
        (3, "several_invoices"),
        (4, "amount_differs"),
    ]
    assert as_multiset(findings_df.select("guest_check_id", "finding")) == as_multiset(
        expected
    )


def test_reconcile_payments_reports_discrepancies(spark, tmp_path):
    paid_fields = {"pay_ttl": Decimal(10), "clsd_flag": True}
    checks = [
        make_flat_row(check_id, opn_bus_dt=FIFTH, **paid_fields)
        for check_id in range(2, 6)
    ]
    unfetched_checks = [
        make_flat_row(6, opn_bus_dt=SIXTH, **paid_fields),
        make_flat_row(7, opn_bus_dt=FIFTH, loc_ref=None, **paid_fields),
    ]
    append_input_rows(
        tmp_path,
        "raw_guest_checks",
        [
            *checks,
            *unfetched_checks,
            make_flat_row(8, pay_ttl=Decimal(0), clsd_flag=True),
        ],
    )
    payment_data = [
        (1, 10, True),
        (2, 9, True),
        (3, 10, None),
        (4, 6, True),
        (4, 4, True),
        (None, 1, True),
    ]
    payments = [
        {"guestCheckId": check_id, "payment": {"amount": amount}, "settled": settled}
        for check_id, amount, settled in payment_data
    ]
    pages = [(payments, FIFTH), ([], SIXTH), (None, SIXTH)]
    rows = [
        make_response(response_id, body, endpoint=TRANSACTIONS, bus_dt=day)
        for response_id, (body, day) in enumerate(pages)
    ]
    findings_df = reconciliation.reconcile_payments(
        spark, append_input_rows(tmp_path, "api_responses", rows)
    )
    assert dict(findings_df.select("guest_check_id", "finding").collect()) == {
        1: "no_check",
        2: "amount_differs",
        3: "unsettled",
        5: "no_transaction",
        6: "not_fetched",
        7: "not_fetched",
    }
