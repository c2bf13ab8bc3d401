"""Factories for point-of-sale rows and JSON documents. All data, and any corruption the tests apply, is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

from tillworks.sources.schemas import (
    CHECK_FIELDS,
    DAY,
    FLAG,
    LINE_FIELDS,
    MONEY,
    TEXT,
    TIME,
    WHOLE,
)

NOON = datetime(2025, 2, 1, 12)
SAMPLE_VALUES = {
    WHOLE: 2,
    MONEY: 12.5,
    TEXT: "A1",
    FLAG: True,
    DAY: "2025-02-27",
    TIME: "2025-02-27T19:30:00",
}


def at_hour(hour: int) -> datetime:
    return NOON.replace(hour=hour)


def make_tax(number=1, **changes) -> dict:
    return {
        "taxNum": number,
        "txblSlsTtl": 10,
        "taxCollTtl": 1.25,
        "taxRate": 12.5,
        "type": 3,
    } | changes


def make_line(number=1, **changes) -> dict:
    menu_item = {
        "miNum": 40,
        "modFlag": False,
        "inclTax": 0.5,
        "activeTaxes": "1",
        "prcLvl": 2,
    }
    defaults = {field.key: SAMPLE_VALUES[field.type] for field in LINE_FIELDS}
    return defaults | {"guestCheckLineItemId": number, "menuItem": menu_item} | changes


def make_check(number=1, **changes) -> dict:
    defaults = {field.key: SAMPLE_VALUES[field.type] for field in CHECK_FIELDS}
    return (
        defaults
        | {"guestCheckId": number, "taxes": [make_tax()], "detailLines": [make_line()]}
        | changes
    )


def export(*checks, **changes) -> dict:
    return {
        "curUTC": "2025-02-28T03:00:00",
        "locRef": "north",
        "guestChecks": list(checks),
    } | changes


def omit_keys(mapping: dict, *keys: str) -> dict:
    return {key: value for key, value in mapping.items() if key not in keys}


def serialize_body(document) -> str | None:
    return (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )


def make_export_rows(documents, first_id: int = 1) -> list[dict]:
    documents_with_ids = enumerate(documents, first_id)
    return [
        {"export_id": export_id, "received_at": NOON, "body": serialize_body(document)}
        for export_id, document in documents_with_ids
    ]


def make_response(number: int, document, **changes) -> dict:
    return {
        "response_id": number,
        "endpoint": "/bi/getFiscalInvoice",
        "store_id": "north",
        "bus_dt": date(2025, 1, 5),
        "page_token": f"page {number}",
        "fetched_at": NOON,
        "http_status": 200,
        "body": serialize_body(document),
    } | changes


def make_flat_row(check_id: int, line_id: int = 1, **changes) -> dict:
    return {
        "cur_utc": date(2025, 2, 1),
        "loc_ref": "north",
        "guest_check_id": check_id,
        "guest_check_line_item_id": line_id,
        "last_updated_utc": NOON,
        "opn_utc": at_hour(9),
        "opn_bus_dt": date(2025, 2, 1),
        "chk_ttl": Decimal(10),
    } | changes


def update(number: int, check_id: int, **changes) -> dict:
    return {
        "update_id": number,
        "guest_check_id": check_id,
        "received_at": at_hour(20),
        "last_updated_utc": NOON,
        "loc_ref": "north",
        "opn_utc": at_hour(9),
        "clsd_flag": True,
        "gst_cnt": 2,
        "chk_ttl": Decimal(10),
        "detail_lines": [{"guest_check_line_item_id": 1, "dsp_ttl": Decimal(10)}],
    } | changes
