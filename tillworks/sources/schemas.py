"""Guest check field definitions and the declared schema of every input table."""

import re
from collections.abc import Iterable
from typing import NamedTuple

WHOLE = "bigint"
MONEY = "decimal(18,6)"
CENTS = "decimal(12,2)"
TEXT = "string"
FLAG = "boolean"
DAY = "date"
TIME = "timestamp_ntz"

# Placeholder for a missing tax number or line object in a flattened row.
NOT_PROVIDED = "Not Provided"


class Field(NamedTuple):
    """A POS source field: its JSON key, column name and data type."""

    key: str
    column: str
    type: str


def _fields(**types: str) -> tuple[Field, ...]:
    """Build fields, deriving each snake_case column name from its camelCase JSON key."""
    return tuple(
        Field(key, re.sub("(?<=[a-z])(?=[A-Z])", "_", key).lower(), data_type)
        for key, data_type in types.items()
    )


def to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.column} {field.type}" for field in fields)


# The keys and types of the POS JSON format, in source order.
EXPORT_FIELDS = _fields(curUTC=DAY, locRef=TEXT)
CHECK_FIELDS = _fields(
    guestCheckId=WHOLE,
    chkNum=WHOLE,
    opnBusDt=DAY,
    opnUTC=TIME,
    opnLcl=TIME,
    clsdBusDt=DAY,
    clsdUTC=TIME,
    clsdLcl=TIME,
    lastTransUTC=TIME,
    lastTransLcl=TIME,
    lastUpdatedUTC=TIME,
    lastUpdatedLcl=TIME,
    clsdFlag=FLAG,
    gstCnt=WHOLE,
    subTtl=MONEY,
    nonTxblSlsTtl=MONEY,
    chkTtl=MONEY,
    dscTtl=MONEY,
    payTtl=MONEY,
    balDueTtl=MONEY,
    rvcNum=WHOLE,
    otNum=WHOLE,
    ocNum=WHOLE,
    tblNum=WHOLE,
    tblName=TEXT,
    empNum=WHOLE,
    numSrvcRd=WHOLE,
    numChkPrntd=WHOLE,
)
TAX_FIELDS = (
    *_fields(taxNum=WHOLE, txblSlsTtl=MONEY, taxCollTtl=MONEY, taxRate=MONEY),
    Field("type", "tax_type", WHOLE),
)
LINE_FIELDS = _fields(
    guestCheckLineItemId=WHOLE,
    rvcNum=WHOLE,
    dtlOtNum=WHOLE,
    dtlOcNum=WHOLE,
    lineNum=WHOLE,
    dtlId=WHOLE,
    detailUTC=TIME,
    detailLcl=TIME,
    lastUpdateUTC=TIME,
    lastUpdateLcl=TIME,
    busDt=DAY,
    wsNum=WHOLE,
    dspTtl=MONEY,
    dspQty=MONEY,
    aggTtl=MONEY,
    aggQty=MONEY,
    chkEmpId=WHOLE,
    chkEmpNum=WHOLE,
    svcRndNum=WHOLE,
    seatNum=WHOLE,
)
MENU_ITEM_FIELDS = _fields(
    miNum=WHOLE, modFlag=FLAG, inclTax=MONEY, activeTaxes=TEXT, prcLvl=WHOLE
)
LINE_OBJECT_FIELDS = _fields(
    discount=TEXT, serviceCharge=TEXT, tenderMedia=TEXT, errorCode=TEXT
)
LINE_OBJECT_MEMBERS = {
    "discount": _fields(discountId=WHOLE, amount=MONEY, reason=TEXT),
    "service_charge": _fields(chargeId=WHOLE, amount=MONEY),
    "tender_media": (
        *_fields(mediaId=WHOLE),
        Field("type", "media_type", TEXT),
        *_fields(amount=MONEY),
    ),
    "error_code": _fields(code=WHOLE, message=TEXT),
}

# The 63 columns of a flattened row. The only `rvc_num` is the line's, and `tax_num` is a string.
FLAT_TYPES = {
    field.column: field.type
    for field in (
        *EXPORT_FIELDS,
        *CHECK_FIELDS,
        *TAX_FIELDS,
        *LINE_FIELDS,
        *MENU_ITEM_FIELDS,
        *LINE_OBJECT_FIELDS,
    )
} | {"tax_num": TEXT}
FLAT_COLUMNS = tuple(FLAT_TYPES)
FLAT_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in FLAT_TYPES.items()
)

_NESTED_OBJECTS = {"menu_item": MENU_ITEM_FIELDS, **LINE_OBJECT_MEMBERS}
_NESTED_LINE = ", ".join(
    [
        to_ddl(LINE_FIELDS),
        *(
            f"{name} struct<{to_ddl(fields)}>"
            for name, fields in _NESTED_OBJECTS.items()
        ),
    ]
)

# Schema of a staff roster record.
ROSTER_SCHEMA = f"emp_num bigint, full_name string, position string, hired_on date, hourly_rate {CENTS}, is_active boolean"

TABLE_SCHEMAS = {
    "raw_guest_checks": FLAT_SCHEMA,
    "check_exports": f"export_id bigint, received_at {TIME}, body string",
    "check_updates": (
        f"update_id bigint, received_at {TIME}, loc_ref string, {to_ddl(CHECK_FIELDS)},"
        f" taxes array<struct<{to_ddl(TAX_FIELDS)}>>, detail_lines array<struct<{_NESTED_LINE}>>"
    ),
    "api_responses": (
        "response_id bigint, endpoint string, store_id string, bus_dt date, page_token string,"
        f" fetched_at {TIME}, http_status int, body string"
    ),
    "backoffice_checks": (
        "guest_check_id bigint, loc_ref string, bus_dt date, chk_num string, emp_num bigint, gst_cnt int,"
        f" chk_ttl {CENTS}, pay_type string, posted_at {TIME}, is_reviewed boolean"
    ),
    "web_orders": (
        f"order_id bigint, guest_check_id bigint, loc_ref string, placed_at {TIME}, status string,"
        " landing_url string, referrer_url string, dest_lat double, dest_lon double, gst_cnt bigint,"
        f" chk_ttl {CENTS}, delivery_fee {CENTS}, tip_amt {CENTS}, voucher_amt {CENTS},"
        " promo_code string, guest_note string, is_first_order boolean"
    ),
    "drawer_sessions": (
        "session_id bigint, drawer_id bigint, loc_ref string, emp_num bigint, z_num int, bus_dt date,"
        f" opened_at {TIME}, closed_at {TIME}, receipt_from bigint, receipt_to bigint,"
        f" opening_amt {CENTS}, cash_in {CENTS}, cash_out {CENTS}, closing_amt {CENTS}"
    ),
    "roster_files": "file_id bigint, file_name string, content string",
    "stores": (
        "loc_ref string, store_name string, city string, region string,"
        " latitude double, longitude double, closed_on date"
    ),
}
