"""Synthetically corrupted copies of the input tables that satisfy only the tables' guaranteed constraints."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import data_folder, append_input_rows
from tillworks.sources.schemas import TABLE_SCHEMAS
from tillworks.sources.tables import get_table_path

NON_NULLABLE_COLUMNS = {
    "raw_guest_checks": {
        "cur_utc",
        "guest_check_id",
        "guest_check_line_item_id",
        "last_updated_utc",
    },
    "check_exports": {"export_id", "received_at"},
    "check_updates": {"update_id", "received_at", "guest_check_id", "last_updated_utc"},
    "api_responses": {
        "response_id",
        "endpoint",
        "store_id",
        "bus_dt",
        "page_token",
        "fetched_at",
    },
    "backoffice_checks": {"guest_check_id"},
    "web_orders": {"order_id", "placed_at"},
    "drawer_sessions": {"session_id", "drawer_id"},
    "roster_files": {"file_id", "file_name"},
    "stores": {"loc_ref"},
}
TABLES_WITHOUT_ROW_ID = ("raw_guest_checks", "backoffice_checks")
SKEWED_COLUMNS = (
    "guest_check_id",
    "drawer_id",
    "loc_ref",
    "page_token",
    "chk_emp_id",
    "last_updated_utc",
)


def _corrupt_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    """Skew about a third of the keys to one value and, where allowed, inject nulls, other rows' values and duplicates."""
    mutable_columns = list(rows[0])[0 if table_name in TABLES_WITHOUT_ROW_ID else 1 :]

    def corrupt_value(row: dict, column: str):
        draw = rng.random()
        if draw < 0.12 and column not in NON_NULLABLE_COLUMNS[table_name]:
            return None
        if draw > 0.67 and column in SKEWED_COLUMNS:
            return rows[-1][column]
        return rng.choice(rows)[column] if draw < 0.25 else row[column]

    corrupted_rows = [
        row | {column: corrupt_value(row, column) for column in mutable_columns}
        for row in rows
    ]
    allows_duplicates = table_name in (*TABLES_WITHOUT_ROW_ID, "check_updates")
    return (
        corrupted_rows + rng.choices(corrupted_rows, k=len(rows) // 4)
        if allows_duplicates
        else corrupted_rows
    )


def write_odd_tables(folder: Path, seed: int = 9) -> str:
    rng = random.Random(seed)
    for table_name in TABLE_SCHEMAS:
        rows = pq.read_table(
            get_table_path(data_folder("sf0.001"), table_name)
        ).to_pylist()
        append_input_rows(folder, table_name, _corrupt_rows(table_name, rows, rng))
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for table_name in TABLE_SCHEMAS:
        append_input_rows(folder, table_name, [])
    return str(folder)
