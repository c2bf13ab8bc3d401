"""Upserts from the nested change feed into the flat base table."""

from pyspark.sql import DataFrame

from tillworks.models.versions import CHECK_KEY, get_current_checks
from tillworks.operators.joins import broadcast_if_few
from tillworks.session import checkpoint_dataframe
from tillworks.sinks.lake import LakeTable
from tillworks.sources.feed import flatten_updates, get_latest_updates
from tillworks.sources.schemas import FLAT_COLUMNS

# Partition column of the merged table. Ids increase over time, so a day's updates touch few partitions.
ID_BLOCK = "id_block"
_ID_BLOCK_EXPR = f"int(pmod({CHECK_KEY} DIV {1 << 22}, 4096)) AS {ID_BLOCK}"


def _get_applicable_updates(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return each check's latest update if it is strictly newer than all of that check's rows in the target."""
    updates_with_version = get_latest_updates(updates).join(
        get_current_checks(target), CHECK_KEY, "left"
    )
    return checkpoint_dataframe(
        updates_with_version.where("version IS NULL OR last_updated_utc > version")
    )


def _select_merge_columns(flat: DataFrame, from_update: bool) -> DataFrame:
    return flat.selectExpr(
        *FLAT_COLUMNS, f"{from_update} AS from_update", _ID_BLOCK_EXPR
    )


def upsert_checks(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each check's latest update into the base table, replacing existing rows only if it is newer.

    An applied update with no lines deletes its check. `from_update` flags rows that came from the feed.
    """
    applicable_updates = _get_applicable_updates(updates, base)
    unchanged_rows = base.join(
        broadcast_if_few(applicable_updates.select(CHECK_KEY)), CHECK_KEY, "left_anti"
    )
    return _select_merge_columns(unchanged_rows, False).union(
        _select_merge_columns(flatten_updates(applicable_updates), True)
    )


def merge_into(target: LakeTable, updates: DataFrame) -> None:
    """Upsert updates into a stored result of `upsert_checks`, reading only the affected partitions."""
    applicable_updates = _get_applicable_updates(
        updates, target.read_folders_of(updates.selectExpr(_ID_BLOCK_EXPR))
    )
    updated_keys = applicable_updates.selectExpr(CHECK_KEY, _ID_BLOCK_EXPR)
    target.replace_groups(
        _select_merge_columns(flatten_updates(applicable_updates), True),
        [CHECK_KEY],
        groups=updated_keys,
    )
