"""The current state of checks, lines and taxes in the flat base table.

The base table has a row per loaded check version, line and tax, and may contain duplicates. Only a
check's latest version is used; conflicting values within it resolve to the maximum non-null value.

Every step uses partial aggregation before the shuffle, and lines and taxes are never joined to each
other. This avoids double counting and tolerates skew, even if one check has a third of all rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.deduplicate import deduplicate
from tillworks.operators.joins import join_lookup

CHECK_KEY = "guest_check_id"
LINE_KEY = "guest_check_line_item_id"
TAX_KEY = "tax_num"

# Sort key for a check's versions. A null timestamp sorts as the oldest.
VERSION_EXPR = "coalesce(last_updated_utc, TIMESTAMP_NTZ '0001-01-01')"

# Lines with nearby ids share a salt, so a typical check has one salt and a very large one up to 4096.
LINE_SALT_EXPR = f"pmod(xxhash64({LINE_KEY} div 1024), 4096)"


def _latest_value_agg(field: str) -> Column:
    """Aggregate to a struct of the latest version and the field's maximum value in that version."""
    return F.expr(f"max(struct({VERSION_EXPR}, {field}))")


def _max_aggs(fields: Iterable[str]) -> list[Column]:
    return [F.max(field).alias(field) for field in fields]


def _aggregate_latest_version(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate rows by check and `version`, and keep each check's latest version."""
    return deduplicate(
        df.groupBy(CHECK_KEY, "version").agg(*aggregates),
        [CHECK_KEY],
        [F.desc("version")],
    )


def get_current_checks(flat: DataFrame, *fields: str) -> DataFrame:
    """Return one row per check, with its latest `version` and the given fields."""
    if not fields:
        return flat.groupBy(CHECK_KEY).agg(F.expr(f"max({VERSION_EXPR}) AS version"))
    return _aggregate_latest_version(
        flat.withColumn("version", F.expr(VERSION_EXPR)), *_max_aggs(fields)
    )


def get_current_checks_with_totals(
    flat: DataFrame,
    fields: Sequence[str],
    line_fields: Sequence[str],
    tax_fields: Sequence[str] = (),
    **totals: Column,
) -> DataFrame:
    """Like `get_current_checks`, with `totals` aggregated over deduplicated line and tax fields, including TAX_KEY.

    The table is scanned once. With `tax_fields`, each row is exploded into two: one for its line, one for its tax and check.
    """
    line_exprs = (
        f"if(is_line, {name}, NULL) AS {name}" for name in (LINE_KEY, *line_fields)
    )
    tax_exprs = (
        f"if(is_line OR {TAX_KEY} IS NULL, NULL, {name}) AS {name}"
        for name in (TAX_KEY, *tax_fields)
    )
    check_exprs = (f"if(is_line, NULL, {name}) AS {name}" for name in fields)
    df = flat.withColumn("version", F.expr(VERSION_EXPR))
    detail_keys = [LINE_KEY]
    if tax_fields:
        exploded = df.selectExpr("*", "explode(array(true, false)) AS is_line")
        df = exploded.selectExpr(
            CHECK_KEY, "version", *line_exprs, *tax_exprs, *check_exprs
        )
        detail_keys = [LINE_KEY, TAX_KEY]
    details = df.groupBy(CHECK_KEY, "version", *detail_keys).agg(
        *_max_aggs([*fields, *line_fields, *tax_fields])
    )
    return _aggregate_latest_version(
        details,
        *_max_aggs(fields),
        *(total.alias(name) for name, total in totals.items()),
    )


def _aggregate_version_details(
    flat: DataFrame, detail_key: str, *fields: str
) -> DataFrame:
    """Return one row per check, `version` and `detail_key` (LINE_KEY or TAX_KEY), with the given fields."""
    df = flat.where(f"{TAX_KEY} IS NOT NULL") if detail_key == TAX_KEY else flat
    return df.groupBy(CHECK_KEY, F.expr(f"{VERSION_EXPR} AS version"), detail_key).agg(
        *_max_aggs(fields)
    )


def get_distinct_headers(flat: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the distinct values of `fields` per check version, with one representative line id per salt."""
    grouped = flat.groupBy(
        CHECK_KEY, "last_updated_utc", F.expr(f"{LINE_SALT_EXPR} AS salt"), *fields
    )
    return grouped.agg(F.min(LINE_KEY).alias(LINE_KEY)).drop("salt")


def get_current_lines(
    flat: DataFrame,
    fields: Sequence[str],
    check_fields: Sequence[str] = (),
    headers: DataFrame | None = None,
) -> DataFrame:
    """Return one row per line of each check's latest version, with the given line and check fields.

    The join is salted, and each check is replicated only to the salts used by its own lines.
    To avoid a second scan, pass `headers`: the stored `get_distinct_headers` of `flat` with at least `check_fields`.
    """
    headers = flat if headers is None else headers
    salted_headers = headers.groupBy(
        CHECK_KEY, F.expr(f"{LINE_SALT_EXPR} AS salt")
    ).agg(
        F.expr(f"max({VERSION_EXPR}) AS version"),
        *(_latest_value_agg(field).alias(field) for field in check_fields),
    )
    check_window = Window.partitionBy(CHECK_KEY)
    latest_values = {
        field: F.max(field).over(check_window)[field] for field in check_fields
    }
    checks = salted_headers.withColumns(
        {"version": F.max("version").over(check_window), **latest_values}
    )
    lines = _aggregate_version_details(flat, LINE_KEY, *fields).withColumn(
        "salt", F.expr(LINE_SALT_EXPR)
    )
    return lines.join(checks, [CHECK_KEY, "version", "salt"]).drop("salt")


def get_current_taxes(flat: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per tax of each check's latest version, with the given fields."""
    return join_lookup(
        _aggregate_version_details(flat, TAX_KEY, *fields),
        get_current_checks(flat),
        [CHECK_KEY, "version"],
        "inner",
    )
