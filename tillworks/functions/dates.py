"""Date and time arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.names import ColumnOrName, as_column

SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
UNITS = (*SECONDS_PER_UNIT, *MONTHS_PER_UNIT)

# January 1, 2006 is a Sunday, so it is a period boundary for every unit.
ORIGIN = datetime(2006, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Timezone-aware datetimes are converted to UTC first."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def _require_unit(unit: str) -> None:
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}; got {unit!r}")


def _as_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal, including fractional seconds."""
    return (_as_timestamp_ntz(end) - _as_timestamp_ntz(start)).cast("decimal(18,6)")


def age_in_days(timestamp: ColumnOrName, as_of: datetime) -> Column:
    """Return the fractional number of 24-hour days from `timestamp` to `as_of`."""
    return (
        seconds_between(timestamp, timestamp_ntz_literal(as_of)).cast("double")
        / SECONDS_PER_UNIT["day"]
    )


def add_periods(unit: str, count: Column | int, timestamp: ColumnOrName) -> Column:
    """Add `count` units to `timestamp`, clamping to the last day of the month if the target month is too short."""
    _require_unit(unit)
    return F.timestamp_add(unit, F.lit(count), _as_timestamp_ntz(timestamp))


def period_number(unit: str, timestamp: ColumnOrName) -> Column:
    """Return the index of the period containing `timestamp`, counted from `ORIGIN`. Weeks start on Sunday."""
    _require_unit(unit)
    if unit in MONTHS_PER_UNIT:
        return F.floor(
            ((F.year(timestamp) - ORIGIN.year) * 12 + F.month(timestamp) - 1)
            / MONTHS_PER_UNIT[unit]
        )
    whole_seconds = F.floor(
        seconds_between(timestamp_ntz_literal(ORIGIN), timestamp)
    ).cast("bigint")
    return F.floor(whole_seconds / SECONDS_PER_UNIT[unit])


def period_start(unit: str, timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to the start of its period."""
    return add_periods(
        unit, period_number(unit, timestamp), timestamp_ntz_literal(ORIGIN)
    )


def boundaries_between(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the period boundaries crossed from `start` to `end`. For example, 23:59 to 00:01 counts as one day."""
    return period_number(unit, end) - period_number(unit, start)


def calendar_period(
    unit: str, start: date | datetime, timestamp: ColumnOrName
) -> Column:
    """Return the start of the period containing `timestamp`, with periods aligned to `start`."""
    anchor = timestamp_ntz_literal(start)
    num_boundaries = boundaries_between(unit, anchor, timestamp)
    overshoots = add_periods(unit, num_boundaries, anchor) > _as_timestamp_ntz(
        timestamp
    )
    return add_periods(unit, num_boundaries - overshoots.cast("int"), anchor)


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return true for Sunday (day 1) and Saturday (day 7)."""
    return F.dayofweek(timestamp).isin(1, 7)


def year_and_month(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the `year` and `month` columns used to group reports and partition lake tables."""
    return {"year": F.year(timestamp), "month": F.month(timestamp)}


def calendar_fields(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return all time dimension attributes, keyed by column name."""
    return {
        "date": as_column(timestamp).cast("date"),
        **year_and_month(timestamp),
        "day": F.dayofmonth(timestamp),
        "hour": F.hour(timestamp),
        "minute": F.minute(timestamp),
        "is_weekend": is_weekend(timestamp),
    }
