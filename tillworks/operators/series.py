"""Generate number series and date spines, standalone or for every row of a DataFrame."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import (
    SECONDS_PER_UNIT,
    add_periods,
    boundaries_between,
    timestamp_ntz_literal,
)
from tillworks.functions.names import quoted
from tillworks.operators.partitioning import get_default_parallelism

# Maximum rows generated from one input row: per chunk and without a shuffle, respectively.
CHUNK_ROWS = 50_000
MAX_UNSHUFFLED_ROWS = 1_000


def replicate_rows(
    df: DataFrame, num_copies: str | int, index_column: str
) -> DataFrame:
    """Repeat each row `num_copies` times (an integer or SQL expression), numbered from 1 in `index_column`.

    Long sequences are split into chunks and shuffled before being exploded, so no single array or
    task has to hold an entire sequence.
    """
    if isinstance(num_copies, int) and 1 <= num_copies <= MAX_UNSHUFFLED_ROWS:
        return df.selectExpr(
            "*", f"explode(sequence(1L, {num_copies}L)) AS {quoted(index_column)}"
        )
    count_expr = f"CAST({num_copies} AS bigint)"
    chunks_df = df.where(f"{count_expr} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count_expr}, {CHUNK_ROWS}L)) AS _first"
    )
    index_expr = f"explode(sequence(_first, least(_first + {CHUNK_ROWS - 1}, {count_expr}))) AS {quoted(index_column)}"
    return (
        chunks_df.repartition(get_default_parallelism(df))
        .selectExpr("*", index_expr)
        .drop("_first")
    )


def _require_positive(upper_bound: int) -> None:
    if upper_bound < 1:
        raise ValueError(
            f"a series needs an upper bound of at least 1; got {upper_bound}"
        )


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers from 1 through `upper_bound` as `generated_number`."""
    _require_positive(upper_bound)
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def with_number_series(df: DataFrame, upper_bound: int) -> DataFrame:
    """Repeat each row for every `generated_number` from 1 through `upper_bound`."""
    _require_positive(upper_bound)
    return replicate_rows(df, upper_bound, "generated_number")


def with_date_spine(
    df: DataFrame,
    unit: str,
    start: date | datetime,
    end: date | datetime,
    partial_last: bool = False,
) -> DataFrame:
    """Repeat each row for every period from the one containing `start` to the one containing `end` (exclusive).

    With `partial_last`, include every period that starts before `end`, even if it extends past it.
    The new column `date_<unit>` is `start` plus a whole number of units, so a spine that begins
    on the 31st returns to the 31st after a short month. The column is a date if `start` is a date and
    the unit is at least a day. Raises an error if the spine is empty.
    """
    start_ts = timestamp_ntz_literal(start)
    count_expr = boundaries_between(unit, start_ts, timestamp_ntz_literal(end))
    if partial_last:
        count_expr += (
            add_periods(unit, count_expr, start_ts) < timestamp_ntz_literal(end)
        ).cast("int")
    num_periods = df.sparkSession.sql("VALUES 0").select(count_expr).first()[0]
    if num_periods < 1:
        raise ValueError(f"there is no {unit} from {start} up to {end}")
    period_start = add_periods(unit, F.expr("_period - 1"), start_ts)
    cast_to_date = (
        not isinstance(start, datetime)
        and SECONDS_PER_UNIT.get(unit, 0) % SECONDS_PER_UNIT["day"] == 0
    )
    replicated_df = replicate_rows(df, num_periods, "_period")
    return replicated_df.withColumn(
        f"date_{unit}", period_start.cast("date") if cast_to_date else period_start
    ).drop("_period")


def date_spine(
    spark: SparkSession, unit: str, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Generate a standalone date spine with the same periods as `with_date_spine`."""
    return with_date_spine(spark.range(1), unit, start, end).drop("id")
