"""Table metric definitions and their batched computation in a single job."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.functions.names import quoted
from tillworks.operators.union import union_all


@dataclass(frozen=True)
class Metric:
    """A SQL aggregate over a table's rows, in which `_as_of` is the evaluation timestamp.

    With `per_value`, it instead aggregates the frequency (`copies`) of each distinct non-null value of its columns.
    """

    name: str
    columns: tuple[str, ...]
    aggregate: str
    per_value: bool = False


def _build_row_metric(name: str, column: str, template: str) -> Metric:
    return Metric(name, (column,), template.format(value=quoted(column)))


def _build_validity_predicate(low: float | None, high: float | None) -> str:
    conditions = [
        f"{{value}} {op} {bound}"
        for op, bound in ((">=", low), ("<=", high))
        if bound is not None
    ]
    return " AND ".join(["{value} IS NOT NULL", *conditions])


def row_count() -> Metric:
    return Metric("row_count", (), "count(*)")


def missing_count(column: str) -> Metric:
    return _build_row_metric("missing_count", column, "count_if({value} IS NULL)")


def missing_percent(column: str) -> Metric:
    return _build_row_metric(
        "missing_percent",
        column,
        "try_divide(100 * count_if({value} IS NULL), count(*))",
    )


def valid_percent(
    column: str, low: float | None = None, high: float | None = None
) -> Metric:
    """Build a metric for the percentage of rows whose value is non-null and within any given bounds."""
    return _build_row_metric(
        "valid_percent",
        column,
        f"try_divide(100 * count_if({_build_validity_predicate(low, high)}), count(*))",
    )


def invalid_count(
    column: str, low: float | None = None, high: float | None = None
) -> Metric:
    """Build a metric for the number of non-null values outside the bounds."""
    return _build_row_metric(
        "invalid_count",
        column,
        f"count({{value}}) - count_if({_build_validity_predicate(low, high)})",
    )


def minimum(column: str) -> Metric:
    return _build_row_metric("min", column, "min({value})")


def maximum(column: str) -> Metric:
    return _build_row_metric("max", column, "max({value})")


def total(column: str) -> Metric:
    return _build_row_metric("sum", column, "sum({value})")


def average(column: str) -> Metric:
    return _build_row_metric(
        "avg", column, "try_divide(CAST(sum({value}) AS double), count({value}))"
    )


def age_days(column: str) -> Metric:
    """Build a freshness metric: fractional days from the column's latest timestamp to the evaluation timestamp."""
    age = "any_value(_as_of) - CAST(max({value}) AS timestamp_ntz)"
    return _build_row_metric(
        "age_days", column, f"CAST({age} AS decimal(18,6)) / 86400D"
    )


def distinct_count(*columns: str) -> Metric:
    return Metric("distinct_count", columns, "count(*)", per_value=True)


def duplicate_count(*columns: str) -> Metric:
    """Build a metric for the number of values that occur more than once."""
    return Metric("duplicate_count", columns, "count_if(copies > 1)", per_value=True)


def unique_count(*columns: str) -> Metric:
    """Build a metric for the number of values that occur exactly once."""
    return Metric("unique_count", columns, "count_if(copies = 1)", per_value=True)


def uniqueness(*columns: str) -> Metric:
    """Build a metric for the distinct count as a percentage of the non-null count."""
    return Metric(
        "uniqueness", columns, "try_divide(100 * count(*), sum(copies))", per_value=True
    )


def compute_metrics(
    table: DataFrame, metrics: Iterable[Metric], as_of: datetime
) -> dict[Metric, float | None]:
    """Compute the value of each metric, or None where it is undefined.

    All row-level metrics share one scan without shuffling the data. Per-value metrics on the same
    columns share one aggregation, which reads only those columns.
    """
    metrics_by_key: dict[tuple[str, ...], list[Metric]] = {}
    for metric in dict.fromkeys(metrics):
        metrics_by_key.setdefault(
            metric.columns if metric.per_value else (), []
        ).append(metric)
    if not metrics_by_key:
        return {}

    def aggregate_batch(position: int, key: tuple[str, ...]) -> DataFrame:
        if key:
            values = table.selectExpr(
                *(f"{quoted(column)} AS _{index}" for index, column in enumerate(key))
            ).dropna()
            source = values.groupBy(*values.columns).agg(F.expr("count(*) AS copies"))
        else:
            source = table.withColumn("_as_of", timestamp_ntz_literal(as_of))
        agg_exprs = ", ".join(
            f"CAST({metric.aggregate} AS double)" for metric in metrics_by_key[key]
        )
        return source.selectExpr(
            f"{position} AS position", f"array({agg_exprs}) AS numbers"
        )

    results = dict(
        union_all(
            aggregate_batch(position, key)
            for position, key in enumerate(metrics_by_key)
        ).collect()
    )
    return {
        metric: value
        for position, batch in enumerate(metrics_by_key.values())
        for metric, value in zip(batch, results[position])
    }
