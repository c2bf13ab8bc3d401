"""Metric and schema checks, and a runner that applies them as a quality gate between job stages."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillworks.functions.dates import utc_now
from tillworks.functions.names import type_family
from tillworks.operators.results import create_literal_df
from tillworks.quality.metrics import Metric, compute_metrics
from tillworks.quality.thresholds import Threshold
from tillworks.session import run_concurrently
from tillworks.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MetricCheck:
    """A check that passes if its metric meets `passes`, warns if it only meets `warns`, and fails otherwise.

    A null metric fails. Only `headline` checks appear in the gate's summary, but all are stored and enforced.
    """

    metric: Metric
    passes: Threshold
    name: str | None = None
    warns: Threshold | None = None
    headline: bool = True

    def outcome(self, observed: float | None) -> str:
        if observed is None:
            return "fail"
        if self.passes.is_met_by(observed):
            return "pass"
        return "warn" if self.warns and self.warns.is_met_by(observed) else "fail"


@dataclass(frozen=True)
class RequiredColumn:
    """A schema check that a column exists (case-insensitive) and matches the type `family`, if given."""

    column: str
    family: str | None = None
    severity: str = "fail"


class CheckOutcome(NamedTuple):
    """The result of one check: 'pass', 'warn', 'fail', or 'error' if it couldn't be evaluated."""

    model: str
    check_name: str
    outcome: str
    column_name: str | None = None
    observed: float | None = None
    expected: str | None = None
    severity: str = "fail"
    headline: bool = False
    message: str | None = None


OUTCOME_SCHEMA = (
    "model string, check_name string, outcome string, column_name string,"
    " observed double, expected string, severity string, headline boolean, message string"
)
QualityGate = Mapping[str, Sequence[MetricCheck | RequiredColumn]]


class GateFailure(Exception):
    """Raised when an enforced gate has a warning, failure or error, after its outcomes have been stored."""

    def __init__(self, gate: str, outcomes: Sequence[CheckOutcome]):
        summary = "; ".join(
            f"{o.model}.{o.column_name or '*'} {o.check_name}: {o.outcome}"
            for o in outcomes
        )
        super().__init__(f"the {gate} gate stopped the run: {summary}")
        self.outcomes = list(outcomes)


def _evaluate_metric_checks(
    name: str, table: DataFrame, checks: Sequence[MetricCheck], as_of: datetime
) -> list[CheckOutcome]:
    def build_outcome(check: MetricCheck, outcome: str, **details) -> CheckOutcome:
        label = check.name or check.metric.name
        columns = ", ".join(check.metric.columns) or None
        return CheckOutcome(
            name,
            label,
            outcome,
            columns,
            expected=str(check.passes),
            headline=check.headline,
            **details,
        )

    try:
        values = compute_metrics(table, (check.metric for check in checks), as_of)
    except AnalysisException as error:
        if len(checks) == 1:
            return [
                build_outcome(checks[0], "error", message=str(error).splitlines()[0])
            ]
        # A check references a missing or incompatible column. Bisect to isolate it and still evaluate the rest.
        halves = checks[: len(checks) // 2], checks[len(checks) // 2 :]
        return [
            outcome
            for half in halves
            for outcome in _evaluate_metric_checks(name, table, half, as_of)
        ]
    return [
        build_outcome(
            check, check.outcome(values[check.metric]), observed=values[check.metric]
        )
        for check in checks
    ]


def run_table_checks(
    name: str,
    table: DataFrame | None,
    checks: Sequence[MetricCheck | RequiredColumn],
    as_of: datetime | None = None,
) -> list[CheckOutcome]:
    """Return the 'table_exists' outcome, followed by the outcomes of the schema and metric checks.

    If the table is missing, all required columns count as missing and metric checks are skipped.
    """
    outcomes = [CheckOutcome(name, "table_exists", "fail" if table is None else "pass")]
    families = (
        {}
        if table is None
        else {field.name.lower(): type_family(field.dataType) for field in table.schema}
    )
    for required in (check for check in checks if isinstance(check, RequiredColumn)):
        family = families.get(required.column.lower())
        outcome = (
            "pass"
            if family and required.family in (None, family)
            else required.severity
        )
        details = {"expected": required.family, "severity": required.severity}
        outcomes.append(
            CheckOutcome(name, "required_column", outcome, required.column, **details)
        )
    if table is None:
        return outcomes
    metric_checks = [check for check in checks if isinstance(check, MetricCheck)]
    return outcomes + _evaluate_metric_checks(
        name, table, metric_checks, as_of or utc_now()
    )


def run_gate(
    warehouse: Warehouse,
    name: str,
    gate: QualityGate,
    as_of: datetime | None = None,
    enforce: bool = False,
    find_table: Callable[[str], DataFrame | None] | None = None,
) -> DataFrame:
    """Check a gate's tables concurrently, write the outcomes to table `gate_<name>` and return them.

    Tables are read from the warehouse unless `find_table` is given. With `enforce`, any outcome
    other than 'pass' raises GateFailure.
    """
    find_table = find_table or warehouse.table

    def check_table(table_name: str) -> list[CheckOutcome]:
        return run_table_checks(
            table_name, find_table(table_name), gate[table_name], as_of
        )

    outcomes_per_table = run_concurrently(
        warehouse.spark, (partial(check_table, table_name) for table_name in gate)
    )
    outcomes = [
        outcome for table_outcomes in outcomes_per_table for outcome in table_outcomes
    ]
    outcomes_df = warehouse.replace(
        f"gate_{name}", create_literal_df(warehouse.spark, outcomes, OUTCOME_SCHEMA)
    )
    log.info(
        "the %s gate's outcomes: %s",
        name,
        dict(Counter(result.outcome for result in outcomes)),
    )
    if enforce and (
        blocking_outcomes := [result for result in outcomes if result.outcome != "pass"]
    ):
        raise GateFailure(name, blocking_outcomes)
    return outcomes_df
