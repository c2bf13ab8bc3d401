"""Runner for declarative data tests: filter the input, run the test, store and score failures, apply thresholds."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame

from tillworks.operators.results import create_literal_df
from tillworks.quality.checks import GateFailure, CheckOutcome
from tillworks.quality.thresholds import Threshold, above
from tillworks.session import run_concurrently
from tillworks.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataTest:
    """Definition of a data test on a single table.

    `test` is any function that takes the table and `arguments` and returns the failing rows, so a custom
    test is just a function. `score` is a SQL aggregate over those rows. A score that meets `error_if`
    is an error unless the severity is 'warn'; otherwise a score that meets `warn_if` is a warning.
    """

    name: str
    test: Callable[..., DataFrame]
    arguments: Mapping[str, Any] = field(default_factory=dict)
    where: Column | str = "true"
    score: str = "count(*)"
    severity: str = "error"
    warn_if: Threshold = above(0)
    error_if: Threshold = above(0)

    def __post_init__(self):
        if self.severity not in ("warn", "error"):
            raise ValueError(
                f"severity must be 'warn' or 'error'; got {self.severity!r}"
            )

    @property
    def failures_table(self) -> str:
        return f"failures_{self.name}"

    def outcome(self, score: int) -> str:
        if self.severity == "error" and self.error_if.is_met_by(score):
            return "error"
        return "warn" if self.warn_if.is_met_by(score) else "pass"


class Result(NamedTuple):
    """A test's score (`failures`) and outcome. A test that could not run has an error `message` instead of a score."""

    test_name: str
    failures: int | None
    outcome: str
    message: str | None = None


RESULT_SCHEMA = "test_name string, failures bigint, outcome string, message string"


def run_test(warehouse: Warehouse, table: DataFrame, test: DataTest) -> Result:
    """Run a test, overwrite its `failures_table` with the failing rows, then log and return the result."""
    failures = warehouse.replace(
        test.failures_table, test.test(table.where(test.where), **test.arguments)
    )
    score = failures.selectExpr(f"CAST(coalesce({test.score}, 0) AS bigint)").first()[0]
    outcome = test.outcome(score)
    log.log(
        logging.INFO if outcome == "pass" else logging.WARNING,
        "%s: %s with score %d",
        test.name,
        outcome,
        score,
    )
    return Result(test.name, score, outcome)


def store_results(
    warehouse: Warehouse, name: str, results: Sequence[Result]
) -> DataFrame:
    """Write the results to the `test_results_<name>` table and return it."""
    return warehouse.replace(
        f"test_results_{name}",
        create_literal_df(warehouse.spark, results, RESULT_SCHEMA),
    )


def run_suite(
    warehouse: Warehouse,
    name: str,
    table: DataFrame,
    tests: Sequence[DataTest],
    enforce: bool = False,
) -> DataFrame:
    """Run all tests concurrently, then store and return their results.

    A test that raises is recorded as an 'error' and does not stop the others.
    With `enforce`, any 'error' outcome raises GateFailure after the results are stored.
    """
    if len({test.name.lower() for test in tests}) < len(tests):
        raise ValueError("the tests of a suite need different names")

    def try_run_test(test: DataTest) -> Result:
        try:
            return run_test(warehouse, table, test)
        except Exception as error:
            log.error("%s could not run: %s", test.name, error)
            return Result(test.name, None, "error", str(error))

    results = run_concurrently(
        warehouse.spark, (partial(try_run_test, test) for test in tests)
    )
    results_df = store_results(warehouse, name, results)
    errors = [
        CheckOutcome(name, result.test_name, result.outcome)
        for result in results
        if result.outcome == "error"
    ]
    if enforce and errors:
        raise GateFailure(name, errors)
    return results_df
