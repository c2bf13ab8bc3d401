"""Numeric thresholds for check metrics and data test scores."""

import operator
from dataclasses import dataclass

COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "=": operator.eq,
    "<=": operator.le,
    "<": operator.lt,
}


@dataclass(frozen=True)
class Threshold:
    comparison: str
    limit: float

    def is_met_by(self, value: float) -> bool:
        return COMPARISONS[self.comparison](value, self.limit)

    def __str__(self) -> str:
        return f"{self.comparison} {self.limit}"


def above(limit: float) -> Threshold:
    return Threshold(">", limit)


def at_least(limit: float) -> Threshold:
    return Threshold(">=", limit)


def exactly(limit: float) -> Threshold:
    return Threshold("=", limit)


def at_most(limit: float) -> Threshold:
    return Threshold("<=", limit)


def below(limit: float) -> Threshold:
    return Threshold("<", limit)
