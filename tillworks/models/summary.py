"""Single-table aggregation models, which can also be rendered as SQL and stored as views."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.columns import group_by_first_columns


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


@dataclass(frozen=True)
class AggregationSpec:
    """An aggregation that groups by the first `group_by` of `columns` (all by default) and computes `measures`.

    Both map names to SQL expressions: `columns` over the rows matching `where`, and `measures` over `columns`.
    """

    columns: Mapping[str, str]
    group_by: int | None = None
    measures: Mapping[str, str] = field(default_factory=dict)
    where: str = "true"

    @property
    def _keys(self) -> list[str]:
        return list(self.columns)[: self.group_by]

    def __call__(self, source: DataFrame) -> DataFrame:
        projected = source.where(self.where).selectExpr(
            *_alias_expressions(self.columns)
        )
        if not self.measures:
            return projected.select(self._keys).distinct()
        return group_by_first_columns(projected, len(self._keys)).agg(
            *map(F.expr, _alias_expressions(self.measures))
        )

    def sql(self, source: str) -> str:
        subquery = f"SELECT {', '.join(_alias_expressions(self.columns))} FROM {source} WHERE {self.where}"
        ordinals = ", ".join(map(str, range(1, len(self._keys) + 1)))
        return f"SELECT {', '.join([*self._keys, *_alias_expressions(self.measures)])} FROM ({subquery}) GROUP BY {ordinals}"
