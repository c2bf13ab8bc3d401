"""Streaming upserts that maintain per-key state and running totals over that state.

Updates can arrive arbitrarily late and must still be applied, so no watermark could safely evict a key
from Spark's state store. State is stored in a `LiveTable` instead, where it can grow without bound.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.session import cached
from tillworks.streaming.table import LiveTable


@dataclass(frozen=True)
class KeyedState:
    """Per-key state. `reduce` returns one row per key and must be insensitive to row order and duplicates."""

    table: LiveTable
    reduce: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningTotals:
    """Incrementally maintained sums over the state, grouped by the keys of `table`.

    `contributions` maps state rows to grouping keys and measures. The first measure is the row count,
    and a group is deleted when it reaches zero. `derived` columns are SQL expressions over the sums.
    """

    table: LiveTable
    contributions: Callable[[DataFrame], DataFrame]
    derived: Mapping[str, str] = field(default_factory=dict)

    def correct(
        self, batch_id: int, old_state: DataFrame, new_state: DataFrame
    ) -> None:
        """Update the totals by retracting the contributions of `old_state` and adding those of `new_state`."""
        retractions = self.contributions(old_state).withColumns(
            {name: -F.col(name) for name in self._measures}
        )
        self.table.merge(
            batch_id,
            self.contributions(new_state).unionByName(retractions),
            self._summed,
        )

    @property
    def _measures(self) -> list[str]:
        return [
            name
            for name in self.table.schema.names
            if name not in (*self.table.keys, *self.derived)
        ]

    def _summed(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).cast(self.table.schema[name].dataType).alias(name)
            for name in self._measures
        )
        aggregated = (
            df.groupBy(*self.table.keys)
            .agg(*sum_exprs)
            .where(F.col(self._measures[0]) > 0)
        )
        return aggregated.withColumns(
            {name: F.expr(expr) for name, expr in self.derived.items()}
        )


def build_upsert_writer(
    stream: DataFrame, state: KeyedState, totals: RunningTotals | None = None
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch into the state and incrementally updates the totals."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(state.reduce(batch_df)) as incoming:
            # Update totals first: if the batch is retried, they must be computed from the pre-batch state.
            if totals:
                with cached(state.table.rows_like(incoming)) as old_state:
                    totals.correct(
                        batch_id,
                        old_state,
                        state.reduce(incoming.unionByName(old_state)),
                    )
            state.table.merge(batch_id, incoming, state.reduce)

    return stream.writeStream.foreachBatch(upsert_batch)


def run_streams(
    output_dir: str, trigger_interval: str | None = None, **writers: DataStreamWriter
) -> None:
    """Run named streams over all available input, or continuously if `trigger_interval` (e.g. '5 minutes') is set.

    Checkpoints are stored under `output_dir`, so they are retained or deleted together with the output data.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{output_dir}/checkpoints/{name}"
                )
            )
        # Poll each query in turn so that a failure in any of them is raised promptly.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
