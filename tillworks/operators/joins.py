"""Join helpers that handle skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.names import quoted
from tillworks.session import checkpoint_dataframe

MAX_BROADCAST_KEYS = 5_000_000
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_few(keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Count a materialised table of fixed-width keys and add a broadcast hint if it has at most `max_rows` rows.

    Deciding before the join avoids a shuffle of the other side, which Spark would otherwise start immediately.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a table expected to be small and add a broadcast hint if its size as JSON is under the limit.

    This avoids shuffling on a low-cardinality join key, which would send all rows for a value to one task.
    """
    checkpointed = checkpoint_dataframe(table)
    size_bytes = (
        checkpointed.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return (
        F.broadcast(checkpointed) if size_bytes < MAX_BROADCAST_BYTES else checkpointed
    )


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, using null-safe equality.

    No broadcast is forced. Adaptive query execution broadcasts the lookup table if it is small, and
    otherwise splits skewed partitions. It can't split a plain join to an aggregate on the aggregate's
    grouping keys; the null-safe comparison gives each side the new shuffle that splitting requires.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    conditions = (
        F.expr(f"{quoted(key)} <=> {alias}") for key, alias in key_aliases.items()
    )
    return df.join(
        table.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    ).drop(*key_aliases.values())
