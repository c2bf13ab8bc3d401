"""Distributed lag and lead over arbitrarily large groups.

A plain window sends a whole group to one task, or the whole table if there are no groups. Here the
data is range-partitioned into slices at sampled boundary keys. Each boundary key is replicated to
both adjacent slices, so consecutive keys always share a slice and no merge step is needed.
The choice of boundaries affects only load balancing, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.names import quoted
from tillworks.operators.partitioning import get_default_parallelism

# Slices vary in size, so each task gets several. A single task selects the boundaries, which limits their number.
SLICES_PER_TASK = 16
MAX_SLICES = 8192


def _get_boundary_count(df: DataFrame) -> int:
    task_count = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        get_default_parallelism(df),
    )
    return min(SLICES_PER_TASK * task_count, MAX_SLICES) - 1


def _with_range_slice(df: DataFrame, key: Column, boundary_count: int) -> DataFrame:
    """Add `_slice` (the number of boundaries below the key) and `_on_cut` (whether the key is a boundary)."""
    # Hashing every column keeps this branch's aggregation identical to the main one, so Spark reuses the shuffle.
    sample = df.orderBy(F.xxhash64(*map(quoted, df.columns))).limit(boundary_count)
    boundaries = sample.select(F.sort_array(F.collect_list(key))).scalar()

    # Binary search. The boundaries stay in a scalar subquery, since a column would copy them into every row.
    sliced = df.withColumn("_slice", F.lit(0))
    slice_index = F.col("_slice")
    for bit in reversed(range(boundary_count.bit_length())):
        probe = slice_index + (1 << bit)
        sliced = sliced.withColumn(
            "_slice",
            F.when(F.try_element_at(boundaries, probe) < key, probe).otherwise(
                slice_index
            ),
        )
    return sliced.withColumn("_on_cut", F.get(boundaries, slice_index).eqNullSafe(key))


def distinct_with_neighbour(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    side: str = "previous",
) -> DataFrame:
    """Return one row per distinct combination of the group and order columns, with its count and neighbour.

    `copies` is the row count. `neighbour` is a struct of the order columns of the 'previous' or 'next'
    distinct combination in the group (ascending, nulls first), or null if there is none.
    """
    if side not in ("previous", "next"):
        raise ValueError(f"side must be 'previous' or 'next'; got {side!r}")
    group_columns = [quoted(name) for name in group_by]
    order_columns = [quoted(name) for name in order_by]
    value_counts = df.groupBy(*group_columns, *order_columns).agg(
        F.count("*").alias("copies")
    )
    sliced = _with_range_slice(
        value_counts, F.struct(*group_columns, *order_columns), _get_boundary_count(df)
    )
    replicated = sliced.selectExpr(
        "*", "explode(if(_on_cut, array(0, 1), array(0))) AS _shift"
    )

    # A boundary key ends one slice and starts the next; keep the copy whose slice contains the requested neighbour.
    offset_fn, shift_to_keep = (F.lag, 0) if side == "previous" else (F.lead, 1)
    window = Window.partitionBy(F.expr("_slice + _shift"), *group_columns).orderBy(
        *order_columns
    )
    return (
        replicated.withColumn(
            "neighbour", offset_fn(F.struct(*order_columns)).over(window)
        )
        .where(f"NOT _on_cut OR _shift = {shift_to_keep}")
        .drop("_slice", "_on_cut", "_shift")
    )
