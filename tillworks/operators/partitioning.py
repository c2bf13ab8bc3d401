"""Partitioning helpers for workloads whose cost isn't proportional to data size.

Spark sizes tasks by bytes, so a small table gets a single task even if each row is expensive to
parse or opens its own file. Large tables are left to Spark.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillworks.session import default_setting

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
# Minimum compressed input size that justifies the startup overhead of another task.
MIN_BYTES_PER_TASK = 128 << 10
# Maximum size one task can write without becoming a straggler, even if all rows share an output partition.
ONE_TASK_BYTES = 64 << 20
# Each open file has its own buffers. At this limit, a task sorts its remaining rows by output partition.
MAX_OPEN_FILES = 25


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without reading any data."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def repartition_for_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan if its input splits would leave most cores idle."""
    size_bytes = estimate_size_bytes(scan_df)
    num_splits = 1 + size_bytes // MIN_SPLIT_BYTES
    num_tasks = min(get_default_parallelism(scan_df), size_bytes // MIN_BYTES_PER_TASK)
    return scan_df.repartition(num_tasks) if num_tasks >= 2 * num_splits else scan_df


def clustered(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by `columns` so that a partitioned write produces few files.

    Rebalancing splits a skewed key across many tasks. It would also coalesce all output partitions of
    a small table into one task, so small tables are repartitioned across the cores instead.
    """
    if not rows.isStreaming and estimate_size_bytes(rows) <= ONE_TASK_BYTES:
        return rows.repartition(
            get_default_parallelism(rows) if columns else 1, *columns
        )
    return rows.hint("rebalance", *columns)


@contextmanager
def writing_by(
    rows: DataFrame, columns: Sequence[str], few_folders: bool = False
) -> Iterator[DataFrame]:
    """Yield a DataFrame for a partitioned write inside the block, clustered by `columns` by default.

    With `few_folders`, each task instead keeps one file open per output partition, avoiding a shuffle and sort.
    """
    if few_folders:
        with default_setting(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            MAX_OPEN_FILES,
        ):
            yield rows
    else:
        yield clustered(rows, columns)
