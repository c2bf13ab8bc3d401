"""Materialization of intermediate DataFrames in shared storage, to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks import files
from tillworks.session import default_setting, get_checkpoint_dir

# Arrow batches sent to Python use off-heap memory, with one copy in the JVM and one in the Python worker.
ARROW_BATCH_BYTES = 16 << 20

Materializer = Callable[[DataFrame], DataFrame]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def stored(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Write `rows` as Parquet to a new directory under `parent` (default: shared storage) and read them back."""
    spark = rows.sparkSession
    path = (
        f"{parent}/{uuid.uuid4().hex}" if parent else files.resolve_output_folder(spark)
    )
    batch_limit = default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    with eager_shuffle_cleanup(spark), batch_limit:
        rows.write.parquet(path, compression="zstd")
    return files.read_parquet(spark, rows.schema, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a version of `stored` whose tables are deleted when the context exits."""
    with files.staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        yield partial(stored, parent=staging_dir)
