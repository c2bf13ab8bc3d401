"""Helpers for applying vectorised Python functions to a DataFrame in size-bounded Arrow batches."""

import ctypes
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from importlib import resources
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks import files
from tillworks.functions.names import quoted

# Intermediate arrays are many times larger than the input text. This size keeps them roughly within the CPU cache.
CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_contexts_with_library = WeakSet()


def _iter_source_files(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors via shared storage, once per SparkContext, so they don't need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("tillworks"), "tillworks"
        ):
            archive.writestr(name, source)
    path = f"{files.resolve_output_folder(spark)}/tillworks-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Spark reuses Python workers, which would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with this library available on the executors, releasing unused memory after each task."""

    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    distribute_library(df.sparkSession)
    return df.mapInArrow(wraps(func)(run_task), schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks with about `size` bytes of `column` each."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(quoted(column)), F.lit(""))


def with_computed_columns(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    computed_ddl: str,
) -> DataFrame:
    """Select the `keep` columns and append those defined by `computed_ddl`, replacing any with the same name.

    `compute` takes one Arrow array per input and returns one per new column. The first input must be string or binary.
    """
    computed_schema = StructType.fromDDL(computed_ddl)
    computed_names = {name.lower() for name in computed_schema.names}
    passthrough_columns = [
        quoted(name) for name in keep if name.lower() not in computed_names
    ]
    schema = StructType(
        df.select(*passthrough_columns).schema.fields + computed_schema.fields
    )
    output_names = schema.names
    n_passthrough = len(passthrough_columns)

    def append_columns(batches: Batches) -> Batches:
        for chunk in split_batches(batches, n_passthrough):
            yield pa.record_batch(
                [
                    *chunk.columns[:n_passthrough],
                    *compute(*chunk.columns[n_passthrough:]),
                ],
                output_names,
            )

    input_df = df.select(*passthrough_columns, *inputs)
    return map_batches(
        input_df.toDF(*(f"c{i}" for i in range(n_passthrough + len(inputs)))),
        append_columns,
        schema,
    )
