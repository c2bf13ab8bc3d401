"""Shuffle many small per-document values as packed arrays. One row per value would take several times the bytes.

Each task packs its output into one row per receiving task. This is only efficient with many values per receiver,
so the fan-out is capped at MAX_RECEIVERS. With more partitions than that, values are routed in two or three hops.
"""

import math
import zlib
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillworks.llm.batches import Batches, map_batches
from tillworks.llm.hashing import Lists

MAX_RECEIVERS = 4096
PACKET_SCHEMA = "receiver int, values binary, doc_ids binary, counts binary"


class DocumentValues(NamedTuple):
    """Parallel arrays of document ids and fixed-width values."""

    doc_ids: np.ndarray
    values: np.ndarray


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column changes value, plus the start and end offsets."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def _delta_encode(numbers: Lists) -> pa.Array:
    """Delta-encode and compress each list. The deltas are mostly small, so they compress well."""
    parts = np.split(numbers.values, numbers.offsets[1:-1])
    return pa.array(
        [zlib.compress(np.diff(part, prepend=0), 1) for part in parts], pa.binary()
    )


def _delta_decode(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [
            np.frombuffer(zlib.decompress(part), np.int64).cumsum()
            for part in packed.to_pylist()
        ]
    )


def _pack(
    doc_values: DocumentValues, receiver_indices: np.ndarray, receivers: np.ndarray
) -> pa.RecordBatch:
    """Build one packet for each of the `receivers` that is assigned values. A document's values stay contiguous."""
    order = np.argsort(receiver_indices, kind="stable")
    receiver_indices = receiver_indices[order]
    doc_ids = doc_values.doc_ids[order]
    packet_offsets = find_run_boundaries(receiver_indices)
    run_offsets = find_run_boundaries(receiver_indices, doc_ids)
    packet_run_offsets = np.searchsorted(run_offsets, packet_offsets)
    return pa.record_batch(
        {
            "receiver": receivers[receiver_indices[packet_offsets[:-1]]].astype(
                np.int32
            ),
            "values": Lists(doc_values.values[order], packet_offsets).to_binary(),
            "doc_ids": _delta_encode(
                Lists(doc_ids[run_offsets[:-1]], packet_run_offsets)
            ),
            "counts": _delta_encode(Lists(np.diff(run_offsets), packet_run_offsets)),
        }
    )


class PackedValues(NamedTuple):
    """A distributed collection of `dtype` values. `read` yields the values in one partition of `rows`."""

    rows: DataFrame
    read: Callable[[Batches], Iterable[DocumentValues]]
    dtype: np.dtype

    def map(
        self, func: Callable[[DocumentValues], DocumentValues], dtype: np.dtype
    ) -> "PackedValues":
        read = self.read
        return PackedValues(self.rows, lambda batches: map(func, read(batches)), dtype)

    def to_rows(
        self, func: Callable[[DocumentValues], pa.RecordBatch], schema: str
    ) -> DataFrame:
        read = self.read
        return map_batches(self.rows, lambda batches: map(func, read(batches)), schema)

    def shuffled(
        self, hash_func: Callable[[DocumentValues], np.ndarray], min_partitions: int
    ) -> "PackedValues":
        """Repartition by a uniform 64-bit hash into at least `min_partitions` partitions, each read as one chunk."""
        num_hops = max(1, math.ceil(math.log(min_partitions, MAX_RECEIVERS)))
        radix = math.ceil(min_partitions ** (1 / num_hops))
        result = self
        for hop in range(num_hops):
            result = result._hop(hash_func, radix**num_hops, radix, radix**hop)
        return result

    def _hop(
        self,
        hash_func: Callable[[DocumentValues], np.ndarray],
        num_partitions: int,
        radix: int,
        stride: int,
    ) -> "PackedValues":
        """Route each value to the sender's partition id with one base-`radix` digit replaced by its destination's."""
        read, dtype = self.read, self.dtype

        def send(batches: Batches) -> Batches:
            sender = (
                TaskContext.get().partitionId()
                * (radix if stride == 1 else 1)
                % num_partitions
            )
            receivers = sender + stride * (np.arange(radix) - sender // stride % radix)
            for doc_values in filter(
                lambda doc_values: len(doc_values.values), read(batches)
            ):
                digits = (
                    ((hash_func(doc_values) >> 32) * num_partitions >> 32)
                    // stride
                    % radix
                )
                yield _pack(doc_values, digits.astype(np.uint16), receivers)

        def receive(batches: Batches) -> Iterable[DocumentValues]:
            if received := list(batches):
                packets = pa.Table.from_batches(received)
                doc_ids = np.repeat(
                    _delta_decode(packets["doc_ids"]), _delta_decode(packets["counts"])
                )
                yield DocumentValues(
                    doc_ids,
                    Lists.from_binary(packets["values"].combine_chunks(), dtype).values,
                )

        return PackedValues(
            map_batches(self.rows, send, PACKET_SCHEMA).repartitionById(
                num_partitions, "receiver"
            ),
            receive,
            dtype,
        )
