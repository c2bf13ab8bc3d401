"""Word shingle sets and shingle document frequencies.

Each shingle is represented by a 64-bit hash. A corpus has about as many shingles as words, so they are shuffled in
packed arrays: first by shingle to count them, then by document to regroup those that occur more than once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import CHUNK_BYTES, Batches, split_batches, map_batches
from tillworks.llm.hashing import (
    GOLDEN_RATIO_64,
    Lists,
    hash_lists,
    hash_words,
    mix,
    lengths_to_offsets,
    positions_within_segments,
)
from tillworks.llm.packed_shuffle import (
    DocumentValues,
    PackedValues,
    find_run_boundaries,
)

IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# A shingle found in at least this many documents of one chunk is reported as a hot key candidate.
HOT_SHINGLE_CHUNK_THRESHOLD = 4
# Broadcast at most this many of the most frequent candidates. All other shingles are hash-partitioned and counted.
MAX_HOT_SHINGLES = 1 << 19
# Target number of shingles that one task counts at a time.
SHINGLES_PER_TASK = 1 << 20
PACKET_TEXT_BYTES = 8 * CHUNK_BYTES

SHARED_SHINGLE_DTYPE = np.dtype([("shingle", "<u8"), ("frequency", "<u4")])


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Lists:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    A text shorter than `shingle_size` words produces one shingle, or none if it has no words.
    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = hash_words(pc.ascii_lower(texts), IS_WORD_BYTE)
    counts = np.maximum(words.lengths - shingle_size + 1, np.minimum(words.lengths, 1))
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_size), 0)
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(window_hashes)]
        )
        window_hashes ^= window_hashes >> 29
    text_offsets = words.offsets[:-1] + shingle_size * np.arange(len(counts))
    return Lists(
        mix(
            window_hashes[
                np.repeat(text_offsets, counts) + positions_within_segments(counts)
            ]
        ),
        lengths_to_offsets(counts),
    ).distinct()


def summarize_shingle_sets(docs_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return each document's `n_shingles` and a 128-bit `digest` of its shingle set.

    The same pass emits hot key candidates as rows with a null `doc_id`, a `shingle` and its `count` within a chunk.
    """

    def summarize_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            sets = compute_shingle_sets(chunk["text"], shingle_size)
            digests = np.column_stack(
                [hash_lists(sets), hash_lists(sets._replace(values=mix(sets.values)))]
            )
            is_first_occurrence = np.isin(
                np.arange(len(chunk)), np.unique(digests[:, 0], return_index=True)[1]
            )
            shingles, counts = np.unique(
                sets.values[np.repeat(is_first_occurrence, sets.lengths)],
                return_counts=True,
            )
            is_hot = counts >= HOT_SHINGLE_CHUNK_THRESHOLD
            packed_digests = Lists(
                digests.ravel(), 2 * np.arange(len(chunk) + 1)
            ).to_binary()
            doc_summaries = pa.table(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.lengths,
                    "digest": packed_digests,
                }
            )
            hot_candidates = pa.table(
                {"shingle": shingles[is_hot].view(np.int64), "count": counts[is_hot]}
            )
            yield from pa.concat_tables(
                [doc_summaries, hot_candidates], promote_options="default"
            ).to_batches()

    return map_batches(
        docs_df,
        summarize_batches,
        "doc_id bigint, n_shingles bigint, digest binary, shingle bigint, count bigint",
    )


def find_hot_shingles(summary_df: DataFrame) -> np.ndarray:
    """Return the top hot key candidates from `summarize_shingle_sets`, each with a lower bound on its frequency."""
    totals_df = (
        summary_df.where("doc_id IS NULL")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    # Bucket counts by power of two and take whole buckets from the highest down, which avoids a sort.
    count_bucket = F.length(F.bin("count"))
    bucket_sizes = dict(totals_df.groupBy(count_bucket).count().collect())
    top_buckets = [
        cutoff
        for cutoff in bucket_sizes
        if sum(n for bucket, n in bucket_sizes.items() if bucket >= cutoff)
        <= MAX_HOT_SHINGLES
    ]
    hot_table = totals_df.where(count_bucket.isin(top_buckets)).toArrow()
    hot_shingles = np.empty(len(hot_table), SHARED_SHINGLE_DTYPE)
    hot_shingles["shingle"] = hot_table["shingle"].to_numpy().view(np.uint64)
    hot_shingles["frequency"] = np.minimum(
        hot_table["count"].to_numpy(), np.iinfo(np.uint32).max
    )
    return hot_shingles


def _lookup_frequencies(shingles: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return each shingle's frequency from its first `SHARED_SHINGLE_DTYPE` record in `lookup_table`, or 0 if absent."""
    indices = (
        pc.index_in(shingles, pa.array(lookup_table["shingle"].copy()))
        .fill_null(len(lookup_table))
        .to_numpy()
    )
    return np.append(lookup_table["frequency"], np.uint32(0)).take(indices)


def _extract_doc_shingles(chunk: pa.RecordBatch, shingle_size: int) -> DocumentValues:
    parts = [
        compute_shingle_sets(part["text"], shingle_size)
        for part in split_batches([chunk], "text")
    ]
    doc_ids = np.repeat(
        chunk["doc_id"].to_numpy(), np.concatenate([part.lengths for part in parts])
    )
    return DocumentValues(doc_ids, np.concatenate([part.values for part in parts]))


def _document_partition_keys(owned: DocumentValues) -> np.ndarray:
    return mix(owned.doc_ids.view(np.uint64))


def _shingle_partition_keys(
    owned: DocumentValues, hot_shingles: np.ndarray
) -> np.ndarray:
    """Return shingle partition keys. Hot shingles need no counting, so they are salted by document id to avoid skew."""
    hashes = owned.values.copy()
    is_hot = _lookup_frequencies(owned.values, hot_shingles) > 0
    hashes[is_hot] = mix(hashes[is_hot] + owned.doc_ids[is_hot].view(np.uint64))
    return hashes


def _filter_repeated_shingles(
    owned: DocumentValues, hot_shingles: np.ndarray
) -> DocumentValues:
    """Keep occurrences of repeated or hot shingles and attach their frequencies.

    `owned` must contain every occurrence of each non-hot shingle it includes.
    """
    sorted_shingles = np.sort(owned.values)
    repeated, duplicate_counts = np.unique(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]],
        return_counts=True,
    )
    local_counts = np.rec.fromarrays(
        [repeated, duplicate_counts + 1], dtype=SHARED_SHINGLE_DTYPE
    )
    frequencies = _lookup_frequencies(
        owned.values, np.concatenate([hot_shingles, local_counts])
    )
    shared_indices = np.flatnonzero(frequencies)
    return DocumentValues(
        owned.doc_ids[shared_indices],
        np.rec.fromarrays(
            [owned.values[shared_indices], frequencies[shared_indices]],
            dtype=SHARED_SHINGLE_DTYPE,
        ),
    )


def _group_by_document(owned: DocumentValues) -> pa.RecordBatch:
    order = np.argsort(owned.doc_ids)
    doc_ids = owned.doc_ids[order]
    boundaries = find_run_boundaries(doc_ids)
    return pa.record_batch(
        {
            "doc_id": doc_ids[boundaries[:-1]],
            "shared": Lists(owned.values[order], boundaries).to_binary(),
        }
    )


def find_shared_shingles(
    docs_df: DataFrame, shingle_size: int, total_shingles: int, hot_shingles: np.ndarray
) -> DataFrame:
    """Return the shingles each document shares with other documents, as packed `SHARED_SHINGLE_DTYPE` records.

    Documents with no shared shingles are omitted. `total_shingles` is the shingle count across all documents.
    A shingle has the same reported frequency in every document that contains it.
    """
    sc = docs_df.sparkSession.sparkContext
    num_partitions = total_shingles // SHINGLES_PER_TASK + sc.defaultParallelism
    hot_broadcast = sc.broadcast(hot_shingles)

    def extract_shingles(batches: Batches) -> Iterator[DocumentValues]:
        return (
            _extract_doc_shingles(chunk, shingle_size)
            for chunk in split_batches(batches, "text", PACKET_TEXT_BYTES)
        )

    return (
        PackedValues(docs_df, extract_shingles, np.dtype(np.uint64))
        .shuffled(
            lambda owned: _shingle_partition_keys(owned, hot_broadcast.value),
            num_partitions,
        )
        .map(
            lambda owned: _filter_repeated_shingles(owned, hot_broadcast.value),
            SHARED_SHINGLE_DTYPE,
        )
        .shuffled(_document_partition_keys, num_partitions)
        .to_rows(_group_by_document, "doc_id bigint, shared binary")
    )
