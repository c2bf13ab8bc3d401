"""Exact deduplication using an extendible hash index on shared storage.

The index stores each distinct text once under a 64-bit hash key, with its maximum `doc_id` and row count.
A bucket is a key range, stored as a Parquet directory and written by a single task. Hash collisions are
resolved by chaining and bytewise comparison, so matches never rely on the hash alone. An insert splits buckets
that would overflow, rewrites only the affected buckets, then commits the hash directory atomically, so an
interrupted insert leaves the index unchanged.
"""

import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks import files
from tillworks.functions.names import quoted
from tillworks.llm.batches import (
    CHUNK_BYTES,
    Batches,
    split_batches,
    map_batches,
    text_or_empty,
)
from tillworks.llm.corpus import select_id_and_text, unique_column_name, row_tiebreaker
from tillworks.llm.hash_directory import MAX_DEPTH, Bucket, Directory
from tillworks.llm.hashing import positions_within_segments
from tillworks.llm.scratch import eager_shuffle_cleanup, stored, temporary_tables
from tillworks.operators.joins import broadcast_if_few, join_lookup
from tillworks.session import get_checkpoint_dir

BUCKET_BYTES = 32 << 20
INITIAL_DEPTH = 3
# Per-entry overhead, excluding the text.
ENTRY_BYTES = 32
# Each task buffers this many bytes of its most frequent texts until it finishes, so it shuffles a hot text only once.
BUFFER_BYTES = 1 << 20

COUNTS_SCHEMA = "key bigint, text string, keep_id bigint, group_size bigint"
ENTRIES_SCHEMA = f"{COUNTS_SCHEMA}, link bigint, chain_length bigint"
COUNTS_COLUMNS = ["key", "text", "keep_id", "group_size"]


def _merge_duplicates(tallies: pa.Table) -> pa.Table:
    """Aggregate partial counts into one row per key and distinct text, comparing texts bytewise."""
    merged = tallies.group_by(["key", "text"], use_threads=False).aggregate(
        [("keep_id", "max"), ("group_size", "sum")]
    )
    return merged.select(
        ["key", "text", "keep_id_max", "group_size_sum"]
    ).rename_columns(COUNTS_COLUMNS)


def _concat_tables(*tables: pa.Table | None) -> pa.Table:
    return pa.concat_tables(
        [table for table in tables if table is not None], promote_options="default"
    )


def _map_side_combine(batches: Batches) -> Batches:
    """Pre-aggregate duplicates within each task before the shuffle."""
    buffered = None
    for chunk in split_batches(batches, "text", 8 * CHUNK_BYTES):
        merged = _merge_duplicates(_concat_tables(buffered, pa.table(chunk))).sort_by(
            [("group_size", "descending")]
        )
        n_buffered = max(
            1,
            np.searchsorted(
                np.cumsum(pc.binary_length(merged["text"]).to_numpy()), BUFFER_BYTES
            ),
        )
        buffered = merged.take(np.arange(n_buffered))
        yield from merged.slice(n_buffered).to_batches()
    yield from buffered.to_batches() if buffered else ()


def _build_collision_chains(tallies: pa.Table) -> pa.Table:
    """Build one entry per distinct text from complete key groups. `link` is its position in the collision chain."""
    merged = _merge_duplicates(tallies).sort_by(
        [("key", "ascending"), ("text", "ascending")]
    )
    _, chain_lengths = np.unique(merged["key"].to_numpy(), return_counts=True)
    entries = merged.append_column(
        "link", pa.array(positions_within_segments(chain_lengths))
    )
    return entries.append_column(
        "chain_length", pa.array(np.repeat(chain_lengths, chain_lengths))
    )


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.Table]:
    """Rebatch a key-sorted stream so that no key spans batches. Hot keys are aggregated incrementally."""
    pending = None
    for chunk in split_batches(batches, "text", 4 * CHUNK_BYTES):
        counts = _concat_tables(pending, pa.table(chunk))
        last_key_start = np.searchsorted(
            counts["key"].to_numpy(), chunk["key"][-1].as_py()
        )
        pending = _merge_duplicates(counts.slice(last_key_start))
        if last_key_start:
            yield counts.slice(0, last_key_start)
    if pending:
        yield pending


def _key_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth).alias("prefix")


class HashIndex:
    """Extendible hash index stored at `path`, empty until the first insert. Concurrent writers are not supported.

    Null text is treated as empty, with no other normalisation. Reducing `key_bits` only lengthens collision chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 64,
    ):
        self._spark = spark
        self._path = path
        self._bucket_bytes = bucket_bytes
        metadata = files.read_latest_metadata(spark, f"{path}/directory")
        self._key_bits = metadata.get("key_bits", key_bits)
        initial_buckets = [
            (prefix, INITIAL_DEPTH) for prefix in range(1 << INITIAL_DEPTH)
        ]
        self.directory = Directory(
            [Bucket(*bucket) for bucket in metadata.get("buckets", initial_buckets)]
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        return select_id_and_text(docs).withColumn(
            "key", F.shiftleft(F.xxhash64("text"), 64 - self._key_bits)
        )

    def entries(self, bucket_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the entries of the given buckets, or of all buckets by default."""
        buckets = self.directory.buckets
        selected = {
            bucket_id: buckets[bucket_id]
            for bucket_id in (range(len(buckets)) if bucket_ids is None else bucket_ids)
        }
        paths = (
            f"{self._path}/{b.generation}/bucket={bucket_id}"
            for bucket_id, b in selected.items()
            if b.generation
        )
        return files.read_parquet(self._spark, ENTRIES_SCHEMA, *paths)

    def _loads(self, sizes: DataFrame, depth: int) -> np.ndarray:
        """Return the total size in bytes for each key prefix of `depth` bits."""
        totals = (
            sizes.groupBy(_key_prefix(depth)).agg(F.sum("size").alias("size")).toArrow()
        )
        bytes_per_prefix = np.zeros(1 << depth, np.int64)
        bytes_per_prefix[totals["prefix"].to_numpy()] = totals["size"].to_numpy()
        return bytes_per_prefix

    def _plan(self, keyed_docs: DataFrame) -> tuple[Directory, list[int], DataFrame]:
        """Plan an insert, returning the new directory, the bucket ids to write and the existing entries to merge in."""
        entry_size = (F.octet_length("text") + ENTRY_BYTES).alias("size")
        with temporary_tables(self._spark) as materialize:
            sizes = materialize(keyed_docs.select("key", entry_size).distinct())
            affected_buckets = np.unique(
                self.directory.entries[self._loads(sizes, self.directory.depth) > 0]
            )
            existing_counts = self.entries(affected_buckets).select(COUNTS_COLUMNS)
            if existing_counts.inputFiles():
                sizes = materialize(
                    sizes.union(existing_counts.select("key", entry_size)).distinct()
                )
            # Keys are uniformly distributed, so two bits more than the largest directory entry needs cover every split.
            max_prefix_bytes = int(self._loads(sizes, self.directory.depth).max())
            depth = min(
                MAX_DEPTH,
                self.directory.depth
                + (max_prefix_bytes // self._bucket_bytes).bit_length()
                + 2,
            )
            new_directory = Directory(self.directory.buckets)
            return (
                new_directory,
                new_directory.split_overfull(
                    self._loads(sizes, depth), self._bucket_bytes
                ),
                existing_counts,
            )

    def insert(self, docs: DataFrame) -> None:
        """Insert all rows of `docs`. Not idempotent: reinserted rows are counted again."""
        keyed_docs = self._keyed(docs)
        new_directory, dirty_buckets, existing_counts = self._plan(keyed_docs)
        if not dirty_buckets:
            return
        depth = new_directory.depth
        prefixes = np.flatnonzero(np.isin(new_directory.entries, dirty_buckets))
        partition_lookup = pa.table(
            {
                "prefix": prefixes,
                "owner": np.searchsorted(
                    dirty_buckets, new_directory.entries[prefixes]
                ),
            }
        )
        prefix_to_bucket = self._spark.sparkContext.broadcast(new_directory.entries)

        def build_bucket_entries(batches: Batches) -> Batches:
            for entries in map(_build_collision_chains, _rebatch_by_key(batches)):
                bucket_ids = prefix_to_bucket.value[
                    entries["key"].to_numpy().view(np.uint64) >> (64 - depth)
                ]
                yield from entries.append_column(
                    "bucket", pa.array(bucket_ids)
                ).to_batches()

        new_counts = map_batches(
            keyed_docs.selectExpr(
                "key", "text", "doc_id AS keep_id", "1L AS group_size"
            ),
            _map_side_combine,
            COUNTS_SCHEMA,
        )
        counts = new_counts.union(existing_counts).select("*", _key_prefix(depth))
        with_partition_id = counts.join(
            F.broadcast(self._spark.createDataFrame(partition_lookup)), "prefix"
        )
        partitioned = with_partition_id.repartitionById(
            len(dirty_buckets), F.col("owner").cast("int")
        ).sortWithinPartitions("key")
        entries = map_batches(
            partitioned.select(COUNTS_COLUMNS),
            build_bucket_entries,
            f"{ENTRIES_SCHEMA}, bucket int",
        )
        generation = uuid.uuid4().hex
        with eager_shuffle_cleanup(self._spark):
            entries.write.parquet(
                f"{self._path}/{generation}", partitionBy="bucket", compression="zstd"
            )
        for bucket_id in dirty_buckets:
            new_directory.buckets[bucket_id] = new_directory.buckets[
                bucket_id
            ]._replace(generation=generation)
        metadata = {"key_bits": self._key_bits, "buckets": new_directory.buckets}
        files.publish_note(self._spark, f"{self._path}/directory", metadata)
        self.directory = new_directory

    def resolve(self, docs: DataFrame) -> DataFrame:
        """Look up previously inserted rows, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

        Texts were compared bytewise on insert, so a key with a single entry is enough to match. Texts are
        shuffled again only for colliding keys, to be compared with each entry in the collision chain.
        """
        entries = self.entries()
        single_entries = entries.where("chain_length = 1")
        chained_entries = entries.where("chain_length > 1")
        colliding_keys = broadcast_if_few(
            chained_entries.where("link = 0").selectExpr("key", "true AS collides")
        )
        keyed_docs = self._keyed(docs).join(colliding_keys, "key", "left")
        probes = keyed_docs.selectExpr(
            "doc_id",
            "key",
            "sha2(text, 256) AS text_sha256",
            "if(collides, text, '') AS text",
        )
        matched = join_lookup(
            probes,
            single_entries.withColumn("text", F.lit("")).union(chained_entries),
            ["key", "text"],
            "inner",
        )
        is_first = (
            F.row_number().over(
                Window.partitionBy("doc_id", "key", "link").orderBy("keep_id")
            )
            == 1
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & is_first
        return matched.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )


def find_exact_duplicates(
    docs: DataFrame, index_dir: str | None = None, **index_options: int
) -> DataFrame:
    """Index `docs` and return `HashIndex.resolve` for every row, keeping the largest `doc_id` per distinct text.

    Exactly one row per text is kept, even if that row is duplicated; all duplicates count towards `group_size`. Null ids
    sort lowest and null text is treated as empty. Other columns are ignored, and empty input gives empty output.
    If `index_dir` holds an existing index, its rows are counted too.
    """
    index = HashIndex(
        docs.sparkSession,
        files.resolve_output_folder(docs.sparkSession, index_dir),
        **index_options,
    )
    index.insert(docs)
    return index.resolve(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all input columns regardless of their names."""
    spark = docs.sparkSession
    digest_col, keep_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "keep_id", "place")
    )
    with files.staging_folder(spark, get_checkpoint_dir(spark)) as index_dir:
        canonical_ids = find_exact_duplicates(docs, index_dir).where(
            "kept AND group_size > 1"
        )
        canonical_ids = broadcast_if_few(
            stored(
                canonical_ids.select(F.unhex("text_sha256"), "keep_id").toDF(
                    digest_col, keep_id_col
                )
            )
        )
    hashed_docs = docs.withColumn(digest_col, F.unhex(F.sha2(text_or_empty(), 256)))
    candidates = hashed_docs.join(canonical_ids, digest_col).where(
        F.col("doc_id").eqNullSafe(F.col(keep_id_col))
    )
    ranked = candidates.withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy(digest_col).orderBy(row_tiebreaker(docs))
        ),
    )
    deduplicated = hashed_docs.join(canonical_ids, digest_col, "anti").unionByName(
        ranked.where(F.col(rank_col) == 1).drop(keep_id_col, rank_col)
    )
    return deduplicated.select(*map(quoted, docs.columns))
