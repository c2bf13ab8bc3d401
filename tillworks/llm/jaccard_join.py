"""Exact Jaccard similarity self-join on word shingles, with matches grouped into connected components.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Count shingles across the corpus and prune documents with too many unique shingles to match any other.
3. Index the remaining documents by their prefix signatures (see `prefixes`).
4. Verify all documents that share a signature against its pivot, the most typical one. This connects even a very
   large group of near-duplicates with one comparison per member.
5. Verify all remaining pairs that share a signature and aren't yet connected, so no edge between two groups is
   missed. Only pairs within a known group are skipped.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.names import quoted
from tillworks.llm import prefixes, shingles
from tillworks.llm.batches import Batches, split_batches, map_batches
from tillworks.llm.corpus import deduplicate_by_id
from tillworks.llm.hashing import lengths_to_offsets
from tillworks.llm.scratch import Materializer, stored, temporary_tables
from tillworks.operators.components import connected_components
from tillworks.operators.joins import broadcast_if_few, join_lookup
from tillworks.operators.results import create_literal_df

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Salt each signature's documents into tiles of about this size, so a hot join key is spread across many tasks.
TILE_DOCUMENTS = 256

INDEX_SCHEMA = "doc_id bigint, size bigint, tokens array<bigint>, signatures array<bigint>, reaches array<bigint>"


def _to_list_array(parts: Sequence[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(list(map(len, parts))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts).view(np.int64))


def _build_signature_index(
    shingle_sets: DataFrame, percent: int, class_frequencies: Sequence[int]
) -> DataFrame:
    """Index the `tokens` and prefix signatures of documents with enough shared shingles to meet the threshold."""

    def index_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "shared"):
            shared_shingles = [
                np.frombuffer(packed, shingles.SHARED_SHINGLE_DTYPE)
                for packed in chunk["shared"].to_pylist()
            ]
            prefix_signatures = [
                prefixes.compute_prefix_signatures(
                    records["shingle"],
                    records["frequency"],
                    size,
                    percent,
                    class_frequencies,
                )
                for records, size in zip(
                    shared_shingles, chunk["n_shingles"].to_pylist()
                )
            ]
            list_arrays = map(
                _to_list_array,
                (
                    [np.sort(records["shingle"]) for records in shared_shingles],
                    *zip(*prefix_signatures),
                ),
            )
            names = ["doc_id", "size", "tokens", "signatures", "reaches"]
            yield pa.record_batch(
                [chunk["doc_id"], chunk["n_shingles"], *list_arrays], names
            )

    candidates = shingle_sets.where(
        f"100L * length(shared) >= {percent * shingles.SHARED_SHINGLE_DTYPE.itemsize} * n_shingles"
    )
    return map_batches(
        candidates.select("doc_id", "n_shingles", "shared"), index_batches, INDEX_SCHEMA
    )


def _explode_postings(indexed: DataFrame) -> DataFrame:
    return indexed.selectExpr(
        "doc_id",
        "size",
        "inline(arrays_zip(signatures, reaches)) AS (signature, reach)",
    )


def _meets_jaccard_threshold(overlap_expr: str, percent: int) -> Column:
    """Check 100 * overlap >= percent * union, rearranged so that the overlap is computed once."""
    return F.expr(
        f"{100 + percent}L * {overlap_expr} >= {percent} * (size + other_size)"
    )


def _filter_candidate_pairs(posting_pairs: DataFrame, percent: int) -> DataFrame:
    """Return the distinct document pairs whose sizes and overlap bounds (`reach`) could meet the threshold."""
    candidates = posting_pairs.where("doc_id != other").where(
        _meets_jaccard_threshold("least(reach, other_reach)", percent)
    )
    return candidates.selectExpr(
        "least(doc_id, other) AS doc_id", "greatest(doc_id, other) AS other"
    ).distinct()


def _verified(pairs: DataFrame, indexed: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the threshold, with their `jaccard` similarity. Only shared shingles are needed."""
    token_sets = indexed.select("doc_id", "size", "tokens")
    with_tokens = join_lookup(pairs, token_sets, ["doc_id"], "inner")
    with_both_tokens = join_lookup(
        with_tokens,
        token_sets.toDF("other", "other_size", "other_tokens"),
        ["other"],
        "inner",
    )
    overlap_expr = "size(array_intersect(tokens, other_tokens))"
    matches = with_both_tokens.where(_meets_jaccard_threshold(overlap_expr, percent))
    return matches.selectExpr(
        "doc_id",
        "other",
        f"{overlap_expr} / (size + other_size - {overlap_expr}) AS jaccard",
    )


def _join_postings_to_pivots(postings: DataFrame) -> DataFrame:
    """Join each posting to its signature's pivot: the document with the highest ratio of `reach` to `size`."""
    rank_expr = "struct(-reach / size AS rank, doc_id AS other, size AS other_size, reach AS other_reach)"
    pivots = postings.groupBy("signature").agg(
        F.expr(f"min({rank_expr}) AS pivot"), F.count("*").alias("documents")
    )
    return join_lookup(
        postings,
        pivots.where("documents > 1").select("signature", "pivot.*"),
        ["signature"],
        "inner",
    )


def _join_postings_across_groups(
    postings: DataFrame, roots: DataFrame, store: Materializer
) -> DataFrame:
    """Pair each signature's postings across groups. Its largest group appears only on the right side of the join."""
    labelled = postings.join(roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    signature_stats = (
        labelled.groupBy("signature", "root")
        .count()
        .groupBy("signature")
        .agg(
            F.expr("max(struct(count, root)).root AS largest"),
            F.expr(f"sum(count) DIV {TILE_DOCUMENTS} + 1 AS tiles"),
            F.count("*").alias("groups"),
        )
    )
    multi_group_postings = store(
        join_lookup(
            labelled, signature_stats.where("groups > 1"), ["signature"], "inner"
        )
    )
    replicated = multi_group_postings.where("root != largest").selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS tile"
    )
    salted = multi_group_postings.selectExpr(
        "signature",
        "pmod(xxhash64(doc_id), tiles) AS tile",
        "doc_id AS other",
        *(f"{name} AS other_{name}" for name in ("size", "reach", "root")),
    )
    return replicated.join(salted, ["signature", "tile"]).where(
        "other_root = largest OR other_root > root"
    )


def _find_component_roots(
    indexed: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Map each matched `doc_id` to its `root`, the smallest id in its component. The roots themselves are omitted."""
    postings = _explode_postings(indexed)
    pivot_pairs = store(
        _filter_candidate_pairs(_join_postings_to_pivots(postings), percent)
    )
    roots = connected_components(
        _verified(pivot_pairs, indexed, percent).drop("jaccard")
    ).toDF("doc_id", "root")
    remaining_pairs = _filter_candidate_pairs(
        _join_postings_across_groups(postings, roots, store), percent
    ).join(pivot_pairs, pivot_pairs.columns, "anti")
    new_edges = store(
        _verified(store(remaining_pairs), indexed, percent).drop("jaccard")
    )
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.union(new_edges)).toDF("doc_id", "root")
    )


def _build_members_and_index(
    docs: DataFrame,
    percent: int,
    shingle_size: int,
    class_frequencies: Sequence[int],
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `n_shingles` and set representative (`first`), plus an index of the representatives."""
    if not 0 < percent <= 100 or shingle_size < 1:
        raise ValueError("percent must be from 1 to 100, and a shingle needs a word")
    texts = deduplicate_by_id(docs)
    summary = store(shingles.summarize_shingle_sets(texts, shingle_size))
    shingle_sets = summary.where("doc_id IS NOT NULL")
    first_ids = (
        shingle_sets.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    members = stored(
        join_lookup(shingle_sets, first_ids, ["digest"]).selectExpr(
            "doc_id", "n_shingles", "nvl(first, doc_id) AS first"
        )
    )
    representatives = members.where("doc_id = first")
    duplicate_ids = members.where("doc_id != first").select("doc_id")
    total_shingles = representatives.agg(F.sum("n_shingles")).first()[0] or 0
    distinct_texts = texts.join(broadcast_if_few(duplicate_ids), "doc_id", "anti")
    shared_shingles = shingles.find_shared_shingles(
        distinct_texts,
        shingle_size,
        total_shingles,
        shingles.find_hot_shingles(summary),
    )
    with_sizes = shared_shingles.join(
        broadcast_if_few(representatives.select("doc_id", "n_shingles")), "doc_id"
    )
    return members, store(
        _build_signature_index(with_sizes, percent, class_frequencies)
    )


def find_similar_groups(
    docs: DataFrame,
    percent: int = MIN_PERCENT,
    shingle_size: int = SHINGLE_WORDS,
    class_frequencies: Sequence[int] = prefixes.CLASS_FREQUENCIES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents match if 100 * intersection >= percent * union of their sets from `shingles.compute_shingle_sets`.
    Null or blank text has an empty set and matches nothing. Ids are deduplicated by `corpus.deduplicate_by_id`. Other
    columns are ignored, and empty input gives an empty result. `class_frequencies` only affects performance.
    """
    with temporary_tables(docs.sparkSession) as store:
        members, indexed = _build_members_and_index(
            docs, percent, shingle_size, class_frequencies, store
        )
        roots = stored(
            _find_component_roots(indexed, percent, store).toDF("first", "root")
        )
    return join_lookup(members, roots, ["first"]).selectExpr(
        "doc_id", "n_shingles", "coalesce(root, first) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, percent: int = MIN_PERCENT, shingle_size: int = SHINGLE_WORDS
) -> tuple[DataFrame, ...]:
    """Return the matching pairs as two DataFrames, using the same rules as `find_similar_groups`.

    The first maps each `doc_id` to its representative, the `first` document with the same shingle set. The second
    lists every matching pair of representatives: `doc_id`, the larger id `other`, and their `jaccard` similarity.
    It grows quadratically with near-duplicate group size, so use `find_similar_groups` if you only need the groups.
    """
    with temporary_tables(docs.sparkSession) as store:
        members, indexed = _build_members_and_index(
            docs, percent, shingle_size, prefixes.CLASS_FREQUENCIES, store
        )
        empty_roots = create_literal_df(
            docs.sparkSession, [], "doc_id bigint, root bigint"
        )
        candidates = store(
            _filter_candidate_pairs(
                _join_postings_across_groups(
                    _explode_postings(indexed), empty_roots, store
                ),
                percent,
            )
        )
        return members, stored(_verified(candidates, indexed, percent))


def drop_near_duplicates(
    docs: DataFrame, percent: int = MIN_PERCENT, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep only the document with the smallest id in each group from `find_similar_groups`. Columns are unchanged.

    Rows with a null id can't be compared and are kept. Rows that share an id are kept or dropped together.
    """
    duplicate_ids = stored(
        find_similar_groups(docs, percent, shingle_size)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(broadcast_if_few(duplicate_ids), "doc_id", "anti").select(
        *map(quoted, docs.columns)
    )
