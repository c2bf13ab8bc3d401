"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) lies within a band, which excludes both stop
words and rare terms such as typos and serial numbers. A document's signature is the hash of its sorted, distinct
lexicon terms. Changing one term changes that hash, so extra signatures are computed from progressively smaller
random subsets of the lexicon. The smallest subsets contain few of the document's terms and tolerate large edits.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.names import quoted
from tillworks.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    text_or_empty,
    with_computed_columns,
)
from tillworks.llm.corpus import unique_column_name
from tillworks.llm.hashing import (
    GOLDEN_RATIO_64,
    Lists,
    hash_terms,
    mix,
    lengths_to_offsets,
    positions_within_segments,
)
from tillworks.llm.scratch import stored
from tillworks.operators.columns import columns_except
from tillworks.operators.joins import join_lookup

# Keep terms that occur in 0.01% to 10% of all documents.
IDF_BAND = math.log(10), math.log(10_000)
# A larger lexicon is joined instead of broadcast.
MAX_BROADCAST_TERMS = 10_000_000
# Texts with fewer lexicon terms fall back to all their terms, so unrelated short texts don't collide.
MIN_TERMS = 5
TERMS_PER_FLUSH = 1 << 22

SUBSETS = 64
SUBSETS_PER_HALVING = 6
SUBSET_SEEDS = mix(
    np.arange(1, SUBSETS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
) | np.uint64(1)
SUBSET_LIMITS = [
    int(2 ** (64 - subset / SUBSETS_PER_HALVING)) - 1 for subset in range(SUBSETS)
]
COMPARED_SUBSETS = 12


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the rows that contain each `term`, pre-aggregating within each task."""

    def build_count_batch(terms: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(terms).view(np.int64), return_counts=True)),
            ["term", "n"],
        )

    def count_terms(batches: Batches) -> Batches:
        terms = []
        for chunk in split_batches(batches, 0):
            terms.append(hash_terms(chunk.column(0)).distinct().values)
            if sum(map(len, terms)) >= TERMS_PER_FLUSH:
                yield build_count_batch(terms)
                terms = []
        yield from [build_count_batch(terms)] if terms else ()

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_terms, "term bigint, n bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n"))


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return each hashed `term` that occurs in two or more rows and whose IDF, ln(rows / frequency), is in the band.

    All rows are counted, including duplicates; null text is treated as empty. Regardless of corpus size, the lexicon
    has at most exp(upper bound) times the mean number of distinct terms per document. Reuse it to compute comparable
    fingerprints for new documents.
    """
    num_docs = docs.count()
    max_freq, min_freq = (round(num_docs / math.exp(bound), 6) for bound in idf_band)
    return stored(
        _compute_document_frequencies(docs)
        .where(F.col("n").between(max(2, min_freq), max_freq))
        .select("term")
    )


def _hash_term_lists(terms: Lists) -> np.ndarray:
    """Hash each list of terms. Empty lists hash to 0."""
    hashes = mix(
        terms.values
        + positions_within_segments(terms.lengths).view(np.uint64) * GOLDEN_RATIO_64
    )
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])[terms.offsets]
    )


def _compute_signatures(terms: Lists, in_lexicon: np.ndarray) -> pa.Array:
    """Return each text's signatures as dash-separated hex, ordered from the full lexicon to the smallest subset.

    The first signature has 64 bits and can be used as a key; the rest have 32. A signature is blank if the text has
    no terms in that subset.
    """
    has_few_terms = terms.where(in_lexicon).lengths < MIN_TERMS
    terms = terms.where(in_lexicon | np.repeat(has_few_terms, terms.lengths))
    subsets = (
        terms.where(terms.values * seed <= limit)
        for seed, limit in zip(SUBSET_SEEDS, SUBSET_LIMITS)
    )
    signatures = np.column_stack(list(map(_hash_term_lists, subsets)))
    signatures[:, 1:] >>= 32
    return pa.array(
        [
            "-".join([f"{part:x}" if part else "" for part in row])
            for row in signatures.tolist()
        ]
    )


def collect_sorted_terms(lexicon: DataFrame) -> np.ndarray:
    """Collect the lexicon to the driver as a sorted array. Callers must check its size first."""
    return np.sort(lexicon.toArrow()["term"].to_numpy().view(np.uint64))


def fingerprint_texts(texts: pa.Array, lexicon_terms: np.ndarray) -> pa.Array:
    """Compute the fingerprint of each text, using `lexicon_terms` from `collect_sorted_terms`."""
    terms = hash_terms(texts).distinct()
    nearest = (
        lexicon_terms.take(np.searchsorted(lexicon_terms, terms.values), mode="clip")
        if len(lexicon_terms)
        else ~terms.values
    )
    return _compute_signatures(terms, nearest == terms.values)


def _fingerprints_by_join(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join to the lexicon to compute the `fingerprint` of each distinct text that has terms, keyed by `digest`."""

    def extract_terms(texts: pa.Array) -> list[pa.Array]:
        terms, offsets = hash_terms(texts).distinct()
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), terms.view(np.int64))
        ]

    def compute_fingerprints(
        _: pa.Array, terms: pa.Array, flags: pa.Array
    ) -> list[pa.Array]:
        term_lists = Lists(
            terms.flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(terms.value_lengths()),
        )
        order = np.lexsort((term_lists.values, term_lists.owners))
        in_lexicon = flags.flatten().to_numpy(zero_copy_only=False)
        return [
            _compute_signatures(
                term_lists._replace(values=term_lists.values[order]), in_lexicon[order]
            )
        ]

    distinct_texts = texts.distinct().withColumn("digest", F.sha2("text", 256))
    terms = with_computed_columns(
        distinct_texts,
        ["digest"],
        [F.col("text")],
        extract_terms,
        "terms array<bigint>",
    )
    lookup = lexicon.selectExpr("term", "true AS hit")
    flagged = join_lookup(
        terms.selectExpr("digest", "explode(terms) AS term"), lookup, ["term"]
    )
    grouped = flagged.groupBy("digest").agg(
        F.expr("collect_list(struct(term, hit IS NOT NULL AS is_listed)) AS its")
    )
    inputs = [F.col(name) for name in ("digest", "its.term", "its.is_listed")]
    return with_computed_columns(
        grouped, ["digest"], inputs, compute_fingerprints, "fingerprint string"
    )


def _with_fingerprints_by_join(
    docs: DataFrame, lexicon: DataFrame, columns: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    texts = docs.select(
        F.explode(F.array(*map(text_or_empty, columns.values()))).alias("text")
    )
    lookup = stored(_fingerprints_by_join(texts, lexicon))
    digest_col = unique_column_name(docs, "digest")
    passthrough_cols = map(
        quoted, columns_except(docs.select(*map(quoted, keep)), columns)
    )
    df = docs.select(
        *passthrough_cols,
        *(
            F.sha2(text_or_empty(source), 256).alias(name)
            for name, source in columns.items()
        ),
    )
    for name in columns:
        df = join_lookup(
            df.withColumnRenamed(name, digest_col),
            lookup.toDF(digest_col, name),
            [digest_col],
        ).drop(digest_col)
    return df.withColumns(
        {name: F.coalesce(name, F.lit("-" * (SUBSETS - 1))) for name in columns}
    )


def with_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns of every row along with the `fingerprint` of its full `text`.

    `columns` optionally maps several output columns to their source text columns. Terms are lowercased runs of
    letters and digits, and texts with the same terms share a fingerprint. Texts that are null, empty or have no terms
    get the blank fingerprint. Null and duplicate ids pass through, and empty input gives an empty result.
    """
    columns = columns or {"fingerprint": "text"}
    if lexicon.count() > MAX_BROADCAST_TERMS:
        return _with_fingerprints_by_join(docs, lexicon, columns, keep)
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(
        collect_sorted_terms(lexicon)
    )

    def compute_fingerprints(*texts: pa.Array) -> list[pa.Array]:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        num_rows = len(texts[0])
        fingerprints = fingerprint_texts(
            encoded.dictionary, broadcast_terms.value
        ).take(encoded.indices)
        return [fingerprints.slice(i * num_rows, num_rows) for i in range(len(texts))]

    schema = ", ".join(f"{name} string" for name in columns)
    return with_computed_columns(
        docs,
        keep,
        list(map(text_or_empty, columns.values())),
        compute_fingerprints,
        schema,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching signatures among the smallest subsets where either text has a term."""
    matches = F.zip_with(
        F.split(left, "-"),
        F.split(right, "-"),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    smallest_subset_matches = F.slice(
        F.reverse(F.array_compact(matches)), 1, COMPARED_SUBSETS
    )
    return F.aggregate(
        smallest_subset_matches,
        F.lit([0, 0]),
        lambda acc, is_match: F.array(acc[0] + is_match.cast("int"), acc[1] + 1),
        lambda acc: F.coalesce(F.try_divide(acc[0], acc[1]), F.lit(1.0)),
    )
