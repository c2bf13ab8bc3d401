"""Tests that fingerprints depend only on the terms within the document frequency band."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_sample_column,
    generate_text,
    make_edge_case_corpus,
)
from tests.support import as_multiset, data_folder, table, values
from tillworks.llm import fingerprints, jobs
from tillworks.llm.corpus import read_corpus
from tillworks.llm.hashing import hash_terms


def extract_terms(text):
    return frozenset(re.findall(r"[^\W_]+", text.lower()))


@pytest.fixture(scope="module")
def band():
    """Return the terms that appear in at least two and at most 10% of the sample documents."""
    texts = read_sample_column("sf0.01").values()
    doc_frequencies = Counter(term for text in texts for term in extract_terms(text))
    return {
        term for term, count in doc_frequencies.items() if 2 <= count <= len(texts) / 10
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return fingerprints.collect_sorted_terms(
        fingerprints.build_lexicon(read_corpus(spark, data_folder("sf0.01")))
    )


def compute_fingerprints(texts, lexicon):
    return fingerprints.fingerprint_texts(pa.array(texts), lexicon).to_pylist()


def compute_similarities(spark, pairs, lexicon):
    pairs_df = table(
        spark,
        "a string, b string",
        [tuple(compute_fingerprints(pair, lexicon)) for pair in pairs],
    )
    return values(pairs_df, fingerprints.fingerprint_similarity(F.col("a"), F.col("b")))


def test_lexicon_matches_reference_frequency_band(band, lexicon):
    assert lexicon.tolist() == sorted(
        hash_terms(pa.array(sorted(band))).values.tolist()
    )


def test_band_bounds_are_inclusive(spark):
    docs = make_corpus(
        spark,
        [
            " ".join(f"t{count}" for count in range(1, 13) if doc_id < count)
            for doc_id in range(12)
        ],
    )
    lexicon = fingerprints.collect_sorted_terms(
        fingerprints.build_lexicon(docs, (math.log(2), math.log(4)))
    )
    assert lexicon.tolist() == sorted(
        hash_terms(pa.array(["t3 t4 t5 t6"])).values.tolist()
    )


def test_fingerprints_match_iff_informative_terms_match(spark, band):
    texts = read_sample_column("sf0.01")
    fingerprints_by_terms = defaultdict(set)
    for doc_id, fingerprint in jobs.document_fingerprints(
        spark, data_folder("sf0.01")
    ).collect():
        terms = extract_terms(texts[doc_id])
        fingerprints_by_terms[
            terms & band if len(terms & band) >= fingerprints.MIN_TERMS else terms
        ].add(fingerprint)
    assert all(len(group) == 1 for group in fingerprints_by_terms.values())
    assert len(set().union(*fingerprints_by_terms.values())) == len(
        fingerprints_by_terms
    )


def test_fingerprint_ignores_order_repeats_and_out_of_band_terms(band, lexicon):
    words = sorted(band)[:20]
    baseline, noisy = compute_fingerprints(
        [" ".join(words), f"The {', '.join(words[::-1] * 2)} of neverseenbefore!"],
        lexicon,
    )
    assert baseline == noisy


def test_similarity_decreases_as_more_terms_are_replaced(spark, band, lexicon):
    rng, means = random.Random(7), []
    for num_replaced in (0, 5, 25, 60, 100):
        samples = (rng.sample(sorted(band), 200) for _ in range(30))
        pairs = [
            (" ".join(words[:100]), " ".join(words[num_replaced : num_replaced + 100]))
            for words in samples
        ]
        means.append(mean(compute_similarities(spark, pairs, lexicon)))
    assert means == sorted(set(means), reverse=True)
    assert (means[0], means[-1]) == (1, 0) and means[1] > 0.8


def test_texts_without_informative_terms_fall_back_to_all_terms(spark, lexicon):
    pairs = [("the of", "Of the"), ("the of", "and to"), ("", "?!"), ("", "the")]
    assert compute_similarities(spark, pairs, lexicon) == [1, 0, 1, 0]


@pytest.mark.parametrize(
    "limit", [fingerprints.MAX_BROADCAST_TERMS, -1], ids=["broadcast", "joined"]
)
def test_edge_case_rows_and_empty_input(spark, monkeypatch, limit):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", limit)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id)) for doc_id in range(100, 160)),
    ]
    lexicon = fingerprints.build_lexicon(make_edge_case_corpus(spark, rows))
    expected = compute_fingerprints(
        [text or "" for _, text in rows], fingerprints.collect_sorted_terms(lexicon)
    )
    actual = fingerprints.with_fingerprints(
        make_edge_case_corpus(spark, rows),
        lexicon,
        keep=["doc_id", "fingerprint", "digest"],
    )
    assert as_multiset(actual) == as_multiset(
        (doc_id, "digest", fingerprint)
        for (doc_id, _), fingerprint in zip(rows, expected)
    )
    assert fingerprints.with_fingerprints(
        make_corpus(spark, []), fingerprints.build_lexicon(make_corpus(spark, []))
    ).isEmpty()
