"""Tests that length buckets minimize padding and that batches contain each token once and respect the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, read_sample_column, make_edge_case_corpus
from tests.support import as_multiset, data_folder, table
from tillworks.llm import jobs, packing
from tillworks.llm.tokenizing import tokenize, vocabulary_path

TOKENIZED_SCHEMA = "doc_id bigint, ids binary"


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


def assert_packed(rows, documents, max_length, num_buckets, token_budget):
    expected_chunks = [
        (doc_id, start // 4, (ids or b"")[start : start + 4 * max_length])
        for doc_id, ids in documents
        for start in range(0, len(ids or b"x"), 4 * max_length)
    ]
    assert as_multiset(
        (row.doc_id, row.token_start, row.ids) for row in rows
    ) == as_multiset(expected_chunks)
    boundaries = packing.optimal_boundaries(
        Counter(len(ids) // 4 for *_, ids in expected_chunks), num_buckets
    )
    batches = defaultdict(list)
    for row in rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(boundary for boundary in boundaries if boundary >= row.n_tokens)
        )
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_lengths = []
    for batch in batches.values():
        [length] = {row.padded_length for row in batch}
        assert sorted(row.batch_row for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= token_budget
        partial_batch_lengths += [length] * ((len(batch) + 1) * length <= token_budget)
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*subset, max_length]
        for size in range(num_buckets)
        for subset in combinations(shorter_lengths, size)
    )
    actual = packing.optimal_boundaries(histogram, num_buckets)
    assert len(actual) <= num_buckets and actual == sorted(set(actual))
    assert count_padded_tokens(histogram, actual) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def test_prefers_lower_boundaries_on_ties():
    assert packing.optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_packs_skewed_lengths_and_edge_case_ids_independently_of_partitioning(spark):
    rng = random.Random(8)
    documents = [
        (doc_id, rng.randbytes(4 * (7 if doc_id % 3 == 0 else rng.randrange(1, 70))))
        for doc_id in range(400)
    ]
    documents += [
        documents[0],
        (None, b"abcd"),
        (None, b"abcd"),
        (500, None),
        (501, b""),
        (502, b"1234" * 64),
    ]
    tokenized = table(spark, TOKENIZED_SCHEMA, documents).selectExpr(
        "*", "'x' AS bucket", "'y' AS n_tokens"
    )
    rows = packing.pack_batches(tokenized, 32, 4, 100).collect()
    assert_packed(rows, documents, 32, 4, 100)
    assert as_multiset(rows) == as_multiset(
        packing.pack_batches(tokenized.repartition(2), 32, 4, 100)
    )


def test_sample_documents_keep_all_tokens_with_low_padding(spark):
    texts = read_sample_column("sf0.01")
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = [
        np.array([*encoding.ids, jobs.END_OF_TEXT_ID], "<u4").tobytes()
        for encoding in encodings
    ]
    rows = jobs.training_batches(spark, data_folder("sf0.01")).collect()
    assert_packed(
        rows, zip(texts, ids), packing.MAX_LENGTH, packing.BUCKETS, packing.TOKEN_BUDGET
    )
    assert sum(row.n_tokens for row in rows) > 0.93 * sum(
        row.padded_length for row in rows
    )


def test_edge_case_texts(spark):
    tokenized = tokenize(
        make_edge_case_corpus(spark),
        vocabulary_path(jobs.TOKENIZER_FILE),
        jobs.END_OF_TEXT_ID,
    )
    documents = tokenized.collect()
    assert len(documents) == len(EDGE_CASE_ROWS)
    assert_packed(
        packing.pack_batches(tokenized, 512, 3, 2_048).collect(),
        documents,
        512,
        3,
        2_048,
    )


def test_empty_input_and_insufficient_token_budget(spark):
    assert packing.pack_batches(table(spark, TOKENIZED_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        packing.pack_batches(
            table(spark, TOKENIZED_SCHEMA, []), max_length=10, token_budget=9
        )
