"""Tests that byte-pair encoding matches tiktoken and that decoding restores the original bytes."""

import hashlib
import sys
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_sample_column,
    make_edge_case_corpus,
)
from tests.support import as_multiset, data_folder, table
from tillworks.llm import bpe, jobs
from tillworks.llm.perfect_hash import PerfectHash
from tillworks.llm.tokenizing import vocabulary_path

FRAGMENTS = [
    *"ab'sld.,1 \t\r\n\x00\x0b\x1c\x1f\x85\xa0᠎​　é́²Ⅷ東🍕",
    "  ",
    "'re",
    "the",
    "=====",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(vocabulary_path(jobs.RANKS_FILE))


@pytest.fixture(scope="module")
def ids_of(ranks):
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference_encoder.encode_ordinary(text or ""), "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.BytePairEncoder(ranks)


def test_perfect_hash_is_minimal_and_detects_unknown_keys(ranks):
    keys = pa.array(list(ranks))
    perfect_hash = PerfectHash(keys)
    assert (
        sorted(perfect_hash.slots(keys))
        == list(range(len(keys)))
        == perfect_hash.find(keys).tolist()
    )
    assert set(perfect_hash.find(pa.array([key + b"\xff\x00" for key in ranks]))) == {
        -1
    }
    assert PerfectHash(pa.array([b""])).find(pa.array([b"", b"a"])).tolist() == [0, -1]
    with pytest.raises(ValueError, match="twice"):
        PerfectHash(pa.array([b"a", b"a"]))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert bpe.merge_bytes(b"aaab", ranks) == [3, 2]
    assert bpe.merge_bytes(b"aaa", ranks) == [3, 0]


def test_matches_whole_token_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    [ids] = bpe.BytePairEncoder(ranks).encode(pa.array(["abc.abcd"])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == [256, *b".abcd"]
    with pytest.raises(ValueError, match="256"):
        bpe.BytePairEncoder({b"a": 0})


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    st.text(st.characters(codec="utf-8")),
)
def test_encoding_matches_tiktoken(encoder, ids_of, fragment_text, unicode_text):
    assert encoder.encode(pa.array([fragment_text, unicode_text])).to_pylist() == [
        ids_of(fragment_text),
        ids_of(unicode_text),
    ]


def test_splitting_matches_tiktoken_for_all_unicode_letters_and_digits(encoder, ids_of):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe starts a contraction after a letter or digit, but is grouped with any other preceding symbol.
    texts = ["'s ".join(chars) + "'s" for chars in batched(alphanumerics, 500)]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_sample_documents_round_trip(spark, ids_of):
    def compute_count_and_digests(text):
        ids = ids_of(text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = jobs.byte_pair_round_trip(spark, data_folder("sf0.01"))
    assert as_multiset(actual) == as_multiset(
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in read_sample_column("sf0.01").items()
    )


def test_edge_case_rows_round_trip(spark, ranks, ids_of):
    encoded = bpe.encode_texts(
        make_edge_case_corpus(spark), ranks, keep=["doc_id", "ids"]
    )
    decoded = bpe.decode_ids(encoded, ranks, keep=["doc_id", "ids"])
    assert as_multiset(decoded) == as_multiset(
        (doc_id, ids_of(text), (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_handles_empty_and_null_input_and_rejects_unknown_ids(spark, ranks):
    assert bpe.decode_ids(
        bpe.encode_texts(make_corpus(spark, []), ranks), ranks
    ).isEmpty()
    assert as_multiset(
        bpe.decode_ids(table(spark, "doc_id bigint, ids binary", [(1, None)]), ranks)
    ) == as_multiset([(1, b"")])
    with pytest.raises(PythonException, match="vocabulary"):
        bpe.decode_ids(
            table(spark, "doc_id bigint, ids binary", [(1, b"\xff" * 4)]), ranks
        ).collect()
