"""Tests that token files store exactly the reference tokenizer's IDs, in order, and that corruption is detected."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_corpus,
    read_sample_column,
    generate_text,
    make_edge_case_corpus,
)
from tests.support import as_multiset, data_folder
from tillworks.llm import jobs, range_coder, token_files
from tillworks.llm.tokenizing import TextEncoder, vocabulary_path

FRAGMENTS = [
    *"ab'sld.,1 \t\r\n\x0b\x1c\x85\xa0  　é€東🍕",
    "  ",
    "'re",
    "<|endoftext|>",
]


def load_reference_tokenizer(file_name=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_reference_tokenizer()
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(load_reference_tokenizer().to_str())


def build_expected_stream(rows, encode):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    encoded_docs = [encode(text) for _, text in sorted_rows]
    return list(
        zip(
            (doc_id for doc_id, _ in sorted_rows),
            accumulate((len(doc) // 4 for doc in encoded_docs), initial=0),
            encoded_docs,
        )
    )


def bits_per_id(ids, vocab_size):
    ids = np.asarray(ids, "<u4")
    compressed = range_coder.compress(ids, vocab_size)
    assert np.array_equal(range_coder.decompress(compressed, len(ids), vocab_size), ids)
    return 8 * len(compressed) / max(1, len(ids))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@example(["a\n\n", "b  ", "c"])
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts), 0).to_binary().to_pylist() == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:8]
    expected = [
        i
        for text in texts
        for i in [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
    ]
    assert (
        TextEncoder(tokenizer.to_str()).encode(pa.array(texts), 7).values.tolist()
        == expected
    )


@pytest.mark.parametrize("count", [0, 1, 499, 501, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 2**range_coder.ID_BITS])
def test_range_coder_round_trips_random_ids(count, vocabulary):
    bits_per_id(np.random.default_rng(count).integers(0, vocabulary, count), vocabulary)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(5)
    assert bits_per_id(rng.choice([7, 50, 900, 40_000], 200_000), 50_257) < 2.7

    # In each pair, the first ID determines the second. In each triple, the first two determine the third, but neither does alone.
    first, second = rng.integers(0, 16, (2, 100_000))
    pairs = np.column_stack([first, 16 + first])
    triples = np.column_stack([first, 16 + second, 32 + (first ^ second)])
    assert bits_per_id(pairs.ravel(), 48) < 0.7 * bits_per_id(
        rng.permutation(pairs.ravel()), 48
    )
    assert bits_per_id(triples.ravel(), 48) < 0.8 * bits_per_id(
        rng.permutation(triples.ravel()), 48
    )


def test_range_coder_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="below"):
        range_coder.compress(np.array([1 << 20], "<u4"), (1 << 20) + 1)


def test_unpack_block_detects_bit_flips_and_truncation():
    block = token_files.pack_block(
        np.array([(5, True, 3)], token_files.DOCUMENT_DTYPE), np.array([9, 8, 0], "<u4")
    )
    assert token_files.unpack_block(block)[1].tolist() == [9, 8, 0]
    # Simulate corruption by flipping one bit at each byte offset.
    flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupt_block in [*flipped_blocks, block[:-1], b""]:
        with pytest.raises(token_files.CorruptBlockError):
            token_files.unpack_block(corrupt_block)


def test_sample_documents_round_trip_in_under_ten_bits_per_token(
    spark, ids_of, tmp_path
):
    expected = build_expected_stream(read_sample_column("sf0.01").items(), ids_of)
    result_df = jobs.token_stream(spark, data_folder("sf0.01"), str(tmp_path))
    assert as_multiset(result_df) == as_multiset(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected
    )
    blocks = pq.read_table(tmp_path / "tokens").to_pylist()
    assert 8 * sum(len(row["block"]) for row in blocks) < 10 * sum(
        row["n_ids"] for row in blocks
    )


def test_edge_case_rows_round_trip_across_files_and_blocks_decode_independently(
    spark, ids_of, tmp_path
):
    rows = [*EDGE_CASE_ROWS, *((100 + 3 * i, generate_text(i)) for i in range(30))]
    random.Random(6).shuffle(rows)
    session = spark.newSession()
    path = str(tmp_path / "tokens")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    token_files.write_token_files(
        make_edge_case_corpus(session, rows),
        path,
        vocabulary_path(jobs.TOKENIZER_FILE),
        0,
        200,
    )
    assert as_multiset(token_files.read_token_files(spark, path)) == as_multiset(
        build_expected_stream(rows, ids_of)
    )
    blocks = pq.read_table(path).to_pylist()
    assert len(blocks) > len({row["part"] for row in blocks}) > 1
    assert len(token_files.unpack_block(blocks[-1]["block"])[1]) == blocks[-1]["n_ids"]


def test_handles_empty_input_and_rejects_incomplete_output(spark, tmp_path):
    token_files.write_token_files(
        make_corpus(spark, []),
        str(tmp_path / "none"),
        vocabulary_path(jobs.TOKENIZER_FILE),
        0,
    )
    assert token_files.read_token_files(spark, str(tmp_path / "none")).isEmpty()
    with pytest.raises(FileNotFoundError):
        token_files.read_token_files(spark, str(tmp_path))
