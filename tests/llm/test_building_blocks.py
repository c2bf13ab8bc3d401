"""Tests for shared operator utilities: batch splitting, term hashing, the word token cache and prefix sums."""

import random
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_corpus, texts_by_id
from tests.support import as_multiset, table
from tillworks.llm.batches import split_batches
from tillworks.llm.corpus import deduplicate_by_id
from tillworks.llm.hashing import Lists, hash_lists, hash_terms, hash_terms_and_stems
from tillworks.llm.ordering import assign_global_row_numbers, with_exclusive_prefix_sum
from tillworks.llm.scratch import stored
from tillworks.llm.word_memo import WordTokenCache


def test_split_batches_bounds_chunk_size_and_keeps_rows_intact():
    texts = ["x" * size for size in (3, 4, 5, 40, 0, 2, 9)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([pa.record_batch({"text": texts})], "text", size=10)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 10 for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.text("a\x00", max_size=20)))
def test_hashes_match_only_for_equal_spans(texts):
    hashes = hash_lists(
        Lists.from_binary(pa.array(["skipped", *texts], pa.string())[1:])
    ).tolist()
    assert len(set(hashes)) == len(set(texts)) == len(set(zip(texts, hashes)))


def test_terms_ignore_unicode_case_and_punctuation_and_respect_row_boundaries():
    terms = hash_terms(pa.array(["«Été», x2", "été x2", "", "ét", "é"]))
    assert terms.lengths.tolist() == [2, 2, 0, 1, 1]
    assert terms.values[:2].tolist() == terms.values[2:4].tolist()


def test_word_cache_handles_collisions_and_overflow():
    def encode_bytes(words):
        data, offsets = Lists.from_binary(words)
        return Lists(data.astype("<u4"), offsets)

    cache = WordTokenCache(slot_bits=3, room=900)
    rng = random.Random(1)
    for count in [0, 500, *[20] * 50]:
        words = pa.array(
            [b"a" * rng.randrange(30) + rng.choice([b"", b"\0"]) for _ in range(count)],
            pa.binary(),
        )
        assert (
            cache.look_up(Lists.from_binary(words), encode_bytes).to_binary()
            == encode_bytes(words).to_binary()
        )


def test_prefix_sums_carry_across_slices(spark):
    df = table(
        spark,
        "n int, _slice int",
        [(number, number % 3 == 0 and 1 or 0) for number in range(200)],
    )
    actual = with_exclusive_prefix_sum(
        df, "before", F.col("n"), ["_slice"], F.expr("n DIV 7"), ["n"]
    ).select("n", "before")
    groups = [n for n in range(200) if n % 3 == 0], [n for n in range(200) if n % 3]
    assert as_multiset(actual) == as_multiset(
        pair for group in groups for pair in zip(group, accumulate(group, initial=0))
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbers = random.Random(3).sample(range(1_000), 200)
    actual, row_count = assign_global_row_numbers(
        table(session, "_range int", numbers), "place", ["_range"], stored
    )
    assert (as_multiset(actual), row_count) == (
        as_multiset(zip(sorted(numbers), range(200))),
        200,
    )


def test_deduplicate_by_id_keeps_max_text(spark):
    assert as_multiset(deduplicate_by_id(make_edge_case_corpus(spark))) == as_multiset(
        texts_by_id(EDGE_CASE_ROWS).items()
    )


def test_stemming_truncates_by_character_and_skips_short_terms():
    texts = pa.array(["Étés ab abc", "", "東京です 𝐚𝐛𝐜𝐝", "x"])
    terms, stems = hash_terms_and_stems(texts, 3)
    assert terms.to_binary() == hash_terms(texts).to_binary()
    assert (
        stems.to_binary()
        == hash_terms(pa.array(["été", "", "東京で 𝐚𝐛𝐜", ""])).to_binary()
    )
    assert [
        hashes.lengths.tolist() for hashes in hash_terms_and_stems(pa.array([""]), 3)
    ] == [[0], [0]]
