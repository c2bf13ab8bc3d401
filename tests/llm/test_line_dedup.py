"""Tests that the suffix array finds all repeated line runs and that only later occurrences of long runs are removed."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_corpus,
    read_sample_column,
    make_edge_case_corpus,
    texts_by_id,
)
from tests.support import as_multiset, data_folder, table
from tillworks.llm import jobs, suffix_array
from tillworks.llm.line_dedup import remove_repeated_lines
from tillworks.llm.scratch import stored
from tillworks.llm.suffix_array import SuffixEntry


def brute_force_longest_matches(sequences):
    """Return the length of the longest previous match for each (doc_id, position) that has one."""
    seen_suffixes = defaultdict(list)
    match_lengths = {}
    for doc_id, sequence in sorted(sequences.items()):
        for position, symbol in enumerate(sequence):
            if seen_suffixes[symbol]:
                match_lengths[doc_id, position] = max(
                    len(commonprefix([sequence[position:], suffix]))
                    for suffix in seen_suffixes[symbol]
                )
            seen_suffixes[symbol].append(sequence[position:])
    return match_lengths


def reference_line_dedup(texts, min_chars=50):
    lines = {doc_id: text.split("\n") if text else [] for doc_id, text in texts.items()}
    nonblank_indices = {
        doc_id: [i for i, line in enumerate(doc_lines) if line.strip(" \t\r")]
        for doc_id, doc_lines in lines.items()
    }
    stripped_lines = {
        doc_id: [lines[doc_id][i].strip(" \t\r") for i in indices]
        for doc_id, indices in nonblank_indices.items()
    }
    removed_indices = defaultdict(set)
    for (doc_id, start), length in brute_force_longest_matches(stripped_lines).items():
        if sum(map(len, stripped_lines[doc_id][start : start + length])) >= min_chars:
            removed_indices[doc_id].update(
                range(
                    nonblank_indices[doc_id][start],
                    nonblank_indices[doc_id][start + length - 1] + 1,
                )
            )
    retained_lines = {
        doc_id: [
            line for i, line in enumerate(doc_lines) if i not in removed_indices[doc_id]
        ]
        for doc_id, doc_lines in lines.items()
    }
    return {
        doc_id: (
            "\n".join(retained_lines[doc_id]),
            len(lines[doc_id]),
            len(removed_indices[doc_id]),
            sorted(removed_indices[doc_id]),
        )
        for doc_id in texts
    }


def collect_by_id(df):
    return {row.doc_id: row[1:] for row in df.collect()}


def test_finds_matches_across_blocks_with_small_alphabet(spark):
    rng = random.Random(4)
    sequences = {
        doc_id: rng.choices("aab", k=rng.randrange(25)) for doc_id in range(-5, 35)
    }
    sequences |= {
        40: list("a" * 32),
        41: list("a" * 16 + "?" + "ab" * 8),
        42: sequences[3],
        43: list("a" * 23 + "b"),
    }
    rows = [
        (doc_id, *entry)
        for doc_id, sequence in sequences.items()
        for entry in enumerate(sequence)
    ]
    symbols = table(spark, "doc_id bigint, position int, symbol string", rows)
    actual = suffix_array.find_longest_previous_matches(symbols, stored, block_ranks=4)
    assert as_multiset(actual) == as_multiset(
        (*location, length)
        for location, length in brute_force_longest_matches(sequences).items()
    )


def test_computes_exact_lengths_of_long_repeats_in_few_passes(spark):
    passage = random.Random(7).choices("abc", k=700)
    prefix_lengths = 1, 15, 16, 17, 32, 255, 256, 257, 273, 511, 512, 699
    variants = (
        passage[:length] + suffix
        for length in prefix_lengths
        for suffix in ([], ["d"], passage[length + 1 : length + 40])
    )
    sequences = dict(enumerate([*variants, passage, passage, list("e" * 300)]))
    rows = [
        (doc_id, *entry)
        for doc_id, sequence in sequences.items()
        for entry in enumerate(sequence)
    ]
    materialized_tables = []

    def materialize(df):
        materialized_tables.append(stored(df))
        return materialized_tables[-1]

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    symbols = table(session, "doc_id bigint, position int, symbol string", rows)
    actual = suffix_array.find_longest_previous_matches(symbols, materialize)
    assert as_multiset(actual) == as_multiset(
        (*location, length)
        for location, length in brute_force_longest_matches(sequences).items()
    )
    assert len(materialized_tables) <= 11


def test_block_within_large_lcp_interval_emits_few_unresolved_entries():
    entries = [
        SuffixEntry(rank, doc_id=rank, position=0, lcp=1 + rank % 3)
        for rank in range(5_000)
    ]
    assert (
        sum(
            not entry.is_copy
            for entry in suffix_array.traverse_lcp_intervals(
                entries, is_whole_array=False
            )
        )
        <= 6
    )


def test_sample_documents_match_reference_line_dedup(spark):
    expected = reference_line_dedup(read_sample_column("sf0.01"))
    assert collect_by_id(jobs.repeated_lines(spark, data_folder("sf0.01"))) == expected
    assert any(
        0 < num_removed < num_lines
        for _, num_lines, num_removed, _ in expected.values()
    )


@pytest.mark.parametrize(
    ("min_chars", "min_lines", "expected"),
    [
        (9, 1, ["new\nend", "one\nalone"]),
        (1, 2, ["new\nend", "one\nalone\na long line"]),
    ],
)
def test_removes_short_lines_only_within_repeated_runs(
    spark, min_chars, min_lines, expected
):
    texts = [
        "one\ntwo\nsix\na long line",
        "new\n one\r\n\ntwo\nsix\nend",
        "one\nalone\na long line",
    ]
    actual = remove_repeated_lines(
        make_corpus(spark, texts), min_chars, min_lines
    ).select("doc_id", "text")
    assert as_multiset(actual) == as_multiset(enumerate([texts[0], *expected]))


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (50, f"first\n{VERY_LONG_TEXT}\nlast"), (51, "a" * 5_000)]
    actual = collect_by_id(remove_repeated_lines(make_edge_case_corpus(spark, rows)))
    assert actual == reference_line_dedup(texts_by_id(rows))
    assert (actual[50][0], actual[51][0]) == ("first\nlast", "")


def test_empty_input(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).isEmpty()
