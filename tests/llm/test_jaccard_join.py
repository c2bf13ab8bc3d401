"""Tests that the Jaccard similarity join produces the same groups as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    run_reference_query,
    make_corpus,
    generate_words,
    make_edge_case_corpus,
    texts_by_id,
)
from tests.support import as_multiset, data_folder
from tillworks.llm import jaccard_join, jobs, jobs_sql, packed_shuffle, prefixes
from tillworks.llm.jaccard_join import drop_near_duplicates, find_similar_groups
from tillworks.llm.shingles import compute_shingle_sets


def reference_shingles(text, width=5):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(texts, percent=75, width=5):
    shingle_sets = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and 100 * len(left & right) >= percent * len(left | right)
            and groups[left_id] is not groups[right_id]
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return as_multiset(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def generate_near_duplicates(seed, count):
    """Generate texts by making small edits to earlier ones, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_words(rng, size) for size in (3, 7, 20, 36, 70, 130)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = rng.sample(
                rng.choice(texts[:6]), rng.randrange(3)
            )
        texts.append(words)
    return dict(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÄä \n\x0b\x1c\xa0", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    actual = compute_shingle_sets(pa.array(texts), width)
    hashed_sets = [
        set(hashes.tolist()) for hashes in np.split(actual.values, actual.offsets[1:-1])
    ]
    reference_sets = [reference_shingles(text, width) for text in texts]
    assert actual.lengths.tolist() == list(map(len, reference_sets))
    assert [len(hashed_sets[0] & other) for other in hashed_sets] == [
        len(reference_sets[0] & other) for other in reference_sets
    ]


@pytest.mark.parametrize("percent", [30, 60, 75, 100])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(percent):
    rng = np.random.default_rng(percent)
    for _ in range(500):
        union_size = int(2 ** rng.uniform(0, 9))
        overlap = prefixes.min_required_overlap(union_size, percent)
        split = rng.choice([overlap, union_size, rng.integers(overlap, union_size + 1)])
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        # Worst case: the shared tokens are the most frequent, so they sort last.
        frequencies = np.sort(
            rng.choice([2, 5, 100, 10_000][rng.integers(4) :], union_size)
        )[::-1]
        set_indices = np.arange(split), np.r_[:overlap, split:union_size]
        left, right = (
            dict(
                zip(
                    *prefixes.compute_prefix_signatures(
                        tokens[indices], frequencies[indices], len(indices), percent
                    )
                )
            )
            for indices in set_indices
        )
        assert any(
            min(left[signature], right[signature]) >= overlap
            for signature in left.keys() & right.keys()
        )


def test_signatures_use_single_rare_tokens_and_few_frequent_token_combinations():
    tokens = np.random.default_rng(1).integers(0, 2**64, 4_000, np.uint64)
    rare_signatures, frequent_signatures = (
        set(
            prefixes.compute_prefix_signatures(
                tokens, np.full(4_000, count), 4_000, 75
            )[0]
        )
        for count in (2, 10_000)
    )
    assert rare_signatures == set(np.sort(tokens)[:1_001])
    assert not frequent_signatures & set(tokens) and len(frequent_signatures) < 4 * len(
        tokens
    )


@pytest.mark.parametrize(
    ("percent", "width", "classes", "receivers"),
    [(75, 5, (3, 12), 64), (60, 2, prefixes.CLASS_FREQUENCIES, 3)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, percent, width, classes, receivers
):
    monkeypatch.setattr(packed_shuffle, "MAX_RECEIVERS", receivers)
    texts = generate_near_duplicates(percent, 400)
    actual = find_similar_groups(
        make_corpus(spark, texts.items()), percent, width, classes
    )
    assert as_multiset(actual) == brute_force_groups(texts, percent, width)


def test_similar_pairs_and_membership_match_brute_force(spark):
    texts = generate_near_duplicates(9, 200)
    shingle_sets = {
        doc_id: frozenset(reference_shingles(text)) for doc_id, text in texts.items()
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    members, pairs = jaccard_join.find_similar_pairs(make_corpus(spark, texts.items()))
    assert as_multiset(members) == as_multiset(
        (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    )
    all_pairs = (
        (*sorted((canonical_ids[a], canonical_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    )
    assert as_multiset(pairs) == as_multiset(
        pair for pair in all_pairs if pair[2] >= 0.75
    )


def test_sample_documents_match_reference_sql(spark):
    actual = jobs.near_copies(spark, data_folder("sf0.01"))
    columns, rows = run_reference_query(jobs_sql.NEAR_DUPLICATE_GROUPS, "sf0.01")
    assert (actual.columns, as_multiset(actual)) == (columns, as_multiset(rows))


def test_large_near_duplicate_group_needs_few_comparisons_per_member(
    spark, monkeypatch
):
    comparison_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda pairs, *args: comparison_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    words = generate_words(random.Random(2), 150)
    texts = [
        " ".join([*words[: doc_id % 150], f"edit{doc_id}", *words[doc_id % 150 + 1 :]])
        for doc_id in range(1_500)
    ]
    assert as_multiset(
        find_similar_groups(make_corpus(spark, texts)).select("component_id")
    ) == {(0,): 1_500}
    assert sum(comparison_counts) < 20 * len(texts)


def test_edge_case_rows_and_inclusive_threshold(spark):
    threshold_rows = [
        (40, "a b c d e f g h"),
        (41, "A  b\tc d e f g"),
        (42, "c d e f g h"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *threshold_rows,
        (43, "ONE"),
        (44, VERY_LONG_TEXT[100_000:]),
    ]
    assert as_multiset(
        find_similar_groups(make_edge_case_corpus(spark, rows))
    ) == brute_force_groups(texts_by_id(rows))
    expected_rows = [row for row in rows if row[0] not in (41, 43, 44)]
    assert as_multiset(
        drop_near_duplicates(make_edge_case_corpus(spark, rows))
    ) == as_multiset(make_edge_case_corpus(spark, expected_rows))


def test_empty_input_and_invalid_threshold(spark):
    assert find_similar_groups(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        find_similar_groups(make_corpus(spark, []), percent=0)
