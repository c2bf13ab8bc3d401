"""Tests that shards are balanced, complete and contiguously indexed, and that linked documents are co-located."""

import random
import zlib
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_sample_column,
    generate_text,
    make_edge_case_corpus,
)
from tests.support import as_multiset, data_folder, physical_plan, table
from tillworks.llm import jobs, sharding


def collect_shard_assignments(docs_df, edges_df=None, shards=4, **options):
    metadata_df = sharding.compute_record_metadata(docs_df).checkpoint()
    edges_df = (
        sharding.build_group_edges(metadata_df, "digest")
        if edges_df is None
        else edges_df
    )
    return sharding.assign_shards(metadata_df, edges_df, shards, **options).collect()


def assert_valid_sharding(rows, documents, shards):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    assert as_multiset(row[:3] for row in rows) == as_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    mean_shard_size = sum(row.size for row in rows) / shards
    max_record_size = max(row.size for row in rows)
    assert {row.shard for row in rows} <= set(range(shards))
    for shard in range(shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size)
            <= max_record_size + shards
        )


def test_duplicate_sample_documents_share_a_shard(spark):
    result_df = jobs.balanced_shards(spark, data_folder("sf0.1"))
    texts = read_sample_column("sf0.1")
    rows = result_df.collect()
    shards_by_text = defaultdict(set)
    assert_valid_sharding(rows, texts.items(), 24)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )


def test_colocates_communities_when_all_documents_are_linked(spark):
    rng = random.Random(3)
    edges = [
        (doc_id, doc_id - doc_id % 10 + rng.randrange(10))
        for doc_id in range(800)
        for _ in range(4)
    ]
    edges += [(rng.randrange(800), rng.randrange(800)) for _ in range(80)]
    documents = [(doc_id, "x" * rng.randrange(50, 150)) for doc_id in range(800)]
    rows = collect_shard_assignments(
        make_corpus(spark, documents),
        table(spark, "a bigint, b bigint", [*edges, (1, None), (2, 9_999)]),
    )
    assert_valid_sharding(rows, documents, 4)
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    # Random shard assignment would cut two thirds of the edges.
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges) < 0.2 * len(
        edges
    )


def test_splits_group_larger_than_a_shard(spark):
    documents = [
        (doc_id, generate_text(0 if doc_id % 3 == 0 else doc_id, 20))
        for doc_id in range(900)
    ]
    assert_valid_sharding(
        collect_shard_assignments(make_corpus(spark, documents), shards=8), documents, 8
    )


def test_move_quotas_allow_swaps_and_share_spare_capacity():
    requested_moves = {(0, 1): 100, (1, 0): 40, (2, 1): 140, (1, 2): 0, (0, 3): 5}
    spare_capacity = {0: 0, 1: 50, 2: 9, 3: -7}
    assert sharding.compute_move_quotas(requested_moves, spare_capacity) == {
        (0, 1): 55,
        (1, 0): 40,
        (2, 1): 35,
        (1, 2): 0,
        (0, 3): 0,
    }


def test_assigns_all_edge_case_rows(spark):
    assert_valid_sharding(
        collect_shard_assignments(make_edge_case_corpus(spark)), EDGE_CASE_ROWS, 4
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert collect_shard_assignments(make_corpus(spark, [])) == []
    with pytest.raises(ValueError, match="shard"):
        collect_shard_assignments(make_corpus(spark, ["a"]), shards=0)
