"""Tests for exact deduplication with the extendible hash index, including bucket splits and key collisions."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_reference_query,
    make_corpus,
    generate_text,
    make_edge_case_corpus,
)
from tests.support import (
    SimulatedCrash,
    as_multiset,
    list_data_files,
    data_folder,
    inject_crash,
)
from tillworks import files
from tillworks.llm import exact_dedup, jobs, jobs_sql
from tillworks.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillworks.llm.hash_directory import Bucket, Directory


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def make_duplicate_rows(ids, num_distinct):
    return [(doc_id, generate_text(doc_id % num_distinct, 12)) for doc_id in ids]


def test_sample_documents_match_reference_sql(spark):
    actual = jobs.exact_copies(spark, data_folder("sf0.01"))
    columns, rows = run_reference_query(jobs_sql.EXACT_DUPLICATE_GROUPS, "sf0.01")
    assert (actual.columns, as_multiset(actual)) == (columns, as_multiset(rows))


def test_splits_only_overfull_bucket_and_doubles_directory_as_needed():
    directory = Directory([Bucket(0, 1, "old"), Bucket(1, 1, "old")])
    loaded_buckets = directory.split_overfull(
        np.array([6, 6, 1, 0, 0, 0, 0, 0]), capacity=10
    )
    assert [directory.buckets[bucket_id][:2] for bucket_id in directory.entries] == [
        (0, 3),
        (1, 3),
        *[(1, 2)] * 2,
        *[(1, 1)] * 4,
    ]
    assert loaded_buckets == [0, 2, 3] and directory.buckets[1].generation == "old"


def test_key_collisions_are_chained_and_resolved_by_byte_comparison(spark, tmp_path):
    rows = [*make_duplicate_rows(range(300), 100), (300, ""), (301, None)]
    assert as_multiset(
        find_exact_duplicates(make_corpus(spark, rows), str(tmp_path), key_bits=6)
    ) == as_multiset(reference_exact_duplicates(rows))
    chain_lengths = {
        row.chain_length for row in HashIndex(spark, str(tmp_path)).entries().collect()
    }
    assert 1 in chain_lengths and max(chain_lengths) > 2


def test_index_grows_incrementally_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def open_index():
        return HashIndex(spark, str(tmp_path), bucket_bytes=1_500)

    batches = (
        make_duplicate_rows(range(40), 30),
        make_duplicate_rows(range(40, 500), 300),
        make_duplicate_rows([500], 7),
    )
    open_index().insert(make_corpus(spark, batches[0]))
    initial_depth = open_index().directory.depth
    inject_crash(monkeypatch, files, "publish_note")
    with pytest.raises(SimulatedCrash):
        open_index().insert(make_corpus(spark, batches[1]))
    monkeypatch.undo()
    open_index().insert(make_corpus(spark, batches[1]))
    assert open_index().directory.depth > initial_depth

    files_before = list_data_files(tmp_path)
    open_index().insert(make_corpus(spark, batches[2]))
    assert len(list_data_files(tmp_path) - files_before) == 1
    all_rows = sum(batches, [])
    assert as_multiset(
        open_index().resolve(make_corpus(spark, all_rows))
    ) == as_multiset(reference_exact_duplicates(all_rows))
    assert open_index().entries().count() == 300


def test_map_side_combine_emits_hot_text_once_per_task():
    def make_batch(start_id):
        ids = list(range(start_id, start_id + 30))
        texts = ["hot" if doc_id % 3 == 0 else str(doc_id) for doc_id in ids]
        return pa.record_batch(
            {"key": [0] * 30, "text": texts, "keep_id": ids, "group_size": [1] * 30}
        )

    combined = pa.Table.from_batches(
        exact_dedup._map_side_combine(map(make_batch, range(0, 300, 30)))
    ).to_pylist()
    assert len(combined) == 201
    assert [
        (row["keep_id"], row["group_size"]) for row in combined if row["text"] == "hot"
    ] == [(297, 100)]


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (None, "no id at all"), (30, "One"), (31, "one ")]
    assert as_multiset(
        find_exact_duplicates(make_edge_case_corpus(spark, rows))
    ) == as_multiset(reference_exact_duplicates(rows))
    expected_rows = set(rows) - {(0, None), (None, "one")}
    assert as_multiset(
        drop_exact_duplicates(make_edge_case_corpus(spark, rows))
    ) == as_multiset(make_edge_case_corpus(spark, expected_rows))


def test_empty_input(spark):
    assert (
        find_exact_duplicates(make_corpus(spark, [])).isEmpty()
        and drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
    )
