"""Tests for the toxicity model. Synthetic nonsense words stand in for toxic terms."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_sample_column,
    generate_text,
    generate_words,
    make_edge_case_corpus,
)
from tests.support import as_multiset, data_folder, table, values
from tillworks.llm import jobs, toxicity
from tillworks.llm.toxicity import ToxicityModel, TrainingConfig

LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(seed, is_toxic):
    """Generate text with two marker words separated by a third. Both classes contain both markers; only their order differs."""
    rng = random.Random(seed)
    words = generate_words(rng, 12)
    words[5:8:2] = ["grub", "wux"] if is_toxic else ["wux", "grub"]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    docs_df = make_corpus(spark, [example(*label) for label in labels])
    return toxicity.fit_toxicity(
        docs_df,
        table(spark, LABELS_SCHEMA, labels),
        TrainingConfig(examples_per_learner=200, slot_bits=18),
    )


def test_averaged_model_learns_skip_gram_with_sparse_weights(model):
    scores = model.score(
        pa.array([example(seed, seed % 2) for seed in range(1000, 1200)])
    )
    assert (scores[1::2] > 0.5).all() and (
        scores[::2] < toxicity.TOXICITY_THRESHOLD
    ).all()
    training_slots = toxicity.featurize(
        pa.array([example(seed, seed % 4 == 0) for seed in range(600)]), 18
    ).slots
    assert len(model.slots) < len(set(training_slots)) / 20


def test_generalizes_to_unseen_words_with_toxic_stem(spark):
    def make_text(seed, is_toxic):
        return f"{generate_text(seed, 12)} {'zörbl' if is_toxic else 'zörbi'}{seed}"

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    docs_df = make_corpus(spark, [make_text(*label) for label in labels])
    fitted_model = toxicity.fit_toxicity(
        docs_df,
        table(spark, LABELS_SCHEMA, labels),
        TrainingConfig(slot_bits=18, passes=2),
    )
    scores = fitted_model.score(
        pa.array([make_text(seed, seed % 2) for seed in range(1000, 1100)])
    )
    assert (scores[1::2] > 0.5).all() and (
        scores[::2] < toxicity.TOXICITY_THRESHOLD
    ).all()


def test_ftrl_update_matches_published_algorithm():
    config = TrainingConfig(
        slot_bits=6, alpha=0.5, beta=1.0, l1=0.05, l1_growth=0.0, l2=0.1
    )
    state = np.zeros((64, 2))
    z = [0.0] * 64
    n = [0.0] * 64
    for seed in range(30):
        text, label = example(seed, seed % 2), seed % 2
        toxicity._apply_ftrl_update(
            state, pa.record_batch({"text": [text], "toxic": [label]}), config
        )
        x = dict(zip(*toxicity.featurize(pa.array([text]), 6)[1:]))
        w = {
            i: -math.copysign(max(abs(z[i]) - 0.05, 0), z[i])
            / ((1 + n[i] ** 0.5) / 0.5 + 0.1)
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i, value in x.items():
            gradient = error * value
            z[i] += gradient - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            n[i] += gradient**2
    assert state.T == pytest.approx(np.array([z, n]))


def test_held_out_precision_and_recall(spark):
    labels = read_sample_column("sf0.1", "labels", "toxic")
    scored_rows = jobs.toxicity_scores(spark, data_folder("sf0.1")).collect()
    assert len(scored_rows) == len(read_sample_column("sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    confusion_matrix = as_multiset(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.88
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts = read_sample_column("sf0.001")
    labels = read_sample_column("sf0.001", "labels", "toxic")
    flipped_labels = [
        label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    assert as_multiset(jobs.toxicity_scores(spark, str(tmp_path))) == as_multiset(
        jobs.toxicity_scores(spark, data_folder("sf0.001"))
    )


def test_edge_case_scores_depend_only_on_text_and_clean_rows_are_preserved(
    spark, model
):
    clean_rows = [
        (None, example(1, False)),
        (7, example(2, False)),
        (7, example(2, False)),
    ]
    assert as_multiset(
        toxicity.drop_toxic(
            make_edge_case_corpus(spark, [*clean_rows, (7, example(3, True))]), model
        )
    ) == as_multiset(make_edge_case_corpus(spark, clean_rows))
    expected = [
        (doc_id, model.score(pa.array([text or ""]))[0])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert as_multiset(
        toxicity.score_toxicity(make_edge_case_corpus(spark), model)
    ) == as_multiset(expected)
    assert all(0 <= score <= 1 for _, score in expected)


def test_training_handles_edge_case_rows_and_labels(spark):
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [
            (0, 0),
            (1, 0),
            (4, 1),
            (4, 0),
            (5, None),
            (9, 0),
            (20, 0),
            (None, 1),
            (99, 1),
        ],
    )
    fitted_model = toxicity.fit_toxicity(
        make_edge_case_corpus(spark), labels_df, TrainingConfig(slot_bits=16, passes=2)
    )
    first_score, second_score = fitted_model.score(
        pa.array(["one", "the greater text"])
    )
    assert first_score >= second_score


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean ones"])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    fitted_model = toxicity.fit_toxicity(
        make_corpus(spark, ["a b"]), table(spark, LABELS_SCHEMA, labels)
    )
    assert values(
        toxicity.score_toxicity(make_corpus(spark, ["a b"]), fitted_model), "score"
    ) == [0]
    assert toxicity.drop_toxic(make_corpus(spark, []), fitted_model).isEmpty()


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    texts = pa.array([example(5, True), ""])
    assert (
        ToxicityModel.load(spark, str(tmp_path / "model.json")).score(texts).tolist()
        == model.score(texts).tolist()
    )
