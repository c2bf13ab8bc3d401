"""A toxicity classifier: logistic regression over hashed words, stems, bigrams and skip-grams.

It is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Learning
rates are per coordinate, and an L1 penalty keeps uninformative weights at exactly zero, so the model that is
broadcast for scoring is small. Several learners train in parallel, each on its own partition of the examples,
and their states are averaged after every epoch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.llm.batches import (
    Batches,
    map_batches,
    text_or_empty,
    with_computed_columns,
)
from tillworks.llm.corpus import deduplicate_by_id, unique_column_name
from tillworks.llm.hashing import GOLDEN_RATIO_64, hash_terms_and_stems, mix
from tillworks.llm.scratch import Materializer, temporary_tables
from tillworks.operators.joins import broadcast_if_few
from tillworks.operators.results import create_literal_df

TOXICITY_THRESHOLD = 0.3
# Longer words also emit a prefix of this length, so that inflected forms share a weight. Five suits most alphabetic
# languages (McNamee et al., "Addressing Morphological Variation in Alphabetic Languages", 2009).
STEM_CHARS = 5
# Word distances for pair features: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Most pairs occur in only one text. Downweighting them relative to words reduces overfitting.
PAIR_WEIGHT = 0.5

# Between epochs, the optimizer state is stored as a table of this many blocks of hash slots.
STATE_BLOCKS = 256
STATE = "block bigint, state binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` labelled documents are used, sampled by a hash of their id."""

    max_examples: int = 40_000
    examples_per_learner: int = 5_000
    examples_per_step: int = 8
    passes: int = 6
    slot_bits: int = 21
    # The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    alpha: float = 20.0
    beta: float = 0.1
    # The L1 penalty grows with the same square root, matching the gradient sum of a frequent but uninformative word.
    l1: float = 0.07
    l1_growth: float = 1.5
    l2: float = 0.0


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def featurize(texts: pa.Array, slot_bits: int) -> SparseFeatures:
    """Convert texts to sparse features using feature hashing.

    Slot 0 is the bias. Words and stems hash into the rest of the lower half, and the more numerous pairs into the
    upper half. Values are based on sqrt(term count / word count), which normalizes for text length.
    """
    words, stems = hash_terms_and_stems(texts, STEM_CHARS)
    word_rows = words.owners
    pair_offset = 1 << (slot_bits - 1)
    flat_indices = [np.arange(len(texts)) << slot_bits]
    for terms in (words, stems):
        flat_indices.append(
            (terms.owners << slot_bits)
            + 1
            + (terms.values % (pair_offset - 1)).view(np.int64)
        )
    for distance in PAIR_DISTANCES:
        pair_hashes = mix(
            words.values[:-distance] * GOLDEN_RATIO_64
            + words.values[distance:]
            + np.uint64(distance > 1)
        )
        slots = pair_offset + (pair_hashes & (pair_offset - 1)).view(np.int64)
        flat_indices.append(
            ((word_rows[distance:] << slot_bits) + slots)[
                word_rows[distance:] == word_rows[:-distance]
            ]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> slot_bits
    slots = flat_indices & (2 * pair_offset - 1)
    values = np.sqrt(counts / np.maximum(words.lengths, 1)[rows]) * np.where(
        slots < pair_offset, 1.0, PAIR_WEIGHT
    )
    return SparseFeatures(rows, slots, np.where(slots == 0, 1.0, values))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _weights(state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Compute weights from FTRL state rows of (z, n): the adjusted gradient sum and the sum of squared gradients."""
    z, sqrt_n = state[:, 0], np.sqrt(state[:, 1])
    thresholded = np.maximum(np.abs(z) - config.l1 - config.l1_growth * sqrt_n, 0)
    return (
        -np.sign(z) * thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2)
    )


def _apply_ftrl_update(
    state: np.ndarray, examples: pa.RecordBatch, config: TrainingConfig
) -> None:
    """Update `state` in place with one FTRL-proximal step on a mini-batch."""
    rows, slots, values = featurize(examples["text"], config.slot_bits)
    active_slots, inverse_indices = np.unique(slots, return_inverse=True)
    prev_state = state.take(active_slots, axis=0)
    weights = _weights(prev_state, config)
    errors = (
        _sigmoid(np.bincount(rows, weights[inverse_indices] * values))
        - examples["toxic"].to_numpy()
    )
    gradients = np.bincount(inverse_indices, errors[rows] * values)
    sum_squares = prev_state[:, 1] + gradients**2
    sigma = (np.sqrt(sum_squares) - np.sqrt(prev_state[:, 1])) / config.alpha
    state[active_slots, 0], state[active_slots, 1] = (
        prev_state[:, 0] + gradients - sigma * weights,
        sum_squares,
    )


def _average_block(states: pa.Table) -> pa.Table:
    mean = np.mean(
        [np.frombuffer(state, np.float32) for state in states["state"].to_pylist()],
        axis=0,
    )
    return pa.table({"block": states["block"][:1], "state": [mean.tobytes()]})


def _train_epoch(
    examples: DataFrame, state: DataFrame, n_learners: int, config: TrainingConfig
) -> DataFrame:
    """Run one epoch: each learner loads `state` and then trains on its partition, and the new states are averaged."""

    def train_partition(batches: Batches) -> Batches:
        local_state = np.zeros((1 << config.slot_bits, 2), np.float32)
        blocks = np.array_split(local_state.ravel(), STATE_BLOCKS)
        for batch in batches:
            for row in batch.select(["block", "state"]).drop_null().to_pylist():
                blocks[row["block"]][:] = np.frombuffer(row["state"], np.float32)
            for start in range(
                batch["toxic"].null_count, len(batch), config.examples_per_step
            ):
                _apply_ftrl_update(
                    local_state, batch.slice(start, config.examples_per_step), config
                )
        yield pa.record_batch(
            {
                "block": range(STATE_BLOCKS),
                "state": [block.tobytes() for block in blocks],
            }
        )

    replicated_state = state.withColumn(
        "learner", F.explode(F.lit(list(range(n_learners))))
    )
    learner_inputs = examples.withColumn("learner", F.hash("doc_id")).unionByName(
        replicated_state, allowMissingColumns=True
    )
    partitioned = learner_inputs.repartitionById(
        n_learners, "learner"
    ).sortWithinPartitions(F.isnull("block"), F.xxhash64("doc_id"))
    return (
        map_batches(partitioned, train_partition, STATE)
        .groupBy("block")
        .applyInArrow(_average_block, STATE)
    )


class ToxicityModel(NamedTuple):
    """A sparse model that stores its nonzero weights by slot, at most 2 ** slot_bits of them."""

    slot_bits: int
    slots: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        weights = np.zeros(1 << self.slot_bits, np.float32)
        weights[self.slots] = self.weights
        rows, slots, values = featurize(texts, self.slot_bits)
        return _sigmoid(np.bincount(rows, weights.take(slots) * values))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_note(
            spark,
            path,
            {
                name: np.asarray(value).tolist()
                for name, value in self._asdict().items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        model_data = files.read_metadata(spark, path)
        if model_data is None:
            raise FileNotFoundError(f"{path} holds no model")
        return cls(
            model_data["slot_bits"],
            np.array(model_data["slots"], np.int64),
            np.array(model_data["weights"], np.float32),
        )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, limit: int, materialize: Materializer
) -> DataFrame:
    """Return the labels of the `limit` documents with the lowest id hashes.

    A prefilter reduces the sort input to about twice `limit` rows.
    """
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(int(toxic) != 0)) AS toxic"))
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    )
    if (total := matched_labels.count()) <= limit:
        return matched_labels
    candidates = matched_labels.where(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 <= (2 * limit + 100) / total
    )
    return materialize(candidates.orderBy(F.xxhash64("doc_id")).limit(limit))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents in `docs` that have a (`doc_id`, `toxic`) row in `labels`.

    Null labels and null ids are ignored. An id with several labels is toxic if any is positive, and an id with
    several texts uses the one that sorts last. With no toxic examples, the model scores every text as zero.
    """
    with temporary_tables(docs.sparkSession) as materialize:
        sampled_labels = _sample_labels(docs, labels, config.max_examples, materialize)
        n_examples, n_toxic = sampled_labels.agg(F.count("*"), F.sum("toxic")).first()
        if not n_toxic:
            return ToxicityModel(
                config.slot_bits, np.array([0]), np.array([-np.inf], np.float32)
            )
        examples = materialize(
            deduplicate_by_id(docs).join(broadcast_if_few(sampled_labels), "doc_id")
        )
        state = create_literal_df(docs.sparkSession, [], STATE)
        for _ in range(config.passes):
            state = materialize(
                _train_epoch(
                    examples,
                    state,
                    -(-n_examples // config.examples_per_learner),
                    config,
                )
            )
        state_bytes = b"".join(row.state for row in sorted(state.collect()))
    weights = _weights(np.frombuffer(state_bytes, np.float32).reshape(-1, 2), config)
    return ToxicityModel(
        config.slot_bits, np.flatnonzero(weights), weights[weights != 0]
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep_cols: Sequence[str] = ("doc_id",),
    score_col: str = "score",
) -> DataFrame:
    """Return `keep_cols` and a toxicity score from 0 to 1 for each row, based only on that row's full text.

    Null and empty texts are scored by the bias alone. Null and duplicate ids pass through, and empty input gives
    empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        keep_cols,
        [text_or_empty()],
        lambda texts: [model_broadcast.value.score(texts)],
        f"{score_col} double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all input columns regardless of their names."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, docs.columns, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
