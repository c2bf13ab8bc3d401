"""An adaptive, context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions:

- order 0: the frequency of each id in the block so far;
- order 1 and order 2: the majority-vote successor of the previous id and of the previous two ids, respectively.

The weights adapt to observed hit rates, tracked separately for each combination of the two predictors' confidence
levels. The decoder rebuilds the same model from the decoded ids, so no table is stored. All arithmetic is exact.

A block is split into lanes that advance in lockstep. Lanes share the model but have separate coder states, so each
step takes a few vectorized operations instead of one Python call per id.
"""

import numpy as np

from tillworks.llm.hashing import lengths_to_offsets

ID_BITS = 19
COUNT_BITS, WEIGHT_BITS = 20, 6
TOTAL_BITS = COUNT_BITS + WEIGHT_BITS
DIGIT_BITS = 32
# Each lane's range stays between this value and 2 ** 63, so renormalization needs at most one digit per step.
MIN_RANGE = 1 << 31

IDS_PER_LANE = 500
CONFIDENCE_LEVELS = 8
PAIR_SLOTS = 1 << 16
PAIR_MULTIPLIER = 0x1E3779B1
# Counts and weights are refreshed after each of these steps, then at every multiple of the last one.
REFRESH_STEPS = (1, 4, 16, 48, 128)


class _MajorityVotePredictor:
    """A per-context next-id predictor that uses a running majority vote, with the vote margin as its confidence."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        entries = self._table.take(self._contexts)
        self.ids, self.confidence = entries & ((1 << ID_BITS) - 1), entries >> ID_BITS

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the votes and return a mask of correct predictions. If lanes share a context, the last write wins."""
        hits = self.ids == ids
        wins = (hits | (self.confidence == 0)).astype(np.int32)
        confidence = np.minimum(
            self.confidence + wins + wins - 1, CONFIDENCE_LEVELS - 1
        )
        self._table[self._contexts] = (
            (confidence << ID_BITS) + self.ids + wins * (ids - self.ids)
        )
        return hits.view(np.int8)


class _MixtureModel:
    """The mixture distribution of each lane's next id, represented as intervals in [0, 2 ** TOTAL_BITS)."""

    def __init__(self, vocab_size: int, num_lanes: int):
        self._first = _MajorityVotePredictor(vocab_size)
        self._second = _MajorityVotePredictor(PAIR_SLOTS)
        self._counts = np.zeros(vocab_size, np.int64)
        # Per-state counts of which predictors were correct: neither, order 1 only, order 2 only, or both.
        self._outcomes = np.zeros((2 * CONFIDENCE_LEVELS**2, 4), np.int64)
        self._unlearned, self._steps = [], 0
        self._last = np.zeros(num_lanes, np.int32)
        self._refresh()
        self._predict(self._last)

    def _refresh(self) -> None:
        smoothed = 64 * self._counts + 1
        sizes = 1 + smoothed * ((1 << COUNT_BITS) - len(smoothed)) // smoothed.sum()
        self._starts, self._id_at = lengths_to_offsets(sizes).astype(np.int32), None
        _, order1_only, order2_only, both = self._outcomes.T
        totals = self._outcomes.sum(axis=1) + 1
        max_weight = (1 << WEIGHT_BITS) - 1
        order1_weight = max_weight * order1_only // totals
        order2_weight = max_weight * (order2_only + both) // totals
        self._weights = ((order2_weight << WEIGHT_BITS) + order1_weight).astype(
            np.int32
        )

    def _predict(self, ids: np.ndarray) -> None:
        order1, order2 = self._first, self._second
        order1.predict(ids)
        order2.predict((self._last * PAIR_MULTIPLIER + ids) & (PAIR_SLOTS - 1))
        self._last = ids
        self._states = 2 * (
            order1.confidence * CONFIDENCE_LEVELS + order2.confidence
        ) + (order1.ids == order2.ids)
        weights = self._weights.take(self._states)
        order1_weight = weights & ((1 << WEIGHT_BITS) - 1)
        order2_weight = weights >> WEIGHT_BITS
        self._scale = (1 << WEIGHT_BITS) - order1_weight - order2_weight
        self._first_mass, self._second_mass = (
            order1_weight << COUNT_BITS,
            order2_weight << COUNT_BITS,
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval."""
        indices = ids.astype(np.intp)
        start = self._scale * self._starts.take(indices)
        size = self._scale * self._starts[1:].take(indices) - start
        for predicted_ids, mass in (
            (self._first.ids, self._first_mass),
            (self._second.ids, self._second_mass),
        ):
            start += mass * (predicted_ids < ids)
            size += mass * (predicted_ids == ids)
        return start, size

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `points`.

        Subtracts the probability mass added by the two predictors, then looks up the result in the order-0 table.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), np.diff(self._starts)
            )
        order1_ids = self._first.ids
        order2_ids = self._second.ids
        order1_start = self._scale * self._starts.take(
            order1_ids
        ) + self._second_mass * (order2_ids < order1_ids)
        order2_start = self._scale * self._starts.take(
            order2_ids
        ) + self._first_mass * (order1_ids <= order2_ids)
        order0_points = points - np.minimum(
            np.maximum(points, order1_start) - order1_start, self._first_mass
        )
        order0_points -= np.minimum(
            np.maximum(points, order2_start) - order2_start, self._second_mass
        )
        return self._id_at.take((order0_points / self._scale).astype(np.intp))

    def advance(self, ids: np.ndarray) -> None:
        """Update the model with each lane's id and predict the next one."""
        self._unlearned.append(
            (
                ids,
                4 * self._states
                + (self._first.learn(ids) + 2 * self._second.learn(ids)),
            )
        )
        self._steps += 1
        if self._steps in REFRESH_STEPS or self._steps % REFRESH_STEPS[-1] == 0:
            observed_ids, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(observed_ids, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._unlearned.clear()
            self._refresh()
        self._predict(ids)


def _lane_layout(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for `num_ids` ids."""
    num_lanes = max(1, -(-num_ids // IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


def _propagate_carries(sums: np.ndarray, prev_indices: np.ndarray) -> np.ndarray:
    """Convert sums to digits, carrying overflow to the lane's previous digit. A lane's first digit never overflows."""
    while len(overflow_indices := np.flatnonzero(sums >> DIGIT_BITS)):
        carries = sums[overflow_indices] >> DIGIT_BITS
        sums &= (1 << DIGIT_BITS) - 1
        sums[prev_indices[overflow_indices]] += carries
    return sums.astype("<u4")


def compress(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ids below `vocab_size` with a new model. Digits from all lanes are interleaved in decoding order."""
    if vocab_size > 1 << ID_BITS:
        raise ValueError(f"ids must be below {1 << ID_BITS}")
    num_lanes, num_steps = _lane_layout(len(ids))
    model = _MixtureModel(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, 1 << DIGIT_BITS)
    sums, prev_indices = np.empty((2, num_lanes * (num_steps + 1)), np.int64)
    pending_indices = np.arange(num_lanes)
    cursor = num_lanes
    ids_by_lane = np.pad(ids, (0, num_lanes * num_steps - len(ids))).reshape(
        num_lanes, num_steps
    )
    for step_ids in np.ascontiguousarray(ids_by_lane.T, np.int32):
        start, size = model.interval(step_ids)
        unit = width >> TOTAL_BITS
        low += unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < MIN_RANGE)
        prev_indices[cursor : cursor + len(renorm_lanes)] = flush_indices = (
            pending_indices[renorm_lanes]
        )
        sums[flush_indices], low[renorm_lanes] = low[renorm_lanes], 0
        pending_indices[renorm_lanes] = np.arange(
            cursor, cursor := cursor + len(renorm_lanes)
        )
        width[renorm_lanes] <<= DIGIT_BITS
        model.advance(step_ids)
    sums[pending_indices] = low
    return _propagate_carries(sums[:cursor], prev_indices).tobytes()


def decompress(encoded: bytes, num_ids: int, vocab_size: int) -> np.ndarray:
    """Decode the `num_ids` ids encoded by `compress`."""
    num_lanes, num_steps = _lane_layout(num_ids)
    model = _MixtureModel(vocab_size, num_lanes)
    digits = np.frombuffer(encoded, "<u4")
    cursor = num_lanes
    value = digits[:num_lanes].astype(np.int64)
    width = np.full(num_lanes, 1 << DIGIT_BITS)
    ids = np.empty((num_steps, num_lanes), "<u4")
    for step in range(num_steps):
        unit = width >> TOTAL_BITS
        ids[step] = step_ids = model.ids_at((value // unit).astype(np.int32))
        start, size = model.interval(step_ids)
        value -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < MIN_RANGE)
        value[renorm_lanes] = (value[renorm_lanes] << DIGIT_BITS) + digits[
            cursor : (cursor := cursor + len(renorm_lanes))
        ]
        width[renorm_lanes] <<= DIGIT_BITS
        model.advance(step_ids)
    return ids.T.ravel()[:num_ids]
