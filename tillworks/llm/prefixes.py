"""Prefix filtering with k-wise token signatures. Sufficiently similar sets are guaranteed to share a signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by ascending
frequency and bucketed into frequency classes. A rare token is a signature on its own. Tokens in class k form
signatures only in combinations of k, which are far more selective.

Given n combinable tokens, another set must be missing n - k + 1 of them to share no combination. The prefix is
extended until this coverage sums to more tokens than a similar set can be missing. To limit the number of
combinations in long prefixes, each class is hash-partitioned into groups, and tokens combine only within a group.
The group count depends on the size of the smaller set, so signatures are generated for each power-of-two size
range that a matching set could fall into.
"""

from functools import cache
from itertools import combinations

import numpy as np

from tillworks.llm.hashing import GOLDEN_RATIO_64, mix, positions_within_segments

# Frequency thresholds at which tokens form signatures only in pairs and only in triples, respectively.
CLASS_FREQUENCIES = (64, 4096)
# Below this similarity threshold, the prefix spans most of the set and combinations cost more than they save.
MIN_PERCENT_TO_COMBINE = 60


def min_required_overlap(set_size: int, threshold_pct: int) -> int:
    """Return the minimum overlap a set of `set_size` tokens needs for a Jaccard similarity of `threshold_pct`%."""
    return -(-threshold_pct * set_size // 100)


@cache
def _combination_offsets(earlier: int, wanted: int) -> np.ndarray:
    """Return all size-`wanted` combinations of a group's `earlier` tokens, as offsets back from the current token."""
    return np.array(list(combinations(range(1, earlier + 1), wanted)), np.int64)


def _compute_level_signatures(
    tokens: np.ndarray, classes: np.ndarray, required_coverage: int, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of the shortest prefix with `required_coverage`, and the coverage preceding each one."""
    arity = classes + 1 if num_groups else np.ones_like(classes)
    group_ids = np.where(
        arity > 1,
        classes * num_groups + (tokens % max(1, num_groups)).astype(np.int64),
        0,
    )
    order = np.argsort(group_ids, kind="stable")
    rank_in_group = np.empty_like(order)
    rank_in_group[order] = positions_within_segments(np.bincount(group_ids))
    adds_coverage = rank_in_group >= arity - 1
    prior_coverage = np.cumsum(adds_coverage) - adds_coverage
    tokens = tokens[order]
    arity = arity[order]
    rank_in_group = rank_in_group[order]
    prior_coverage = prior_coverage[order]
    end_indices = np.flatnonzero(
        adds_coverage[order] & (prior_coverage < required_coverage)
    )
    shape_keys = (
        np.where(arity > 1, rank_in_group, 0)[end_indices] * (arity.max() + 1)
        + arity[end_indices]
    )
    signatures, coverages = [], []
    for shape_key in np.unique(shape_keys):
        indices = end_indices[shape_keys == shape_key]
        k = int(arity[indices[0]])
        preceding_tokens = tokens[
            indices[:, None, None]
            - _combination_offsets(int(rank_in_group[indices[0]]) * (k > 1), k - 1)
        ]
        signatures.append(
            (
                tokens[indices, None]
                + mix(preceding_tokens * GOLDEN_RATIO_64).sum(axis=2, dtype=np.uint64)
            ).ravel()
        )
        coverages.append(np.repeat(prior_coverage[indices], preceding_tokens.shape[1]))
    return np.concatenate(signatures), np.concatenate(coverages)


def compute_prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    set_size: int,
    threshold_pct: int,
    class_frequencies=CLASS_FREQUENCIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's distinct signatures and the overlap upper bound (`reach`) of each.

    `tokens` is the subset of the set's `set_size` tokens that also occur in other sets, and must have at least
    `min_required_overlap` entries. Any two similar sets share a signature whose reach in both sets is at least
    their overlap.
    """
    order = np.lexsort((tokens, frequencies))
    tokens, classes = tokens[order], np.searchsorted(
        class_frequencies, frequencies[order], side="right"
    )
    required_coverage = len(tokens) - min_required_overlap(set_size, threshold_pct) + 1
    # Up to k - 1 tokens per class-k group add no coverage. Their total must stay below the overlap; cap it at half.
    overlap_per_group = 2 * max(1, sum(range(len(class_frequencies) + 1)))
    levels = range(
        min_required_overlap(set_size, threshold_pct).bit_length() - 1,
        set_size.bit_length(),
    )
    group_counts = {
        min_required_overlap(1 << level, threshold_pct) // overlap_per_group
        for level in levels
    }
    if threshold_pct < MIN_PERCENT_TO_COMBINE:
        group_counts = {0}
    level_results = (
        _compute_level_signatures(tokens, classes, required_coverage, num_groups)
        for num_groups in group_counts
    )
    signatures, coverages = map(np.concatenate, zip(*level_results))
    coverage_order = np.argsort(coverages, kind="stable")
    unique_signatures, first_indices = np.unique(
        signatures[coverage_order], return_index=True
    )
    return unique_signatures, len(tokens) - coverages[coverage_order][first_indices]
