"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.hashing import (
    GOLDEN_RATIO_64,
    Lists,
    hash_lists,
    mix,
    lengths_to_offsets,
)

SEEDS_PER_TRY = 64


class PerfectHash:
    """A one-to-one mapping from n distinct keys to slots 0 through n - 1.

    Keys are hashed into buckets. Each bucket stores a displacement seed that maps its keys to free slots without
    collisions. Single-key buckets instead store the slot's bitwise complement, which is always negative.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_lists(Lists.from_binary(keys))
        if len(keys) == 0 or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = len(keys)
        self._seeds = np.zeros(self._size, np.int32)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=self._size)
        grouped_hashes = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(bucket_sizes)
        is_occupied = np.zeros(self._size, bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self._seeds[bucket], slots = self._find_seed(
                grouped_hashes[offsets[bucket] : offsets[bucket + 1]], is_occupied
            )
            is_occupied[slots] = True
        self._seeds[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
        self._key_numbers = np.argsort(self.slots(keys))
        self._keys = keys

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._buckets(mix(hashes + seeds.astype(np.uint64) * GOLDEN_RATIO_64))

    def _find_seed(
        self, hashes: np.ndarray, is_occupied: np.ndarray
    ) -> tuple[int, np.ndarray]:
        for first_seed in count(0, SEEDS_PER_TRY):
            slots = np.sort(
                self._displaced(
                    hashes, np.arange(first_seed, first_seed + SEEDS_PER_TRY)[:, None]
                )
            )
            is_collision_free = ~is_occupied[slots].any(axis=1) & (
                slots[:, 1:] != slots[:, :-1]
            ).all(axis=1)
            if is_collision_free.any():
                return (
                    first_seed + is_collision_free.argmax(),
                    slots[is_collision_free.argmax()],
                )

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot for each string. Strings outside the key set map to an arbitrary key's slot."""
        hashes = hash_lists(Lists.from_binary(strings))
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, self._displaced(hashes, seeds))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the original keys, or -1. Byte comparison rules out false positives."""
        indices = self._key_numbers[self.slots(strings)]
        return np.where(
            pc.equal(self._keys.take(indices), strings).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )
