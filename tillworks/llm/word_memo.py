"""A fixed-size cache of token ids for short words, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillworks.llm.hashing import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    MIX_MULTIPLIERS,
    Lists,
    eight_byte_view,
    lengths_to_offsets,
)

SLOT_BITS = 21
LONGEST_WORD = 23
COUNT_BITS = 32
# Masks that select a word's bytes, indexed by 8-byte key part and word length.
KEY_MASKS = LOW_BYTE_MASKS[
    np.clip(np.arange(LONGEST_WORD + 2) % (LONGEST_WORD + 1) - [[0], [8], [16]], 0, 8)
]


def _keys(words: Lists) -> list[np.ndarray]:
    """Pack each word's bytes and length into three uint64s. Words over LONGEST_WORD bytes share a key that is never cached."""
    uint64_view = eight_byte_view(words.values, overhang=16)
    starts = words.offsets[:-1]
    lengths = np.minimum(words.lengths, LONGEST_WORD + 1)
    keys = [
        uint64_view[8 * part :][starts] & masks.take(lengths)
        for part, masks in enumerate(KEY_MASKS)
    ]
    keys[2] |= lengths.view(np.uint64) << 56
    return keys


class WordTokenCache:
    """A direct-mapped cache whose slots hold a word's exact bytes and the location of its token ids.

    A collision evicts the older word, and the cache is cleared when the token buffer is full. With the default
    sizes it uses at most 100 MB.
    """

    def __init__(self, slot_bits: int = SLOT_BITS, room: int = 1 << 23):
        self._slot_bits, self._room = slot_bits, room
        self._slots = np.zeros((1 << slot_bits, 4), np.uint64)
        self._ids, self._used = np.zeros(room, "<u4"), 0

    def __reduce__(self):
        """Pickle only the size settings, so a deserialized cache starts empty."""
        return WordTokenCache, (self._slot_bits, self._room)

    def _reserve(self, count: int) -> None:
        if self._used + count > len(self._ids):
            self._slots.fill(0)
            self._ids, self._used = np.zeros(max(self._room, count), "<u4"), 0

    def _append(self, ids: Lists) -> np.ndarray:
        packed_spans = ((self._used + ids.offsets[:-1]) << COUNT_BITS) + ids.lengths
        self._ids[self._used : self._used + len(ids.values)] = ids.values
        self._used += len(ids.values)
        return packed_spans

    def look_up(self, words: Lists, encode: Callable[[pa.Array], Lists]) -> Lists:
        """Return each word's token ids (at most one per byte), calling `encode` on the distinct cache misses."""
        self._reserve(len(words.values))
        keys = _keys(words)
        slots = (
            (
                keys[0] * GOLDEN_RATIO_64
                + keys[1] * MIX_MULTIPLIERS[0]
                + keys[2] * MIX_MULTIPLIERS[1]
            )
            >> 64 - self._slot_bits
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[0])
            | (entries[:, 1] != keys[1])
            | (entries[:, 2] != keys[2])
        )
        packed_spans = entries[:, 3].astype(np.int64)
        if len(misses):
            uncached_words = words.to_binary().take(misses).dictionary_encode()
            packed_spans[misses] = self._append(encode(uncached_words.dictionary))[
                uncached_words.indices.to_numpy()
            ]
            cacheable = misses[words.lengths[misses] <= LONGEST_WORD]
            self._slots[slots[cacheable]] = np.column_stack(
                [column[cacheable] for column in (*keys, packed_spans.view(np.uint64))]
            )
        counts = packed_spans & ((1 << COUNT_BITS) - 1)
        offsets = lengths_to_offsets(counts)
        gather_indices = np.repeat(
            (packed_spans >> COUNT_BITS) - offsets[:-1], counts
        ) + np.arange(offsets[-1])
        return Lists(self._ids.take(gather_indices), offsets)
