"""Vectorized word tokenization and hashing on the raw bytes of Arrow arrays."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Byte length of a UTF-8 character, indexed by its leading byte.
UTF8_CHAR_LENGTHS = 1 + np.searchsorted(
    [0xC0, 0xE0, 0xF0], np.arange(256), side="right"
)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


class Lists(NamedTuple):
    """A ragged array with one list of numbers per text, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, boundaries: np.ndarray) -> "Lists":
        """Concatenate the lists between each pair of consecutive indices in `boundaries`."""
        return Lists(self.values, self.offsets[boundaries])

    def distinct(self) -> "Lists":
        """Sort and deduplicate each list."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Lists(values, self.offsets).where(is_first[:-1])

    def to_binary(self) -> pa.Array:
        """Serialize each list to the raw bytes of its values."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )

    @classmethod
    def from_binary(cls, array: pa.Array, dtype=np.uint8) -> "Lists":
        """Interpret the bytes of a string or binary array as `dtype` values. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def eight_byte_view(data: np.ndarray, overhang: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, up to `overhang` past the end, padding with zeros."""
    padded = np.concatenate([data, np.zeros(overhang + 8, np.uint8)])
    return np.ndarray(len(data) + overhang + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in eight-byte blocks."""
    lengths = ends - starts
    block_counts = lengths // 8 + 1
    block_offsets = 8 * positions_within_segments(block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        eight_byte_view(data)[np.repeat(starts, block_counts) + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix(blocks + (remaining + 1).view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts)[:-1],
    )


def hash_lists(lists: Lists) -> np.ndarray:
    """Compute one 64-bit hash per list."""
    offsets = lists.offsets * lists.values.itemsize
    return hash_spans(lists.values.view(np.uint8), offsets[:-1], offsets[1:])


def _word_spans(
    texts: Lists, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of word bytes. Runs never cross text boundaries."""
    in_word = is_word_byte.take(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_word_spans(texts: Lists, starts: np.ndarray, ends: np.ndarray) -> Lists:
    return Lists(
        hash_spans(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def hash_words(texts: pa.Array, is_word_byte: np.ndarray) -> Lists:
    """Hash the words of each text in order. A word is a maximal run of word bytes."""
    text_bytes = Lists.from_binary(texts)
    return _hash_word_spans(text_bytes, *_word_spans(text_bytes, is_word_byte))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII characters that can't be part of a term with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )


def hash_terms(texts: pa.Array) -> Lists:
    """Hash the terms of each text in order. A term is a lowercased run of letters and digits in any script."""
    return hash_words(_normalize_texts(texts), IS_TERM_BYTE)


def hash_terms_and_stems(texts: pa.Array, stem_chars: int) -> tuple[Lists, Lists]:
    """Return the `hash_terms` result and the hashes of the first `stem_chars` characters of each longer term."""
    text_bytes = Lists.from_binary(_normalize_texts(texts))
    starts, ends = _word_spans(text_bytes, IS_TERM_BYTE)
    stem_ends = starts.copy()
    for _ in range(stem_chars):
        stem_ends += UTF8_CHAR_LENGTHS.take(
            text_bytes.values.take(stem_ends, mode="clip")
        )
    is_truncated = stem_ends < ends
    return _hash_word_spans(text_bytes, starts, ends), _hash_word_spans(
        text_bytes, starts[is_truncated], stem_ends[is_truncated]
    )
