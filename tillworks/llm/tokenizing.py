"""Tokenization with the `tokenizers` library.

Throughout the package, a document's `ids` are one binary value of little-endian unsigned 32-bit integers.
Spark copies a binary value as a single buffer, whereas it would copy an array element by element.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tillworks.llm.batches import text_or_empty, with_computed_columns
from tillworks.llm.hashing import Lists, lengths_to_offsets
from tillworks.llm.word_memo import SLOT_BITS, WordTokenCache

TOKEN_ID_DTYPE = np.dtype("<u4")

BYTE_VALUES = np.arange(256)
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
IS_ASCII_SPACE = np.isin(BYTE_VALUES, list(b" \t\n\r"))
# UTF-8 lead bytes of non-whitespace characters. All non-ASCII whitespace starts with C2 or E1 to E3.
IS_VISIBLE_LEAD_BYTE = np.isin(
    BYTE_VALUES, [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _classify_bytes(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Compute `lookup_table[data]` without first widening every byte to an index."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits and where splitting affects no other boundary."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    is_letter = _classify_bytes(data, IS_ASCII_LETTER)
    is_last_space = (
        _classify_bytes(data[:-1], IS_ASCII_SPACE)
        & _classify_bytes(data[1:], IS_VISIBLE_LEAD_BYTE)
        & ~is_split[1:-1]
    )
    is_split[1:-1] |= (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)) | (
        is_last_space & (data[:-1] != ord(" "))
    )
    is_split[:-2] |= is_last_space
    return np.flatnonzero(is_split)


class TextEncoder:
    """Encodes full texts without special tokens. Special token strings in the input are treated as ordinary text.

    A byte-level tokenizer never merges across words, so each distinct word is encoded once and cached. This gives
    the same ids in a fraction of the time. Other tokenizers fall back to encoding the texts directly.
    """

    def __init__(self, definition: str, cache_bits: int = SLOT_BITS):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = WordTokenCache(cache_bits)
        self._keeps_words_apart = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _encode_words(self, words: pa.Array) -> Lists:
        """Return the token ids of each word.

        The pre-tokenizer always splits before a space followed by a visible character, so words that start this
        way can be concatenated into one input string.
        """
        word_bytes = Lists.from_binary(words)
        starts = word_bytes.offsets[1:-1]
        is_visible = IS_VISIBLE_LEAD_BYTE[
            word_bytes.values.take(starts + 1, mode="clip")
        ] & (word_bytes.lengths[1:] > 1)
        group_offsets = np.flatnonzero(
            np.r_[True, ~(is_visible & (word_bytes.values[starts] == ord(" "))), True]
        )
        sequence = (
            word_bytes.joined(group_offsets).to_binary().cast(pa.string()).to_pylist()
        )
        (encoding,) = self._tokenizer.encode_batch_fast(
            [sequence], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        return Lists(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), word_bytes.offsets
            ),
        )

    def _encode_texts(self, texts: pa.Array) -> Lists:
        if not self._keeps_words_apart:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return Lists.from_binary(
                pa.array(
                    np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                    for encoding in encodings
                ),
                TOKEN_ID_DTYPE,
            )
        data, text_offsets = Lists.from_binary(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        return self._memo.look_up(Lists(data, split_points), self._encode_words).joined(
            np.searchsorted(split_points, text_offsets)
        )

    def encode(self, texts: pa.Array, end_id: int) -> Lists:
        """Return the token ids of each text, followed by `end_id`."""
        ids, offsets = self._encode_texts(texts)
        return Lists(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )


@dataclass
class _LazyEncoder:
    """Builds the encoder on first use. The encoder is freed when the worker releases the broadcast that holds it."""

    definition: str
    cache_bits: int

    @cached_property
    def encoder(self) -> TextEncoder:
        # Spark gives a task one core, so the library must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return TextEncoder(self.definition, self.cache_bits)


def broadcast_encoder(
    docs: DataFrame, tokenizer_file: str, cache_bits: int = SLOT_BITS
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that gets the current worker process's encoder."""
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
            _LazyEncoder(file.read(), cache_bits)
        )
    return lambda: encoder_broadcast.value.encoder


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text plus `end_id`. Null text is treated as empty."""
    # The cache outlives this step, so use half the default size to leave memory for downstream stages.
    get_encoder = broadcast_encoder(docs, tokenizer_file, SLOT_BITS - 1)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [get_encoder().encode(texts, end_id).to_binary()]

    return with_computed_columns(
        docs, ["doc_id"], [text_or_empty()], encode, "ids binary"
    )
