"""Byte-level byte-pair encoding (BPE) and decoding from a file of merge ranks.

A regex splits each text into pre-tokens, which are encoded in two stages. Those that match a vocabulary token
exactly are looked up in a minimal perfect hash. The rest start as a linked list of bytes, and a min-heap is used
to merge the lowest-ranked adjacent pair until no merges remain.

Rows are processed independently, regardless of length. Null text is treated as empty and yields no token ids. Null and
duplicate document ids pass through, empty input gives empty output, and only the columns in `keep` are retained.
"""

import base64
import heapq
import sys
from collections.abc import Mapping, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import text_or_empty, with_computed_columns
from tillworks.llm.hashing import Lists, lengths_to_offsets
from tillworks.llm.perfect_hash import PerfectHash
from tillworks.llm.tokenizing import TOKEN_ID_DTYPE
from tillworks.llm.word_memo import WordTokenCache

# The standard byte-level BPE pre-tokenization pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its token id."""
    with open(path, "rb") as file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, file))
        }


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token in O(n log n) by repeatedly merging the lowest-ranked pair, leftmost first on ties."""
    size, get_rank = len(pre_token), ranks.get
    # Segments are indexed by start offset. An end offset of 0 marks a segment merged into its left neighbour.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if (
            start
            and (rank := get_rank(pre_token[prev_starts[start] : end])) is not None
        ):
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(pre_token[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[pre_token[start:end]] for start, end in enumerate(ends) if end]


class PreTokenizer:
    """Regex pre-tokenizer that classifies letters and digits the same way as common tokenizer libraries.

    The `regex` module uses a newer Unicode version than those libraries. Arrow's Unicode tables match theirs, so any
    letter or digit that Arrow doesn't recognise is matched as a symbol.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        alnum_chars = pa.array(
            regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
        )
        unsupported_chars = "".join(
            alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
        )
        self._as_signs = dict.fromkeys(
            map(ord, unsupported_chars), "\N{REPLACEMENT CHARACTER}"
        )
        self._any_too_new = f"[{unsupported_chars}]"

    def _split_with_signs(self, text: str) -> list[str]:
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._as_signs))
        ]

    def split(self, texts: pa.Array) -> list[list[str]]:
        unsupported_mask = (
            pc.match_substring_regex(texts, self._any_too_new).to_pylist()
            if self._as_signs
            else repeat(False)
        )
        return [
            (
                self._split_with_signs(text)
                if has_unsupported
                else self._pattern.findall(text, concurrent=False)
            )
            for text, has_unsupported in zip(texts.to_pylist(), unsupported_mask)
        ]


class BytePairEncoder:
    """Batch BPE encoder that encodes each distinct pre-token in a batch only once."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        self._ranks = dict(ranks)
        self._pre_tokenizer = PreTokenizer(pattern)
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._whole_ids = Lists(
            np.array(list(ranks.values()), TOKEN_ID_DTYPE), np.arange(len(ranks) + 1)
        ).to_binary()
        self._memo = WordTokenCache()

    def _merge_all(self, pre_tokens: pa.Array) -> Lists:
        merged_ids = [
            merge_bytes(pre_token, self._ranks)
            for pre_token in pre_tokens.to_numpy(zero_copy_only=False)
        ]
        return Lists(
            np.fromiter(chain.from_iterable(merged_ids), TOKEN_ID_DTYPE),
            lengths_to_offsets(list(map(len, merged_ids))),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        split_texts = self._pre_tokenizer.split(texts)
        pre_tokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.binary()
        ).dictionary_encode()
        vocab_indices = self._whole_tokens.find(pre_tokens.dictionary)
        is_miss = pa.array(vocab_indices < 0)
        merged_ids = self._memo.look_up(
            Lists.from_binary(pre_tokens.dictionary.filter(is_miss)), self._merge_all
        )
        distinct_ids = pc.replace_with_mask(
            self._whole_ids.take(np.maximum(vocab_indices, 0)),
            is_miss,
            merged_ids.to_binary(),
        )
        token_ids = Lists.from_binary(
            distinct_ids.take(pre_tokens.indices), TOKEN_ID_DTYPE
        )
        return token_ids.joined(
            lengths_to_offsets(list(map(len, split_texts)))
        ).to_binary()


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each row's `text` into `ids`, packed as little-endian uint32 values. No special tokens are used."""
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks, pattern))
    return with_computed_columns(
        docs,
        keep,
        [text_or_empty()],
        lambda texts: [encoder.value.encode(texts)],
        "ids binary",
    )


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids` into the binary column `decoded`. Null is treated as empty; unknown ids raise an error."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocab)

    def decode(packed_ids: pa.Array) -> list[pa.Array]:
        token_ids = Lists.from_binary(packed_ids, TOKEN_ID_DTYPE)
        tokens = broadcast_vocab.value.take(
            pa.array(
                token_ids.values, mask=token_ids.values >= len(broadcast_vocab.value)
            )
        )
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids aren't in the vocabulary")
        data, offsets = Lists.from_binary(tokens)
        return [Lists(data, offsets[token_ids.offsets]).to_binary()]

    return with_computed_columns(
        df, keep, [F.coalesce("ids", F.lit(b""))], decode, "decoded binary"
    )
