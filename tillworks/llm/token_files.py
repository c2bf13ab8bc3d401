"""Read and write a corpus as compressed token ids, in ascending order of `doc_id`.

The token stream is split into blocks at document boundaries. Each block is encoded with a fresh model (see
`range_coder`), so it can be read, validated and replaced independently. Block layout, all little-endian:

    header      magic "TWB1", document count, token count, vocabulary size, CRC-32 of the raw ids (uint32 each)
    documents   per document: doc_id (int64), doc_id validity flag (uint8), token count (uint32)
    payload     the range coder's output
    trailer     CRC-32 of all the above (uint32)

Blocks are stored one per row in uncompressed Parquet files, so Spark handles retries and commits on any file
system. The manifest is written last and records each file's start offset in the stream.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.llm import range_coder
from tillworks.llm.batches import Batches, split_batches, map_batches
from tillworks.llm.corpus import select_id_and_text
from tillworks.llm.hashing import Lists, lengths_to_offsets
from tillworks.llm.scratch import eager_shuffle_cleanup
from tillworks.llm.tokenizing import broadcast_encoder

MAGIC = b"TWB1"
HEADER = struct.Struct("<4sIIII")
TRAILER = struct.Struct("<I")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])
BLOCK_SCHEMA = "part int, first_id bigint, n_ids bigint, block binary"
TOKENS_PER_BLOCK = 1 << 22
MANIFEST_FILENAME = "_manifest.json"


class CorruptBlockError(ValueError):
    """Raised when a block fails its magic number or checksum validation."""


def pack_block(documents: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize an array of `DOCUMENT_DTYPE` entries and their token ids into one block."""
    vocab_size = int(ids.max(initial=0)) + 1
    header = HEADER.pack(MAGIC, len(documents), len(ids), vocab_size, zlib.crc32(ids))
    content = header + documents.tobytes() + range_coder.compress(ids, vocab_size)
    return content + TRAILER.pack(zlib.crc32(content))


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block into document entries and token ids, verifying the stored and decoded data's checksums."""
    content = block[: -TRAILER.size]
    if (
        not content.startswith(MAGIC)
        or TRAILER.pack(zlib.crc32(content)) != block[-TRAILER.size :]
    ):
        raise CorruptBlockError("the block doesn't match its checksum")
    _, n_documents, n_ids, vocab_size, checksum = HEADER.unpack_from(content)
    documents = np.frombuffer(content, DOCUMENT_DTYPE, n_documents, HEADER.size)
    ids = range_coder.decompress(
        content[HEADER.size + documents.nbytes :], n_ids, vocab_size
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return documents, ids


def _build_document_entries(doc_ids: pa.Array, lengths: np.ndarray) -> np.ndarray:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        lengths,
    ]
    return np.rec.fromarrays(columns, dtype=DOCUMENT_DTYPE)


def _batch_into_blocks(
    encoded: Iterable[tuple[pa.Array, Lists]], tokens_per_block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group whole documents into blocks, closing each block once it reaches `tokens_per_block` tokens."""
    documents = np.empty(0, DOCUMENT_DTYPE)
    ids = np.empty(0, "<u4")
    for doc_ids, batch_tokens in encoded:
        documents = np.concatenate(
            [documents, _build_document_entries(doc_ids, batch_tokens.lengths)]
        )
        ids = np.concatenate([ids, batch_tokens.values])
        while len(ids) >= tokens_per_block:
            offsets = lengths_to_offsets(documents["n_ids"])
            split_index = np.searchsorted(offsets, tokens_per_block)
            yield documents[:split_index], ids[: offsets[split_index]]
            documents = documents[split_index:]
            ids = ids[offsets[split_index] :]
    if len(documents):
        yield documents, ids


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to the new directory `path`.

    Every row is written, including duplicates. Rows are sorted by `doc_id` (nulls first), then by text. Null or
    empty text is encoded as just `end_id`. A very long text produces a larger block. Other columns are ignored.
    Empty input produces a directory that reads back as empty.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(docs, tokenizer_file)

    def encode_partition(batches: Batches) -> Batches:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        token_offset = 0
        encoded = (
            (chunk["doc_id"], get_encoder().encode(chunk["text"], end_id))
            for chunk in split_batches(batches, "text")
        )
        for documents, ids in _batch_into_blocks(encoded, tokens_per_block):
            block = pack_block(documents, ids)
            yield pa.record_batch(
                {
                    "part": partition_id,
                    "first_id": [token_offset],
                    "n_ids": [len(ids)],
                    "block": [block],
                }
            )
            token_offset += len(ids)

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    writer = map_batches(sorted_docs, encode_partition, BLOCK_SCHEMA).write.option(
        "parquet.page.size.row.check.min", 1
    )
    with eager_shuffle_cleanup(spark):
        writer.parquet(path, compression="none")
    token_counts = dict(
        sorted(
            files.read_parquet(spark, BLOCK_SCHEMA, path)
            .groupBy("part")
            .agg(F.sum("n_ids"))
            .collect()
        )
    )
    partition_offsets = dict(
        zip(token_counts, accumulate(token_counts.values(), initial=0))
    )
    files.write_note(
        spark,
        f"{path}/{MANIFEST_FILENAME}",
        {
            "n_ids": sum(token_counts.values()),
            "end_id": end_id,
            "starts": partition_offsets,
        },
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, its `start` offset in the global token stream, and its token `ids`."""
    manifest = files.read_metadata(spark, f"{path}/{MANIFEST_FILENAME}")
    if manifest is None:
        raise FileNotFoundError(f"{path} holds no finished token files")
    partition_offsets = manifest["starts"]

    def decode_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "block"):
            for row in chunk.to_pylist():
                documents, ids = unpack_block(row["block"])
                offsets = lengths_to_offsets(documents["n_ids"])
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                )
                starts = (
                    partition_offsets[str(row["part"])] + row["first_id"] + offsets[:-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "ids": Lists(ids, offsets).to_binary(),
                    }
                )

    return map_batches(
        files.read_parquet(spark, BLOCK_SCHEMA, path),
        decode_partition,
        "doc_id bigint, start bigint, ids binary",
    )
