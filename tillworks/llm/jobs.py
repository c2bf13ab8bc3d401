"""Corpus jobs. Each applies one operator to the full `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import files
from tillworks.llm import (
    bpe,
    exact_dedup,
    fingerprints,
    jaccard_join,
    line_dedup,
    packing,
    pii,
    sharding,
    token_files,
    toxicity,
)
from tillworks.llm.corpus import read_corpus, read_labels
from tillworks.llm.scratch import stored
from tillworks.llm.tokenizing import TOKEN_ID_DTYPE, tokenize, vocabulary_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Document terminators: FILE_END_ID in token files, and the tokenizer's own end-of-text token in training batches.
FILE_END_ID, END_OF_TEXT_ID = 0, 50256


def _n_tokens() -> Column:
    return F.expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens")


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids held out to evaluate the toxicity model."""
    return F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, address, card and phone spans."""
    kinds = [recognizer.kind for recognizer in pii.STANDARD_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("top_score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels that aren't held out, and score every document."""
    docs = read_corpus(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir).where(~is_held_out())
    )
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = sharding.DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    records = stored(sharding.compute_record_metadata(read_corpus(spark, data_dir)))
    assignments = sharding.assign_shards(
        records, sharding.build_group_edges(records, "digest"), shards
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the one kept by exact deduplication. Later runs reuse and extend `index_dir`, if given."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir), index_dir)


def near_copies(
    spark: SparkSession, data_dir: str, percent: int = jaccard_join.MIN_PERCENT
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return jaccard_join.find_similar_groups(read_corpus(spark, data_dir), percent)


def repeated_lines(
    spark: SparkSession, data_dir: str, min_chars: int = line_dedup.MIN_CHARS
) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(read_corpus(spark, data_dir), min_chars)


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, then read them back to report each document's offset and checksum."""
    path = f"{files.resolve_output_folder(spark, output_dir)}/tokens"
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_corpus(spark, data_dir), path, tokenizer_path, FILE_END_ID
    )
    tokenized = token_files.read_token_files(spark, path)
    return tokenized.select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual BPE vocabulary, returning a digest of each result."""
    ranks = bpe.read_ranks(vocabulary_path(RANKS_FILE, tokenizer_dir))
    encoded = bpe.encode_texts(read_corpus(spark, data_dir), ranks)
    with_metadata = encoded.select(
        "*", _n_tokens(), F.sha2("ids", 256).alias("ids_sha256")
    )
    decoded = bpe.decode_ids(
        with_metadata, ranks, keep=["doc_id", "n_tokens", "ids_sha256"]
    )
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the whole corpus."""
    docs = read_corpus(spark, data_dir)
    return fingerprints.with_fingerprints(docs, fingerprints.build_lexicon(docs))


def training_batches(
    spark: SparkSession,
    data_dir: str,
    max_length: int = packing.MAX_LENGTH,
    buckets: int = packing.BUCKETS,
    token_budget: int = packing.TOKEN_BUDGET,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize the corpus and pack it into length-bucketed batches that minimize padding."""
    tokenized = tokenize(
        read_corpus(spark, data_dir),
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
        END_OF_TEXT_ID,
    )
    return packing.pack_batches(tokenized, max_length, buckets, token_budget)
