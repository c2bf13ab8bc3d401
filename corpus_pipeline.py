"""Build training batches from raw documents: filter toxic text, deduplicate, redact PII, tokenize and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import exact_dedup, jaccard_join, packing, pii, toxicity
from tillworks.llm.corpus import read_corpus, read_labels
from tillworks.llm.jobs import END_OF_TEXT_ID, TOKENIZER_FILE, is_held_out
from tillworks.llm.scratch import stored, temporary_tables
from tillworks.llm.tokenizing import tokenize, vocabulary_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels in `sf_dir` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity(docs, read_labels(spark, sf_dir).where(~is_held_out())),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Rows with no words or a null id are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars` without dropping rows. Null text stays null."""
    return pii.redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into batches. Null or empty text yields only the end-of-text token."""
    return packing.pack_batches(
        tokenize(docs, vocabulary_path(TOKENIZER_FILE), END_OF_TEXT_ID)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with temporary_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir))
