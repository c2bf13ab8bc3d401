"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder, table
from tillworks.sources.tables import get_table_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score spans size shard key digest keep_id place first ids runs bucket fingerprint _slice c0".split()


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate alphabetic words with a skewed distribution: a few are frequent and most are rare."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    return [
        str(word_id).translate(str.maketrans("0123456789", "aeioulnrst"))
        for word_id in word_ids
    ]


def generate_text(seed: int, num_words: int = 60) -> str:
    return " ".join(generate_words(random.Random(seed), num_words))


VERY_LONG_TEXT = "\n".join(generate_text(seed, 30_000) for seed in range(12))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "It's 12 o'clock,  they'll say:\r\n\t 'DON'T'   \n\n x",
    "naïve Straße İstanbul ǅ 東京　です 🍕🍕 é    z \x85 \x1c\x00",
    "<|endoftext|> is only text here",
    "a" * 5_000,
    VERY_LONG_TEXT,
]
# The edge-case texts, plus a duplicate row, an id with two texts, null ids, and the min and max bigint ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "one"),
    (20, "lesser"),
    (20, "the greater text"),
    (None, "one"),
    (None, "no id at all"),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]


def make_corpus(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs or plain texts, which use their zero-based index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return table(spark, "doc_id bigint, text string", pairs).coalesce(3)


def make_edge_case_corpus(
    spark: SparkSession, rows: Iterable = EDGE_CASE_ROWS
) -> DataFrame:
    """Build a corpus with extra columns whose names conflict with the operators' internal columns."""
    extra_columns = {
        name: F.lit(None if name == "size" else name).cast("string")
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    return make_corpus(spark, rows).withColumns(extra_columns)


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, as operators keyed by id see it."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_sample_column(
    scale: str, table_name: str = "documents", column: str = "text"
) -> dict:
    """Read a sample table column into a dict keyed by `doc_id`."""
    arrow_table = pq.read_table(get_table_path(data_folder(scale), table_name))
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


def run_reference_query(query: str, scale: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the sample `documents` table and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            get_table_path(data_folder(scale), "documents")
        ).create_view("documents")
        result = connection.sql(query)
        return result.columns, result.fetchall()
