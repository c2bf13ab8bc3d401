"""Corpus-wide deduplication of repeated runs of lines.

Each document is treated as a sequence of line ids. A suffix array over all documents (see `suffix_array`) finds the
longest run starting at each line that also occurs earlier, either in a document with a smaller id or in the same
document. Runs that meet the length thresholds are removed, keeping only the first occurrence of a passage.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import with_computed_columns
from tillworks.llm.corpus import deduplicate_by_id
from tillworks.llm.scratch import temporary_tables
from tillworks.llm.suffix_array import RANKS_PER_BLOCK, find_longest_previous_matches
from tillworks.operators.joins import broadcast_if_small

MIN_CHARS = 50
MIN_LINES = 1
# Trimmed from both ends of a line before comparison.
TRIM_CHARS = " \t\r"

CLEANED_SCHEMA = (
    "text string, n_lines bigint, n_removed bigint, removed_lines array<bigint>"
)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash each non-blank line to a 128-bit `symbol` and number these lines within their document."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(TRIM_CHARS))
    )
    lines = texts.select(
        "doc_id", F.posexplode(F.array_remove(trimmed, "")).alias("position", "line")
    )
    return lines.selectExpr(
        "doc_id", "position", "substring(unhex(sha2(line, 256)), 1, 16) AS symbol"
    )


def _find_maximal_runs(matches: DataFrame) -> DataFrame:
    """Return each document's sorted (start, end) `runs`, excluding those contained in another run."""
    runs = matches.selectExpr("doc_id", "position AS start", "position + length AS end")
    previous_end = F.lag("end", 1, 0).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    maximal_runs = runs.withColumn("reached", previous_end).where("end > reached")
    return maximal_runs.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(array(start, end))) AS runs")
    )


def _remove_line_runs(
    text: str, runs: list[list[int]], min_chars: int, min_lines: int
) -> tuple[str, int, int, list[int]]:
    lines = text.split("\n") if text else []
    non_blank = [
        (index, len(content))
        for index, line in enumerate(lines)
        if (content := line.strip(TRIM_CHARS))
    ]
    char_offsets = list(accumulate((length for _, length in non_blank), initial=0))
    removed: list[int] = []
    for start, end in runs:
        if (
            end - start >= min_lines
            and char_offsets[end] - char_offsets[start] >= min_chars
        ):
            removed += range(
                max(non_blank[start][0], removed[-1] + 1 if removed else 0),
                non_blank[end - 1][0] + 1,
            )
    removed_set = set(removed)
    return (
        "\n".join(line for index, line in enumerate(lines) if index not in removed_set),
        len(lines),
        len(removed_set),
        removed,
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = MIN_LINES,
    ranks_per_block: int = RANKS_PER_BLOCK,
) -> DataFrame:
    """Return each document's `doc_id`, cleaned `text`, original `n_lines`, `n_removed` and zero-based `removed_lines`.

    A repeated run is removed if it has at least `min_lines` lines and `min_chars` characters in total. Lines are split
    on line feeds and trimmed for comparison. Blank lines aren't counted and are only removed from inside a run.

    Null text is treated as empty, and a document that loses all its lines is kept with empty text. Ids are
    deduplicated by `corpus.deduplicate_by_id`. Other columns are ignored, and empty input gives an empty result.
    """
    texts = deduplicate_by_id(docs)
    with temporary_tables(docs.sparkSession) as store:
        matches = find_longest_previous_matches(
            store(_hash_lines(texts)), store, ranks_per_block
        )
        runs = broadcast_if_small(_find_maximal_runs(matches))

    def clean_batch(texts: pa.Array, runs: pa.Array) -> list[pa.Array]:
        rows = (
            _remove_line_runs(text, doc_runs or [], min_chars, min_lines)
            for text, doc_runs in zip(texts.to_pylist(), runs.to_pylist())
        )
        return list(
            map(
                pa.array,
                zip(*rows),
                (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())),
            )
        )

    return with_computed_columns(
        texts.join(runs, "doc_id", "left"),
        ["doc_id"],
        [F.col("text"), F.col("runs")],
        clean_batch,
        CLEANED_SCHEMA,
    )
