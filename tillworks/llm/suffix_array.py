"""Distributed suffix array construction and repeated substring detection over many symbol sequences.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993), with several doublings per pass. Given the ranks
of all prefixes of `span` symbols, a suffix's sort key lists the ranks from its start at a stride of `span`.
Sorting the keys ranks prefixes that are RANKS_PER_KEY times as long. Identical suffixes share a key and are
deduplicated, so a sequence with a million copies takes no more space in the array than one with two.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import Batches, map_batches
from tillworks.llm.ordering import assign_global_row_numbers
from tillworks.llm.scratch import Materializer
from tillworks.operators.joins import join_lookup

# Longer keys make wider rows but fewer passes, each of which has several shuffles for Spark to plan and track.
RANKS_PER_KEY = 1 << 4
# Initial block size for scanning the suffix array, and the factor by which it grows at each level.
RANKS_PER_BLOCK = 1 << 10
BLOCK_GROWTH_FACTOR = 1 << 7


def _compute_initial_ranks(symbols: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the suffixes that start with a repeated symbol, with their `length` and that symbol's `rank`.

    A unique symbol cannot be part of a repeat, so it terminates the preceding suffixes like the end of a sequence.
    Any symbol ordering groups the same repeats together, so ranks are assigned without sorting.
    """
    repeated = symbols.groupBy("symbol").count().where("count > 1")
    alphabet = materialize(
        repeated.select("symbol", F.monotonically_increasing_id().alias("rank"))
    )
    gaps = F.col("position") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    length = (
        F.max("position").over(Window.partitionBy("doc_id", "gaps"))
        - F.col("position")
        + 1
    )
    ranked = join_lookup(symbols, alphabet, ["symbol"], "inner").withColumn(
        "gaps", gaps
    )
    return ranked.select("doc_id", "position", length.alias("length"), "rank")


def _with_keys(ranked: DataFrame, span: int) -> DataFrame:
    """Replace the `rank` of each suffix's first `span` symbols with a sort `key`, truncated at the suffix's end."""
    stride_window = Window.partitionBy(
        "doc_id", F.expr("position + length"), F.pmod("position", F.lit(span))
    )
    key = F.collect_list("rank").over(
        stride_window.orderBy("position").rowsBetween(
            Window.currentRow, RANKS_PER_KEY - 1
        )
    )
    return ranked.select("doc_id", "position", "length", key.alias("key"))


def build_suffix_keys(
    symbols: DataFrame, materialize: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the suffixes, each with a `key` covering its full length, and the prefix tables, shortest prefixes first.

    A prefix table holds the `rank` and `key` of each distinct prefix. Its keys list ranks from the previous table.
    """
    suffixes = materialize(_with_keys(_compute_initial_ranks(symbols, materialize), 1))
    prefix_tables = []
    span = RANKS_PER_KEY
    max_length = suffixes.agg(F.max("length")).first()[0] or 0
    while span < max_length:
        sorted_keys = suffixes.select("key").distinct().orderBy("key")
        prefix_tables.append(
            materialize(sorted_keys.withColumn("rank", F.monotonically_increasing_id()))
        )
        suffixes = materialize(
            _with_keys(join_lookup(suffixes, prefix_tables[-1], ["key"], "inner"), span)
        )
        span *= RANKS_PER_KEY
    return suffixes, prefix_tables


def _extend_lcp(pairs: DataFrame, span: int) -> DataFrame:
    """Extend `lcp` by the common prefix of the keys `here` and `there`, keeping each key's first mismatched rank."""
    match_count_sql = "int(array_position(zip_with(here, there, (a, b) -> a <=> b), false)) - 1 AS agreeing"
    return pairs.selectExpr("*", match_count_sql).selectExpr(
        "rank",
        "doc_id",
        "position",
        f"lcp + agreeing * {span}L AS lcp",
        "get(here, agreeing) AS rank_here",
        "get(there, agreeing) AS rank_there",
        "agreeing < least(size(here), size(there)) AS is_open",
    )


def with_lcp(
    distinct_suffixes: DataFrame,
    prefix_tables: Sequence[DataFrame],
    materialize: Materializer,
) -> DataFrame:
    """Return the suffix array: the `rank`, `doc_id`, `position` and `lcp` of each distinct suffix.

    `lcp` is the length of the longest common prefix with the preceding suffix. Comparing their keys gives its most
    significant digit in base RANKS_PER_KEY. Unless either suffix ends there, the keys of the first mismatched
    prefixes give the next digit.
    """
    current = distinct_suffixes.selectExpr(
        "rank", "doc_id", "position", "key AS here", "0L AS lcp"
    )
    pairs = current.join(
        distinct_suffixes.selectExpr("rank + 1 AS rank", "key AS there"), "rank"
    )
    resolved = [current.where("rank = 0")]
    span = RANKS_PER_KEY ** len(prefix_tables)
    for table in reversed(prefix_tables):
        extended = materialize(_extend_lcp(pairs, span))
        resolved.append(extended.where("NOT is_open"))
        pairs = extended.where("is_open")
        span = span // RANKS_PER_KEY
        for side in ("here", "there"):
            pairs = join_lookup(
                pairs,
                table.selectExpr(f"rank AS rank_{side}", f"key AS {side}"),
                [f"rank_{side}"],
                "inner",
            )
    resolved.append(_extend_lcp(pairs, span))
    return reduce(
        DataFrame.union,
        (df.select("rank", "doc_id", "position", "lcp") for df in resolved),
    )


class SuffixEntry(NamedTuple):
    """A suffix array entry. If `is_copy` is set, `lcp` is the length of its longest match at an earlier location."""

    rank: int
    doc_id: int
    position: int
    lcp: int
    is_copy: bool = False


def traverse_lcp_intervals(
    entries: Iterable[SuffixEntry], is_whole_array: bool
) -> Iterator[SuffixEntry]:
    """Traverse the LCP intervals of a suffix array block bottom-up.

    When two adjacent entries share a longer prefix than either does with its other neighbour, the later occurrence
    is emitted as a duplicate of that length, and the earlier one represents both from then on. Entries that depend
    on other blocks are emitted unresolved: at most two per LCP value.
    """
    stack: list[SuffixEntry] = []

    def close_intervals(lcp: int) -> Iterator[SuffixEntry]:
        while len(stack) > 1 and stack[-1].lcp >= max(lcp, stack[-2].lcp):
            right, left = stack.pop(), stack.pop()
            earlier, later = sorted(
                [(left.doc_id, left.position), (right.doc_id, right.position)]
            )
            stack.append(SuffixEntry(left.rank, *earlier, left.lcp))
            if right.lcp:
                yield SuffixEntry(right.rank, *later, right.lcp, True)

    for entry in entries:
        yield from close_intervals(entry.lcp)
        stack.append(entry)
    yield from close_intervals(0) if is_whole_array else stack


def _scan_blocks(
    entries: DataFrame, block_size: int, is_whole_array: bool
) -> DataFrame:
    def scan_partition(batches: Batches) -> Batches:
        rows = (
            SuffixEntry(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        for _, block in groupby(rows, key=lambda entry: entry.rank // block_size):
            if results := list(traverse_lcp_intervals(block, is_whole_array)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*results))), SuffixEntry._fields
                )

    blocks = entries.repartition(F.expr(f"rank DIV {block_size}")).sortWithinPartitions(
        "rank"
    )
    return map_batches(
        blocks,
        scan_partition,
        "rank bigint, doc_id bigint, position bigint, lcp bigint, is_copy boolean",
    )


def find_longest_previous_matches(
    symbols: DataFrame, materialize: Materializer, block_ranks: int = RANKS_PER_BLOCK
) -> DataFrame:
    """Find each location in rows of (`doc_id`, `position`, `symbol`) that starts a repeat of an earlier sequence.

    Returns its `doc_id`, `position` and the `length` of the longest match. Locations are ordered by document,
    then position. Positions must be consecutive within a document, and matches never cross document boundaries.
    """
    suffixes, prefix_tables = build_suffix_keys(symbols, materialize)
    first_occurrences = suffixes.groupBy("key").agg(
        F.expr("min(struct(doc_id, position)) AS first")
    )
    distinct_suffixes, n_suffixes = assign_global_row_numbers(
        first_occurrences.select("key", "first.*"), "rank", ["key"], materialize
    )
    matches = [
        suffixes.join(distinct_suffixes, ["doc_id", "position"], "anti").select(
            "doc_id", "position", "length"
        )
    ]
    entries = with_lcp(distinct_suffixes, prefix_tables, materialize)
    for level in count():
        block_size = block_ranks * BLOCK_GROWTH_FACTOR**level
        scanned = materialize(
            _scan_blocks(entries, block_size, is_whole_array=block_size >= n_suffixes)
        )
        matches.append(
            scanned.where("is_copy").selectExpr("doc_id", "position", "lcp AS length")
        )
        if block_size >= n_suffixes:
            return reduce(DataFrame.union, matches)
        entries = scanned.where("NOT is_copy").drop("is_copy")
