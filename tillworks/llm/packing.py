"""Length-bucketed batching of token sequences, with minimal padding for a given number of buckets.

The size of the sequence length histogram is bounded by `max_length`, regardless of corpus size. Bucket boundaries
are chosen by dynamic programming over that histogram. Each bucket's sequences are then assigned, in deterministic
pseudorandom order, to batches that fit a token budget, including padding.
"""

from collections.abc import Mapping
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.hashing import lengths_to_offsets
from tillworks.llm.ordering import hash_slice, with_exclusive_prefix_sum
from tillworks.llm.scratch import stored
from tillworks.llm.tokenizing import TOKEN_ID_DTYPE

MAX_LENGTH = 2048
BUCKETS = 16
TOKEN_BUDGET = 65_536


def optimal_boundaries(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return up to `num_buckets` ascending bucket boundaries that minimize padding for a length histogram."""
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    # cost[n] is the minimum padded token count for the n shortest lengths using the buckets so far (initially one).
    cost = cumulative_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cumulative_counts), int)]
    for _ in range(min(num_buckets, len(lengths)) - 1):
        prev_cost = cost
        cost = cost.copy()
        best_split = np.zeros(len(cumulative_counts), int)
        for end, length in enumerate(lengths, 1):
            candidate_costs = prev_cost[:end] + length * (
                cumulative_counts[end] - cumulative_counts[:end]
            )
            best_split[end] = candidate_costs.argmin()
            cost[end] = candidate_costs[best_split[end]]
        backpointers.append(best_split)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def split_sequences(tokenized_df: DataFrame, max_length: int) -> DataFrame:
    """Split each row's `ids` into consecutive sequences of at most `max_length` tokens, each with its `token_start`."""
    token_bytes = TOKEN_ID_DTYPE.itemsize
    ids_df = tokenized_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    starts_expr = f"explode(sequence(0, greatest(length(ids) DIV {token_bytes} - 1, 0), {max_length})) AS token_start"
    slice_expr = f"substring(ids, CAST(token_start * {token_bytes} + 1 AS int), {max_length * token_bytes}) AS ids"
    sequences_df = ids_df.selectExpr("*", starts_expr).selectExpr(
        "doc_id", "token_start", slice_expr
    )
    return sequences_df.selectExpr("*", f"length(ids) DIV {token_bytes} AS n_tokens")


def _lookup_by_bucket(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")[F.col("bucket")]


def pack_batches(
    tokenized_df: DataFrame,
    max_length: int = MAX_LENGTH,
    num_buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Pack the `ids` of every row into length-bucketed batches.

    Returns one row per sequence: `doc_id`, `token_start`, `n_tokens`, `bucket`, `padded_length`, `batch_id` and
    `batch_row` (both contiguous from 0), and the unpadded `ids`. Only the last batch in a bucket may be partial.

    Long documents are split into multiple sequences without truncation. Null or empty `ids` produce one sequence
    of length 0. Rows with null or duplicate document ids are packed normally. Ties between optimal boundaries
    resolve to the lower ones. Other columns are ignored, and empty input produces an empty result.
    """
    if num_buckets < 1 or not 0 < max_length <= token_budget:
        raise ValueError(
            "packing needs a bucket, and a token budget that holds a sequence of max_length"
        )
    sequences_df = stored(split_sequences(tokenized_df, max_length))
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, num_buckets) or [max_length]
    batch_sizes = [token_budget // max(1, length) for length in boundaries]
    counts = [
        sum(histogram.get(n, 0) for n in range(low + 1, high + 1))
        for low, high in pairwise([-1, *boundaries])
    ]
    batch_offsets = list(
        accumulate(
            (-(-count // size) for count, size in zip(counts, batch_sizes)), initial=0
        )
    )

    bucket = sum(
        ((F.col("n_tokens") > length).cast("int") for length in boundaries[:-1]),
        F.lit(0),
    )
    sort_cols = ["doc_id", "token_start", "ids"]
    numbered_df = with_exclusive_prefix_sum(
        sequences_df.withColumn("bucket", bucket),
        "place",
        F.lit(1),
        ["bucket"],
        hash_slice(*sort_cols[:2]),
        sort_cols,
    )
    return numbered_df.withColumn("batch_size", _lookup_by_bucket(batch_sizes)).select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (_lookup_by_bucket(batch_offsets) + F.expr("place DIV batch_size")).alias(
            "batch_id"
        ),
        (F.col("place") % F.col("batch_size")).alias("batch_row"),
        "ids",
    )
