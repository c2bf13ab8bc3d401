"""Partitioning of documents into equal-sized shards that co-locate linked documents, using label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Linked
documents start in random shards. Each pass proposes moving a document to the shard with most of its neighbours,
then applies the highest-gain moves, subject to quotas per shard pair that keep moves from exceeding shard capacity.
Unlinked documents have no locality constraints, so they are assigned last to balance shard sizes.

All row-level processing uses built-in Spark functions. Only per-shard and per-shard-pair aggregates are collected
to the driver.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import select_id_and_text
from tillworks.llm.ordering import NUM_SLICES, hash_slice, with_exclusive_prefix_sum
from tillworks.llm.scratch import Materializer, stored, temporary_tables
from tillworks.operators.joins import join_lookup

DEFAULT_NUM_SHARDS = 24
MAX_PASSES = 8
# Fraction by which a shard may exceed the mean size during propagation. Without it, full shards could only swap.
SHARD_SIZE_TOLERANCE = 0.03
# Storage overhead per document, in addition to its text.
RECORD_HEADER_BYTES = 8
GAIN_LEVELS = 16


def compute_record_metadata(docs_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, serialized `size`, `text_crc32` and text `digest`. Null text is treated as empty."""
    return select_id_and_text(docs_df).selectExpr(
        "doc_id",
        f"bigint(octet_length(text)) + {RECORD_HEADER_BYTES} AS size",
        "crc32(binary(text)) AS text_crc32",
        "unhex(sha2(text, 256)) AS digest",
    )


def build_group_edges(records_df: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the lowest `doc_id` in its group, keeping the edge count linear in the group size."""
    members_df = records_df.select("doc_id", F.col(group_col).alias("group")).dropna()
    hubs_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    return (
        join_lookup(members_df, hubs_df.where("hub < last"), ["group"], "inner")
        .where("doc_id != hub")
        .select("doc_id", "hub")
    )


def _build_adjacency(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return both directions of each edge between known documents.

    `leads` is true if `other` has the higher degree, with ties going to the lower id.
    """
    pairs_df = (
        edges_df.toDF("a", "b")
        .where("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (doc_id, other)")
        .distinct()
    )
    # Spark would push a semi join below the aggregation, causing skew by sending all of a hub's edges to one task.
    degrees_df = (
        pairs_df.groupBy("doc_id")
        .agg(F.count("*").alias("degree"))
        .join(nodes_df.select("doc_id"), "doc_id")
    )
    joined_df = join_lookup(
        join_lookup(pairs_df, degrees_df, ["doc_id"], "inner"),
        degrees_df.toDF("other", "theirs"),
        ["other"],
        "inner",
    )
    return joined_df.selectExpr(
        "doc_id",
        "other",
        "theirs > degree OR theirs = degree AND other < doc_id AS leads",
    )


def _propose_moves(
    adjacency_df: DataFrame, labels_df: DataFrame, leaders_turn: bool
) -> DataFrame:
    """Return the moves that would reduce the edge cut: `doc_id`, `size`, `shard`, `target`, `due` and `gain`.

    A move is eligible (`due`) if it targets the shard of a higher-degree neighbour, or of a lower-degree one when
    `leaders_turn` is set. If both endpoints of an edge moved in the same pass, they could swap shards indefinitely.
    """
    votes_df = join_lookup(
        adjacency_df,
        labels_df.selectExpr("doc_id AS other", "shard AS target"),
        ["other"],
        "inner",
    )
    is_eligible = F.bool_or(F.col("leads") != leaders_turn).alias("due")
    vote_counts_df = (
        votes_df.groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), is_eligible)
        .join(labels_df, "doc_id")
    )
    best_targets_df = vote_counts_df.groupBy("doc_id", "size", "shard").agg(
        F.expr("max(struct(votes, due, target)) AS best"),
        F.expr("sum(if(target = shard, votes, 0)) AS at_home"),
    )
    gains_df = best_targets_df.selectExpr(
        "doc_id",
        "size",
        "shard",
        "best.target",
        "best.due",
        "best.votes - at_home AS gain",
    )
    return gains_df.where("gain > 0")


def compute_move_quotas(
    requested_bytes: Mapping[tuple[int, int], int], free_bytes: Mapping[int, int]
) -> dict[tuple[int, int], int]:
    """Return each (source, target) pair's byte quota: all swappable bytes plus a share of the target's free space."""
    swap_bytes = {
        pair: min(size, requested_bytes.get(pair[::-1], 0))
        for pair, size in requested_bytes.items()
    }
    unmet_demand = Counter()
    for pair, size in requested_bytes.items():
        unmet_demand[pair[1]] += size - swap_bytes[pair]
    grant_ratio = {
        target: min(1, max(0, free_bytes[target]) / max(1, size))
        for target, size in unmet_demand.items()
    }
    return {
        pair: swap_bytes[pair] + int((size - swap_bytes[pair]) * grant_ratio[pair[1]])
        for pair, size in requested_bytes.items()
    }


def _loads(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy("shard").agg(F.sum("size")).collect()))


def _select_moves_within_quotas(
    proposals_df: DataFrame, quotas: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Select the proposed moves that fit within their quotas, prioritizing higher gains."""
    map_entries = ", ".join(
        f"array({source}, {target}), {size}L"
        for (source, target), size in quotas.items()
    )
    gain_level = F.greatest(F.lit(0), GAIN_LEVELS - 1 - F.floor(F.log2("gain")))
    gain_slice = F.floor((gain_level * NUM_SLICES + hash_slice("doc_id")) / GAIN_LEVELS)
    offsets_df = with_exclusive_prefix_sum(
        proposals_df,
        "ahead",
        F.col("size"),
        ["shard", "target"],
        gain_slice,
        [F.desc("gain"), "doc_id"],
    )
    return offsets_df.where(f"ahead + size <= map({map_entries})[array(shard, target)]")


def _propagate_labels(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    shards: int,
    capacity: int,
    passes: int,
    materialize: Materializer,
) -> DataFrame:
    """Run balanced label propagation and return the `shard` of each linked `doc_id`."""
    adjacency_df = materialize(_build_adjacency(edges_df, nodes_df))
    linked_df = nodes_df.join(adjacency_df.select("doc_id").distinct(), "doc_id")
    labels_df = materialize(
        linked_df.selectExpr(
            "doc_id", "size", f"pmod(hash(doc_id, 'shard'), {shards}) AS shard"
        )
    )
    stalled_passes = 0
    for pass_index in range(passes):
        proposals_df = materialize(
            _propose_moves(adjacency_df, labels_df, leaders_turn=pass_index % 2 == 1)
        )
        demand = (
            proposals_df.groupBy("shard", "target", "due")
            .agg(F.sum("size"), F.min("size"))
            .collect()
        )
        if not demand:
            break
        shard_sizes, requested_bytes = _loads(labels_df), {
            (source, target): size
            for source, target, is_eligible, size, _ in demand
            if is_eligible
        }
        quotas = compute_move_quotas(
            requested_bytes,
            {shard: capacity - shard_sizes[shard] for shard in range(shards)},
        )
        has_feasible_move = any(
            is_eligible and min_size <= quotas[source, target]
            for source, target, is_eligible, _, min_size in demand
        )
        if (stalled_passes := 0 if has_feasible_move else stalled_passes + 1) == 2:
            break
        moves_df = (
            proposals_df.where("due")
            if quotas == requested_bytes
            else _select_moves_within_quotas(proposals_df.where("due"), quotas)
        )
        joined_df = labels_df.join(
            moves_df.select("doc_id", "target"), "doc_id", "left"
        )
        labels_df = materialize(
            joined_df.selectExpr("doc_id", "size", "coalesce(target, shard) AS shard")
        )
    return labels_df.select("doc_id", "shard")


def _with_byte_offset(df: DataFrame, group_cols: list[str]) -> DataFrame:
    sort_cols = ["doc_id", "text_crc32", "size"]
    return with_exclusive_prefix_sum(
        df,
        "ahead",
        F.col("size"),
        group_cols,
        hash_slice(*sort_cols, F.lit(len(group_cols))),
        sort_cols,
    )


def _shard_for_offset(free_bytes: list[int]) -> Column:
    """Return the shard whose range of cumulative free space contains the row's midpoint byte offset."""
    end_offsets = F.lit(list(accumulate(free_bytes[:-1]))).cast("array<bigint>")
    return F.size(
        F.filter(end_offsets, lambda end: end <= F.expr("ahead + size DIV 2"))
    )


def assign_shards(
    records_df: DataFrame,
    edges_df: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    passes: int = MAX_PASSES,
    size_tolerance: float = SHARD_SIZE_TOLERANCE,
) -> DataFrame:
    """Assign a `shard` and a `slot` to each row from `compute_record_metadata`.

    Within a shard, slots are contiguous from 0 and follow a deterministic pseudorandom order.

    `edges_df` has two columns of document ids. Each shard's size differs from the mean by at most twice the largest
    document size. Groups larger than a shard are split. `records_df` is read several times, so materialize it first.

    Every row is assigned, including duplicates. Rows with the same id share its edges, and rows with a null id have
    none. Edges are deduplicated, and self-loops and edges with null or unknown ids are dropped. Other columns are
    ignored, and empty input produces an empty result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    records_df = records_df.select("doc_id", "size", "text_crc32")
    total_bytes = records_df.agg(F.sum("size")).first()[0] or 0
    target_size = -(-total_bytes // shards)
    with temporary_tables(records_df.sparkSession) as materialize:
        nodes_df = records_df.groupBy("doc_id").agg(F.sum("size").alias("size"))
        labels_df = _propagate_labels(
            nodes_df,
            edges_df,
            shards,
            int(target_size * (1 + size_tolerance)),
            passes,
            materialize,
        )
        labelled_df = materialize(join_lookup(records_df, labels_df, ["doc_id"]))
        shard_sizes = _loads(labelled_df)
        if any(shard_sizes[shard] > target_size for shard in range(shards)):
            offsets_df = _with_byte_offset(
                labelled_df.where("shard IS NOT NULL"), ["shard"]
            )
            capped_df = offsets_df.withColumn(
                "shard", F.expr(f"if(ahead + size <= {target_size}, shard, NULL)")
            ).drop("ahead")
            labelled_df = materialize(
                labelled_df.where("shard IS NULL").unionByName(capped_df)
            )
            shard_sizes = _loads(labelled_df)
        unassigned_df = _with_byte_offset(labelled_df.where("shard IS NULL"), [])
        filled_df = unassigned_df.withColumn(
            "shard",
            _shard_for_offset(
                [target_size - shard_sizes[shard] for shard in range(shards)]
            ),
        )
        assigned_df = stored(
            labelled_df.where("shard IS NOT NULL").unionByName(filled_df.drop("ahead"))
        )
    slot_slice = hash_slice(*records_df.columns, F.lit("slot"))
    numbered_df = with_exclusive_prefix_sum(
        assigned_df, "slot", F.lit(1), ["shard"], slot_slice, records_df.columns
    )
    return numbered_df.select(*records_df.columns, "shard", "slot")
