"""Data skew tests: when one key holds a third of the rows, every task processes far less than a third."""

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, physical_plan, values
from tillworks.models.facts import check_totals
from tillworks.models.versions import get_current_lines
from tillworks.operators import partitioning
from tillworks.operators.neighbours import distinct_with_neighbour
from tillworks.quality.sequences import sequential_values

NUM_ROWS = 600_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with `key` 0 for every third `id`, in a session configured to plan it as a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    return session.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 10) AS key"
    )


def max_partition_fraction(df, expected_rows):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == expected_rows
    return max(partition_sizes) / expected_rows


def test_current_lines_join_spreads_hot_key_across_partitions(skewed):
    flat_df = skewed.selectExpr(
        "key AS guest_check_id",
        "id AS guest_check_line_item_id",
        "TIMESTAMP_NTZ '2025' AS last_updated_utc",
    )
    assert (
        max_partition_fraction(
            get_current_lines(flat_df.withColumn("amount", F.lit(1)), ["amount"]),
            NUM_ROWS,
        )
        < 0.1
    )


def test_check_totals_partially_aggregates_before_each_shuffle(skewed):
    value_exprs = (
        f"1 AS {name}"
        for name in "opn_utc rvc_num emp_num tbl_num gst_cnt chk_ttl dsc_ttl dsp_qty".split()
    )
    key_exprs = (
        "key AS guest_check_id",
        "id AS guest_check_line_item_id",
        "TIMESTAMP_NTZ '2025' AS last_updated_utc",
    )
    fact_df = check_totals(
        skewed.selectExpr(
            *key_exprs,
            *value_exprs,
            "2 AS dsp_ttl",
            "'9' AS tax_num",
            "3 AS tax_coll_ttl",
        )
    )
    plan_nodes = physical_plan(fact_df).splitlines()
    shuffle_inputs = [
        child for node, child in zip(plan_nodes, plan_nodes[1:]) if "Exchange" in node
    ]
    assert len(shuffle_inputs) == 3 and all(
        "partial" in node.lower() for node in shuffle_inputs
    )
    assert as_multiset(
        fact_df.where("guest_check_id = 0").select("total_sales", "total_taxes")
    ) == as_multiset([(2 * (NUM_ROWS // 3 + 6), 3)])


@pytest.mark.parametrize("group_by", [["key"], []], ids=["huge group", "whole table"])
def test_neighbour_sort_is_distributed_across_partitions(skewed, group_by):
    ordered_df = distinct_with_neighbour(skewed, ["id"], group_by).where(
        "neighbour IS NULL OR neighbour.id < id"
    )
    assert max_partition_fraction(ordered_df, NUM_ROWS) < 0.1


def test_sequential_values_reports_every_duplicate_of_hot_key(skewed):
    failures_df = sequential_values(skewed, "key")
    assert failures_df.where("key = 0").count() == skewed.where("key = 0").count() - 1


def test_skewed_output_partition_is_split_across_tasks(skewed, monkeypatch):
    monkeypatch.setattr(partitioning, "ONE_TASK_BYTES", 200_000)
    assert (
        max_partition_fraction(
            partitioning.clustered(skewed, ["key"]).checkpoint(), NUM_ROWS
        )
        < 0.1
    )
