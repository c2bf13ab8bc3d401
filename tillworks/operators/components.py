"""Connected components of a graph given as an edge list.

This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows with the logarithm of a component's size rather than
with its diameter, and the number of edges never increases.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks import files
from tillworks.operators.joins import join_lookup
from tillworks.session import checkpoint_dataframe, get_checkpoint_dir


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "low")
    return join_lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "high")
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _truncate_lineage(edges: DataFrame, staging_dir: str) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading it back, which gives Spark accurate size statistics.

    A checkpoint would retain the size estimate. Every join multiplies that estimate, and after a dozen
    iterations it has so many digits that query planning takes hours.
    """
    path = f"{staging_dir}/{uuid.uuid4().hex}"
    edges.write.parquet(path)
    return files.read_parquet(edges.sparkSession, edges.schema, path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with the minimum node of its component as `root`.

    Roots are omitted from the result, so a node without a row is its own root.
    """
    ordered_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    spark = edges.sparkSession
    with files.staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        star_edges = _truncate_lineage(ordered_edges.distinct(), staging_dir)
        while not _has_converged(star_edges):
            star_edges = _truncate_lineage(
                _small_star(_large_star(star_edges)), staging_dir
            )
        return checkpoint_dataframe(
            star_edges.selectExpr("high AS node", "low AS root")
        )
