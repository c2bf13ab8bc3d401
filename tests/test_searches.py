"""Verify distributed searches and joins against brute-force results."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, physical_plan, table
from tillworks.operators import partitioning
from tillworks.operators.components import connected_components
from tillworks.operators.joins import broadcast_if_few, join_lookup
from tillworks.operators.nearest import with_nearest_site

CLOSING_DAY = date(2024, 6, 1)


def reference_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return [(node, root) for node, root in roots.items() if node != root]


def test_connected_components_handles_chains_stars_cycles_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2100)),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(200)),
        *[(5000, 5000), (-1, -2), (-2, -1), (-1, -2)],
    ]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", [*edges, (7000, None)])
    )
    assert as_multiset(components_df) == as_multiset(
        reference_connected_components(edges)
    )


def test_long_chain_forms_single_component(spark):
    components_df = connected_components(spark.range(20_000).selectExpr("id", "id + 1"))
    assert as_multiset(components_df.groupBy("root").count()) == as_multiset(
        [(0, 20_000)]
    )


def haversine_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 3961
        * 1.60934
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("max_listed_sites", [1000, 0], ids=["list", "grids"])
def test_nearest_site_matches_brute_force(spark, max_listed_sites):
    rng = random.Random(2)

    def generate_coordinates(count):
        uniform_coordinates = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return uniform_coordinates + [
            (rng.gauss(48, 0.05), rng.gauss(11, 0.05)) for _ in range(count)
        ]

    coordinates = [*generate_coordinates(20), (0, 179.9), (89.9, 0), (10, 10), (10, 10)]
    sites = [
        (i, *lat_lon, CLOSING_DAY if i % 3 == 0 else None)
        for i, lat_lon in enumerate(coordinates)
    ]
    coordinates = [
        *generate_coordinates(100),
        (0, -179.9),
        (89.9, 180),
        (10, 10),
        (10, 10),
    ]
    points = [
        (i, *lat_lon, date(2024, 5 + i % 2, 1)) for i, lat_lon in enumerate(coordinates)
    ]
    invalid_rows = [
        (-1, None, 0, CLOSING_DAY),
        (-2, 95, 0, CLOSING_DAY),
        (-3, 0, math.nan, CLOSING_DAY),
    ]

    result_rows = with_nearest_site(
        table(
            spark,
            "id int, latitude double, longitude double, day date",
            points + invalid_rows,
        ),
        table(
            spark,
            "site_id int, latitude double, longitude double, closed_on date",
            sites + invalid_rows,
        ),
        max_listed_sites=max_listed_sites,
    ).collect()
    assert sorted(row.id for row in result_rows) == list(range(len(points)))
    for row in result_rows:
        open_sites = (site for site in sites if site[3] is None or site[3] > row.day)
        distance, site_id = min(
            (haversine_km(row[1:3], site[1:3]), site[0]) for site in open_sites
        )
        assert (row.site_id, row.distance) == (site_id, pytest.approx(distance))


@pytest.mark.parametrize("max_listed_sites", [1000, 0], ids=["list", "grids"])
def test_antipodal_point_matches_site_only_before_closing_date(spark, max_listed_sites):
    points_df = table(
        spark,
        "latitude double, longitude double, day date",
        [(0, 180, date.min), (0, 180, CLOSING_DAY)],
    )
    sites_df = table(
        spark,
        "site_id int, latitude double, longitude double, closed_on date",
        [(1, 0, 0, CLOSING_DAY)],
    )
    result_df = with_nearest_site(
        points_df, sites_df, max_listed_sites=max_listed_sites
    )
    assert as_multiset(result_df.select("day", "site_id")) == as_multiset(
        [(date.min, 1)]
    )


def test_join_lookup_is_null_safe(spark):
    df = table(spark, "k int", [1, 1, None, 2])
    lookup_df = table(spark, "k int, v string", [(1, "one"), (None, "none")])
    assert as_multiset(join_lookup(df, lookup_df, ["k"])) == as_multiset(
        [(1, "one"), (1, "one"), (None, "none"), (2, None)]
    )


def test_join_lookup_on_large_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.shuffle.partitions", 64)
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS payload"
    )
    result_df = join_lookup(skewed_df, skewed_df.groupBy("k").count(), ["k"]).agg(
        F.count("count"), F.max("payload")
    )
    assert result_df.collect()[0][0] == 90_000
    assert "skew=true" in physical_plan(result_df)


def test_broadcast_hint_applies_only_within_row_limit(spark):
    keys_df = spark.range(5)
    assert broadcast_if_few(keys_df, max_rows=4) is keys_df
    assert broadcast_if_few(keys_df, max_rows=5) is not keys_df


def test_large_tables_are_rebalanced_but_not_repartitioned_for_parallelism(spark):
    large_df = spark.range(10**10)
    small_df = spark.range(100)
    assert (
        partitioning.repartition_for_parallelism(large_df) is large_df
        and partitioning.repartition_for_parallelism(small_df) is small_df
    )
    assert "REBALANCE" in physical_plan(partitioning.clustered(large_df, ["id"]))
    assert "REBALANCE" not in physical_plan(partitioning.clustered(small_df, ["id"]))
