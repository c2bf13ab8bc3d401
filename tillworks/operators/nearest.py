"""Exact nearest-neighbour search from geographic points to sites.

Points have `latitude`, `longitude` and `day`. Sites have `site_id`, `latitude`, `longitude` and
`closed_on`, and are eligible for a point unless they closed on or before its day.

Locations are compared by chord distance on the unit sphere. It ranks them the same as great-circle
distance, needs no trigonometry per comparison, and has no special cases at the poles or the date line.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.geo import great_circle_distance, is_valid_point
from tillworks.operators.columns import with_columns_evaluated_once
from tillworks.operators.joins import broadcast_if_small, join_lookup
from tillworks.operators.union import union_all
from tillworks.session import checkpoint_dataframe

AXES = ("x", "y", "z")

# Up to this many sites are sent to every task as one array; larger sets use the grid search.
MAX_SHORTLIST_SITES = 500

# Edge lengths of the cubic cells, in earth radii: about 6 km, and from about 1.5 km to larger than the globe.
SHORTLIST_CELL_SIZE = 2.0**-10
GRID_CELL_SIZES = tuple(2.0**power for power in (-12, -10, -8, -6, -4, -2, 2))


def _with_cartesian_coordinates(locations: DataFrame) -> DataFrame:
    """Filter to locations with valid coordinates and add their `x`, `y` and `z` on the unit sphere."""
    return locations.where(is_valid_point("latitude", "longitude")).selectExpr(
        "*",
        "cos(radians(latitude)) * cos(radians(longitude)) AS x",
        "cos(radians(latitude)) * sin(radians(longitude)) AS y",
        "sin(radians(latitude)) AS z",
    )


def _squared_chord_distance(site: Column) -> Column:
    """Return the squared chord distance from the row's location to the site."""
    x, y, z = (F.pow(site[axis] - F.col(axis), 2) for axis in AXES)
    return x + y + z


def _candidate_struct(site: Column) -> Column:
    """Build a struct that sorts by squared distance (`gap`) and then site id, or null if the site was closed."""
    is_open = site.isNotNull() & (
        site["closed_on"].isNull() | (site["closed_on"] > F.col("day"))
    )
    return F.when(
        is_open,
        F.struct(_squared_chord_distance(site).alias("gap"), site.alias("site")),
    )


def _grid_cell_sql(cell_size: float, offsets: tuple[int, ...] = (0, 0, 0)) -> str:
    """Return SQL for the per-axis indices of the grid cell containing a location, shifted by `offsets`."""
    return f"struct({', '.join(f'floor({axis} / {cell_size}D) + {offset} AS {axis}' for axis, offset in zip(AXES, offsets))})"


def _search_shortlists(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Build a shortlist of sites for each occupied cell, and compare each point only with its cell's shortlist.

    A site is pruned if a site that never closed is nearer to the cell's centre by more than the
    cell's diagonal, because the open site is then nearer to every point in the cell.
    """
    indexed_points = points.withColumn(
        "cube", F.expr(_grid_cell_sql(SHORTLIST_CELL_SIZE))
    )
    centre = {axis: (F.col("cube")[axis] + 0.5) * SHORTLIST_CELL_SIZE for axis in AXES}
    cells = (
        indexed_points.select("cube")
        .distinct()
        .withColumns(centre | {"sites": sites.agg(F.collect_list("site")).scalar()})
    )
    min_open_distance_sq = F.array_min(
        F.transform(
            "sites",
            lambda site: F.when(
                site["closed_on"].isNull(), _squared_chord_distance(site)
            ),
        )
    )
    search_radius_sq = F.coalesce(
        F.pow(F.sqrt(min_open_distance_sq) + 2 * SHORTLIST_CELL_SIZE, 2),
        F.lit(math.inf),
    )
    shortlist = F.filter(
        "sites", lambda site: _squared_chord_distance(site) <= F.col("reach")
    )
    candidates = join_lookup(
        indexed_points,
        with_columns_evaluated_once(cells, reach=search_radius_sq).select(
            "cube", shortlist.alias("sites")
        ),
        ["cube"],
    )
    return with_columns_evaluated_once(
        candidates, site=F.array_min(F.transform("sites", _candidate_struct))["site"]
    )


def _search_grids(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Search progressively coarser grids. A point is matched once an open site lies within one cell width of it."""
    point_keys = [*AXES, "day"]
    unmatched = points.select(*point_keys).distinct()
    matches = []
    for cell_size in GRID_CELL_SIZES:
        neighbour_cells = ", ".join(
            _grid_cell_sql(cell_size, offsets)
            for offsets in product((-1, 0, 1), repeat=len(AXES))
        )
        # A coarse grid has few cells, so shuffling by cell would concentrate all points in a few tasks.
        sites_by_cell = broadcast_if_small(
            sites.selectExpr("site", f"explode(array({neighbour_cells})) AS cube")
        )
        candidates = unmatched.withColumn(
            "cube", F.expr(_grid_cell_sql(cell_size))
        ).join(sites_by_cell, "cube", "left")
        nearest = checkpoint_dataframe(
            candidates.groupBy(*point_keys).agg(
                F.min(_candidate_struct(F.col("site"))).alias("best")
            )
        )
        is_matched = F.expr(f"(best.gap < {cell_size * cell_size}) IS TRUE")
        matches.append(nearest.where(is_matched).select(*point_keys, "best.site"))
        unmatched = nearest.where(~is_matched).select(*point_keys)
        if unmatched.isEmpty():
            break
    return join_lookup(points, union_all(matches), point_keys)


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    unit: str = "km",
    max_listed_sites: int = MAX_SHORTLIST_SITES,
) -> DataFrame:
    """Add the `distance` and `site_id` of the nearest open site, breaking ties by lowest id.

    Points and sites with invalid coordinates are dropped, as are points with no eligible site.
    """
    sites = _with_cartesian_coordinates(sites).withColumn(
        "site", F.struct("site_id", "latitude", "longitude", "closed_on", *AXES)
    )
    search = _search_shortlists if sites.count() <= max_listed_sites else _search_grids
    matched = search(_with_cartesian_coordinates(points), sites).where(
        "site IS NOT NULL"
    )
    distance = great_circle_distance(
        "latitude", "longitude", "site.latitude", "site.longitude", unit
    )
    return matched.select(*points.columns, distance.alias("distance"), "site.site_id")
