"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.names import ColumnOrName, as_column

# The earth's radius in miles, and the conversion factor from miles to each supported unit.
EARTH_RADIUS_MI = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def earth_radius(unit: str) -> float:
    """Return the earth's radius in miles ('mi') or kilometres ('km')."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be 'mi' or 'km'; got {unit!r}")
    return EARTH_RADIUS_MI * UNITS_PER_MILE[unit]


def is_valid_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that both coordinates are in range. Never true for null or NaN."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def great_circle_distance(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if either is invalid."""
    radius = earth_radius(unit)

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    half_chord = F.sqrt(
        haversine(from_lat, to_lat) + cos_lat_product * haversine(from_lon, to_lon)
    )
    # For antipodal points, floating-point error can push the half chord just above 1.
    distance = 2 * radius * F.asin(F.least(half_chord, F.lit(1.0)))
    return F.when(
        is_valid_point(from_lat, from_lon) & is_valid_point(to_lat, to_lon), distance
    )
