"""Geospatial expressions on a spherical Earth. Coordinates are read from the ``latitude`` and ``longitude`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

from barrilake.functions.columns import ColumnOrName, as_column

COORDINATE_COLUMNS = ["latitude", "longitude"]
EARTH_RADIUS_M = 6_371_000

# About 3 cm per step: the finest resolution at which both interleaved coordinates fit in 63 bits.
_CURVE_STEPS_PER_DEGREE = 2**22


def has_valid_coordinates() -> Column:
    """Return true if the coordinates are in range and are not (0, 0), the placeholder for an unknown location."""
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def metres_to(other: ColumnOrName) -> Column:
    """Return the great-circle (haversine) distance in metres to the coordinates in the struct ``other``."""
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    other_latitude, other_longitude = (
        as_column(other)[name] for name in COORDINATE_COLUMNS
    )
    latitude_term = sin(radians(other_latitude - latitude) / 2) ** 2
    longitude_term = sin(radians(other_longitude - longitude) / 2) ** 2
    haversine = (
        latitude_term
        + cos(radians(latitude)) * cos(radians(other_latitude)) * longitude_term
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_coordinates() -> dict[str, Column]:
    """Return Earth-centred x, y and z in metres. A grid on these has no discontinuity at the poles or antimeridian."""
    latitude, longitude = map(radians, COORDINATE_COLUMNS)
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def z_order() -> Column:
    """Return the Z-order (Morton) index of the coordinates. Close index values are usually close geographically."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between them, leaving room to interleave both coordinates.
        return conv(F.bin(floor(degrees * _CURVE_STEPS_PER_DEGREE)), 4, 10).cast(
            "bigint"
        )

    return spread_bits(col("latitude") + 90) * 2 + spread_bits(col("longitude") + 180)


def grid_index(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid row or column index of a valid coordinate, rounding toward negative infinity."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")
