"""Spherical geometry. Coordinates are in degrees and are used as is, without range validation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    concat_ws,
    conv,
    cos,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
)

# Earth radii in metres. Relevance search uses the mean radius; the proximity blend uses the equatorial radius.
MEAN_RADIUS_M = 6371008.7714
EQUATORIAL_RADIUS_M = 6378137.0

_Z_ORDER_STEPS = 1 << 26


class Point(NamedTuple):
    """A latitude/longitude pair of double columns."""

    latitude: Column
    longitude: Column


def point_from_columns(prefix: str = "") -> Point:
    """Build a point from the ``<prefix>latitude`` and ``<prefix>longitude`` columns."""
    return Point(
        col(f"{prefix}latitude").cast("double"),
        col(f"{prefix}longitude").cast("double"),
    )


def central_angle(a: Point, b: Point) -> Column:
    """Compute the great-circle angle between two points in radians, using the haversine formula."""
    lat_term = F.pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    lon_term = F.pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    haversine = (
        lat_term + cos(radians(a.latitude)) * cos(radians(b.latitude)) * lon_term
    )
    return _haversine_to_angle(haversine)


def chord_to_angle(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a central angle in radians."""
    return _haversine_to_angle(F.pow(greatest(chord, lit(0.0)) / 2, 2))


def unit_vector(point: Point) -> dict[str, Column]:
    """Convert a point to a Cartesian unit vector, avoiding special cases at the poles and the antimeridian."""
    latitude = radians(point.latitude)
    longitude = radians(point.longitude)
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def z_order(point: Point) -> Column:
    """Compute a Z-order (Morton) sort key, which approximately preserves spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        cell = floor(pmod(degrees + 180, lit(360.0)) / 360 * _Z_ORDER_STEPS)
        # Parsing binary digits as base four inserts a zero bit between them, leaving room to interleave.
        return conv(F.bin(cell), 4, 10).cast("bigint")

    return 2 * spread_bits(point.latitude) + spread_bits(point.longitude)


def format_location(latitude: Column, longitude: Column) -> Column:
    """Format a geo point for search servers as ``latitude,longitude`` with six decimal places."""
    return concat_ws(
        ",",
        *(
            value.cast("decimal(10,6)").cast("string")
            for value in (latitude, longitude)
        ),
    )


def _haversine_to_angle(haversine: Column) -> Column:
    """Compute ``2 * asin(sqrt(haversine))`` using ``atan2``, which is several times faster on the JVM."""
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return 2 * atan2(sqrt(clamped), sqrt(1 - clamped))
