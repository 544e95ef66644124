"""Coordinate and distance calculations on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from countyloom.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0

_Z_ORDER_STEPS = float(2**31)


def is_valid_coordinate(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that latitude and longitude are both non-null and within range."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def haversine_distance_m(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    return asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle))) * (
        2 * EARTH_RADIUS_M
    )


def chord_length_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def position(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Return Earth-centred `x`, `y` and `z` in metres, avoiding pole and date line edge cases."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    axis_distance_m = cos(lat_rad) * EARTH_RADIUS_M
    return struct(
        (axis_distance_m * cos(lng_rad)).alias("x"),
        (axis_distance_m * sin(lng_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def z_order(lat: ColumnOrName, lng: ColumnOrName) -> tuple[Column, Column]:
    """Return the high and low halves of a Z-order key, which tends to cluster nearby points."""

    def interleave_bits(first: Column, second: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        high, low = (
            conv(F.bin(floor(v)), 4, 10).cast("bigint") for v in (first, second)
        )
        return high * 2 + low

    scaled_lat = (as_column(lat) + 90) * (_Z_ORDER_STEPS / 512)
    scaled_lng = (as_column(lng) + 180) * (_Z_ORDER_STEPS / 512)
    return interleave_bits(scaled_lat, scaled_lng), interleave_bits(
        scaled_lat % 1 * _Z_ORDER_STEPS, scaled_lng % 1 * _Z_ORDER_STEPS
    )
