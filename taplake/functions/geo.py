"""Geospatial expressions over the `latitude` and `longitude` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, rint, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000
MICROMETRES_PER_METRE = 1_000_000
AXES = ("x", "y", "z")


def classify_coordinates() -> Column:
    """Return 'usable' or the reason the coordinates are invalid. Sources use (0, 0) as a sentinel for unknown."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        when(latitude.isNull() & longitude.isNull(), "missing")
        .when(latitude.isNull() | longitude.isNull(), "half")
        .when(
            ~(latitude.between(-90, 90) & longitude.between(-180, 180)), "out_of_range"
        )
        .when((latitude == 0) & (longitude == 0), "zero")
        .otherwise("usable")
    )


def has_valid_coordinates() -> Column:
    return classify_coordinates() == "usable"


def to_cartesian() -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates in integer micrometres.

    3D coordinates avoid special cases at the poles and the antimeridian, and integers keep
    grid bucketing and sums exact.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return {
        axis: rint(component * (EARTH_RADIUS_M * MICROMETRES_PER_METRE)).cast("long")
        for axis, component in zip(AXES, unit_vector)
    }


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance in metres to a chord length in micrometres."""
    return (
        2
        * EARTH_RADIUS_M
        * MICROMETRES_PER_METRE
        * math.sin(distance_m / (2 * EARTH_RADIUS_M))
    )


def great_circle_m(a: Column, b: Column) -> Column:
    """Return the haversine distance in metres between two structs with latitude and longitude fields."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    hav_angle = haversine(a["latitude"] - b["latitude"]) + cos_lat_product * haversine(
        a["longitude"] - b["longitude"]
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
