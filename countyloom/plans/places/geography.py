"""Geospatial analysis of places: search radius checks, nearest competitors and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, size, split, transform

from countyloom.catalog import job
from countyloom.functions.geo import haversine_distance_m, is_valid_coordinate
from countyloom.functions.numbers import plain_number
from countyloom.operators.density import density_clusters
from countyloom.operators.proximity import nearest_neighbours
from countyloom.plans.places.directory import PRIMARY_TYPE, read_current_places
from countyloom.plans.places.matches import logged_records


def read_geolocated_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current places that have valid coordinates."""
    return read_current_places(spark, data_dir).filter(
        is_valid_coordinate("lat", "lng")
    )


@job
def search_radius_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each result's distance from its query location and flag those outside the radius.

    The service treats a query's `location` and `radius` as a hint only. Records are dropped if
    either coordinate pair is missing or out of range.
    """
    area_exprs = [
        f"try_element_at(search_params, '{name}') AS {name}"
        for name in ("location", "radius")
    ]
    records = logged_records(spark, data_dir, keep=area_exprs).withColumns(
        {
            "centre": transform(split("location", ","), plain_number),
            "radius": plain_number("radius"),
        }
    )
    lat, lng = get("centre", 0), get("centre", 1)
    return (
        records.filter((size("centre") == 2) & is_valid_coordinate(lat, lng))
        .filter(is_valid_coordinate("Latitude", "Longitude"))
        .withColumn(
            "distance_m", haversine_distance_m(lat, lng, "Latitude", "Longitude")
        )
        .selectExpr(
            "query_id",
            "rank",
            "distance_m",
            "IF(radius > 0, radius, NULL) AS radius_m",
            "distance_m > radius_m AS outside",
        )
    )


@job
def nearest_competitors(
    spark: SparkSession, data_dir: str, count: int = 3, within_m: float = 5_000.0
) -> DataFrame:
    """Find the `count` nearest competitors within `within_m` of each operational business.

    Competitors share a primary (first) type. Distances are great-circle metres, and ties are broken
    by the lowest id. Businesses without competitors are omitted.
    """
    operational_places = read_geolocated_places(spark, data_dir).filter(
        "business_status = 'OPERATIONAL'"
    )
    points = operational_places.selectExpr(
        "place_id AS id", f"{PRIMARY_TYPE} AS trade", "lat", "lng"
    )
    neighbours = nearest_neighbours(
        points.filter("trade IS NOT NULL"), ["trade"], count, within_m
    )
    return neighbours.toDF("place_id", "rank", "competitor_id", "distance_m")


@job
def business_districts(
    spark: SparkSession, data_dir: str, radius_m: float = 200.0, min_places: int = 5
) -> DataFrame:
    """Cluster places into business districts by density (DBSCAN).

    A place is `core` if at least `min_places` places lie within `radius_m`. Connected core places
    form a district, identified by its lowest core id. Other places within `radius_m` of a core
    place are `border`; the rest are `noise`.
    """
    points = read_geolocated_places(spark, data_dir).selectExpr(
        "place_id AS id", "lat", "lng"
    )
    return density_clusters(points, radius_m, min_places).toDF(
        "place_id", "role", "district_id"
    )
