"""Cluster the collected businesses into outreach territories."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count

from countyloom.catalog import job
from countyloom.functions.columns import typed_literal
from countyloom.operators.learning import DECIMALS, repartition_deterministically
from countyloom.plans.places.geography import read_geolocated_places
from countyloom.workspace import checkpoint, save_with_metric

# Maximum distance, in degrees, between a cluster centre and the mean of its assigned places.
_CENTRE_TOLERANCE = 0.05


def _assign_nearest_centre(
    places: DataFrame, centres: Sequence[Sequence[float]]
) -> DataFrame:
    nearest_sql = """array_min(transform(centres, (centre, index) -> struct(
        pow(lat - centre[0], 2) + pow(lng - centre[1], 2) AS distance,
        index + 1 AS territory, centre[0] AS centre_lat, centre[1] AS centre_lng)))"""
    return (
        places.withColumn("centres", typed_literal(centres, "array<array<double>>"))
        .selectExpr(*places.columns, f"inline(array({nearest_sql}))")
        .drop("distance")
    )


def with_territories(places: DataFrame, territories: int) -> DataFrame:
    """Assign each `(place_id, lat, lng)` to its nearest k-means centre, numbered south to north."""
    places, row_count = save_with_metric(places, checkpoint, count("*"))
    if not row_count:
        return _assign_nearest_centre(places, [])
    points = repartition_deterministically(places, "place_id", row_count)
    points = points.select(array_to_vector(array("lat", "lng")).alias("features"))
    k_means = KMeans(
        k=territories, seed=1, tol=_CENTRE_TOLERANCE / 2, maxIter=500, solver="row"
    )
    model = k_means.fit(points)

    # The final centre update may have reassigned places, so recompute the means until convergence.
    means = model.clusterCenters()
    while True:
        centres = sorted(
            [round(float(value), DECIMALS) for value in mean] for mean in means
        )
        assignments = _assign_nearest_centre(places, centres)
        cluster_stats = (
            assignments.groupBy("centre_lat", "centre_lng").avg("lat", "lng").collect()
        )
        if all(
            math.dist(row[:2], row[2:]) <= _CENTRE_TOLERANCE for row in cluster_stats
        ):
            return assignments
        means = [row[2:] for row in cluster_stats]


@job
def place_territories(
    spark: SparkSession, data_dir: str, territories: int = 20
) -> DataFrame:
    """Assign each geolocated business to the nearest centre by Euclidean distance in degrees."""
    places = read_geolocated_places(spark, data_dir).select("place_id", "lat", "lng")
    return with_territories(places, territories)
