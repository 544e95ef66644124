"""Exact density clustering (DBSCAN) that avoids enumerating point pairs in dense regions.

Space is divided into grid cells small enough that any two points in a cell are neighbours (Gan and
Tao, "DBSCAN revisited", SIGMOD 2015). Every point in a dense cell is a core point, so only points in
sparse cells need a neighbour search, and clusters are computed over cells instead of points.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from countyloom.functions.geo import chord_length_m, position
from countyloom.operators.graph import with_component
from countyloom.operators.joins import lookup_join
from countyloom.operators.proximity import AXES, distance_join, squared_distance
from countyloom.operators.ranking import top_per_key
from countyloom.workspace import checkpoint, save_with_metric, stage

SAMPLE_POINTS_PER_BOX = 32


def _grid_cell(cell_size: float) -> Column:
    return expr(
        f"array({', '.join(f'floor(at.{axis} / {cell_size!r}D)' for axis in AXES)})"
    )


def _point_sql(template: str) -> str:
    return f"struct({', '.join(f'{template.format(axis=axis)} AS {axis}' for axis in AXES)})"


def _bounding_boxes(points: DataFrame, sample_size: int) -> DataFrame:
    """Return each box's bounds, a point sample (`witnesses`) and whether it is complete (`whole`)."""
    keys = ["cell", "parent", "box"]
    bounds = points.groupBy(*keys).agg(
        expr(f"{_point_sql('min(at.{axis})')} AS low"),
        expr(f"{_point_sql('max(at.{axis})')} AS high"),
        expr(f"count(*) <= {sample_size} AS whole"),
    )
    sampled = top_per_key(points, keys, ["xxhash64(id)"], sample_size)
    return bounds.join(
        sampled.groupBy(*keys).agg(expr("collect_list(at) AS witnesses")), keys
    )


def _filter_box_pairs(box_pairs: DataFrame, eps: float) -> DataFrame:
    """Keep box pairs confirmed to have points within `eps` (`touch`) and those still unresolved."""
    eps_squared = f"{eps * eps!r}D"
    min_squared_distance = " + ".join(
        f"pow(greatest(0D, a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}), 2)"
        for axis in AXES
    )
    within_eps = f"{squared_distance('p', 'q')} <= {eps_squared}"
    return (
        box_pairs.filter(f"{min_squared_distance} <= {eps_squared}")
        .withColumn(
            "touch",
            expr(f"exists(a.witnesses, p -> exists(b.witnesses, q -> {within_eps}))"),
        )
        .filter("NOT (a.whole AND b.whole) OR touch")
        .selectExpr(
            "a.box AS box_a", "b.box AS box_b", "a.cell AS a", "b.cell AS b", "touch"
        )
    )


def _find_cell_edges(
    core_points: DataFrame, cell_size: float, eps: float, sample_size: int
) -> DataFrame:
    """Return edges between cells that have a pair of core points within `eps` of each other.

    Sample points or bounding boxes resolve nearly every pair in the first pass. The boxes of the
    remaining pairs are subdivided until all are resolved.
    """
    points = core_points.withColumn("parent", col("box"))
    centre = expr(_point_sql("(low.{axis} + high.{axis}) / 2"))
    boxes = checkpoint(_bounding_boxes(points, sample_size).withColumn("at", centre))
    box_pairs = distance_join(boxes, boxes, 2 * eps).filter("a.cell < b.cell")

    edges = []
    while True:
        candidates, num_unresolved = save_with_metric(
            _filter_box_pairs(box_pairs, eps), stage, expr("count_if(NOT touch)")
        )
        edges.append(candidates.filter("touch").select("a", "b"))
        if not num_unresolved:
            return reduce(DataFrame.union, edges)
        unresolved_pairs = candidates.join(edges[-1], ["a", "b"], "left_anti").select(
            "box_a", "box_b"
        )
        unresolved_boxes = unresolved_pairs.selectExpr(
            "explode(array(box_a, box_b)) AS box"
        ).distinct()
        cell_size /= 2
        points = lookup_join(points, unresolved_boxes, ["box"], "left_semi")
        points = stage(
            points.withColumns({"parent": col("box"), "box": _grid_cell(cell_size)})
        )
        child_boxes = checkpoint(
            _bounding_boxes(points, sample_size).selectExpr("parent", "struct(*)")
        )
        box_pairs = unresolved_pairs.join(child_boxes.toDF("box_a", "a"), "box_a")
        box_pairs = box_pairs.join(child_boxes.toDF("box_b", "b"), "box_b")


def density_clusters(
    points: DataFrame,
    radius_m: float,
    min_points: int,
    sample_size: int = SAMPLE_POINTS_PER_BOX,
) -> DataFrame:
    """Cluster `(id, lat, lng)` points into `(id, role, cluster)`.

    A `core` point has at least `min_points` points, including itself, within `radius_m`. Connected
    core points form a cluster, labelled by its minimum core id. A `border` point takes the lowest
    cluster label among its core neighbours, and all other points are `noise`. `sample_size` trades
    the number of passes against work per pass and never changes the result.
    """
    eps = chord_length_m(radius_m)
    cell_size = eps / math.sqrt(3) * (1 - 1e-6)
    gridded = points.select("id", position("lat", "lng").alias("at")).withColumn(
        "box", _grid_cell(cell_size)
    )
    gridded = checkpoint(gridded)
    dense_cells = (
        gridded.groupBy("box").count().filter(f"count >= {min_points}").select("box")
    )
    sparse_cell_points = lookup_join(gridded, dense_cells, ["box"], "left_anti").drop(
        "box"
    )

    # A non-core point has fewer than `min_points` neighbours, so the limit drops none of them.
    pairs = distance_join(sparse_cell_points, gridded.drop("box"), eps)
    neighbours = pairs.selectExpr("a.id", "b.id AS neighbour")
    non_core_points = checkpoint(
        top_per_key(neighbours, ["id"], ["neighbour"], min_points)
        .groupBy("id")
        .agg(expr("collect_list(neighbour) AS neighbours"))
        .filter(f"size(neighbours) < {min_points}")
    )

    core_points = checkpoint(gridded.join(non_core_points, "id", "left_anti"))
    core_points = lookup_join(
        core_points, core_points.groupBy("box").agg(expr("min(id) AS cell")), ["box"]
    )
    edges = _find_cell_edges(core_points, cell_size, eps, sample_size)
    clustered = checkpoint(
        with_component(core_points, "cell", edges).selectExpr("id", "cell AS cluster")
    )

    border_and_noise = (
        non_core_points.selectExpr("id", "explode(neighbours) AS neighbour")
        .join(clustered.withColumnRenamed("id", "neighbour"), "neighbour", "left")
        .groupBy("id")
        .agg(expr("min(cluster) AS cluster"))
        .selectExpr("id", "IF(cluster IS NULL, 'noise', 'border') AS role", "cluster")
    )
    return clustered.selectExpr("id", "'core' AS role", "cluster").union(
        border_and_noise
    )
