"""Exact spatial joins using a grid of cubic cells in Earth-centred coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
)

from countyloom.functions.geo import (
    chord_length_m,
    haversine_distance_m,
    position,
    z_order,
)
from countyloom.operators.joins import lookup_join, size_aware_lookup_join
from countyloom.operators.ordered import with_range_blocks
from countyloom.operators.ranking import top_per_key
from countyloom.workspace import checkpoint, save_with_metric

AXES = ("x", "y", "z")

# Each grid level is this many times finer than the one above it.
_GRID_SCALE_FACTOR = 4
# The search diameter is at most half the cell size, so a query usually spans one cell per axis.
_RADII_PER_CELL_SIDE = 4
# Each query is replicated to at most eight cells, at roughly 128 bytes per row.
_SEARCH_BYTES = 8 * 128
# Padding added to the search radius to absorb floating-point error in positions.
_TOLERANCE_M = 1e-6


def squared_distance(a: str, b: str) -> str:
    """Return SQL for the squared Euclidean distance between two positions."""
    return " + ".join(f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in AXES)


def _grid_join(
    queries: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    cell_sizes: Sequence[float],
    query_count: int = 0,
) -> DataFrame:
    """Pair each query point `a` with targets `b` in its group that may be within radius `reach`.

    A query probes the cells of size `side` that its radius overlaps, at most eight. A target is
    indexed at each of `cell_sizes` down to its `finest`, so queries on finer grids do not match it.
    Both inputs have a position column `at`. `query_count` is the number of queries, if known.
    """
    cell_key = f"xxhash64({', '.join([*by, 'side', *AXES])}) AS cube"
    for axis in AXES:
        low, high = (f"floor((at.{axis} {sign} reach) / side)" for sign in "-+")
        queries = queries.withColumn(axis, expr(f"explode(sequence({low}, {high}))"))
    probes = queries.selectExpr("a", *by, cell_key)
    indexed = (
        targets.withColumn("side", explode(lit(list(cell_sizes)).cast("array<double>")))
        .filter("side >= finest")
        .selectExpr("*", *(f"floor(at.{axis} / side) AS {axis}" for axis in AXES))
        .selectExpr("b", *by, cell_key)
    )
    pairs = size_aware_lookup_join(
        indexed, probes, ["cube", *by], "inner", query_count * _SEARCH_BYTES
    )
    return pairs.select(*by, "a", "b")


def distance_join(queries: DataFrame, targets: DataFrame, radius_m: float) -> DataFrame:
    """Join queries (struct `a`) to targets (struct `b`) within Euclidean distance `radius_m`.

    Both inputs have a position column `at`. Targets can be arbitrarily dense, but the cost is
    linear only if few queries lie within the radius of any one point.
    """
    cell_size = 2 * radius_m
    radius_sql = f"{radius_m!r}D"
    probes = queries.selectExpr(
        "struct(*) AS a", "at", f"{radius_sql} AS reach", f"{cell_size!r}D AS side"
    )
    candidates = targets.selectExpr("struct(*) AS b", "at", "0D AS finest")
    pairs = _grid_join(probes, candidates, [], [cell_size])
    return pairs.filter(
        f"{squared_distance('a.at', 'b.at')} <= {radius_sql} * {radius_sql}"
    )


def _with_search_radius(
    points: DataFrame, by: Sequence[str], count: int, max_radius_m: float
) -> DataFrame:
    """Add the position `at`, search radius `reach` and grid cell size `side`.

    The radius covers `count` other points, but is capped at `max_radius_m`. Any `count` points give
    an upper bound on the distance to the nearest `count`. Neighbours along a Z-order curve give a
    tight bound, so dense areas are searched on a fine grid.
    """
    coarse, fine = z_order("lat", "lng")
    z_indexed = checkpoint(points.withColumns({"coarse": coarse, "fine": fine}))
    curve_neighbours = (
        f"collect_list(at) OVER (PARTITION BY {', '.join(['_block', *by])} ORDER BY coarse, fine"
        f" ROWS BETWEEN {count} PRECEDING AND {count} FOLLOWING)"
    )
    distances = (
        f"sort_array(transform(beside, other -> {squared_distance('at', 'other')}))"
    )
    radius_limit = f"{max_radius_m + _TOLERANCE_M!r}D"
    level = f"floor(log({_GRID_SCALE_FACTOR}, {radius_limit} / reach))"
    blocked, num_blocks = with_range_blocks(z_indexed, by, ["coarse", "fine"])
    return (
        blocked.repartitionById(num_blocks, "_block")
        .withColumn("at", position("lat", "lng"))
        .withColumn("beside", expr(curve_neighbours))
        .selectExpr(
            *points.columns,
            "at",
            f"least(sqrt(get({distances}, {count})) + {_TOLERANCE_M}, {radius_limit}) AS reach",
            f"{_RADII_PER_CELL_SIDE} * {radius_limit} / pow({_GRID_SCALE_FACTOR}, {level}) AS side",
        )
    )


def _pairs_within_radius(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair each point `a` with every point `b` in its group within its `reach`, including itself.

    Each pair is found from the point with the larger radius, and mirrored if it is also within the
    smaller radius. This avoids indexing any point on a grid finer than its own. Positions are
    recomputed from the coordinates to keep them out of the shuffle.
    """
    metrics = struct(collect_set("side"), F.count("*"))
    points, (cell_sizes, query_count) = save_with_metric(points, checkpoint, metrics)
    point_struct = "struct(id, rank, lat, lng, reach)"
    queries = points.selectExpr(*by, "at", "reach", "side", f"{point_struct} AS a")
    targets = points.selectExpr(*by, "at", "side AS finest", f"{point_struct} AS b")
    should_mirror = "b.reach < a.reach AND squared <= b.reach * b.reach"
    return (
        _grid_join(queries, targets, by, sorted(cell_sizes), query_count)
        .withColumns(
            {f"at_{point}": position(f"{point}.lat", f"{point}.lng") for point in "ab"}
        )
        .withColumn("squared", expr(squared_distance("at_a", "at_b")))
        .filter("b.reach <= a.reach AND squared <= a.reach * a.reach")
        .selectExpr(
            *by, f"stack(2, a, b, true, b, a, {should_mirror}) AS (a, b, wanted)"
        )
        .filter("wanted")
        .drop("wanted")
    )


def _expand_neighbours_to_points(
    neighbour_lists: DataFrame, points: DataFrame, location_cols: Sequence[str]
) -> DataFrame:
    """Return each point's `id` with the sorted `nearest` list for its location.

    Points with no other neighbours are omitted. A point with a unique location is first in that
    location's list, so only co-located points need a join.
    """
    neighbour_lists = checkpoint(neighbour_lists)
    second_distance = get("nearest", 1)["distance_m"]
    unique = neighbour_lists.filter(second_distance > 0).selectExpr(
        "nearest[0].neighbour AS id", "nearest"
    )
    colocated = lookup_join(
        points, neighbour_lists.filter(second_distance == 0), location_cols, "inner"
    )
    return unique.union(colocated.select("id", "nearest"))


def nearest_neighbours(
    points: DataFrame, by: Sequence[str], count: int, max_distance_m: float
) -> DataFrame:
    """Find the `count` nearest other points in each point's `by` group, within `max_distance_m`.

    `points` has `id`, `lat` and `lng`. Returns `(id, rank, neighbour, distance_m)`, ranked by
    great-circle distance and then by ID. Co-located points share a single search, and only the
    first `count + 1` of them are candidate neighbours.
    """
    location_cols = [*by, "lat", "lng"]
    points = checkpoint(points.select("id", *location_cols))
    candidates = top_per_key(points, location_cols, ["id"], count + 1)
    candidates = _with_search_radius(
        candidates, by, count, chord_length_m(max_distance_m)
    )

    distance = haversine_distance_m("a.lat", "a.lng", "b.lat", "b.lng").alias(
        "distance_m"
    )
    nearby_pairs = (
        _pairs_within_radius(candidates, by)
        .filter("a.rank = 1")
        .select(*by, "a.lat", "a.lng", distance, expr("b.id AS neighbour"))
        .filter(col("distance_m") <= max_distance_m)
    )
    # A window reuses the ranking's shuffle, whereas grouping by floating-point keys adds another.
    collect_sql = f"collect_list(struct(distance_m, neighbour)) OVER (PARTITION BY {', '.join(location_cols)})"
    neighbour_lists = (
        top_per_key(nearby_pairs, location_cols, ["distance_m", "neighbour"], count + 1)
        .withColumn("nearest", sort_array(expr(collect_sql)))
        .filter("rank = 1")
        .select(*location_cols, "nearest")
    )
    nearest_excluding_self = (
        f"slice(filter(nearest, other -> other.neighbour != id), 1, {count})"
    )
    return (
        _expand_neighbours_to_points(neighbour_lists, points, location_cols)
        .selectExpr("id", f"posexplode({nearest_excluding_self})")
        .selectExpr("id", "pos + 1 AS rank", "col.neighbour", "col.distance_m")
    )
