"""Tests for nearest-neighbour edge cases and shuffle volume."""

from __future__ import annotations

import random
from functools import partial

import pytest

from countyloom.operators import joins, proximity
from countyloom.operators.proximity import nearest_neighbours
from countyloom.workspace import checkpoint
from tests.support import assert_same_rows, get_physical_plan
from tests.test_operators import haversine_metres, generate_clustered_points

POINT_SCHEMA = "id string, kind string, lat double, lng double"


def brute_force_nearest_neighbours(points, k, radius_m):
    """Yield up to k nearest neighbours per point by comparing all pairs in its group.

    A point's own ID and null IDs count towards the k + 1 nearest candidates but are not returned.
    """
    for point in points:
        if None not in point:
            distances = (
                (haversine_metres(point, p), p[0] or "")
                for p in points
                if p[1] == point[1]
            )
            candidates = [
                (p, d) for d, p in sorted(distances)[: k + 1] if d <= radius_m
            ]
            neighbours = [(p, d) for p, d in candidates if p not in ("", point[0])]
            yield from (
                (point[0], rank, *neighbour)
                for rank, neighbour in enumerate(neighbours[:k], 1)
            )


def generate_nearby_points(prefix, count, spread):
    rng = random.Random(prefix)
    return [
        (
            f"{prefix}{n}",
            "a",
            47 + rng.uniform(-spread, spread),
            8 + rng.uniform(-spread, spread),
        )
        for n in range(count)
    ]


@pytest.fixture
def joined(monkeypatch):
    """Record the input, lookup and result DataFrames of each lookup join, in call order."""
    calls = []

    def record_join(join_fn, df, lookup_df, *args):
        calls.append((df, lookup_df, join_fn(df, lookup_df, *args)))
        return calls[-1][-1]

    for name in dir(proximity):
        if name.endswith("lookup_join"):
            monkeypatch.setattr(
                proximity, name, partial(record_join, getattr(joins, name))
            )
    return calls


@pytest.fixture
def saved_plans(monkeypatch):
    """Record the physical plan of each DataFrame the operator checkpoints, in call order."""
    plans = []

    def record_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(proximity, "checkpoint", record_checkpoint)
    return plans


@pytest.mark.parametrize("count", [1, 3])
def test_handles_nulls_duplicates_and_colocated_points(spark, count):
    points = [
        *generate_nearby_points("p", 12, 0.01),
        *((f"crowd{n}", "a", 47.0, 8.0) for n in range(7)),
        *[("twice", "a", 47.005, 8.005)] * 2,
        ("twice", "a", 47.006, 8.005),
        (None, "a", 47.0, 8.0),
        (None, "a", 46.995, 7.995),
        *((f"untyped{n}", None, 47.0, 8 + n // 2 / 1000) for n in range(3)),
        ("nowhere", "b", None, None),
        ("alone", "c", 47.0, 8.0),
        ("zero", "d", 0.0, 0.0),
        ("minus zero", "d", -0.0, -0.0),
        ("almost zero", "d", 1e-200, 0.0),
        ("beside zero", "d", 0.001, 0.0),
    ]
    actual = nearest_neighbours(
        spark.createDataFrame(points, POINT_SCHEMA), ["kind"], count, 2_000.0
    )
    assert_same_rows(actual, brute_force_nearest_neighbours(points, count, 2_000))


def test_finds_all_neighbours_across_grids_when_every_join_is_salted(spark, configure):
    configure(joins.BROADCAST_BYTES[0], -1)
    configure(joins.HOT_KEY_ROWS[0], 20)
    points = [
        (f"p{n}", "a", *coords)
        for n, coords in enumerate(generate_clustered_points(random.Random(7), 300))
    ]
    for level in range(16):
        points += generate_nearby_points(f"level{level}-", 5, 0.1 / 3**level)
    actual = nearest_neighbours(
        spark.createDataFrame(points, POINT_SCHEMA), ["kind"], 3, 5_000.0
    )
    assert_same_rows(actual, brute_force_nearest_neighbours(points, 3, 5_000))


def test_dense_areas_do_not_inflate_join_inputs(spark, joined):
    points = generate_nearby_points("p", 1_000, 5)
    for level in range(2, 7):
        points += generate_nearby_points(f"level{level}-", 10, 10**-level)
    nearest_neighbours(
        spark.createDataFrame(points, POINT_SCHEMA), ["kind"], 3, 5_000.0
    )
    indexed_df, probes_df, _ = joined[0]
    assert indexed_df.count() < 1.5 * len(points)
    assert probes_df.count() < 4 * len(points)


def test_uses_shuffle_join_when_probes_may_exceed_broadcast_threshold(
    spark, configure, joined
):
    configure(joins.BROADCAST_BYTES[0], 100_000)
    nearest_neighbours(
        spark.createDataFrame(generate_nearby_points("p", 100, 0.01), POINT_SCHEMA),
        ["kind"],
        3,
        5_000.0,
    )
    _, _, pairs_df = joined[0]
    assert "_salt" in get_physical_plan(pairs_df)


def test_neighbour_lists_are_reshuffled_only_for_colocated_points(
    spark, joined, saved_plans
):
    points = [
        *generate_nearby_points("p", 50, 0.01),
        ("one", "a", 47.0, 8.0),
        ("other", "a", 47.0, 8.0),
    ]
    nearest_neighbours(
        spark.createDataFrame(points, POINT_SCHEMA), ["kind"], 3, 2_000.0
    )
    _, neighbour_lists_df, _ = joined[-1]
    assert neighbour_lists_df.count() == 1
    assert saved_plans[-1].count("Exchange hashpartitioning(kind") == 1


def test_cartesian_coordinates_are_computed_after_shuffles(spark, joined, saved_plans):
    nearest_neighbours(
        spark.createDataFrame(generate_nearby_points("p", 50, 0.01), POINT_SCHEMA),
        ["kind"],
        3,
        2_000.0,
    )
    indexed_df, probes_df, _ = joined[0]
    assert (
        "x:double"
        not in indexed_df.schema.simpleString() + probes_df.schema.simpleString()
    )
    (curve_plan,) = (plan for plan in saved_plans if "collect_list(at" in plan)
    assert "COS(" in curve_plan.partition("Exchange")[0]
