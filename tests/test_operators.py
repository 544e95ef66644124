"""Tests for the generic operators, checked against brute-force results on small, skewed data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from countyloom.operators import graph, joins, layout, ordered, quantiles, ranking
from countyloom.operators.density import density_clusters
from countyloom.operators.proximity import nearest_neighbours
from countyloom.operators.similarity import closest_match
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def haversine_metres(a, b):
    lat_a, lng_a, lat_b, lng_b = a[-2:] + b[-2:]
    hav_lat, hav_lng = (
        math.sin(math.radians(d) / 2) ** 2 for d in (lat_b - lat_a, lng_b - lng_a)
    )
    cos_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, hav_lat + cos_product * hav_lng)))


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_clustered_points(rng, count):
    """Yield coordinates in clusters of widely varying density, including a pole and the date line."""
    clusters = [(47.1, 8.0, 0), (47.1, 8.0, 1e-7), (47.1, 8.0, 0.004), (47.1, 8.0, 0.1)]
    clusters += [(0.0, 180.0, 0.005), (89.999, 0.0, 0.001)]
    for _ in range(count):
        lat, lng, spread = rng.choice(clusters)
        raw_lng = lng + rng.uniform(-1, 1) * (180 if lat > 89 else spread)
        yield lat + rng.uniform(-spread, spread), (raw_lng + 180) % 360 - 180


def test_columns_are_matched_by_exact_name(spark):
    df = spark.createDataFrame([(1, 2)], ["Code", "a.b"])
    assert layout.drop_columns(df, ["code", "a.b"]).columns == ["Code"]
    assert layout.rename_columns(df, {"code": "x", "a.b": "A B"}).columns == [
        "Code",
        "A B",
    ]
    assert collect_rows(layout.conform_columns(df, ["new", "a.b"], "-")) == [("-", 2)]
    with pytest.raises(ValueError, match="program lacks the columns code"):
        layout.require_columns(df, ["code", "a.b"], "program")


def test_per_key_selection_keeps_whole_rows_including_nulls(spark):
    data = [
        ("a", 2, "x"),
        ("a", 1, None),
        ("a", 3, "x"),
        (None, 4, "z"),
        (None, 5, "y"),
    ]
    data = spark.createDataFrame(data, "key string, n int, value string")
    assert_same_rows(
        ranking.first_per_key(data, ["key"], ["n"]), [("a", 1, None), (None, 4, "z")]
    )
    assert_same_rows(
        ranking.last_per_key(data, ["key"], ["n"]), [("a", 3, "x"), (None, 5, "y")]
    )
    assert_same_rows(
        ranking.mode_per_key(data, ["key"], "value"), [("a", "x"), (None, "y")]
    )


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = ranking.top_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["-id"], 2
    )
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_values_carry_across_blocks(spark, by):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["é", "z", "", None]
    rows = [
        (rng.choice(keys), n, rng.randrange(-3, 9), n if rng.random() < 0.02 else None)
        for n in range(1_500)
    ]
    totals, last_marks, expected = Counter(), {}, []
    for key, n, amount, mark in reversed(rows):
        group = key if by else None
        totals[group] += amount
        expected.append((key, n, amount, mark, totals[group], last_marks.get(group)))
        if mark is not None:
            last_marks[group] = mark
    df = spark.createDataFrame(rows, "key string, n int, amount int, mark int")
    actual = ordered.with_running_values(
        df, by, ["-n"], {"total": "amount"}, {"last_mark": "mark"}
    )
    assert_same_rows(actual, expected)


def test_single_group_is_split_into_multiple_blocks(spark):
    df = spark.range(20_000).selectExpr("'hot' AS key", "id * id AS n")
    blocked_df, _ = ordered.with_range_blocks(df, ["key"], ["n"])
    block_sizes_df = blocked_df.groupBy("_block").count()
    assert max(size for _, size in collect_rows(block_sizes_df)) < 4_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, configure, how):
    configure(joins.BROADCAST_BYTES[0], 10)
    configure(joins.HOT_KEY_ROWS[0], 20)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = spark.range(600).selectExpr(key_expr, "id", "map('a', id) AS extras")
    lookup_df = spark.range(0, 300, 7).selectExpr(
        "nullif(id, 0) AS key", "explode(array(1, 2)) AS copy"
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))


def test_lookup_is_broadcast_only_below_size_threshold(spark, configure):
    configure(joins.BROADCAST_BYTES[0], 10_000)
    df = spark.range(10)
    small_df, large_df = (
        df.selectExpr("id", f"repeat('x', {size}) AS text") for size in (10, 10_000)
    )
    assert "_salt" not in get_physical_plan(joins.lookup_join(df, small_df, ["id"]))
    assert "_salt" in get_physical_plan(joins.lookup_join(df, large_df, ["id"]))


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 7, 8, 500)
    }
    counts = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(
        [*counts, (1, None, 9)], "key int, value double, rows long"
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(
        quantiles.exact_median(histogram_df, ["key"], "value", "rows"), expected
    )


@pytest.mark.parametrize("partners", [32, 1])
def test_closest_match_agrees_with_brute_force(spark, partners):
    rng = random.Random(3)

    def generate_state_and_name():
        stem = "".join(rng.choices("abé🔋", k=rng.randrange(8)))
        template = rng.choice(
            ["{}", "{} office", "{} ofice", "the 🔋 county of {} board"]
        )
        return rng.choice([1, 1, 2]), template.format(stem)

    queries = [generate_state_and_name() for _ in range(200)]
    candidates = [(*generate_state_and_name(), number) for number in range(120)]
    expected = []
    for state, query in set(queries):
        scored = [
            (edit_distance(query, text), n, text)
            for s, text, n in candidates
            if s == state
        ]
        distance, number, text = min(scored)
        if distance <= 2:
            expected.append((state, query, text, number, distance))
    actual = closest_match(
        spark.createDataFrame(queries, "state int, sought string"),
        spark.createDataFrame(candidates, "state int, text string, number int"),
        by=["state"],
        texts=("sought", "text"),
        prefer=["number"],
        partners=partners,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("final_edges", [graph.MAX_LOCAL_EDGES, 20, 0])
def test_connected_components_handles_chains_stars_and_self_loops(spark, final_edges):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (7, 7),
        (301, 300),
    ]
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(edges * 2, "a long, b long")
    actual = dict(collect_rows(graph.connected_components(edges_df, final_edges)))
    assert {node: actual.get(node, node) for node in expected} == expected


def test_pointer_chains_resolve_to_terminal_node_or_cycle(spark):
    chain = [(node, node + 1) for node in range(20)]
    cycle = [(30, 31), (31, 32), (32, 30), (33, 30), (34, 33)]
    actual = graph.resolve_pointer_chains(
        spark.createDataFrame(chain + cycle, "node int, target int")
    )
    expected = [(node, 20, 20 - node, False) for node, _ in chain]
    assert_same_rows(actual, expected + [(node, None, None, True) for node, _ in cycle])


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(5)
    points = [
        (f"p{n}", rng.choice("aab"), *coords)
        for n, coords in enumerate(generate_clustered_points(rng, 500))
    ]
    points.append(("alone", "c", 47.1, 8.0))
    expected = []
    for point in points:
        neighbours = sorted(
            (haversine_metres(point, p), p[0])
            for p in points
            if p[1] == point[1] and p != point
        )
        expected += [
            (point[0], n, p, d)
            for n, (d, p) in enumerate(neighbours[:3], 1)
            if d <= 2_000
        ]
    points_df = spark.createDataFrame(
        points, "id string, kind string, lat double, lng double"
    )
    assert_same_rows(nearest_neighbours(points_df, ["kind"], 3, 2_000.0), expected)


@pytest.mark.parametrize("witnesses", [32, 1])
def test_density_clusters_match_brute_force(spark, witnesses):
    rng = random.Random(6)
    uniform_coords = [(10 + rng.random() / 40, rng.random() / 40) for _ in range(300)]
    points = [
        (f"p{n}", *coords)
        for n, coords in enumerate(
            [*uniform_coords, *generate_clustered_points(rng, 300)]
        )
    ]
    adjacency = defaultdict(list)
    for a in points:
        adjacency[a[0]] += [b[0] for b in points if haversine_metres(a, b) <= 200]
    core_ids = {
        point for point, neighbours in adjacency.items() if len(neighbours) >= 5
    }
    labels = label_connected_components(
        core_ids, [(a, b) for a in core_ids for b in adjacency[a] if b in core_ids]
    )
    expected = []
    for point, neighbours in adjacency.items():
        label = min(
            (labels[other] for other in neighbours if other in core_ids), default=None
        )
        expected.append(
            (
                point,
                "core" if point in core_ids else "border" if label else "noise",
                label,
            )
        )
    assert len({row[1:] for row in expected}) > 10
    points_df = spark.createDataFrame(points, "id string, lat double, lng double")
    assert_same_rows(density_clusters(points_df, 200.0, 5, witnesses), expected)
