"""Connected components and pointer chain resolution in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr

from countyloom.operators.joins import lookup_join
from countyloom.workspace import checkpoint, save_with_metric, stage

# Contraction stops at this many edges or fewer, which one task can process in under a second.
MAX_LOCAL_EDGES = 200_000


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run in-memory union-find, mapping each non-root node to its component's smallest node."""
    parent = {}

    def find_root(node):
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            if min_root != max_root:
                parent[max_root] = min_root
    if parent:
        yield pa.record_batch(
            [list(parent), list(map(find_root, parent))], schema=batch.schema
        )


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    deduped = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return save_with_metric(deduped, stage, count("*"))


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's `leader`: the node with the smallest hash among it and its neighbours."""
    both_directions = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    node_hash, neighbour_hash = (
        f"struct(xxhash64({seed}, {c}), {c} AS id)" for c in ("node", "other")
    )
    leader = expr(f"least({node_hash}, min({neighbour_hash})).id AS leader")
    return edges.selectExpr(both_directions).groupBy("node").agg(leader)


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map each node in the edge list `(a, b)` to the smallest node of its connected component.

    Returns `(node, component)`; a node that maps to itself may be omitted. Each iteration
    contracts every node into a pseudo-randomly chosen neighbour, which shrinks both chains and
    stars by a constant factor (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020).
    """
    contractions = []
    edges, edge_count = _distinct_edges(edges)
    while edge_count > max_local_edges:
        leaders = stage(_min_hash_neighbours(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.withColumn(endpoint, col("leader")).drop("leader")
        edges, edge_count = _distinct_edges(edges)

    labels = (
        edges.coalesce(1)
        .mapInArrow(_merge_edges, edges.schema)
        .toDF("node", "component")
    )
    if not contractions:
        return labels
    for leaders in reversed(contractions):
        joined = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = stage(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
    min_nodes = labels.groupBy("component").agg(expr("min(node) AS least"))
    return lookup_join(labels, min_nodes, ["component"]).selectExpr(
        "node", "least AS component"
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Replace `node_col` with the smallest node of its connected component in `edges`."""
    components = connected_components(edges, MAX_LOCAL_EDGES).toDF(
        node_col, "_component"
    )
    labelled = lookup_join(df, components, [node_col])
    return labelled.withColumn(node_col, coalesce("_component", node_col)).drop(
        "_component"
    )


def group_by_shared_keys(
    df: DataFrame, id_col: str, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Add `group_col`: the smallest `id_col` among rows transitively linked by non-null `keys`.

    Rows that share a key value are linked to the smallest ID with that value instead of pairwise,
    so a value shared by a million rows costs a million lookups. Only rows linked to two different
    IDs produce an edge.
    """
    df = checkpoint(df)
    linked = df
    link_cols = [f"_tie_{key}" for key in keys]
    for key, link_col in zip(keys, link_cols):
        shared_keys = (
            df.filter(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(expr(f"IF(count(*) > 1, min({id_col}), NULL) AS {link_col}"))
            .filter(f"{link_col} IS NOT NULL")
        )
        linked = lookup_join(linked, shared_keys, [key])
    linked = checkpoint(
        linked.withColumn(group_col, coalesce(*link_cols, id_col)).drop(*keys)
    )
    edges = linked.selectExpr(
        f"{group_col} AS a", f"explode(array({', '.join(link_cols)})) AS b"
    )
    return with_component(linked.drop(*link_cols), group_col, edges)


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve `(node, target)` pointers, one per node, to their terminal nodes by pointer jumping.

    Returns `(node, target, hops, circular)`, with null `target` and `hops` for paths that enter a
    cycle. Each iteration doubles the distance covered; if an iteration resolves no paths, all
    remaining paths lead into cycles.
    """
    paths = pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
    paths, unresolved_count = save_with_metric(paths, stage, count("*"))
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        successors = paths.selectExpr(
            "struct(target, hops, ended) AS onward", "node AS target"
        )
        extended = lookup_join(
            paths.filter("NOT ended"), successors, ["target"]
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        paths = paths.filter("ended").unionByName(extended)
        paths, unresolved_count = save_with_metric(
            paths, stage, expr("count_if(NOT ended)")
        )
    return paths.selectExpr(
        "node",
        "IF(ended, target, NULL) AS target",
        "IF(ended, hops, NULL) AS hops",
        "NOT ended AS circular",
    )
