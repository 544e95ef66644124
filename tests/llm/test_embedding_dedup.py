"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from countyloom.llm.buckets import assign_tiles
from countyloom.llm.embedding_dedup import LshIndex, group_similar_embeddings
from countyloom.llm.jobs import embedding_duplicates
from tests.llm.brute_force import connected_components, least_id
from tests.llm.made_up import with_colliding_columns
from tests.support import assert_same_rows, read_input_rows


def make_vectors_df(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_colliding_columns(spark.createDataFrame(rows, schema))


def brute_force_dedup(rows):
    vector_groups = {}
    for i, (_, vector, label) in enumerate(rows):
        is_finite = all(x is not None and math.isfinite(x) for x in vector or [None])
        if is_finite and any(vector) and label is not None:
            unit_vector = np.array(vector) / math.hypot(*vector)
            vector_groups.setdefault((label, len(vector)), {})[i] = unit_vector
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for unit_vectors in vector_groups.values():
        matrix = np.array(list(unit_vectors.values()))
        adjacency[np.ix_(list(unit_vectors), list(unit_vectors))] = (
            matrix @ matrix.T >= 0.98
        )
    np.fill_diagonal(adjacency, False)
    for (vec_id, *_), degree, component in zip(
        rows, adjacency.sum(axis=1), connected_components(adjacency)
    ):
        min_id = least_id(rows[member][0] for member in component)
        yield vec_id, int(degree), min_id, vec_id == min_id


def rotate_vectors(unit_vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to `unit_vectors`."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count, rng):
    return rotate_vectors(np.tile(np.eye(1, 32), (count, 1)), 0, rng)


@pytest.mark.parametrize("vectors", [1_000, 10**9])
def test_lsh_index_maintains_recall_at_any_size(vectors):
    rng = np.random.default_rng(0)
    index = LshIndex.sized_for(vectors, 0.98, miss_rate=0.02)

    def sample_collisions(cosine):
        unit_vectors = random_unit_vectors(2_000, rng)
        pair = (
            pa.array(list(matrix))
            for matrix in (unit_vectors, 7 * rotate_vectors(unit_vectors, cosine, rng))
        )
        return np.equal(*map(index.cells, pair))

    assert sample_collisions(0.98).any(axis=1).mean() >= 0.96
    assert sample_collisions(0).mean() <= 1 / vectors


@pytest.mark.parametrize("block_rows", [512, 40])
def test_dense_clusters_transitive_matches_and_near_misses(
    spark, configure, block_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng = np.random.default_rng(1)
    base_vectors = random_unit_vectors(60, rng)
    one_hop = rotate_vectors(base_vectors, 0.9801, rng)
    dense_cluster = rotate_vectors(np.tile(base_vectors[0], (200, 1)), 0.99, rng)
    two_hop = rotate_vectors(one_hop, 0.985, rng)
    near_misses = rotate_vectors(base_vectors, 0.9799, rng)
    vector_sets = [
        base_vectors,
        one_hop,
        two_hop,
        near_misses,
        dense_cluster,
        dense_cluster[:9],
    ]
    rows = [
        (n, vector.tolist(), int(n % 7 == 0))
        for n, vector in enumerate(np.concatenate(vector_sets))
    ]
    groups = group_similar_embeddings(
        make_vectors_df(spark, rows), miss_rate=1e-9, block_rows=block_rows
    )
    assert_same_rows(groups, brute_force_dedup(rows))


def test_match_counts_are_exact_for_cliques_and_nearby_vectors(spark):
    rng = np.random.default_rng(2)
    centre = random_unit_vectors(1, rng)
    neighbour = rotate_vectors(centre, 0.982, rng)
    cluster_specs = [(centre, 0.9999, 300), (centre, 0.995, 100), (centre, 0.98, 30)]
    cluster_specs.append((neighbour, 0.999, 200))
    clusters = [
        rotate_vectors(np.tile(base, (size, 1)), cosine, rng)
        for base, cosine, size in cluster_specs
    ]
    clusters.append(clusters[0][:20])
    rows = [
        (n, vector.tolist(), 1) for n, vector in enumerate(np.concatenate(clusters))
    ]
    groups = group_similar_embeddings(
        make_vectors_df(spark, rows), miss_rate=1e-9, block_rows=50
    )
    assert_same_rows(groups, brute_force_dedup(rows))


def test_clique_members_are_paired_only_with_non_members(spark):
    entries = spark.range(2_000).selectExpr(
        "id % 2 AS bucket", "id AS member", "IF(id = 0, NULL, 7) AS clique"
    )
    # Each of the 999 clique members is assigned to one tile. The non-member is replicated to
    # their 100 blocks plus its own.
    assert_same_rows(
        assign_tiles(entries, 10).groupBy("bucket").count(), [(0, 999 + 101)]
    )


def test_edge_case_vectors_match_reference(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    valid = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [-1.0, -2.0],
        [1.0, 2.0, 0.0],
        [3.0],
    ]
    rows = [
        (n, vector, 1) for n, vector in enumerate(2 * [*invalid, *valid, [0.5] * 5_000])
    ]
    rows += [
        (90, valid[0], None),
        (91, valid[0], None),
        (92, valid[0], 2),
        rows[9],
        rows[0],
    ]
    rows += [
        (None, valid[0], 1),
        (None, valid[0], 3),
        (None, valid[1], 3),
        (None, None, None),
    ]
    assert_same_rows(
        group_similar_embeddings(make_vectors_df(spark, rows)), brute_force_dedup(rows)
    )


def test_empty_input(spark):
    assert group_similar_embeddings(make_vectors_df(spark, [])).isEmpty()


def test_job_matches_reference(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_input_rows(sample_dir, "embeddings")]
    assert_same_rows(embedding_duplicates(spark, sample_dir), brute_force_dedup(rows))
