"""Near-duplicate vector detection using Euclidean p-stable LSH and exact cosine verification.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance. Each hash table
projects a vector onto a few Gaussian directions and quantises the results, so nearby vectors often
share a cell and distant ones rarely do (Datar et al., "Locality-sensitive hashing scheme based on
p-stable distributions", SoCG 2004). Only short hashes are shuffled to find the shared cells; full
vectors are then joined for just those cells.

A skewed cell is usually one large group of near-duplicates. Vectors within half the threshold angle
of an anchor vector are all linked to each other, so the links in such a clique are counted without
pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    monotonically_increasing_id,
    when,
)

from countyloom.llm.batches import mix
from countyloom.llm.buckets import BLOCK_ROWS, assign_tiles, find_links_in_tiles
from countyloom.llm.collisions import find_shared_buckets
from countyloom.operators.graph import with_component
from countyloom.operators.joins import lookup_join
from countyloom.workspace import save_with_metric, stage

MIN_COSINE = 0.98
MISS_RATE = 1e-4

# Cell width as a multiple of the maximum distance between linked vectors.
_CELL_WIDTH = 4.0
_LEAST_DISTANCE = 1e-3
_ROUNDING_MARGIN = 1e-12
_CHUNK_VALUES = 1 << 20


def _collision_probability(width: float, distance: float) -> float:
    """Return the probability that two vectors at `distance` collide in one quantised projection."""
    ratio = width / distance
    tail = math.sqrt(2 / math.pi) / ratio * -math.expm1(-ratio * ratio / 2)
    return math.erf(ratio / math.sqrt(2)) - tail


def _split_into_chunks(rows: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) * values_per_row // _CHUNK_VALUES + 1)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, rescaled vectors and their squared norms for each dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        # Scaling by a power of two is exact, and keeps the squares from over- or underflowing.
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        np.ldexp(matrix, -exponents, out=matrix)
        yield rows, matrix, np.einsum("ij,ij->i", matrix, matrix)


@dataclass(frozen=True)
class LshIndex:
    """LSH tables, each keyed by random projections quantised into cells of size `width`."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized_for(cls, vectors: int, min_cosine: float, miss_rate: float) -> LshIndex:
        """Size an index to miss at most `miss_rate` of links at `min_cosine`, and fewer above it.

        The number of projections grows with the vector count, so that a vector collides with an
        unrelated one in only 1% of tables. The number of tables grows to maintain the miss rate.
        """
        if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
            raise ValueError("min_cosine must be in (0, 1] and miss_rate in (0, 1)")
        distance = max(math.sqrt(2 - 2 * min_cosine), _LEAST_DISTANCE)
        width = _CELL_WIDTH * distance
        p_unrelated = _collision_probability(width, math.sqrt(2))
        projections = math.ceil(
            math.log(100 * max(vectors, 1)) / -math.log(p_unrelated)
        )
        table_recall = _collision_probability(width, distance) ** projections
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-table_recall)),
            projections,
            width,
        )

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """Return the hash of each vector's cell in every table."""
        n_projections = self.tables * self.projections
        cells = np.zeros((len(vectors), self.tables), np.uint64)
        for rows, matrix, sq_norms in _group_by_dimension(vectors):
            rng = np.random.default_rng([self.seed, matrix.shape[1]])
            directions = (
                rng.standard_normal((matrix.shape[1], n_projections)) / self.width
            )
            offsets = rng.random(n_projections)
            multipliers = mix(np.arange(1, n_projections + 1, dtype=np.uint64))
            for chunk in _split_into_chunks(np.arange(len(rows)), n_projections):
                unit_vectors = matrix[chunk] / np.sqrt(sq_norms[chunk, None])
                bins = (
                    np.floor(unit_vectors @ directions + offsets)
                    .astype(np.int64)
                    .view(np.uint64)
                )
                terms = (bins * multipliers).reshape(-1, self.tables, self.projections)
                cells[rows[chunk]] = terms.sum(axis=2)
        return cells.view(np.int64)


def _make_cosine_verifier(
    rows: pa.RecordBatch, index: LshIndex, min_cosine: float
) -> Callable[..., np.ndarray]:
    """Build a verifier that checks a pair only in its first colliding table, to count it once."""
    cells = index.cells(rows["vector"])
    tables = rows["table"].to_numpy()
    spaces = rows["space"].dictionary_encode().indices.to_numpy()
    cliques = rows["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    dim_groups = list(_group_by_dimension(rows["vector"]))

    def is_first_collision(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        should_verify = np.zeros(len(left), bool)
        comparable = (spaces[left] == spaces[right]) & (tables[left] == tables[right])
        same_clique = (cliques[left] == cliques[right]) & (cliques[left] >= 0)
        pending = np.flatnonzero(comparable & ~same_clique)
        for table, cell in enumerate(cells.T):
            collides = cell[left[pending]] == cell[right[pending]]
            should_verify[pending[collides]] = tables[left[pending[collides]]] == table
            if not len(pending := pending[~collides]):
                break
        return should_verify

    def is_link(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        link_mask = is_first_collision(left, right)
        for indices, matrix, sq_norms in dim_groups:
            for pairs in _split_into_chunks(
                np.flatnonzero(link_mask & np.isin(left, indices)), matrix.shape[1]
            ):
                a = np.searchsorted(indices, left[pairs])
                b = np.searchsorted(indices, right[pairs])
                dot_products = np.einsum("ij,ij->i", matrix[a], matrix[b])
                link_mask[pairs] = (
                    dot_products / np.sqrt(sq_norms[a] * sq_norms[b]) >= min_cosine
                )
        return link_mask

    return is_link


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add each vector's comparison `space` (dimension and label) and a `digest` of both.

    The `digest` is null for invalid vectors and null labels, which are never linked.
    """
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
    return vectors.selectExpr(
        "vec_id",
        "embedding AS vector",
        "concat(size(embedding), ':', string(label)) AS space",
        f"IF({is_valid}, unhex(md5(to_json(struct(label, embedding)))), NULL) AS digest",
    )


def _cosine_similarities(vectors: pa.Array, others: pa.Array) -> pa.Array:
    """Return row-wise cosine similarities. Paired vectors must have the same dimension."""
    cosines = np.zeros(len(vectors))
    for (rows, a, a_sq_norms), (_, b, b_sq_norms) in zip(
        *map(_group_by_dimension, (vectors, others))
    ):
        cosines[rows] = np.einsum("ij,ij->i", a, b) / np.sqrt(a_sq_norms * b_sq_norms)
    return pa.array(cosines)


def _assign_cliques(
    skewed_entries: DataFrame, deduped: DataFrame, min_cosine: float
) -> DataFrame:
    """Return members close enough to a cell's `anchor`, with the lowest such anchor as `clique`."""
    anchors = deduped.selectExpr("member AS anchor", "space", "vector AS anchor_vector")
    anchors = anchors.join(
        skewed_entries.select("anchor").distinct(), "anchor", "left_semi"
    )
    candidates = (
        skewed_entries.select("member", "anchor").distinct().join(deduped, "member")
    )
    cosine = arrow_udf(_cosine_similarities, "double")("vector", "anchor_vector")
    is_close = col("cosine") >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    return stage(
        lookup_join(candidates, anchors, ["anchor", "space"], "inner")
        .withColumn("cosine", cosine)
        .groupBy("member", "copies")
        .agg(F.min(when(is_close, col("anchor"))).alias("clique"))
        .filter("clique IS NOT NULL")
    )


def _cell_keys(rows: pa.RecordBatch, index: LshIndex) -> np.ndarray:
    return mix(
        (index.cells(rows["vector"]) + rows["space"].to_numpy()[:, None]).view(
            np.uint64
        )
    )


def _find_links(
    deduped: DataFrame,
    n_vectors: int,
    index: LshIndex,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Return `(a, b, links)` edges that preserve connectivity and sum to each `a`'s link count."""
    members = deduped.selectExpr("member", "xxhash64(space) AS space", "vector")
    entries = stage(
        find_shared_buckets(members, partial(_cell_keys, index=index), n_vectors)
    )
    cells = entries.groupBy("bucket").agg(
        count("*").alias("n"), F.min("member").alias("anchor")
    )
    anchors, n_skewed = save_with_metric(
        cells.filter(f"n > {block_rows}").drop("n"), stage, count("*")
    )

    def verify_pairs(clique_entries: DataFrame) -> DataFrame:
        tiles = assign_tiles(clique_entries, block_rows).join(deduped, "member")
        return find_links_in_tiles(
            tiles, partial(_make_cosine_verifier, index=index, min_cosine=min_cosine)
        )

    if not n_skewed:
        return verify_pairs(entries.selectExpr("*", "bigint(NULL) AS clique"))
    cliques = _assign_cliques(
        lookup_join(entries, anchors, ["bucket"], "inner"), deduped, min_cosine
    )
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("total"))
    clique_members = lookup_join(cliques, clique_sizes, ["clique"])
    clique_entries = stage(lookup_join(entries, cliques.drop("copies"), ["member"]))
    return verify_pairs(clique_entries).union(
        clique_members.selectExpr("member", "clique", "total - copies")
    )


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group (`vec_id`, `embedding`, `label`) rows into connected components by cosine similarity.

    Each row gets `n_links` (the number of other rows linked to it), `component_id` (the minimum id
    in its component) and `kept` (whether that id is its own). Every link meets `min_cosine` in
    double precision. Identical vectors are deduplicated before the search and counted without
    being compared.

    Only vectors with the same label and dimension are compared. A row is never linked if its label
    is null, or if its vector is null, empty, zero or has a null or non-finite element. Duplicate
    rows count as separate vectors linked to each other. A row with a null id is linked as usual,
    but is kept only if all ids in its group are null. Other columns are ignored.
    """
    rows = _with_digests(vectors)
    agg_exprs = (
        "first(vector) AS vector",
        "count(*) AS copies",
        "min(vec_id) AS least_id",
    )
    deduped = (
        rows.groupBy("digest", "space")
        .agg(*map(expr, agg_exprs))
        .sortWithinPartitions("digest")
        .withColumn("member", monotonically_increasing_id())
    )
    deduped, n_vectors = save_with_metric(deduped, stage, count("digest"))
    deduped = deduped.filter("digest IS NOT NULL")
    index = LshIndex.sized_for(n_vectors, min_cosine, miss_rate)
    links = stage(
        _find_links(
            deduped.drop("digest", "least_id"), n_vectors, index, min_cosine, block_rows
        )
    )

    link_counts = links.groupBy(col("a").alias("member")).agg(
        F.sum("links").alias("links")
    )
    linked = deduped.join(link_counts, "member", "left").selectExpr(
        "digest",
        "member AS root",
        "least_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    linked = stage(with_component(linked.filter("n_links > 0"), "root", links))
    component_ids = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    assignments = lookup_join(linked, component_ids, ["root"]).select(
        "digest", "n_links", "component_id"
    )
    assigned_rows = lookup_join(
        rows.select("vec_id", "digest"), assignments, ["digest"], costly=True
    )
    return assigned_rows.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )
