"""Equi-self-join on hash buckets that verifies candidate pairs without emitting them as rows.

Members of a bucket are shuffled to a task, which compares them in chunks and emits one row per
linked member: its local link count and a representative of its local connected component. A skewed
bucket is split into blocks, and each pair of blocks forms a tile that is processed independently,
so no task holds more than two blocks of a bucket at a time and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from countyloom.llm.batches import balanced_ranges, lengths_to_offsets
from countyloom.operators.joins import lookup_join

# Takes a batch of members and returns a predicate that marks which row index pairs are links.
Verifier = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

BLOCK_ROWS = 512

_CHUNK_PAIRS = 1 << 19


def _find_skewed_buckets(entries: DataFrame, block_rows: int) -> DataFrame:
    """Return buckets larger than `block_rows`, with their largest clique (`core`) and its size."""
    if "clique" not in entries.columns:
        bucket_sizes = entries.groupBy("bucket").count().withColumn("in_core", lit(0))
    else:
        largest_clique = "max(nvl2(clique, struct(count, clique), NULL))"
        bucket_sizes = (
            entries.groupBy("bucket", "clique")
            .count()
            .groupBy("bucket")
            .agg(
                expr("sum(count) AS count"),
                expr(f"coalesce({largest_clique}.count, 0) AS in_core"),
                expr(f"{largest_clique}.clique AS core"),
            )
        )
    return bucket_sizes.filter(f"count > {block_rows}")


def assign_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each (`member`, `bucket`) entry to every `tile` of its block, with its `side`.

    Entries may have a `clique`, whose members need not be compared with each other. The largest
    clique of a skewed bucket is paired only with the other members, so it produces no tiles if
    there are none.
    """
    is_core = "clique = core" if "clique" in entries.columns else "false"
    return (
        lookup_join(entries, _find_skewed_buckets(entries, block_rows), ["bucket"])
        .selectExpr(
            "*",
            f"coalesce(ceil((count - in_core) / {block_rows}), 1) AS outer_blocks",
            f"coalesce(ceil(in_core / {block_rows}), 0) AS core_blocks",
            "outer_blocks + core_blocks AS blocks",
            f"""IF({is_core}, outer_blocks + pmod(xxhash64(member), core_blocks),
                pmod(xxhash64(member), outer_blocks)) AS block""",
            f"IF({is_core}, outer_blocks, blocks) AS to_meet",
        )
        .filter("to_meet > 0")
        .withColumn("other", expr("explode(sequence(0, to_meet - 1))"))
        .selectExpr(
            *entries.columns,
            "least(block, other) * blocks + greatest(block, other) AS tile",
            "tinyint(sign(block - other)) AS side",
        )
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches on tile boundaries so that no tile spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(combined)[-1]
        pending = [combined.slice(last_tile_start)]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
    yield from pending


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row index pairs in chunks: across its two blocks, or within its one."""
    starts = _tile_starts(batch)
    side = batch["side"].to_numpy()
    sizes = np.diff(starts, append=len(batch))
    ends = np.repeat(starts + sizes, sizes)
    right_starts = np.repeat(starts + np.add.reduceat(side < 0, starts), sizes)
    first_partner = np.choose(
        side + 1, [right_starts, np.arange(1, len(batch) + 1), ends]
    )
    partner_counts = ends - first_partner
    for start, end in balanced_ranges(partner_counts, _CHUNK_PAIRS):
        counts = partner_counts[start:end]
        left = np.repeat(np.arange(start, end), counts)
        shift = np.repeat(
            first_partner[start:end] - lengths_to_offsets(counts)[:-1], counts
        )
        yield left, np.arange(len(left)) + shift


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing every path to the set's lowest row index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _link_batches(
    batches: Iterator[pa.RecordBatch], verifier: Verifier
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        is_link = verifier(batch)
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for left, right in _iter_candidate_pairs(batch):
            link_mask = is_link(left, right)
            left, right = left[link_mask], right[link_mask]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            _union_sets(roots, left, right)
        linked = np.flatnonzero(link_counts)
        members = batch["member"]
        yield pa.record_batch(
            {
                "a": members.take(linked),
                "b": members.take(roots[linked]),
                "links": link_counts[linked],
            }
        )


def find_links_in_tiles(tiles: DataFrame, verifier: Verifier) -> DataFrame:
    """Verify the candidate pairs of each tile, where each member represents `copies` rows.

    Return one row `(a, b, links)` per tile in which member `a` has links. `links` sums the `copies`
    of its neighbours in that tile, and the edges `(a, b)` form the same connected components as the
    full set of links.
    """
    output_schema = tiles.selectExpr(
        "member AS a", "member AS b", "0L AS links"
    ).schema.toNullable()
    sorted_tiles = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side"
    )
    return sorted_tiles.mapInArrow(
        partial(_link_batches, verifier=verifier), output_schema
    )
