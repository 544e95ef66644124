"""Near-duplicate detection with SimHash, using deletion-variant signatures to find candidates.

If two fingerprints that differ in at most k bits are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each distinct fingerprint is therefore indexed under every segment
variant with one wildcard bit, fingerprints are joined on the variant, and their Hamming distance is
verified (Zhang et al., "HmSearch", SSDBM 2013). The segments are twice as long as the usual k + 1
exact blocks, which keeps false candidates rare among billions of texts. No matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, struct

from countyloom.functions.columns import ColumnOrName, typed_literal
from countyloom.llm.batches import MEGABYTE, sliced_udf
from countyloom.llm.buckets import BLOCK_ROWS, assign_tiles, find_links_in_tiles
from countyloom.operators.graph import with_component
from countyloom.operators.joins import lookup_join
from countyloom.operators.ranking import first_per_key
from countyloom.workspace import save_with_metric, stage, choose_task_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BITS = 64


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    digests = (
        _fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(b"".join(digests), "<i8"))


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half its shingles' XXH64s.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts.
    A text shorter than `shingle_words` is one shingle, and a null or blank text has fingerprint 0.
    """
    return sliced_udf(
        partial(_fingerprints, shingle_words=shingle_words), "long", MEGABYTE
    )(text)


def signatures(members: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Explode each fingerprint in `member` into one `bucket` per single-wildcard segment variant.

    Fingerprints with an identical segment collide on all its variants. To compare them only on the
    first, the other variants set `wildcard` to the bit in which a pair must differ; the first has -1.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    num_segments = max_distance // 2 + 1
    variants = [
        {
            "bit": bit,
            "kept": int(
                np.uint64((1 << end) - (1 << start) - (1 << bit)).view(np.int64)
            ),
            "wildcard": bit if bit > start else -1,
        }
        for start, end in pairwise(
            _BITS * i // num_segments for i in range(num_segments + 1)
        )
        for bit in range(start, end)
    ]
    schema = "array<struct<bit: int, kept: bigint, wildcard: tinyint>>"
    return members.select("member", inline(typed_literal(variants, schema))).selectExpr(
        "xxhash64(bit, member & kept) AS bucket", "member", "wildcard"
    )


def _make_hamming_verifier(
    rows: pa.RecordBatch, max_distance: int
) -> Callable[..., np.ndarray]:
    fingerprints = rows["member"].to_numpy()
    wildcards = rows["wildcard"].to_numpy()

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = fingerprints[left] ^ fingerprints[right]
        wildcard = wildcards[left]
        should_compare = (wildcard < 0) | (diff_bits >> wildcard.clip(0) & 1 == 1)
        return should_compare & (
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        )

    return is_match


def find_group_representatives(
    rows: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Map each `fingerprint` in a multi-row group to `leader`, the group's minimum `id`.

    Fingerprints are deduplicated first, so a million copies add only one member to the search.
    """
    distinct = rows.groupBy("fingerprint").agg(
        F.min("id").alias("id"), count("*").alias("size")
    )
    distinct, num_distinct = save_with_metric(distinct, stage, count("*"))
    distinct = distinct.withColumn("member", col("fingerprint"))
    # Repartition first: one input split of this narrow table would overload a task once exploded 64x.
    members = distinct.repartition(
        choose_task_count(distinct, num_distinct * _BITS), "member"
    )
    tiles = assign_tiles(signatures(members, max_distance), block_rows)
    verifier = partial(_make_hamming_verifier, max_distance=max_distance)
    edges = find_links_in_tiles(tiles.selectExpr("*", "1L AS copies"), verifier)
    components = with_component(distinct, "member", edges)
    representatives = components.groupBy("member").agg(
        F.min("id").alias("leader"), F.sum("size").alias("n")
    )
    representatives = representatives.filter("n > 1").drop("n")
    return lookup_join(components, representatives, ["member"], "inner").select(
        "fingerprint", "leader"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's minimum id.

    Null and blank texts have fingerprint 0 and so form one group. There is one output row per input
    row, including duplicates. Rows with a null id are matched like any other, and a group with only
    null ids has a null `component_id`. Other columns are ignored.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    representatives = find_group_representatives(
        fingerprints.withColumnRenamed("doc_id", "id"), max_distance
    )
    return lookup_join(fingerprints, representatives, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "coalesce(leader, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the lowest `doc_id`, preserving all columns.

    Null ids sort last. Ties are broken by the text hash and then by the other columns, so the
    result is deterministic. Null and blank texts form one group.
    """
    row_key = expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS content) AS id"
    )
    fingerprints = stage(
        docs.select(row_key, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    duplicate_keys = stage(
        lookup_join(
            fingerprints,
            find_group_representatives(fingerprints, max_distance),
            ["fingerprint"],
            "inner",
        )
        .groupBy("id", expr("id = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    keyed_rows = docs.select(row_key, struct("*").alias("row"))
    deduplicated = lookup_join(
        keyed_rows, duplicate_keys.select("id"), ["id"], "left_anti"
    )
    tied_representatives = duplicate_keys.filter("leads").select("id")
    if not tied_representatives.isEmpty():
        tied_rows = lookup_join(keyed_rows, tied_representatives, ["id"], "left_semi")
        deduplicated = deduplicated.unionByName(
            first_per_key(tied_rows, ["id"], ["to_json(row)"])
        )
    return deduplicated.select("row.*")
