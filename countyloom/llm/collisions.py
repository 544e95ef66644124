"""Collision detection across many hash tables: find the few buckets with multiple members.

Each member has a key in each of hundreds of tables, and nearly all of those keys are unique. So
instead of being exploded into rows, keys are packed at six bytes each and shuffled to their table's
shards, which emit only the collisions. A batch sends each key at most twice, which is enough to
detect a collision, so a hot bucket that holds most of the members does not skew its shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from countyloom.llm.batches import (
    binary_runs,
    mix,
    lengths_to_offsets,
    raw_bytes,
    records,
)
from countyloom.llm.bloom import assign_shards
from countyloom.workspace import get_shuffle_partitions

# Maps a batch of members to well-mixed unsigned 64-bit keys, with one column per hash table.
Hasher = Callable[[pa.RecordBatch], np.ndarray]

# At this shard size, one key in 2,000 has an accidental 32-bit collision.
SHARD_MEMBERS = 1 << 21

# A member id is encoded as a two-byte offset within a span of this many ids.
_MEMBERS_PER_SPAN = 1 << 16

_ENTRY_SCHEMA = pa.schema(
    {"member": pa.int64(), "table": pa.int64(), "bucket": pa.int64()}
)
_PACKED_KEYS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "span": pa.int64(),
        "keys": pa.binary(),
        "places": pa.binary(),
        "settled": pa.list_(pa.struct(_ENTRY_SCHEMA)),
    }
)


def _build_entries(
    members: np.ndarray, table: int, shards: np.ndarray, keys: np.ndarray
) -> pa.Array:
    return records(
        member=members, table=np.full(len(keys), table), bucket=shards << 32 | keys
    )


def _pack_keys_by_shard(
    batch: pa.RecordBatch, hasher: Hasher, per_table: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed keys per shard, then locally resolved (`settled`) entries for a random shard."""
    members = batch["member"].to_numpy()
    table_hashes = hasher(batch).T
    resolved = []
    for table, hashes in enumerate(table_hashes):
        order = np.argsort(hashes)
        member_ids, hashes = members[order], hashes[order]
        shards, keys = table * per_table + assign_shards(
            hashes, per_table
        ), hashes.astype(np.uint32)
        send_mask = np.ones(len(batch), bool)
        send_mask[2:] = hashes[2:] != hashes[:-2]
        resolved.append(
            _build_entries(
                member_ids[~send_mask], table, shards[~send_mask], keys[~send_mask]
            )
        )

        shard_ids, sizes = np.unique_counts(shards[send_mask])
        spans, span_offsets = np.full(
            len(shard_ids), members[0] // _MEMBERS_PER_SPAN
        ), member_ids.astype(np.uint16)
        packed = (
            binary_runs(values[send_mask], lengths_to_offsets(sizes))
            for values in (keys, span_offsets)
        )
        null_entries = pa.nulls(
            len(shard_ids), _PACKED_KEYS_SCHEMA.field("settled").type
        )
        yield pa.record_batch(
            [shard_ids, spans, *packed, null_entries], schema=_PACKED_KEYS_SCHEMA
        )
    random_shard = mix(members[:1].view(np.uint64)) % np.uint64(
        len(table_hashes) * per_table
    )
    entries = pa.concat_arrays(resolved)
    entry_list = pa.ListArray.from_arrays([0, len(entries)], entries)
    yield pa.record_batch(
        [random_shard.view(np.int64), [0], [b""], [b""], entry_list],
        schema=_PACKED_KEYS_SCHEMA,
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], hasher: Hasher, per_table: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        span_starts = np.flatnonzero(
            np.diff(batch["member"].to_numpy() // _MEMBERS_PER_SPAN, prepend=-1)
        )
        for start, end in pairwise([*span_starts.tolist(), len(batch)]):
            yield pa.concat_batches(
                list(_pack_keys_by_shard(batch[start:end], hasher, per_table))
            )


def _find_shard_collisions(packed: pa.Table, per_table: int) -> pa.Table:
    """Return the entries with duplicate keys in one shard, plus its already resolved entries."""
    shard = packed["shard"][0].as_py()
    keys = raw_bytes(packed["keys"].combine_chunks())[0].view(np.uint32)
    span_offsets, byte_offsets = raw_bytes(packed["places"].combine_chunks())
    members = np.repeat(
        packed["span"].to_numpy() * _MEMBERS_PER_SPAN, np.diff(byte_offsets) // 2
    )
    members += span_offsets.view(np.uint16)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts[inverse] > 1)
    collisions = _build_entries(
        members[shared], shard // per_table, np.full(len(shared), shard), keys[shared]
    )
    resolved = packed["settled"].combine_chunks().flatten()
    return pa.Table.from_struct_array(pa.concat_arrays([collisions, resolved]))


def find_shared_buckets(
    members: DataFrame,
    hasher: Hasher,
    n_members: int,
    shard_members: int = SHARD_MEMBERS,
) -> DataFrame:
    """Return a (`member`, `table`, `bucket`) row for each key that a member shares with another.

    The `member` column holds `n_members` unique, mostly contiguous ids starting from 0. There are
    no false negatives, but a few distinct keys also share a bucket, so pairs must be verified.
    """
    per_table = n_members // shard_members + 1
    pack_keys = partial(_pack_batches, hasher=hasher, per_table=per_table)
    return (
        members.mapInArrow(pack_keys, from_arrow_schema(_PACKED_KEYS_SCHEMA))
        .repartitionById(get_shuffle_partitions(members), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda packed: _find_shard_collisions(packed, per_table),
            from_arrow_schema(_ENTRY_SCHEMA),
        )
    )
