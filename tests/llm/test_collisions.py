"""Test hash bucket collision detection against an in-memory index of all members' keys."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from countyloom.llm.batches import mix
from countyloom.llm.collisions import _pack_batches, find_shared_buckets
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def hasher():
    def compute_keys(batch):
        """Return keys for four hash tables with different collision patterns.

        The patterns are no collisions, adjacent pairs, distant IDs, and one hot key shared by a
        third of the members.
        """
        ids = batch["id"].to_numpy()
        tables = [ids, ids // 2, ids % 700, np.where(ids % 3, ids, 0)]
        return mix(np.column_stack(tables).view(np.uint64))

    return compute_keys


@pytest.mark.parametrize("shard_members", [10_000, 90], ids=["one shard", "several"])
@pytest.mark.parametrize("member", ["monotonically_increasing_id()", "65000 + id * 97"])
def test_finds_only_colliding_keys(spark, configure, hasher, shard_members, member):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 111)
    members = spark.range(0, 1_000, 1, 3).selectExpr("id", f"{member} AS member")
    arrow_members = members.toArrow()
    groups = defaultdict(list)
    for member_id, keys in zip(
        arrow_members["member"].to_pylist(), hasher(arrow_members).tolist()
    ):
        for table, key in enumerate(keys):
            groups[table, key].append(member_id)

    actual = find_shared_buckets(members, hasher, 1_000, shard_members)
    actual = actual.groupBy("bucket").agg(
        F.min("table"), sort_array(collect_list("member"))
    )
    expected = [
        (table, group) for (table, _), group in groups.items() if len(group) > 1
    ]
    assert_same_rows(actual.drop("bucket"), expected)


def test_hot_key_is_sent_to_shard_only_twice_per_batch():
    input_batch = pa.record_batch({"member": np.arange(5_000)})
    (packed_batch,) = _pack_batches(
        [input_batch], lambda batch: np.ones((len(batch), 1), np.uint64), per_table=4
    )
    shard_row, resolved_row = packed_batch.to_pylist()
    assert len(shard_row["keys"]) == 2 * 4 and len(resolved_row["settled"]) == 4_998


@pytest.mark.parametrize("count", [0, 1])
def test_no_collisions_with_fewer_than_two_members(spark, hasher, count):
    members = spark.range(count).selectExpr("id", "id AS member")
    assert collect_rows(find_shared_buckets(members, hasher, count)) == []
