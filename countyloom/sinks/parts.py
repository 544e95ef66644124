"""Incremental loads into stored tables partitioned by key or time.

A load reads and rewrites only the affected partitions, regardless of how much history is stored.
Partition granularity is read from the session config on a store's first write and then persisted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from countyloom.functions.columns import ColumnOrName
from countyloom.functions.times import HOUR, time_bucket
from countyloom.sinks.store import Commit, Store
from countyloom.workspace import checkpoint, save_with_metric

# Session config keys: number of hash buckets (default: two per core) and hours per time partition.
KEY_BUCKETS = "spark.countyloom.keyBuckets"
PERIOD_HOURS = "spark.countyloom.periodHours"


def _get_persisted_setting(store: Store, name: str, default: int) -> int:
    return store.progress.setdefault(
        name, int(store.spark.conf.get(name, str(default)))
    )


def key_bucket(store: Store, key_col: str) -> Column:
    """Return a partition expression that buckets rows by the hash of `key_col`."""
    num_buckets = _get_persisted_setting(
        store, KEY_BUCKETS, 2 * store.spark.sparkContext.defaultParallelism
    )
    return pmod(xxhash64(key_col), lit(num_buckets))


def period(store: Store, timestamp_col: ColumnOrName) -> Column:
    """Return a partition expression that buckets rows by time period."""
    return time_bucket(
        timestamp_col, _get_persisted_setting(store, PERIOD_HOURS, 24) * HOUR
    )


class IncrementalLoad:
    """A checkpointed batch of incoming rows (`fresh`) and the partitions it affects in a commit."""

    def __init__(self, commit: Commit, rows: DataFrame, part: Column) -> None:
        self._commit, self._part = commit, part
        self.fresh, self.parts = save_with_metric(rows, checkpoint, collect_set(part))

    def stored(self, table_name: str, like: DataFrame) -> DataFrame:
        """Read the existing rows in a table's affected partitions."""
        return self._commit.store.read(table_name, like, self.parts)

    def beside_stored(self, table_name: str) -> DataFrame:
        """Union the incoming rows with the affected partitions of a table with the same columns."""
        return self.fresh.unionByName(self.stored(table_name, self.fresh))

    def rewrite(self, table_name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table's affected partitions with `rows` and return the written rows."""
        return self._commit.replace_parts(table_name, rows, self._part, self.parts)
