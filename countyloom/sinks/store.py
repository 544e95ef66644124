"""A store for job output with atomic multi-table commits.

Each write goes to a new Parquet folder. A commit then publishes a small JSON manifest that records
the active folders and the job's progress. An interrupted run therefore exposes no partial writes,
and a restart can resume from the last commit. Old table versions are superseded, never deleted.

    <root>/_commits/00000007.json
    <root>/<table>/<folder>/part-*.parquet

Exports for other tools, such as CSV files and workbooks, need stable paths. They are written to a
staging folder and moved to `<root>/<name>` after the commit, overwriting files with the same names.

A store supports any number of concurrent readers, but only one writing job at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from countyloom.sinks.storage import Storage
from countyloom.workspace import new_temp_path, stage

# Tombstone column: an upserted row with this flag set deletes its key from the table.
DELETED = "_deleted"

# A keyed table is compacted into a single folder once it reaches this many folders.
COMPACTION_THRESHOLD = 8

# Tiered compaction: this many appended folders in the same tier are merged into one. This keeps the
# folder count low, and a row is rewritten only each time the table grows by this factor.
MERGE_AT = 32


@dataclass(frozen=True)
class _Table:
    """Table metadata, including its folders by partition name, oldest first.

    If `keys` is set, the first folder is the base data and later folders are deltas merged on read.
    """

    parts: dict[str, str]
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    appends: int = 0


class Store:
    """The tables under `root`, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.storage = Storage(spark, str(root))
        self.root = self.storage.root
        self._log = f"{self.root}/_commits"
        self._lock = threading.Lock()
        latest_file = self.storage.last_name(f"{self._log}/*.json")
        manifest = (
            json.loads(self.storage.read(f"{self._log}/{latest_file}"))
            if latest_file
            else {}
        )
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        self._drafts: dict[str, str] = manifest.get("drafts", {})
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }

    @classmethod
    def open(cls, spark: SparkSession, root: str | None, job_name: str) -> Store:
        """Open the store at `root`, defaulting to a new one in the cluster's shared folder."""
        return cls(spark, root or new_temp_path(spark, job_name))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def folders(self, name: str) -> dict[str, str]:
        """Return a table's active folders, keyed by partition name."""
        parts = self._tables[name].parts if name in self else {}
        return {part: f"{self.root}/{folder}" for part, folder in parts.items()}

    def read(
        self,
        name: str,
        like: DataFrame | None = None,
        parts: Collection[object] | None = None,
    ) -> DataFrame:
        """Read a table, optionally restricted to the partitions in `parts`.

        If the table does not exist and `like` is given, return an empty DataFrame with its schema.
        """
        if name not in self and like is not None:
            return like.limit(0)
        table = self._tables[name]
        if parts is not None:
            selected_parts = filter(table.parts.__contains__, map(str, parts))
            table = replace(
                table, parts={part: table.parts[part] for part in selected_parts}
            )
        return self._read(table)

    def _read(self, table: _Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        paths = [f"{self.root}/{folder}" for folder in table.parts.values()]
        if not table.keys or len(paths) == 1:
            return self.spark.read.schema(schema).parquet(*paths)

        # Aggregate only the delta keys, so the full rows do not have to be shuffled.
        reader = self.spark.read.schema(
            StructType(list(schema)).add(DELETED, "boolean")
        )
        part_dfs = [
            reader.parquet(path).withColumn("_part", lit(i))
            for i, path in enumerate(paths)
        ]
        deltas_by_key = reduce(DataFrame.union, part_dfs[1:]).groupBy(*table.keys)
        return (
            reduce(DataFrame.union, part_dfs)
            .join(
                deltas_by_key.agg(expr("max(_part) AS _last_part")), table.keys, "left"
            )
            .filter(f"_part = coalesce(_last_part, 0) AND {DELETED} IS NOT TRUE")
            .select(*schema.names)
        )

    @contextmanager
    def commit(self, **progress: Any) -> Iterator[Commit]:
        """Atomically commit the block's writes and `progress` if it exits without an exception."""
        commit = Commit(self, progress)
        with self._lock:
            self._deliver_drafts()
        yield commit
        with self._lock:
            tables = dict(self._tables)
            for name, new_table, dropped_parts in commit.writes:
                existing_parts = (
                    tables[name].parts
                    if dropped_parts is not None and name in tables
                    else {}
                )
                retained_parts = {
                    part: folder
                    for part, folder in existing_parts.items()
                    if part not in dropped_parts
                }
                tables[name] = replace(
                    new_table, parts=retained_parts | new_table.parts
                )
            progress = self.progress | commit.progress
            table_metadata = {name: asdict(table) for name, table in tables.items()}
            self._publish(
                {
                    "progress": progress,
                    "tables": table_metadata,
                    "drafts": commit.drafts,
                }
            )
            self.progress, self._tables, self._drafts = progress, tables, commit.drafts
            self._deliver_drafts()

    def _publish(self, manifest: dict) -> None:
        temp_path = f"{self._log}/{uuid.uuid4().hex}.draft"
        self.storage.write(temp_path, json.dumps(manifest).encode())
        try:
            self.storage.move(temp_path, f"{self._log}/{self.version + 1:08d}.json")
        except FileExistsError:
            raise RuntimeError(
                f"another job has committed to {self._log} meanwhile"
            ) from None
        self.version += 1

    def _deliver_drafts(self) -> None:
        """Move the latest commit's staged files to their final paths, resuming if interrupted."""
        for name, folder in self._drafts.items():
            self.storage.move_over(f"{self.root}/{folder}", f"{self.root}/{name}")
        self._drafts = {}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own commit and return the written rows."""
        with self.commit() as commit:
            return commit.replace(name, df)


class Commit:
    """Pending writes that are not yet visible to readers.

    Overwrites and appends return the written rows for use in later steps.
    """

    def __init__(self, store: Store, progress: dict[str, Any]) -> None:
        self.store = store
        self.progress = progress
        # Entries are (table name, metadata, existing partitions to drop); None drops all of them.
        self.writes: list[tuple[str, _Table, Collection[str] | None]] = []
        self.drafts: dict[str, str] = {}

    def _unused_name(self) -> str:
        return f"{self.store.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        part: str | None = None,
        keys: Sequence[str] = (),
    ) -> tuple[DataFrame, _Table]:
        write_id = self._unused_name()
        written_df = stage(df, f"{self.store.root}/{name}/{write_id}")
        schema = StructType(
            [column for column in written_df.schema if column.name != DELETED]
        )
        return written_df, _Table(
            {part or write_id: f"{name}/{write_id}"}, schema.jsonValue(), list(keys)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df`."""
        written_df, table = self._write(name, df)
        self.writes.append((name, table, None))
        return written_df

    def append(self, name: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Append `df`. If `part` is given, overwrite any existing partition with that name."""
        written_df, table = self._write(name, df, part)
        existing_table = self.store._tables.get(name, _Table({}))
        parts_to_merge = []
        if part is None:
            append_count = existing_table.appends + 1
            full_tiers = next(
                tier for tier in count() if append_count % MERGE_AT ** (tier + 1)
            )
            parts_to_merge = list(existing_table.parts)[
                len(existing_table.parts) - full_tiers * (MERGE_AT - 1) :
            ]
            if parts_to_merge:
                _, table = self._write(
                    name, self.store.read(name, parts=parts_to_merge).union(written_df)
                )
            table = replace(table, appends=append_count)
        self.writes.append((name, table, parts_to_merge))
        return written_df

    def replace_parts(
        self, name: str, df: DataFrame, part: Column, parts: Collection[int]
    ) -> DataFrame:
        """Overwrite the given `parts` with `df`, partitioned by the integer expression `part`."""
        folder = f"{name}/{self._unused_name()}"
        partitioned_df = df.withColumn("part", part).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(f"{self.store.root}/{folder}")
        partition_dirs = self.store.storage.names(f"{self.store.root}/{folder}/part=*")
        folders = {
            entry.removeprefix("part="): f"{folder}/{entry}" for entry in partition_dirs
        }
        table = _Table(folders, df.schema.toNullable().jsonValue())
        self.writes.append((name, table, set(map(str, parts))))
        return self.store._read(table)

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert, update or delete (see `DELETED`) one row per key, writing only the delta."""
        existing_table = self.store._tables.get(name)
        if existing_table is None and DELETED in df.columns:
            df = df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)
        _, table = self._write(name, df, keys=keys)
        if existing_table is not None:
            table = replace(table, parts=existing_table.parts | table.parts)
        if len(table.parts) >= COMPACTION_THRESHOLD:
            _, table = self._write(name, self.store._read(table), keys=keys)
        self.writes.append((name, table, None))

    def new_folder(self, name: str) -> str:
        """Return a new folder path for files in another format, replacing `name` on commit."""
        write_id = self._unused_name()
        self.writes.append((name, _Table({write_id: f"{name}/{write_id}"}), None))
        return f"{self.store.root}/{name}/{write_id}"

    def draft_folder(self, name: str) -> str:
        """Return a staging folder whose files are moved to `<root>/<name>` on commit.

        Files with the same names are overwritten, but only in the store's own output: a non-empty
        target folder that the store did not publish raises `FileExistsError`.
        """
        target = f"{self.store.root}/{name}"
        if name not in self.store and self.store.storage.last_name(f"{target}/*"):
            raise FileExistsError(
                f"{target} holds files that this store did not publish"
            )
        self.drafts[name] = f"_drafts/{self._unused_name()}"
        self.writes.append((name, _Table({name: name}), None))
        return f"{self.store.root}/{self.drafts[name]}"
