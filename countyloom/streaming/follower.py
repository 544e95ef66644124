"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from countyloom.sinks.store import Commit, Store
from countyloom.sources.tables import SCHEMAS, table_path

# Session config key and default for the maximum input bytes per batch. A single file may exceed it.
BATCH_BYTES = ("spark.countyloom.batchBytes", 16 * 1024**3)

# Target number of micro-batches for a table's first replay, even if the table is small.
REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamProcessor:
    """Applies each micro-batch of a stream to a store idempotently.

    A batch's writes and its id are committed atomically, so a batch that Spark redelivers after a
    restart is skipped. For streaming aggregations, each batch contains only the updated rows.
    """

    stream: DataFrame
    store: Store
    apply: Callable[[DataFrame, Commit], object]

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.progress.get("batch", -1):
            with self.store.commit(batch=batch_id) as commit:
                self.apply(batch_df, commit)
        else:
            # Force evaluation, since Spark's state store only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the stream with a trigger such as `processingTime="1 minute"`."""
        return (
            self.stream.writeStream.foreachBatch(self._apply_once)
            .outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_stream")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> Store:
        """Process all available input, then stop and return the store."""
        self.start(availableNow=True).awaitTermination()
        return self.store


def replay(store: Store, data_dir: str, table: str) -> DataFrame:
    """Read a stored input table as a file stream, including files that arrive later.

    A file cannot span micro-batches. If a stream starts with fewer than `REPLAY_BATCHES` files,
    their rows are streamed from a staging copy split into smaller files, and the originals are
    skipped. Input files must not change once written.
    """
    spark = store.spark
    staging_table = f"replayed_{table}"
    # Use a glob so the path can match either a single file or a directory.
    path = table_path(data_dir, f"{{{table}}}")
    files_df = spark.read.format("binaryFile").load(path)
    files_df = files_df.selectExpr("_metadata.file_path", "_metadata.file_size")
    file_count, total_bytes = files_df.selectExpr(
        "count(*)", "coalesce(sum(file_size), 0)"
    ).first()

    if (
        staging_table not in store
        and "batch" not in store.progress
        and 0 < file_count < REPLAY_BATCHES
    ):
        file_sizes = dict(files_df.collect())
        df = spark.read.schema(SCHEMAS[table]).parquet(path)
        df = df.filter(col("_metadata.file_path").isin(list(file_sizes)))
        with store.commit(**{staging_table: file_sizes}) as commit:
            rows_per_file = math.ceil(df.count() / REPLAY_BATCHES)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                commit.new_folder(staging_table)
            )
    elif staging_table in store:
        source_files = files_df.filter(
            col("file_path").isin(list(store.progress[staging_table]))
        ).collect()
        if (
            changed_files := dict(source_files).items()
            - store.progress[staging_table].items()
        ):
            raise ValueError(
                f"{min(changed_files)[0]} has changed since it was streamed"
            )

    def read_stream(location: str, **options: int) -> DataFrame:
        return (
            spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(location)
        )

    max_batch_bytes = int(spark.conf.get(BATCH_BYTES[0], str(BATCH_BYTES[1])))
    source_df = read_stream(
        path, maxBytesPerTrigger=min(max_batch_bytes, total_bytes // REPLAY_BATCHES + 1)
    )
    if staging_table not in store:
        return source_df
    (staging_path,) = store.folders(staging_table).values()
    unstaged_df = source_df.filter(
        ~col("_metadata.file_path").isin(list(store.progress[staging_table]))
    )
    return unstaged_df.union(read_stream(staging_path, maxFilesPerTrigger=1))
