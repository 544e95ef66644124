"""Materialize intermediate results on shared storage so that jobs tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_MAX_CONCURRENT_JOBS = 6
_MIN_ROWS_PER_TASK = 50_000

Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    `spark.checkpoint.dir` takes precedence over the context's current directory. If neither is
    set, a local session falls back to a temporary directory and any other session raises.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="countyloom-")
    if (
        current_dir is None
        or urlsplit(checkpoint_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so that downstream steps can reuse them without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` as Parquet and read them back.

    Iterative algorithms use this instead of `checkpoint`, which propagates the optimizer's size
    estimate across iterations until it is meaningless. A Parquet table has accurate size
    statistics and supports column pruning.
    """
    spark = rows.sparkSession
    folder = folder or new_temp_path(spark, "stage")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def save_with_metric(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame], metric: Column
) -> tuple[DataFrame, Any]:
    """Save `rows` and compute an aggregate metric in the same pass."""
    observation = Observation()
    saved = save(rows.observe(observation, metric.alias("value")))
    return saved, observation.get["value"]


def repartition_to_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition `rows` by `key` if there are fewer partitions than cluster cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores, key)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count, used to size operators that split skewed groups."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(rows: DataFrame, row_count: int) -> int:
    """Return a task count for `row_count` rows.

    Uses at least one task per core, capped at the shuffle partition count.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(rows), max(cores, row_count // _MIN_ROWS_PER_TASK)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
