"""Maintain the place directory: the latest non-null value of every field per requested id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.plans.places.details import (
    PLACE_FIELDS,
    read_observations,
    observations,
)
from countyloom.sinks.parts import IncrementalLoad, key_bucket, period
from countyloom.sinks.store import Store
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import run_concurrently

# SQL expressions evaluated against a directory row.
IS_CURRENT = "coalesce(returned_id = place_id, true)"
PRIMARY_TYPE = "get(types, 0)"

_AGGREGATES = {"observations": "sum", "first_seen": "min", "last_seen": "max"}


def _to_directory_entries(place_observations: DataFrame) -> DataFrame:
    """Convert each observation to a directory entry, versioning its values by call time and id."""
    versioned_cols = (
        f"nvl2({name}, struct(called_at, call_id, {name} AS value), NULL) AS {name}"
        for name in PLACE_FIELDS
    )
    stats_cols = (
        "1L AS observations",
        "called_at AS first_seen",
        "called_at AS last_seen",
    )
    return place_observations.selectExpr("place_id", *versioned_cols, *stats_cols)


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Merge to one entry per place. Versioning makes this independent of order and batching."""
    agg_funcs = dict.fromkeys(PLACE_FIELDS, "max") | _AGGREGATES
    return entries.groupBy("place_id").agg(
        *(expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items())
    )


def _select_values(entries: DataFrame, *extra_cols: str) -> DataFrame:
    return entries.selectExpr(
        "place_id", *(f"{n}.value AS {n}" for n in PLACE_FIELDS), *extra_cols
    )


def read_known_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directory values directly from the log. Duplicate rows do not affect the result."""
    return _select_values(
        _merge_entries(_to_directory_entries(read_observations(spark, data_dir)))
    )


def read_current_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known places whose id the service has not replaced with another."""
    return read_known_places(spark, data_dir).filter(IS_CURRENT)


def merge_calls(store: Store, calls: DataFrame) -> None:
    """Upsert a batch of details calls into `directory`, rewriting only the affected partitions.

    The `merged_calls` table is updated in the same commit, which makes the upsert idempotent for
    repeated or overlapping batches.
    """
    batch_observations = observations(calls).dropDuplicates(["call_id"])
    with store.commit() as commit:
        calls_load = IncrementalLoad(
            commit, batch_observations, period(store, "called_at")
        )
        incoming_calls = calls_load.fresh.select("call_id", "called_at")
        merged_calls = calls_load.stored("merged_calls", like=incoming_calls)

        def update_directory() -> None:
            entries = _merge_entries(
                _to_directory_entries(
                    calls_load.fresh.join(merged_calls, "call_id", "left_anti")
                )
            )
            directory_load = IncrementalLoad(
                commit, entries, key_bucket(store, "place_id")
            )
            directory_load.rewrite(
                "directory", _merge_entries(directory_load.beside_stored("directory"))
            )

        def update_merged_calls() -> None:
            calls_load.rewrite(
                "merged_calls", merged_calls.union(incoming_calls).distinct()
            )

        run_concurrently(store.spark, [update_directory, update_merged_calls])


def read_directory(store: Store) -> DataFrame:
    """Read the stored directory without its per-field version metadata."""
    values = _select_values(store.read("directory"), *_AGGREGATES)
    return values.withColumn("is_current", expr(IS_CURRENT))


@job
def place_directory_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the details log into the stored directory in `loads` equal arrival-time intervals.

    Failed calls, empty results and partial field masks never clear existing values, and a
    late-arriving call never overwrites a newer value.
    """
    store = Store.open(spark, output_dir, "place_directory_upsert")
    call_log = read_table(spark, data_dir, "details_calls")
    start, end = call_log.agg(F.min("logged_at"), F.max("logged_at")).first()
    cutoffs = (
        [start + (end - start) * load / loads for load in range(1, loads)]
        if start
        else []
    )
    remaining = read_for_parsing(spark, data_dir, "details_calls")
    for cutoff in cutoffs:
        batch_filter = f"logged_at <= TIMESTAMP_NTZ '{cutoff}'"
        merge_calls(store, remaining.filter(batch_filter))
        remaining = remaining.filter(f"NOT {batch_filter}")
    merge_calls(store, remaining)
    return read_directory(store)
