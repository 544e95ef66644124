"""Incrementally update the county master from a stream of program records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyloom.catalog import job
from countyloom.functions.numbers import state_key
from countyloom.operators.joins import lookup_join
from countyloom.operators.ranking import first_per_key
from countyloom.plans.county.exports import (
    Exports,
    get_first_records_by_state,
    newest_export,
    get_latest_export_records,
    find_tables_without_key,
)
from countyloom.plans.county.master import (
    MASTER_TABLE,
    read_master_inputs,
    build_state_profiles,
    with_defaults,
)
from countyloom.sinks.store import Commit, Store
from countyloom.sources.tables import PROGRAM, STATE_ID
from countyloom.streaming.follower import StreamProcessor, replay
from countyloom.workspace import checkpoint, run_concurrently


def _find_changed_states(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the states whose current program record was added, replaced or removed."""
    counts_df = (
        newest_export(before_df)
        .union(newest_export(after_df))
        .groupBy("state_key", "row_no")
        .count()
    )
    return counts_df.filter("count = 1").selectExpr("state_key AS State_ID").distinct()


def stream_programs(
    programs_df: DataFrame,
    counties_df: DataFrame,
    static_exports: Exports,
    store: Store,
) -> StreamProcessor:
    """Maintain the county master from numbered counties, static exports and streamed programs.

    Only one row per state needs to be retained, in `leading_programs`. After the first batch, only
    counties in states whose program changed are upserted.
    """
    keyed_df = programs_df.withColumn("state_key", state_key(STATE_ID))
    static_df = get_latest_export_records(static_exports).withColumn(
        "state_key", state_key(STATE_ID)
    )
    static_df = first_per_key(static_df, ["table_name", "state_key"], ["record_no"])
    counties_df, static_df = run_concurrently(
        store.spark,
        [
            lambda: checkpoint(counties_df),
            lambda: checkpoint(static_df.drop("state_key")),
        ],
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        candidates_df = batch_df.unionByName(
            store.read("leading_programs", like=batch_df)
        )
        current_df = first_per_key(
            candidates_df, ["state_key"], ["-unix_date(export_month)", "row_no"]
        )
        current_df = commit.replace("leading_programs", current_df)
        records_df = get_latest_export_records({PROGRAM: current_df}).unionByName(
            static_df
        )
        profiles_df = build_state_profiles(get_first_records_by_state(records_df))
        join_type = "left"
        if MASTER_TABLE in store:
            changed_df = _find_changed_states(
                store.read("leading_programs"), current_df
            )
            profiles_df = changed_df.join(profiles_df, "State_ID", "left")
            join_type = "inner"
        updates_df = lookup_join(counties_df, profiles_df, ["State_ID"], join_type)
        commit.upsert(
            MASTER_TABLE,
            with_defaults(updates_df, find_tables_without_key(static_exports)),
            ["ID"],
        )

    return StreamProcessor(keyed_df, store, process_batch)


@job
def stream_county_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the county master up to date as program records arrive, in any order.

    Each state uses the program with the lowest row number in the latest export. A newer export
    supersedes all older rows, even for states missing from that export.
    """
    store = Store.open(spark, output_dir, "stream_county_master")
    programs_df, (counties_df, exports) = run_concurrently(
        spark,
        [
            lambda: replay(store, data_dir, "programs"),
            lambda: read_master_inputs(spark, data_dir),
        ],
    )
    static_exports = {table: df for table, df in exports.items() if table != PROGRAM}
    return (
        stream_programs(programs_df, counties_df, static_exports, store)
        .drain()
        .read(MASTER_TABLE)
    )
