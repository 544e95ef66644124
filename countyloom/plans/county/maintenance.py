"""Incremental maintenance of stored county masters: monthly upsert and historical backfill."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from countyloom.catalog import job
from countyloom.operators.changes import changed_fields
from countyloom.plans.county.exports import (
    Exports,
    map_tables,
    earlier_exports,
    get_export_months,
    union_export_records,
    get_first_records_by_state,
    find_tables_without_key,
)
from countyloom.plans.county.master import (
    MASTER_NAMES,
    MASTER_TABLE,
    assemble_master,
    build_master,
    read_master_inputs,
    build_state_profiles,
)
from countyloom.sinks.store import DELETED, Store
from countyloom.workspace import checkpoint, save_with_metric, run_concurrently

MONTHLY_TABLE = "county_master_by_month"


def _compute_cell_fingerprints(master: DataFrame, alias: str) -> DataFrame:
    hashes = ", ".join(f"xxhash64({column}) AS {column}" for column in MASTER_NAMES)
    return master.selectExpr("ID", f"struct({hashes}) AS {alias}")


def merge_master(store: Store, master: DataFrame) -> DataFrame:
    """Sync the stored master with `master`, writing only inserts, updates and deletes.

    Returns `(ID, action, changed_columns)`. Values are compared by 64-bit hash to avoid shuffling
    the long state-level text columns repeated on every row.
    """
    stored = store.read(MASTER_TABLE, like=master)
    action = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
        WHEN changed_columns = '' THEN 'unchanged' ELSE 'updated' END"""
    report = (
        _compute_cell_fingerprints(stored, "old")
        .join(_compute_cell_fingerprints(master, "new"), "ID", "full")
        .withColumn("changed_columns", changed_fields("old", "new", MASTER_NAMES))
        .selectExpr("ID", f"{action} AS action", "changed_columns")
    )
    report, change_count = save_with_metric(
        report, checkpoint, expr("count_if(action != 'unchanged')")
    )
    if change_count:
        upserts = master.join(report.filter("action != 'unchanged'"), "ID", "left_semi")
        deletes = report.filter("action = 'deleted'").selectExpr(
            "ID", f"true AS {DELETED}"
        )
        with store.commit() as commit:
            changes = upserts.unionByName(deletes, allowMissingColumns=True)
            commit.upsert(MASTER_TABLE, changes, ["ID"])
    return report


def backfill_masters(
    store: Store,
    counties: DataFrame,
    exports: Exports,
    rebuild_months: Collection[date] = (),
) -> DataFrame:
    """Write a full master for each export month that is missing or listed in `rebuild_months`.

    The exports are scanned and the counties numbered only once. Each month is committed separately,
    so an interrupted run keeps its completed months.
    """
    completed_months = store.folders(MONTHLY_TABLE)
    months = get_export_months(*exports.values())
    pending = [
        month
        for month in months
        if month in rebuild_months or str(month) not in completed_months
    ]
    if completed_months and not pending:
        return store.read(MONTHLY_TABLE)

    group_cols = ["export_month"]
    records = union_export_records(exports).filter(col("export_month").isin(pending))
    counties, profiles = run_concurrently(
        store.spark,
        [
            partial(checkpoint, counties),
            lambda: checkpoint(
                build_state_profiles(
                    get_first_records_by_state(records, group_cols), group_cols
                )
            ),
        ],
    )

    def build_monthly_master(month: date | None) -> DataFrame:
        month_counties = counties.withColumn("export_month", lit(month).cast("date"))
        month_profiles = profiles.filter(col("export_month") == month).drop(
            "export_month"
        )
        return assemble_master(
            month_counties,
            month_profiles,
            find_tables_without_key(exports),
            leading=group_cols,
        )

    def write_month_partition(month: date) -> None:
        with store.commit() as commit:
            commit.append(MONTHLY_TABLE, build_monthly_master(month), part=str(month))

    if not pending:
        return build_monthly_master(None).limit(0)
    run_concurrently(
        store.spark, (partial(write_month_partition, month) for month in pending)
    )
    return store.read(MONTHLY_TABLE)


@job
def county_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest export into the stored master and report each row's changed columns.

    If the store has no master yet, it is first initialized from the previous export.
    """
    store = Store.open(spark, output_dir, "county_master_upsert")
    counties, exports = read_master_inputs(spark, data_dir)
    counties = checkpoint(counties)

    def initialize_master_if_missing() -> None:
        if MASTER_TABLE not in store:
            previous_exports = map_tables(exports, earlier_exports)
            store.replace(MASTER_TABLE, build_master(counties, previous_exports))

    _, master = run_concurrently(
        spark, [initialize_master_if_missing, lambda: build_master(counties, exports)]
    )
    report = merge_master(store, master)
    merged = store.read(MASTER_TABLE).select("ID", "State_ID", "FIPS", "Code", "Budget")
    return merged.join(report, "ID")


@job
def county_master_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill one table with the county master for every export, skipping completed months."""
    store = Store.open(spark, output_dir, "county_master_backfill")
    return backfill_masters(store, *read_master_inputs(spark, data_dir)).select(
        "export_month",
        "ID",
        "State_ID",
        "Code",
        "Budget",
        "Organizations",
        "Contact_Email",
    )
