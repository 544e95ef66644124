"""Track program changes across monthly exports.

After deduplication a program code has at most one row per export, so window partitions by code
hold only a few dozen rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    struct,
    to_json,
    xxhash64,
)

from countyloom.catalog import job
from countyloom.operators.changes import changed_fields
from countyloom.plans.county.exports import get_export_months
from countyloom.plans.county.programs import deduplicate_programs, text_digest
from countyloom.sinks.store import Store
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import checkpoint, run_concurrently

TRACKED_COLUMNS = (
    "state_key",
    "name",
    "summary",
    "websiteurl",
    "administrator",
    "fundingsource",
    "budget",
)

_CODE_WINDOW = "OVER (PARTITION BY code ORDER BY export_month)"


def _with_adjacent_exports(
    programs: DataFrame,
    months: Sequence[date],
    columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return each row's values (`now`), its values in the adjacent exports, and `next_export`.

    `before` and `after` are null when the code is missing from the previous or next export.
    """
    month_array = lit(list(months)).cast("array<date>")
    next_export = get(
        month_array, array_position(month_array, col("export_month")).cast("int")
    )
    snapshots = programs.select(
        "code",
        "export_month",
        struct(*columns).alias("now"),
        next_export.alias("next_export"),
    )
    return snapshots.selectExpr(
        "*",
        f"IF(lag(next_export) {_CODE_WINDOW} = export_month, lag(now) {_CODE_WINDOW}, NULL) AS before",
        f"IF(lead(export_month) {_CODE_WINDOW} = next_export, lead(now) {_CODE_WINDOW}, NULL) AS after",
    )


def program_changes(programs: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute the inserts, updates and deletes between consecutive exports in `months`."""
    transitions = """inline(array(
        struct(export_month, before AS old, now AS new),
        struct(IF(after IS NULL, next_export, NULL) AS export_month, now AS old, after AS new)))"""
    return (
        _with_adjacent_exports(programs, months)
        .selectExpr("code", transitions)
        .filter("export_month IS NOT NULL AND NOT old <=> new")
        .withColumn("changed_columns", changed_fields("old", "new", TRACKED_COLUMNS))
        .selectExpr(
            "export_month",
            "code",
            "IF(old IS NULL, 'insert', IF(new IS NULL, 'delete', 'update')) AS action",
            "changed_columns",
            "old.budget AS old_budget",
            "new.budget AS new_budget",
        )
    )


def _compute_month_fingerprints(programs: DataFrame) -> dict[str, str]:
    """Compute a checksum of each export month's rows for change detection."""
    checksum_expr = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)"))
    checksums = programs.groupBy("export_month").agg(checksum_expr).collect()
    return {str(month): str(checksum) for month, checksum in checksums}


def merge_exports(store: Store, programs: DataFrame) -> DataFrame:
    """Merge new or changed exports into `programs` and `program_changes`.

    Returns the full change log. If an export arrives late or is corrected, the log is rebuilt from
    that month onward. All pending exports are compared in one pass. Both tables and the month
    fingerprints are committed atomically, so a restart neither reapplies nor skips an export.
    """
    applied = store.progress.get("applied_exports", {})
    landed = _compute_month_fingerprints(programs)
    start_month = min(
        (month for month, _ in landed.items() - applied.items()), default=None
    )
    if start_month is None:
        return store.read(
            "program_changes", like=program_changes(deduplicate_programs(programs), [])
        )

    months = sorted(applied | landed)
    months = months[max(months.index(start_month) - 1, 0) :]
    needs_rebuild = start_month <= max(applied, default="")
    # Incremental merges compare against the stored snapshot, so older exports may be archived.
    required_months = (
        months if needs_rebuild else [month for month in months if month >= start_month]
    )
    if missing_months := sorted(set(required_months) - set(landed)):
        raise ValueError(
            f"merging {start_month} needs the exports {', '.join(missing_months)} again"
        )

    incoming = checkpoint(
        deduplicate_programs(
            programs.filter(f"export_month >= DATE '{required_months[0]}'")
        )
    )
    snapshots = (
        incoming
        if needs_rebuild
        else store.read("programs", like=incoming).unionByName(incoming)
    )
    is_pending = expr(f"export_month >= DATE '{start_month}'")
    changes = program_changes(snapshots, list(map(date.fromisoformat, months))).filter(
        is_pending
    )
    if needs_rebuild:
        changes = store.read("program_changes").filter(~is_pending).unionByName(changes)
    latest_snapshot = incoming.filter(f"export_month = DATE '{months[-1]}'")
    with store.commit(applied_exports=applied | landed) as commit:
        write_log = commit.replace if needs_rebuild else commit.append
        run_concurrently(
            store.spark,
            [
                lambda: write_log("program_changes", changes),
                lambda: commit.replace("programs", latest_snapshot),
            ],
        )
    return store.read("program_changes")


@job
def program_export_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored program table to the latest export and log each export's changes.

    Programs are keyed by code and compared after cleaning. A deleted program that reappears is
    logged as a new insert.
    """
    store = Store.open(spark, output_dir, "program_export_merge")
    return merge_exports(store, read_for_parsing(spark, data_dir, "programs"))


@job
def program_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 version history of each program.

    A version is valid from its first export until the first export without it. A new version starts
    when the cleaned values change or a deleted program reappears. The current version has a null
    `valid_to`.
    """
    months = get_export_months(read_table(spark, data_dir, "programs"))
    # Long text columns are compared but not returned, so shuffle only their digest.
    programs = deduplicate_programs(
        read_for_parsing(spark, data_dir, "programs"), texts=text_digest()
    )
    # Keep only each version's first and last export, which makes them adjacent in the window.
    version_boundaries = (
        _with_adjacent_exports(
            programs, months, ["state_key", "name", "budget", "texts"]
        )
        .selectExpr("*", "NOT before <=> now AS opens", "NOT after <=> now AS closes")
        .filter("opens OR closes")
    )
    return (
        version_boundaries.selectExpr(
            "code",
            f"int(count_if(opens) {_CODE_WINDOW}) AS version",
            "export_month AS valid_from",
            f"IF(closes, next_export, lead(next_export) {_CODE_WINDOW}) AS valid_to",
            "now.state_key",
            "now.name",
            "now.budget",
            "opens",
        )
        .filter("opens")
        .drop("opens")
    )
