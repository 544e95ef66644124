"""Inspect downloaded archives and validate that a county master can be built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from countyloom.catalog import job
from countyloom.operators.joins import lookup_join
from countyloom.plans.archives.links import EXPORT_MARKER, list_exports
from countyloom.plans.county.exports import get_first_records_by_state
from countyloom.plans.county.master import (
    STATE_COLUMNS,
    build_state_profiles,
    with_defaults,
)
from countyloom.sinks.store import Store
from countyloom.sources.archives import (
    extract_archive_records,
    inspect_archives,
    get_keyless_tables,
    write_member_tables,
)
from countyloom.sources.http import SUCCEEDED
from countyloom.sources.tables import EXPORT_TABLES, STATE_ID, read_for_parsing
from countyloom.workspace import checkpoint, run_concurrently


def inspect_downloads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Inspect successful downloads and return `columns` plus `content`, `files` and `usable`."""
    downloads = read_for_parsing(spark, data_dir, "archive_downloads").filter(SUCCEEDED)
    return inspect_archives(downloads.select(*columns, "content"))


@job
def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded archive and its three required members.

    A member's status is `OK`, `NO_KEY` (no state id column), `MISSING_COLUMN` (another column is
    missing), `UNREADABLE`, `ABSENT` or `BAD_ZIP`. An archive is usable only if every member is `OK`
    or `NO_KEY`.
    """
    archives = inspect_downloads(spark, data_dir, "download_id")
    members = archives.selectExpr("download_id", "usable", "inline(files)")
    return members.select("download_id", "member", "status", "records", "usable")


@job
def archive_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all downloaded archives into three tables, with records numbered in file order.

    A corrupt member is skipped entirely and listed in `skipped_members`.
    """
    archives = checkpoint(
        inspect_downloads(spark, data_dir, "download_id").drop("usable")
    )
    members = archives.selectExpr("download_id", "inline(files)")
    skipped = members.filter("fault IS NOT NULL").select(
        "download_id", "member", "status", "detail"
    )
    with Store.open(spark, output_dir, "archive_extract").commit() as commit:
        member_tables, _ = run_concurrently(
            spark,
            [
                lambda: write_member_tables(archives, "download_id", commit.replace),
                lambda: commit.replace("skipped_members", skipped),
            ],
        )
    records = (
        df.selectExpr(
            "download_id",
            f"'{table.name}' AS table_name",
            "record_no",
            STATE_ID,
            f"array({', '.join(table.cells)}) AS cells",
        )
        for table, df in zip(EXPORT_TABLES, member_tables)
    )
    return reduce(DataFrame.union, records)


@job
def archive_state_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master's program, notes and contact values for each usable archive and state.

    A member without a state id column is skipped: its text fields default to `Not Specified` and
    its budget is null.
    """
    usable = inspect_downloads(spark, data_dir, "download_id").filter("usable")
    archives = usable.select(
        "download_id", get_keyless_tables().alias("skipped"), "content", "files"
    )
    records = extract_archive_records(archives).filter(
        "NOT array_contains(skipped, table_name)"
    )
    group_keys = ["download_id", "skipped"]
    profiles = build_state_profiles(
        get_first_records_by_state(records, group_keys), group_keys
    )
    leading_columns = ["download_id", "State_ID AS state_key"]
    return with_defaults(profiles, col("skipped"), STATE_COLUMNS, leading_columns)


@job
def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct header per archive member, with its missing and extra columns."""
    members = inspect_downloads(spark, data_dir, "fetched_at").selectExpr(
        "fetched_at", "inline(files)"
    )
    return (
        members.filter("fault IS NULL")
        .groupBy("member", expr("array_join(header, ',') AS header"))
        .agg(
            expr("min(array_join(array_sort(missing), ',')) AS missing_columns"),
            expr("min(array_join(array_sort(extra), ',')) AS extra_columns"),
            expr("count(*) AS downloads"),
            expr("min(fetched_at) AS first_fetched"),
            expr("max(fetched_at) AS last_fetched"),
        )
    )


@job
def publisher_month_coverage(
    spark: SparkSession, data_dir: str, marker: str = EXPORT_MARKER
) -> DataFrame:
    """Report, per publisher and month, whether a usable archive exists and which one to serve.

    A month without a usable archive falls back to the latest earlier month that has one.
    """
    download_stats = (
        inspect_downloads(spark, data_dir, "url", "fetched_at", "download_id")
        .groupBy("url")
        .agg(
            expr("count(*) AS downloads"),
            expr("max(struct(fetched_at, download_id)) FILTER (WHERE usable) AS best"),
        )
    )
    pages = read_for_parsing(spark, data_dir, "archive_pages")
    links = (
        list_exports(pages, marker).select("page_url", "url", "export_month").distinct()
    )
    listed_months = (
        lookup_join(links, download_stats, ["url"])
        .groupBy("page_url", "export_month")
        .agg(expr("sum(downloads) AS downloads"), expr("max(best) AS best"))
    )
    # Window partitions stay small because each publisher has at most one row per month.
    publisher_window = "OVER (PARTITION BY page_url ORDER BY export_month)"
    month_index = "year(export_month) * 12 + month(export_month)"
    usable_archive = "nvl2(best, struct(export_month, best.download_id), NULL)"
    month_ranges = listed_months.selectExpr(
        "*",
        f"coalesce(lead({month_index}) {publisher_window} - ({month_index}), 1) AS months",
        f"max({usable_archive}) {publisher_window} AS served",
    )
    return month_ranges.selectExpr(
        "*", "explode(sequence(0, months - 1)) AS later"
    ).selectExpr(
        "page_url",
        "add_months(export_month, later) AS export_month",
        """CASE WHEN later > 0 THEN 'UNLISTED' WHEN downloads IS NULL THEN 'NOT_FETCHED'
            WHEN best IS NULL THEN 'UNUSABLE' ELSE 'USABLE' END AS status""",
        "served.export_month AS serve_month",
        "served.download_id AS serve_download_id",
    )
