"""Excel workbook publishing and the monthly refresh job for the county master."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat, lit, substring_index

from countyloom.catalog import job
from countyloom.operators.joins import lookup_join, stage_lookup
from countyloom.operators.ordered import with_row_number
from countyloom.plans.archives.downloads import download, open_download_source
from countyloom.plans.archives.links import EXPORT_MARKER, latest_link_per_page
from countyloom.plans.county.exports import (
    get_first_records_by_state,
    get_latest_export_records,
    find_tables_without_key,
)
from countyloom.plans.county.lookup import get_numbered_counties
from countyloom.plans.county.master import (
    AMOUNT,
    KEY,
    MASTER_COLUMNS,
    MASTER_NAMES,
    assemble_master,
    publish_master,
    read_master_inputs,
    build_state_profiles,
    with_defaults,
)
from countyloom.sinks.store import Commit, Store
from countyloom.sinks.workbooks import MAX_SHEET_ROWS, write_workbook, write_workbooks
from countyloom.sources.archives import (
    describe_archive_errors,
    extract_archive_records,
    inspect_archives,
    get_keyless_tables,
)
from countyloom.sources.http import HttpClient, Source
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import checkpoint, run_concurrently

SHEET_NAME = "Appalachian_Master_DB"

# Workbook headers replace underscores with spaces, except for `Is_Appalachian`.
HEADERS = {
    name: name if name == "Is_Appalachian" else name.replace("_", " ")
    for name in MASTER_NAMES
}

_SUMMARY_AGGREGATES = {
    "first_id": ("min", "ID"),
    "last_id": ("max", "ID"),
    "budget_total": ("sum", "Budget"),
}

log = logging.getLogger(__name__)


class RefreshAbortedError(Exception):
    """Raised when missing or unusable input aborts the refresh before anything is published."""


def publish_workbooks(
    commit: Commit,
    counties: DataFrame,
    profiles: DataFrame,
    skipped_tables: Sequence[str],
    position_col: str = "ID",
    partition_cols: Sequence[str] = (),
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Publish the master to `<root>/workbooks` and return the new `workbook_manifest`.

    If the state profiles are small enough to broadcast, they are joined after the narrow county
    rows are partitioned by workbook, which avoids shuffling long text columns. Workbooks overwrite
    existing files of the same name, and stale workbooks are truncated to their header row. If there
    are no counties, the existing output is left unchanged.
    """
    store = commit.store
    profiles, can_broadcast = stage_lookup(profiles)

    def enrich_rows(df: DataFrame) -> DataFrame:
        df = df.join(broadcast(profiles), "State_ID", "left") if can_broadcast else df
        extra_cols = [name for name in df.columns if name not in MASTER_NAMES]
        return with_defaults(df, skipped_tables, leading=extra_cols)

    rows = counties if can_broadcast else lookup_join(counties, profiles, ["State_ID"])
    staging_dir = commit.draft_folder("workbooks")
    file_name = substring_index("file_path", "/", -1)
    manifest = write_workbooks(
        rows,
        staging_dir,
        SHEET_NAME,
        HEADERS,
        position_col,
        partition_cols,
        _SUMMARY_AGGREGATES,
        sheet_rows,
        enrich_rows,
    ).withColumn("file_path", concat(lit(f"{store.root}/workbooks/"), file_name))
    if "workbook_manifest" in store:
        if manifest.isEmpty():
            return manifest
        previous_files = store.read("workbook_manifest").select(file_name)
        for (name,) in previous_files.subtract(
            manifest.select(file_name)
        ).toLocalIterator():
            write_workbook(f"{staging_dir}/{name}", SHEET_NAME, HEADERS.values())
    return commit.replace("workbook_manifest", manifest)


def fetch_latest_archive(
    pages: DataFrame, source: Source, marker: str
) -> tuple[DataFrame, str, list[str]]:
    """Download and validate the latest export, returning its records, URL and tables to skip.

    Never falls back to an older export, since a stale master would be mistaken for a current one.
    """
    links = latest_link_per_page(pages, marker)
    latest_link = links.orderBy(
        ["export_month", "page_id"], ascending=[False, True]
    ).first()
    if latest_link is None:
        raise RefreshAbortedError("no page lists an export")
    url = latest_link.url
    # A literal URL enables predicate pushdown into the Parquet scan of recorded downloads.
    request = pages.sparkSession.range(0, 1, numPartitions=1).select(
        lit(url).alias("url")
    )
    archive = checkpoint(
        inspect_archives(download(request, source).select("outcome", "content"))
    )
    validation = archive.select(
        "outcome", "usable", describe_archive_errors(), get_keyless_tables()
    )
    outcome, is_usable, errors, skipped_tables = validation.first()
    if outcome != "OK":
        raise RefreshAbortedError(f"downloading {url} ended in {outcome}")
    if not is_usable:
        raise RefreshAbortedError(f"{url} is unusable: {errors}")
    return (
        extract_archive_records(archive.select("content", "files")),
        url,
        skipped_tables,
    )


def refresh_master(
    store: Store,
    pages: DataFrame,
    lookup: DataFrame,
    source: Source,
    marker: str = EXPORT_MARKER,
) -> DataFrame:
    """Publish the master and workbook from the latest export, or raise `RefreshAbortedError`."""
    (records, url, skipped_tables), counties = run_concurrently(
        store.spark,
        [
            lambda: fetch_latest_archive(pages, source, marker),
            lambda: checkpoint(get_numbered_counties(lookup)),
        ],
    )
    if counties.isEmpty():
        raise RefreshAbortedError("no county of the list has a usable state id")
    profiles = checkpoint(build_state_profiles(get_first_records_by_state(records)))
    with store.commit(export_url=url) as commit:
        master, _ = run_concurrently(
            store.spark,
            [
                lambda: publish_master(
                    commit, assemble_master(counties, profiles, skipped_tables)
                ),
                lambda: publish_workbooks(commit, counties, profiles, skipped_tables),
            ],
        )
    return master


@job
def county_master_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: HttpClient | None = None,
    marker: str = EXPORT_MARKER,
) -> DataFrame:
    """Find, download and validate the latest monthly export, then publish the master and workbook.

    Without a `client`, recorded downloads are replayed. If the export is missing or unusable, the
    job logs the reason, returns an empty DataFrame and leaves the existing output unchanged.
    """
    store = Store.open(spark, output_dir, "county_master_refresh")
    pages = read_for_parsing(spark, data_dir, "archive_pages")
    lookup = read_table(spark, data_dir, "county_lookup")
    try:
        return refresh_master(
            store, pages, lookup, open_download_source(spark, data_dir, client), marker
        )
    except RefreshAbortedError as error:
        log.error("the refresh stopped: %s", error)
        types = {KEY: "bigint", AMOUNT: "double"}
        schema_fields = (
            f"{c.name} {types.get(c.treatment, 'string')}" for c in MASTER_COLUMNS
        )
        return spark.createDataFrame([], ", ".join(schema_fields))


@job
def county_workbook_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Publish the county master as workbooks partitioned by state and return their manifest.

    Rows are ordered by `ID` and roll over to a new workbook when a sheet is full. Paths are stable
    across runs, and existing workbooks are replaced only after all new ones have been written.
    """
    counties, exports = read_master_inputs(spark, data_dir)
    numbered = with_row_number(
        checkpoint(counties), "place_in_state", ["ID"], by=["State_ID"]
    )
    profiles = build_state_profiles(
        get_first_records_by_state(get_latest_export_records(exports))
    )
    skipped_tables = find_tables_without_key(exports)
    with Store.open(spark, output_dir, "county_workbook_export").commit() as commit:
        manifest = publish_workbooks(
            commit,
            numbered,
            profiles,
            skipped_tables,
            "place_in_state",
            ["State_ID"],
            sheet_rows,
        )
    return manifest.selectExpr(
        "State_ID AS state_id",
        "book_no",
        "data_rows",
        *_SUMMARY_AGGREGATES,
        "text_chars",
        "file_path",
    )
