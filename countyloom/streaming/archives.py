"""Streaming ingestion of page captures and archive downloads."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.plans.archives.links import EXPORT_MARKER, newest_link
from countyloom.sinks.parts import IncrementalLoad, key_bucket
from countyloom.sinks.store import Commit, Store
from countyloom.sources.archives import (
    describe_archive_errors,
    inspect_archives,
    write_member_tables,
)
from countyloom.sources.http import SUCCEEDED
from countyloom.streaming.follower import StreamProcessor, replay
from countyloom.workspace import checkpoint, run_concurrently

_RECORD_COUNTS = ("program_records", "info_records", "contact_records")


def stream_pages(
    pages_df: DataFrame, store: Store, marker: str = EXPORT_MARKER
) -> StreamProcessor:
    """Maintain `publishers`: capture count, latest export and that export's first capture."""
    captures_df = pages_df.withColumn("link", newest_link("html", marker)).selectExpr(
        "page_url",
        "link.export_month",
        "link.url",
        "page_id",
        "captured_at AS first_seen",
        "1L AS captures",
    )
    sort_key = "nvl2(url, struct(-unix_date(export_month), first_seen, page_id), NULL)"
    latest_expr = (
        f"min_by(struct(export_month, url, page_id, first_seen), {sort_key}) AS newest"
    )

    def aggregate_captures(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy("page_url").agg(
            expr(latest_expr), expr("sum(captures) AS captures")
        )
        return aggregated_df.select("page_url", "newest.*", "captures")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        load = IncrementalLoad(
            commit, aggregate_captures(batch_df), key_bucket(store, "page_url")
        )
        load.rewrite("publishers", aggregate_captures(load.beside_stored("publishers")))

    return StreamProcessor(captures_df, store, process_batch)


def _summarize_inspections(inspected_df: DataFrame) -> DataFrame:
    count_exprs = (
        f"IF(usable, files[{index}].records, 0) AS {name}"
        for index, name in enumerate(_RECORD_COUNTS)
    )
    return inspected_df.selectExpr("sha256", "usable", *count_exprs)


def _merge_archive_entries(*dfs: DataFrame) -> DataFrame:
    """Merge stored entries, new validation results and download counts into one row per hash."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return union_df.groupBy("sha256").agg(
        expr("sum(downloads) AS downloads"),
        expr("min(first_fetched) AS first_fetched"),
        *(F.max(name).alias(name) for name in ("usable", *_RECORD_COUNTS)),
    )


def stream_downloads(downloads_df: DataFrame, store: Store) -> StreamProcessor:
    """Deduplicate archives, then extract each into the three export tables or add to `quarantine`.

    `archives` has one row per content hash, with its validation result and download count.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        deduplicated_df = batch_df.groupBy(expr("sha2(content, 256) AS sha256")).agg(
            expr("count(*) AS downloads"),
            expr("min(fetched_at) AS first_fetched"),
            expr("any_value(content) AS content"),
        )
        load = IncrementalLoad(commit, deduplicated_df, key_bucket(store, "sha256"))
        counts_df = load.fresh.drop("content")
        existing_df = load.stored("archives", like=counts_df)
        new_df = checkpoint(
            inspect_archives(load.fresh.join(existing_df, "sha256", "left_anti"))
        )
        rejected_df = new_df.filter("NOT usable").select(
            "sha256", describe_archive_errors(), "content"
        )
        run_concurrently(
            store.spark,
            [
                lambda: write_member_tables(
                    new_df.filter("usable"), "sha256", commit.append
                ),
                lambda: commit.append(
                    "quarantine", rejected_df.toDF("sha256", "reason", "content")
                ),
                lambda: load.rewrite(
                    "archives",
                    _merge_archive_entries(
                        existing_df, counts_df, _summarize_inspections(new_df)
                    ),
                ),
            ],
        )

    content_expr = "coalesce(content, X'') AS content"
    return StreamProcessor(
        downloads_df.filter(SUCCEEDED).selectExpr(content_expr, "fetched_at"),
        store,
        process_batch,
    )


@job
def stream_latest_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    marker: str = EXPORT_MARKER,
) -> DataFrame:
    """Keep each publisher's latest export link up to date as page captures arrive."""
    store = Store.open(spark, output_dir, "stream_latest_export")
    pages_df = replay(store, data_dir, "archive_pages")
    return (
        stream_pages(pages_df, store, marker)
        .drain()
        .read("publishers")
        .filter("url IS NOT NULL")
    )


@job
def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming archives: validate each distinct archive once, then store or quarantine it."""
    store = Store.open(spark, output_dir, "stream_archive_ingest")
    downloads_df = replay(store, data_dir, "archive_downloads")
    return stream_downloads(downloads_df, store).drain().read("archives")
