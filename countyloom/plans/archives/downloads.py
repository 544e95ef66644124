"""Download export archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, lit, sha2

from countyloom.catalog import job
from countyloom.plans.archives.links import EXPORT_MARKER, list_exports
from countyloom.sinks.store import Store
from countyloom.sources.csv_content import read_files
from countyloom.sources.http import (
    IS_HTTP_ERROR,
    SUCCEEDED,
    HttpClient,
    Source,
    fetch_missing,
    make_replay_source,
)
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import checkpoint

# Approximate commit batch size, which limits the downloads lost if a live run is interrupted.
LIVE_DOWNLOADS_PER_COMMIT = 100


def capture_pages(spark: SparkSession, location: str, client: HttpClient) -> DataFrame:
    """Load a download page from a URL, or saved pages from a path, as `archive_pages` rows.

    A page that renders its links with JavaScript must be saved from a browser first.
    """
    if location.startswith(("http://", "https://")):
        pages = client.send(spark.range(1).select(lit(location).alias("url")), "url")
        pages = pages.selectExpr("url", f"IF({SUCCEEDED}, content, NULL)")
    else:
        pages = read_files(spark, location)
    return checkpoint(
        pages.toDF("page_url", "content").selectExpr(
            "xxhash64(page_url) AS page_id",
            "page_url",
            "convert_timezone('UTC', localtimestamp()) AS captured_at",
            "make_valid_utf8(string(content)) AS html",
        )
    )


def live_download_source(client: HttpClient) -> Source:
    """Create a source that downloads each `url` into the `archive_downloads` schema."""

    def fetch_archives(links: DataFrame) -> DataFrame:
        return client.send(links, "url").selectExpr(
            "url",
            "xxhash64(url, called_at) AS download_id",
            "called_at AS fetched_at",
            "http_status",
            "failure",
            "content",
        )

    return fetch_archives


def open_download_source(
    spark: SparkSession, data_dir: str, client: HttpClient | None
) -> Source:
    """Return a live source if `client` is set, else one that replays each URL's latest download."""
    if client:
        return live_download_source(client)
    download_log = read_table(spark, data_dir, "archive_downloads")
    return make_replay_source(download_log, "url", ["fetched_at", "download_id"])


def download(links: DataFrame, source: Source) -> DataFrame:
    """Fetch each distinct `url` and return it with its response, if any, and an `outcome`."""
    outcome = f"""CASE WHEN download_id IS NULL THEN 'NOT_RECORDED'
        WHEN failure IS NOT NULL THEN 'TRANSPORT_ERROR'
        WHEN {IS_HTTP_ERROR} THEN 'HTTP_ERROR' ELSE 'OK' END"""
    return links.join(source(links), "url", "left").selectExpr(
        "*", f"{outcome} AS outcome"
    )


def land_archives(
    store: Store, links: DataFrame, source: Source, per_commit: int | None = None
) -> DataFrame:
    """Fetch the links missing from `downloads` and return the `manifest` of all outcomes.

    Archives are hashed on write and committed in batches of about `per_commit`. A failed download
    is recorded without content and retried on the next run.
    """
    content = expr("IF(outcome = 'OK', coalesce(content, X''), NULL)")
    metadata = {
        "size_bytes": length("content").cast("long"),
        "sha256": sha2("content", 256),
    }
    downloads = fetch_missing(
        store,
        "downloads",
        checkpoint(links),
        "url",
        lambda batch: download(batch, source)
        .withColumn("content", content)
        .withColumns(metadata),
        per_commit,
        settled=lambda stored: stored.filter("outcome = 'OK'"),
    )
    manifest = downloads.select(
        "url", "outcome", "download_id", "http_status", *metadata
    )
    return store.replace("manifest", manifest)


@job
def archive_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: HttpClient | None = None,
    marker: str = EXPORT_MARKER,
) -> DataFrame:
    """Download each distinct export link on the captured pages and report its outcome.

    Without a `client`, recorded downloads are replayed.
    """
    pages = read_for_parsing(spark, data_dir, "archive_pages")
    links = list_exports(pages, marker).select("url").distinct()
    store = Store.open(spark, output_dir, "archive_download")
    per_commit = LIVE_DOWNLOADS_PER_COMMIT if client else None
    return land_archives(
        store, links, open_download_source(spark, data_dir, client), per_commit
    )
