"""Extract links from captured download pages. Parsing is row-level and needs no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    exists,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_substr,
    size,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from countyloom.catalog import job
from countyloom.functions.anchors import anchor_hrefs
from countyloom.functions.columns import ColumnOrName
from countyloom.operators.joins import lookup_join
from countyloom.operators.ordered import with_running_values
from countyloom.sources.tables import read_for_parsing
from countyloom.workspace import checkpoint

# An export link contains the marker and ends with the suffix. Its file name has the month after a
# six-character prefix, as in `incdb-2025-06.zip`.
EXPORT_MARKER = "files.example/fullexports/incdb-"
EXPORT_SUFFIX = ".zip"
_MONTH_START, _MONTH_LENGTH = 7, 7
_MONTH_PATTERN = r"^(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z"


def parse_link_month(href: ColumnOrName) -> Column:
    """Return the first day of the month in a link's file name, or null if missing or invalid."""
    month_text = substring(substring_index(href, "/", -1), _MONTH_START, _MONTH_LENGTH)
    return regexp_substr(month_text, lit(_MONTH_PATTERN)).cast("date")


def extract_export_links(html: ColumnOrName, marker: str = EXPORT_MARKER) -> Column:
    """Return a page's distinct export links as `(url, export_month)` structs, in document order."""
    archive_hrefs = F.filter(
        anchor_hrefs(html),
        lambda href: href.contains(marker) & href.endswith(EXPORT_SUFFIX),
    )
    links = transform(
        array_distinct(archive_hrefs),
        lambda href: struct(
            href.alias("url"), parse_link_month(href).alias("export_month")
        ),
    )
    return F.filter(links, lambda link: isnotnull(link["export_month"]))


def newest_link(html: ColumnOrName, marker: str = EXPORT_MARKER) -> Column:
    """Return a page's latest export link, or null if it has none. Ties go to the first link."""

    def pick_latest(acc: Column, link: Column) -> Column:
        return when(acc["export_month"] >= link["export_month"], acc).otherwise(link)

    null_link = expr("CAST(NULL AS struct<url: string, export_month: date>)")
    return aggregate(extract_export_links(html, marker), null_link, pick_latest)


def latest_link_per_page(pages: DataFrame, marker: str = EXPORT_MARKER) -> DataFrame:
    """Return `(page_id, page_url, url, export_month)` for each page's latest export, if any."""
    latest_link_array = array_compact(array(newest_link("html", marker)))
    return pages.select("page_id", "page_url", inline(latest_link_array))


def list_exports(pages: DataFrame, marker: str = EXPORT_MARKER) -> DataFrame:
    """Return one row per page capture and distinct export link."""
    links = inline(extract_export_links("html", marker))
    return pages.select("page_id", "page_url", "captured_at", links)


def capture_outcome(html: ColumnOrName, marker: str = EXPORT_MARKER) -> Column:
    """Return `FOUND` if a page has an export link, else the status of the first failed check."""

    def classify_capture(hrefs: Column) -> Column:
        marker_hrefs = F.filter(hrefs, lambda href: href.contains(marker))
        archive_hrefs = F.filter(
            marker_hrefs, lambda href: href.endswith(EXPORT_SUFFIX)
        )
        has_valid_link = exists(
            archive_hrefs, lambda href: isnotnull(parse_link_month(href))
        )
        return (
            when(isnull(html), "RENDER_FAILED")
            .when(size(hrefs) == 0, "NOT_RENDERED")
            .when(size(marker_hrefs) == 0, "NOTHING_LISTED")
            .when(has_valid_link, "FOUND")
            .otherwise("NO_VALID_LINK")
        )

    # Wrap the links in a single-element array so they are extracted once, not once per reference.
    return transform(array(anchor_hrefs(html)), classify_capture)[0]


@job
def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from each captured page, numbered in document order.

    HTML entities are decoded, but URLs are neither trimmed nor resolved. Anchors inside comments,
    scripts and styles are ignored.
    """
    pages = read_for_parsing(spark, data_dir, "archive_pages")
    links = pages.select("page_id", posexplode(anchor_hrefs("html")))
    return links.selectExpr("page_id", "pos + 1 AS link_no", "col AS href")


@job
def latest_export_link(
    spark: SparkSession, data_dir: str, marker: str = EXPORT_MARKER
) -> DataFrame:
    """Return the latest monthly export link for each captured page.

    An export link contains the marker, ends with `.zip` and has a valid month in its file name.
    Ties within a month go to the first link on the page.
    """
    return latest_link_per_page(
        read_for_parsing(spark, data_dir, "archive_pages"), marker
    )


@job
def export_link_catalog(
    spark: SparkSession, data_dir: str, marker: str = EXPORT_MARKER
) -> DataFrame:
    """List each publisher's exports, when they were seen, and whether they are still listed.

    Captures without export links are ignored, so a failed capture never marks an export as removed.
    """
    captured_links = list_exports(
        read_for_parsing(spark, data_dir, "archive_pages"), marker
    )
    links = checkpoint(
        captured_links.groupBy("page_url", "url", "export_month").agg(
            expr("count(*) AS captures"),
            expr("min(captured_at) AS first_seen"),
            expr("max(struct(captured_at, page_id)) AS last_capture"),
        )
    )
    publishers = links.groupBy("page_url").agg(
        expr("max(last_capture) AS newest_capture")
    )
    return lookup_join(links, publishers, ["page_url"]).selectExpr(
        *links.columns[:-1],
        "last_capture.captured_at AS last_seen",
        "last_capture = newest_capture AS still_listed",
    )


@job
def page_capture_outcomes(
    spark: SparkSession, data_dir: str, marker: str = EXPORT_MARKER
) -> DataFrame:
    """Classify each capture and report how long its page has been missing an export link.

    A capture has no HTML (`RENDER_FAILED`), no links (`NOT_RENDERED`), no links with the marker
    (`NOTHING_LISTED`), only invalid export links (`NO_VALID_LINK`), or a valid one (`FOUND`).
    `misses` counts the page's consecutive captures without an export link, including this one.
    """
    pages = read_for_parsing(spark, data_dir, "archive_pages")
    outcomes = checkpoint(
        pages.withColumn("outcome", capture_outcome("html", marker)).drop("html")
    )
    partition_by = ["page_url"]
    order_by = ["captured_at", "page_id"]
    numbered = checkpoint(
        with_running_values(
            outcomes, partition_by, order_by, {"place": "1"}, {"before": "outcome"}
        )
    )
    fill_exprs = {
        "found": "IF(outcome = 'FOUND', struct(page_id, place), NULL)",
        "since": "IF(follows_find, captured_at, NULL)",
    }
    numbered = numbered.withColumn(
        "follows_find", expr("coalesce(before = 'FOUND', true)")
    )
    return with_running_values(
        numbered, partition_by, order_by, previous=fill_exprs
    ).selectExpr(
        "page_id",
        "page_url",
        "outcome",
        "IF(outcome = 'FOUND', page_id, found.page_id) AS last_found_page_id",
        "IF(outcome = 'FOUND', 0, place - coalesce(found.place, 0)) AS misses",
        "IF(outcome = 'FOUND', NULL, IF(follows_find, captured_at, since)) AS missing_since",
    )
