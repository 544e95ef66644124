"""Remove boilerplate lines repeated across a host's pages, using only built-in Spark functions.

A line's share is the fraction of a host's pages that contain it. Menus and footers have a high
share on their own host even if they are rare in the corpus, while a widely quoted sentence has a
low share on every host. Only line hashes are shuffled, and they are partially aggregated before
the shuffle, so a host with most of the pages does not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from countyloom.functions.columns import ColumnOrName
from countyloom.llm.arrays import let, sorted_contains
from countyloom.operators.joins import lookup_join
from countyloom.workspace import stage

MAX_SHARE = 0.01
MIN_PAGES = 3

_HOST_PATTERN = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?(\[[^\]/]*+\]|[^/?#:\s]*+)"
)

# HTML elements that start a new line, and those whose content is not rendered.
_BLOCK_TAGS = """address article aside blockquote body br dd div dl dt figcaption figure footer form
    h[1-6] head header hr li main nav ol p pre section table td th title tr ul""".split()
_HIDDEN_TAGS = ("script", "style", "template")

# The most common entities. `&amp;` comes last to prevent double-decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "\N{COPYRIGHT SIGN}",
    "&middot;": "\N{MIDDLE DOT}",
    "&amp;": "&",
}


def host_of(url: ColumnOrName) -> Column:
    """Extract a URL's lowercase host, without the port or a leading `www.`; null if absent."""
    host = regexp_replace(
        lower(regexp_extract(url, _HOST_PATTERN, 1)), r"^www\.|\.$", ""
    )
    return nullif(host, lit(""))


def visible_text(html: ColumnOrName) -> Column:
    """Extract a page's visible text, with one line per block and no empty lines between blocks.

    An unclosed comment or script hides the rest of the page, as it does in a browser.
    """
    hidden_patterns = (rf"{tag}\b.*?(?:</{tag}\s*+>|\z)" for tag in _HIDDEN_TAGS)
    block_pattern = rf"/?(?:{'|'.join(_BLOCK_TAGS)})(?![\w-])"
    strip_pattern = "|".join(
        [r"!--.*?(?:-->|\z)", *hidden_patterns, rf"(?!{block_pattern})[/!?a-z][^<>]*+>"]
    )
    text = regexp_replace(html, f"(?is)<(?:{strip_pattern})", "")
    text = regexp_replace(
        text, r"</?[A-Za-z][^<>]*+>(?:\s++|</?[A-Za-z][^<>]*+>)*+", "\n"
    )
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return btrim(text, lit("\n"))


def _hash_line(line: Column) -> Column:
    """Hash a line after trimming whitespace, returning null for a blank line."""
    return let(
        btrim(line, lit(" \t\r")),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def _find_boilerplate(
    pages_with_host: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the sorted boilerplate line hashes for each `host` in a `boilerplate` column.

    A host's line shares sum to its mean number of lines per page, so the array size stays below
    that mean divided by `max_share`, regardless of the host's page count.
    """
    pages_with_host = pages_with_host.filter("host IS NOT NULL")
    page_counts = pages_with_host.groupBy("host").agg(count("*").alias("host_pages"))
    line_hashes = array_distinct(transform(_split_lines(col("text")), _hash_line))
    lines = pages_with_host.select(
        "host", explode_outer(line_hashes).alias("line")
    ).filter("line IS NOT NULL")
    frequent_lines = (
        lines.groupBy("host", "line").count().filter(col("count") >= min_pages)
    )
    return (
        lookup_join(frequent_lines, page_counts, ["host"], "inner", costly=True)
        .filter(col("count") / col("host_pages") > max_share)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove lines found on more than `max_share` of a host's pages and on at least `min_pages`.

    `pages` must have `page_id`, `url` and `text`. The result has `page_id`, `host`, `n_lines`,
    `n_dropped` and the remaining `text`, with line order preserved. Lines are trimmed for
    comparison and counted once per page. Lines with a share of exactly `max_share` are kept.

    Blank lines and pages without a host are left unchanged. Null text stays null. Null and empty
    texts have zero lines but still count toward their host's page total. Each input row is treated
    as one page and produces one output row, regardless of its id. Other columns are ignored.
    """
    if max_share <= 0:
        raise ValueError("max_share must be positive")
    pages_with_host = stage(
        pages.select("page_id", host_of("url").alias("host"), "text")
    )

    def filter_lines(boilerplate: Column) -> Column:
        return F.filter(
            "lines", lambda line: ~sorted_contains(boilerplate, _hash_line(line))
        )

    return (
        lookup_join(
            pages_with_host,
            _find_boilerplate(pages_with_host, max_share, min_pages),
            ["host"],
        )
        .withColumn("lines", _split_lines(col("text")))
        .withColumn("kept", let(coalesce("boilerplate", array()), filter_lines))
        .selectExpr(
            "page_id",
            "host",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(kept)) AS n_dropped",
            "IF(text IS NULL, NULL, array_join(kept, '\\n')) AS text",
        )
    )
