"""Test site boilerplate removal against a pure-Python line-counting reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from urllib.parse import urlsplit

from countyloom.llm.boilerplate import drop_boilerplate, host_of, visible_text
from countyloom.llm.jobs import site_boilerplate_removal
from countyloom.operators.joins import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.llm.made_up import with_colliding_columns
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, text string")
    return with_colliding_columns(pages)


def reference_remove_boilerplate(rows, max_share, min_pages):
    def extract_host(url):
        return (urlsplit(url or "").hostname or "").removeprefix("www.") or None

    def trim(line):
        return line.strip(" \t\r")

    pages = [
        (extract_host(url), text.split("\n") if text else []) for _, url, text in rows
    ]
    page_counts = Counter(site for site, _ in pages)
    line_counts = Counter(
        (site, line) for site, lines in pages for line in set(map(trim, lines))
    )
    boilerplate = {
        (site, line)
        for (site, line), count in line_counts.items()
        if site
        and line
        and count >= min_pages
        and count / page_counts[site] > max_share
    }
    for (page_id, _, text), (site, lines) in zip(rows, pages):
        content_lines = [
            line for line in lines if (site, trim(line)) not in boilerplate
        ]
        yield page_id, site, len(lines), len(lines) - len(
            content_lines
        ), text and "\n".join(content_lines)


def apply_to_cases(spark, column_fn, cases):
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    return dict(collect_rows(df.select("value", column_fn("value"))))


def test_extracts_normalized_host(spark):
    cases = {
        "HTTPS://user:word@WWW.Site.example.:8080/a//b?c#d": "site.example",
        "//m.site.example?x=a@b": "m.site.example",
        "http://[::1]:80/": "[::1]",
        "site.example/a//b": None,
        "": None,
        None: None,
    }
    assert apply_to_cases(spark, host_of, cases) == cases


def test_extracts_visible_text(spark):
    cases = {
        "<!DOCTYPE html><title>T</title><script>a='</p>'</script><P>a<b>b</b><BR>c": "T\nab\nc",
        "<ul>\n <li><a href='/'>x</a></li>\n <li>y</li></ul><!-- <p>no</p> -->": "x\ny",
        "1 < 2 &amp;lt; &copy; <picture>3</picture><style>open": "1 < 2 &lt; © 3",
        "<p>" * 100_000 + "<" * 100_000: "<" * 100_000,
        "": "",
        None: None,
    }
    assert apply_to_cases(spark, visible_text, cases) == cases


def test_max_share_is_applied_per_site(spark):
    small_site = [(n, "http://a.example/", f"Menu\nown {n}") for n in range(2)]
    large_site = [
        (n, "http://b.example/", "Menu\nMenu" if n < 4 else "") for n in range(2, 6)
    ]
    cleaned = drop_boilerplate(
        make_pages_df(spark, small_site + large_site), max_share=0.5, min_pages=2
    )
    texts = [
        text for _, text in sorted(collect_rows(cleaned.select("page_id", "text")))
    ]
    assert texts == ["own 0", "own 1", "Menu\nMenu", "Menu\nMenu", "", ""]


def test_edge_cases_on_skewed_site_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_BYTES[0], 0)
    configure(HOT_KEY_ROWS[0], 20)
    rng = random.Random(0)
    urls = [
        "http://hot.example/a",
        "https://www.hot.example",
        "http://cold.example",
        "x",
        None,
    ]

    def generate_line():
        return rng.choice(["", " ", "\t"]) + "é" * int(rng.expovariate(0.2)) + "\r"

    rows = [
        (n, rng.choice(urls), "\n".join(generate_line() for _ in range(6)))
        for n in range(200)
    ]
    large_page = (7, "http://huge.example", "\n".join(map(str, range(50_000))))
    rows += [
        (None, urls[0], None),
        (1, urls[0], ""),
        (None, None, None),
        rows[0],
        large_page,
        large_page,
        large_page,
    ]
    assert_same_rows(
        drop_boilerplate(make_pages_df(spark, rows), 0.3),
        reference_remove_boilerplate(rows, 0.3, 3),
    )


def test_empty_input(spark):
    assert drop_boilerplate(make_pages_df(spark, [])).isEmpty()


def test_job_matches_reference_without_python_udfs(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    texts = collect_rows(pages.select("page_id", "url", visible_text("html")))
    expected = list(reference_remove_boilerplate(texts, 0.01, 3))
    assert any(row[3] for row in expected)
    cleaned = site_boilerplate_removal(spark, sample_dir)
    assert_same_rows(cleaned, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cleaned))
