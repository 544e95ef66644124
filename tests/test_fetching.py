"""Test what the HTTP fetch jobs send, store and export. No test opens a network connection."""

from __future__ import annotations

import io
import json
import socket
import time
from dataclasses import replace
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from countyloom.plans.archives.downloads import (
    archive_download,
    land_archives,
    live_download_source,
)
from countyloom.plans.places.search import place_search_fetch
from countyloom.sinks.store import Store
from countyloom.sources.http import HttpClient
from tests.made_up import START, call, export_url, write_tables
from tests.support import assert_same_rows, read_csv_folder, collect_rows

# Dummy API key for these tests.
API_KEY = "FAKE/SECRET"


@pytest.fixture
def journal(tmp_path):
    path = tmp_path / "requests.jsonl"
    path.touch()
    return path


def read_sent_requests(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def make_fake_urlopen(log_path):
    """Return a fake `urlopen` that logs each request and responds or raises based on its URL."""

    def fake_urlopen(request, timeout):
        url = getattr(request, "full_url", request)
        headers = getattr(request, "headers", {})
        params = dict(parse_qsl(urlsplit(url).query))
        log_entry = {
            "at": time.time(),
            "url": url,
            "params": params,
            "headers": headers,
        }
        with log_path.open("a") as log_file:
            log_file.write(json.dumps(log_entry) + "\n")
        errors = {
            "refused": HTTPError(url, 500, "refused", {}, io.BytesIO(url.encode())),
            "loop": HTTPError(url, 302, "loop", {}, io.BytesIO()),
            "no host": URLError(socket.gaierror("unknown host")),
            "no connection": URLError(TimeoutError("timed out")),
            "no reply": TimeoutError("timed out"),
        }
        if error := errors.get("refused" if "2025-06" in url else params.get("query")):
            raise error
        hits = [{"place_id": place_id} for place_id in "aabcdef"]
        body = json.dumps({"status": "OK", "results": hits, "result": params})
        return addinfourl(
            io.BytesIO(b"<html>" if "markup" in url else body.encode()), {}, url, 200
        )

    return fake_urlopen


def queries(*query_texts, **overrides):
    return [
        {
            "query_id": query_id,
            "runner_id": 1,
            "submitted_at": START,
            "query_text": text,
        }
        | overrides
        for query_id, text in enumerate(query_texts)
    ]


def read_published_csv(spark, output_dir):
    (folder,) = Store(spark, output_dir).folders("csv").values()
    return read_csv_folder(folder)


def test_interrupted_download_keeps_committed_batches(spark, tmp_path, journal):
    links_df = spark.range(12).selectExpr("'https://a.example/' || id AS url")
    download_source = live_download_source(
        HttpClient(requests_per_second=1_000, open_url=make_fake_urlopen(journal))
    )

    def fail_after_first_batch(requests_df):
        if read_sent_requests(journal):
            raise OSError("stopped")
        return download_source(requests_df)

    with pytest.raises(OSError, match="stopped"):
        land_archives(
            Store(spark, tmp_path / "out"),
            links_df,
            fail_after_first_batch,
            per_commit=6,
        )
    assert 0 < len(read_sent_requests(journal)) < 12
    manifest_df = land_archives(
        Store(spark, tmp_path / "out"), links_df, download_source, per_commit=6
    )
    assert (
        manifest_df.filter("outcome = 'OK'").count()
        == len(read_sent_requests(journal))
        == 12
    )


def test_rate_limit_applies_across_tasks(spark, journal):
    client = HttpClient(
        requests_per_second=20, connections=2, open_url=make_fake_urlopen(journal)
    )
    client.send(
        spark.range(22).selectExpr("'https://a.example/' || id AS url"), "url"
    ).collect()
    timestamps = [request["at"] for request in read_sent_requests(journal)]
    assert len(timestamps) == 22 and max(timestamps) - min(timestamps) >= 0.95


def test_rejects_non_http_urls(spark, journal):
    links_df = spark.createDataFrame(
        [("file:///etc/hosts",), ("",), (None,)], "url string"
    )
    responses_df = HttpClient(open_url=make_fake_urlopen(journal)).send(links_df, "url")
    assert (
        collect_rows(responses_df.select("failure", "content"))
        == [("bad_request", None)] * 3
    )
    assert not read_sent_requests(journal)


def test_rerun_skips_successful_downloads(spark, tmp_path, journal):
    may_url = export_url("2025-05")
    june_url = export_url("2025-06")
    page = {"page_id": 1, "page_url": "p", "captured_at": START}
    input_dir = write_tables(
        tmp_path,
        archive_pages=[page | {"html": f"<a href={may_url}><a href={june_url}>"}],
    )
    client = HttpClient(open_url=make_fake_urlopen(journal))
    for _ in range(2):
        manifest_df = archive_download(spark, input_dir, str(tmp_path / "out"), client)
        assert_same_rows(
            manifest_df.select("url", "outcome"),
            [(may_url, "OK"), (june_url, "HTTP_ERROR")],
        )
    assert sorted(request["url"] for request in read_sent_requests(journal)) == [
        may_url,
        june_url,
        june_url,
    ]
