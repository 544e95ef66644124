"""Test the page, archive and lookup file jobs against plain Python reference implementations."""

from __future__ import annotations

import random
import zipfile
from collections import defaultdict
from datetime import date
from hashlib import sha256

import pytest

from countyloom.plans.archives import contents, downloads, links
from countyloom.plans.county.lookup import (
    lookup_files_load,
    get_numbered_counties,
    read_county_list,
)
from countyloom.plans.county.master import STATE_COLUMNS
from countyloom.sinks.store import Store
from countyloom.sources.archives import extract_archive_records, inspect_archives
from countyloom.sources.tables import EXPORT_TABLES
from countyloom.streaming.archives import stream_archive_ingest, stream_latest_export
from tests import plain_python as plain
from tests.made_up import make_valid_members, zip_bytes
from tests.support import assert_same_rows, read_input_rows


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def publishers(data_dir):
    return group_rows(
        read_input_rows(data_dir, "archive_pages"), lambda page: page["page_url"]
    )


def recency(download):
    return download["fetched_at"], download["download_id"]


def test_page_links(spark, data_dir):
    expected = [
        (page["page_id"], link_no, href)
        for page in read_input_rows(data_dir, "archive_pages")
        for link_no, href in enumerate(plain.links(page["html"]), 1)
    ]
    assert_same_rows(links.page_links(spark, data_dir), expected)


def test_latest_export_link(spark, data_dir):
    expected = [
        (page["page_id"], page["page_url"], page["url"], page["export_month"])
        for page in plain.read_latest_links(data_dir)
    ]
    assert_same_rows(links.latest_export_link(spark, data_dir), expected)


def test_export_link_catalog(spark, data_dir):
    expected = []
    for publisher, pages in publishers(data_dir).items():
        pages.sort(key=lambda page: (page["captured_at"], page["page_id"]))
        captures = [
            (page["captured_at"], plain.extract_export_links(page["html"]))
            for page in pages
        ]
        captures = [capture for capture in captures if capture[1]]
        for url, month in {
            link for _, export_links in captures for link in export_links.items()
        }:
            seen_at = [
                captured_at
                for captured_at, export_links in captures
                if url in export_links
            ]
            still_listed = url in captures[-1][1]
            expected.append(
                (
                    publisher,
                    url,
                    month,
                    len(seen_at),
                    seen_at[0],
                    seen_at[-1],
                    still_listed,
                )
            )
    assert_same_rows(links.export_link_catalog(spark, data_dir), expected)


def test_page_capture_outcomes(spark, data_dir):
    def classify_capture(html):
        failure_checks = {
            "RENDER_FAILED": html is None,
            "NOT_RENDERED": not plain.links(html),
            "NOTHING_LISTED": not any(
                links.EXPORT_MARKER in url for url in plain.links(html)
            ),
            "NO_VALID_LINK": not plain.extract_export_links(html),
        }
        return next(filter(failure_checks.get, failure_checks), "FOUND")

    expected = []
    for publisher, pages in publishers(data_dir).items():
        last_found_id, failure_times = None, []
        for page in sorted(
            pages, key=lambda page: (page["captured_at"], page["page_id"])
        ):
            failure_times.append(page["captured_at"])
            if (outcome := classify_capture(page["html"])) == "FOUND":
                last_found_id, failure_times = page["page_id"], []
            streak = last_found_id, len(failure_times), min(failure_times, default=None)
            expected.append((page["page_id"], publisher, outcome, *streak))
    assert_same_rows(links.page_capture_outcomes(spark, data_dir), expected)


def test_stream_latest_export(spark, data_dir):
    captures = publishers(data_dir)
    expected = []
    for publisher, pages in group_rows(
        plain.read_latest_links(data_dir), lambda p: p["page_url"]
    ).items():
        latest_export = min(
            pages,
            key=lambda p: (
                date.max - p["export_month"],
                p["captured_at"],
                p["page_id"],
            ),
        )
        values = [
            latest_export[name]
            for name in ("export_month", "url", "page_id", "captured_at")
        ]
        expected.append((publisher, *values, len(captures[publisher])))
    assert_same_rows(stream_latest_export(spark, data_dir), expected)


def test_archive_download(spark, data_dir, tmp_path):
    attempts = group_rows(
        read_input_rows(data_dir, "archive_downloads"), lambda row: row["url"]
    )
    pages = read_input_rows(data_dir, "archive_pages")
    expected, expected_stored = [], []
    for url in {
        url for page in pages for url in plain.extract_export_links(page["html"])
    }:
        response = max(attempts[url], key=recency, default=None)
        response_fields = (
            (response["download_id"], response["http_status"])
            if response
            else (None, None)
        )
        content_metadata = (None, None)
        if plain.outcome(response) == "OK":
            content = response["content"] or b""
            content_metadata = (len(content), sha256(content).hexdigest())
            expected_stored.append((url, content))
        expected.append(
            (url, plain.outcome(response), *response_fields, *content_metadata)
        )

    for _ in range(2):
        assert_same_rows(
            downloads.archive_download(spark, data_dir, str(tmp_path)), expected
        )
        stored_df = (
            Store(spark, tmp_path).read("downloads").filter("content IS NOT NULL")
        )
        assert_same_rows(stored_df.select("url", "content"), expected_stored)


def test_archive_validation(spark, data_dir):
    expected = [
        (
            download["download_id"],
            member.table.member,
            member.status,
            None if member.records is None else len(member.records),
            download["usable"],
        )
        for download in plain.read_successful_downloads(data_dir)
        for member in download["members"]
    ]
    assert_same_rows(contents.archive_validation(spark, data_dir), expected)


def test_corrupt_archives_do_not_fail_the_batch(spark):
    # Deliberately corrupt each compressed archive by overwriting random bytes.
    rng, archives = random.Random(0), []
    members = dict.fromkeys(make_valid_members(), b"state_id\n1\n")
    for compression in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA):
        valid_zip = zip_bytes(members, compression)
        for _ in range(1_500):
            corrupt_zip = bytearray(valid_zip)
            for offset in rng.sample(range(len(valid_zip)), 3):
                corrupt_zip[offset] = rng.choice([0, 1, 255, rng.randrange(256)])
            archives.append((corrupt_zip,))
    inspected_df = inspect_archives(spark.createDataFrame(archives, "content binary"))
    record_count = (
        inspected_df.selectExpr("inline(files)").selectExpr("sum(records)").first()[0]
    )
    assert extract_archive_records(inspected_df).count() == record_count


def test_archive_extract(spark, data_dir, tmp_path):
    expected, skipped = [], []
    for download in plain.read_successful_downloads(data_dir):
        for table, status, _, records in download["members"]:
            if records is None:
                skipped.append((download["download_id"], table.member, status))
            for record_no, record in enumerate(records or (), 1):
                state_id, *cells = map(record.get, table.columns)
                expected.append(
                    (download["download_id"], table.name, record_no, state_id, cells)
                )
    assert_same_rows(contents.archive_extract(spark, data_dir, str(tmp_path)), expected)

    store = Store(spark, tmp_path)
    assert_same_rows(store.read("skipped_members").drop("detail"), skipped)
    for table in EXPORT_TABLES:
        table_rows = [
            (row[0], *row[2:4], *row[4]) for row in expected if row[1] == table.name
        ]
        assert store.read(table.name).columns == [
            "download_id",
            "record_no",
            *table.columns,
        ]
        assert_same_rows(store.read(table.name), table_rows)


def test_archive_state_profiles(spark, data_dir):
    def get_expected_value(column, first_records, state_key):
        if column.table not in first_records:
            return None if column.name == "Budget" else "Not Specified"
        cell = first_records[column.table].get(state_key, {}).get(column.cell)
        if column.name == "Budget":
            return float(plain.number(plain.clean(cell)) or 0)
        if column.cell in ("name", "code", "first_name", "last_name"):
            return cell or "Not Specified"
        return plain.clean(cell)

    expected = []
    for download in plain.read_successful_downloads(data_dir):
        first_records = {
            table: {
                plain.whole(record.get("state_id"), -1): record
                for record in reversed(records)
            }
            for table, status, _, records in download["members"]
            if download["usable"] and status == "OK"
        }
        for state_key in {key for records in first_records.values() for key in records}:
            profile = (
                get_expected_value(column, first_records, state_key)
                for column in STATE_COLUMNS
            )
            expected.append((download["download_id"], state_key, *profile))
    assert_same_rows(contents.archive_state_profiles(spark, data_dir), expected)


def test_archive_schema_drift(spark, data_dir):
    fetch_times_by_schema = defaultdict(list)
    for download in plain.read_successful_downloads(data_dir):
        for table, _, header, _ in download["members"]:
            if header is not None:
                fetch_times_by_schema[table, tuple(header)].append(
                    download["fetched_at"]
                )
    expected = []
    for (table, header), times in fetch_times_by_schema.items():
        column_lists = (
            header,
            sorted({*table.columns} - {*header}),
            sorted({*header} - {*table.columns}),
        )
        expected.append(
            (
                table.member,
                *map(",".join, column_lists),
                len(times),
                min(times),
                max(times),
            )
        )
    assert_same_rows(contents.archive_schema_drift(spark, data_dir), expected)


def test_publisher_month_coverage(spark, data_dir):
    successful_downloads = list(plain.read_successful_downloads(data_dir))
    expected = []
    for publisher, pages in publishers(data_dir).items():
        month_by_url = dict(
            link
            for page in pages
            for link in plain.extract_export_links(page["html"]).items()
        )
        month, last_usable = min(month_by_url.values(), default=date.max), (None, None)
        while month <= max(month_by_url.values(), default=date.min):
            month_downloads = [
                download
                for download in successful_downloads
                if month_by_url.get(download["url"]) == month
            ]
            status = "UNUSABLE" if month_downloads else "NOT_FETCHED"
            if month not in month_by_url.values():
                status = "UNLISTED"
            elif usable := [
                download for download in month_downloads if download["usable"]
            ]:
                status = "USABLE"
                last_usable = (month, max(usable, key=recency)["download_id"])
            expected.append((publisher, month, status, *last_usable))
            month = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    assert_same_rows(contents.publisher_month_coverage(spark, data_dir), expected)


def test_stream_archive_ingest(spark, data_dir, tmp_path):
    successful_downloads = plain.read_successful_downloads(data_dir)
    expected = []
    for digest, copies in group_rows(
        successful_downloads, lambda d: sha256(d["content"] or b"").digest()
    ).items():
        usable = copies[0]["usable"]
        counts = (
            len(member.records) if usable else 0 for member in copies[0]["members"]
        )
        expected.append(
            (digest.hex(), len(copies), min(map(recency, copies))[0], usable, *counts)
        )
    assert_same_rows(stream_archive_ingest(spark, data_dir, str(tmp_path)), expected)

    store = Store(spark, tmp_path)
    quarantined_df = store.read("quarantine").filter("reason != ''").select("sha256")
    assert_same_rows(quarantined_df, [row[:1] for row in expected if not row[3]])
    for count_index, table in enumerate(EXPORT_TABLES, 4):
        record_keys = [
            (row[0], i + 1) for row in expected for i in range(row[count_index])
        ]
        assert_same_rows(
            store.read(table.name).select("sha256", "record_no"), record_keys
        )


def test_lookup_files_load(spark, data_dir, tmp_path):
    def normalize_record(record):
        county, fips, state = map(record.get, ("COUNTY", "FIPS", "STATE"))
        return (
            county and county.strip().title(),
            plain.whole(record.get("State ID")),
            fips and fips.strip().zfill(5),
            state and state.strip().title(),
            record.get("Is_Appalachian"),
        )

    expected = []
    for file in read_input_rows(data_dir, "lookup_files"):
        if parsed := plain.read_csv(file["content"]):
            rows = map(normalize_record, parsed[1])
            valid_rows = [
                row for row in rows if row[1] is not None or "State ID" not in parsed[0]
            ]
            expected += [
                (file["file_id"], row_no, True, *row)
                for row_no, row in enumerate(valid_rows, 1)
            ]
        else:
            expected.append((file["file_id"], 0, False, *[None] * 5))
    assert_same_rows(lookup_files_load(spark, data_dir, str(tmp_path)), expected)
    quarantined_df = (
        Store(spark, tmp_path)
        .read("quarantine")
        .filter("reason != ''")
        .select("file_id")
    )
    assert_same_rows(quarantined_df, [row[:1] for row in expected if not row[2]])


def test_county_list_reads_csv_files_in_name_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        'FIPS,COUNTY,State ID\n1001,"o\'dral, east",7.0\n2,tor,x\n'
    )
    (tmp_path / "a.csv").write_text("State ID\n9\n")
    counties_df = get_numbered_counties(
        read_county_list(spark, str(tmp_path)).drop("state")
    )
    expected = [
        (1, None, 9, None, None, None),
        (2, "O'Dral, East", 7, "01001", None, None),
    ]
    assert_same_rows(counties_df.drop("row_no"), expected)

    (tmp_path / "c.csv").write_text('COUNTY\n"open')
    with pytest.raises(ValueError, match="c.csv: the file ends inside a quote"):
        read_county_list(spark, str(tmp_path))
