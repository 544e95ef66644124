"""Naive pure-Python reference parsers for pages, CSV files and archives, used to verify jobs."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from html.parser import HTMLParser
from typing import NamedTuple

from countyloom.functions.text import NULL_TOKENS
from countyloom.sources.tables import EXPORT_TABLES, ExportTable
from tests.support import read_input_rows

_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^,\r\n]*)(,|\r\n|\r|\n|\Z)')


class Member(NamedTuple):
    table: ExportTable
    status: str
    header: list[str] | None = None
    records: list[dict] | None = None


def links(html: str | None) -> list[str]:
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                hrefs.extend(
                    [value or "" for name, value in attrs if name == "href"][:1]
                )

    AnchorParser().feed(html or "")
    return hrefs


def extract_export_links(html: str | None) -> dict[str, date]:
    month_by_url = {}
    for url in links(html):
        match = re.fullmatch("([0-9]{4})-([0-9]{2})", url.split("/")[-1][6:13])
        if "files.example/fullexports/incdb-" in url and url.endswith(".zip") and match:
            if int(match[1]) >= 1 and 1 <= int(match[2]) <= 12:
                month_by_url[url] = date(int(match[1]), int(match[2]), 1)
    return month_by_url


def read_latest_links(data_dir: str) -> Iterator[dict]:
    for page in read_input_rows(data_dir, "archive_pages"):
        if month_by_url := extract_export_links(page["html"]):
            url = max(month_by_url, key=month_by_url.get)
            yield page | {"url": url, "export_month": month_by_url[url]}


def read_csv(content: bytes | None) -> tuple[list[str], list[dict]] | None:
    """Return the header and records of a CSV file, or `None` if it cannot be parsed."""
    try:
        text = (content or b"").decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    rows, row, offset = [], [], 0
    while offset < len(text) or row:
        if not (field := _FIELD.match(text, offset)):
            return None
        row.append((field[1] or "").replace('""', '"') + field[2])
        offset = field.end()
        if field[3] != ",":
            rows += [row] if row != [""] or field[1] is not None else []
            row = []
    if not rows or any(len(row) > len(rows[0]) for row in rows):
        return None
    values = (
        [None if cell in NULL_TOKENS else cell for cell in row] for row in rows[1:]
    )
    # Reverse the pairs so that duplicate column names resolve to the first occurrence.
    return rows[0], [dict(reversed(list(zip(rows[0], row)))) for row in values]


def _read_member(archive: zipfile.ZipFile, table: ExportTable) -> Member:
    if table.member not in archive.namelist():
        return Member(table, "ABSENT")
    try:
        parsed = read_csv(archive.read(table.member))
    except zipfile.BadZipFile:
        parsed = None
    if parsed is None:
        return Member(table, "UNREADABLE")
    missing_columns = set(table.columns) - set(parsed[0])
    status = (
        "NO_KEY"
        if "state_id" in missing_columns
        else "MISSING_COLUMN" if missing_columns else "OK"
    )
    return Member(table, status, *parsed)


def members(content: bytes | None) -> list[Member]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return [Member(table, "BAD_ZIP") for table in EXPORT_TABLES]
    return [_read_member(archive, table) for table in EXPORT_TABLES]


def outcome(download: dict | None) -> str:
    if download is None:
        return "NOT_RECORDED"
    if download["failure"] is not None:
        return "TRANSPORT_ERROR"
    return "HTTP_ERROR" if download["http_status"] in range(400, 600) else "OK"


def read_successful_downloads(data_dir: str) -> Iterator[dict]:
    for download in read_input_rows(data_dir, "archive_downloads"):
        if outcome(download) == "OK":
            archive_members = members(download["content"])
            is_usable = all(
                member.status in ("OK", "NO_KEY") for member in archive_members
            )
            yield download | {"members": archive_members, "usable": is_usable}


def number(text: str | None) -> Decimal | None:
    text = (text or "").strip()
    match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return Decimal(text) if match else None


def whole(text: str | None, default: int | None = None) -> int | None:
    value = number(text)
    return (
        int(value) if value is not None and -(2**63) <= int(value) < 2**63 else default
    )


def clean(text: str | None) -> str:
    stripped = re.sub("<[^>]*>", "", text or "").strip()
    return "" if stripped == "nan" else stripped
