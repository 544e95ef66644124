"""Small synthetic input tables covering ties, hot keys, nulls and malformed data.

All names, addresses, phone numbers and API keys here are fictitious, and the malformed files and
response bodies are intentional.
"""

from __future__ import annotations

import csv
import io
import json
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countyloom.sources.tables import EXPORT_TABLES, SCHEMAS, ExportTable, table_path

# Just before a daylight saving transition that skips an hour in the tests' time zone.
START = datetime(2025, 3, 9, 1, 58)

STATE_IDS = [
    *["21"] * 10,
    *[
        "1",
        "2",
        "3",
        "03",
        "+3",
        "3.9",
        " 4\t",
        "4e0",
        "40e-1",
        ".5",
        "-0.5",
        "-1",
        "7.",
    ],
    *["x", "inf", "NaN", "5d", "0x1F", "1e30", "3,4", "", None],
]
TEXTS = [
    *[
        "plain",
        "<p>a &amp; b</p>\n<p>c</p>",
        "x < 5 and y > 2",
        "a < b",
        "<b> nan </b>",
        "finance",
    ],
    *[
        "\u00a0padded\u2003",
        "\x1ctab\t",
        'say "hi", \\',
        "two\r\nlines",
        "=1+1",
        "bell\x07 🔋",
    ],
    *["02134", "N/A", " N/A", "nan", "Not Specified", "<br>", "", None],
]
COUNTIES = [
    *[
        "o'dral",
        "O'DRAL",
        " O'Drall ",
        "odral",
        "mcVELL",
        "Mcvel",
        "tor's",
        "saint-émile",
    ],
    *["SAINT-EMILE", "a", "ab", "de la 2nd", " ", "null", None],
]
STATES = ["VELMIA", "velmia ", "Velmia", "north kesk", "Kesk", "\t", "NA", None]
FIPS = [
    "1001",
    "01001",
    " 1003\t",
    "21005",
    "21007",
    "123456",
    "-12",
    "0",
    " ",
    "1e3",
    "n/a",
    None,
]
BUDGETS = [
    *[
        "1000",
        "1e3",
        " 250000.50 ",
        "<p>70</p>",
        "-5",
        "0",
        "-0",
        "$5,000",
        "$4.1 MILLION",
        "$0",
    ],
    *[
        "2 thousand",
        "12,34",
        "1234,567",
        "$5,000 per year",
        "5d",
        "inf",
        "Varies",
        "nan",
        None,
    ],
]
OFFICES = [
    *[
        "Velmia Energy Office",
        "VELMIA ENERGY OFFICE",
        "Velmía Energy Ofice",
        "Kesk Energy Office",
    ],
    *["<i>Kesk</i> Enrgy Office", "Kusk Energy Offices", "ab", "b", "xyz", "", None],
]
PHONES = [
    "(100) 555-0101",
    "100.555.0101",
    "100 555 0102",
    "+1 100 555 0103",
    "555-0104",
    "",
    None,
]
VALUES_BY_COLUMN = {
    "state_id": STATE_IDS,
    "code": [
        *(f"P{number}" for number in range(25)),
        "p1",
        " P1",
        "NULL",
        "Not Specified",
        None,
    ],
    "budget": BUDGETS,
    "administrator": OFFICES,
    "organization_name": OFFICES,
    "phone": [*PHONES, *(f"100-555-02{number:02d}" for number in range(8))],
    "last_name": ["Dral", "DRAL ", "Vell", "Tor", "", None],
    "email": [
        *(f"p{number}@post.example" for number in range(90)),
        "P1@POST.example",
        "none",
        None,
    ],
}


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a folder; omitted tables are empty and missing values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def csv_bytes(
    header: Sequence[str], records: Iterable[Sequence[str | None]] = ()
) -> bytes:
    """Encode a header and records as a standard CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *records])
    return buffer.getvalue().encode()


def zip_bytes(
    members: Mapping[str, bytes | None], compression: int = zipfile.ZIP_STORED
) -> bytes:
    """Build a ZIP archive, skipping members whose content is `None`."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            if data is not None:
                archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def export_url(month: str, publisher: str = "one") -> str:
    """Return a publisher's export URL for the given month."""
    return f"https://{publisher}.files.example/fullexports/incdb-{month}.zip"


def call(call_id: int, body: object, seconds: float = 0, **columns: object) -> dict:
    """Build a search or details call log row, JSON-encoding the body unless it is text or null."""
    timestamp = START + timedelta(seconds=seconds)
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    timestamps = {"called_at": timestamp, "logged_at": timestamp}
    return (
        {"call_id": call_id, "runner_id": 1, "http_status": 200, "body": body_text}
        | timestamps
        | columns
    )


def found(call_id: int, place_id: str, seconds: float = 0, **result: object) -> dict:
    """Build a log row for a successful place details call."""
    return call(call_id, {"status": "OK", "result": result}, seconds, place_id=place_id)


def _make_record(rng: random.Random, table: ExportTable) -> dict:
    return {
        name: rng.choice(VALUES_BY_COLUMN.get(name, TEXTS)) for name in table.columns
    }


def make_valid_members(seed: int = 0) -> dict[str, bytes]:
    """Generate the three CSV members of a valid archive."""
    rng = random.Random(seed)
    return {
        table.member: csv_bytes(
            table.columns, (_make_record(rng, table).values() for _ in range(12))
        )
        for table in EXPORT_TABLES
    }


def _make_export_rows(
    rng: random.Random, table: ExportTable, months: Sequence[int]
) -> list[dict]:
    records = [_make_record(rng, table) for _ in range(45)]
    row_numbers = iter(rng.sample(range(-500, 5_000), 45 * len(months)))
    rows = []
    for month in months:
        for record in records:
            if rng.random() < 0.15:
                name = rng.choice(table.columns)
                record[name] = rng.choice(VALUES_BY_COLUMN.get(name, TEXTS))
            if rng.random() < 0.75:
                rows.append(
                    record
                    | {
                        "row_no": next(row_numbers),
                        "export_month": date(2025, month, 1),
                    }
                )
    return rows


def _make_county_rows(rng: random.Random, count: int) -> list[list[str | None]]:
    columns = (COUNTIES, STATE_IDS, STATES, FIPS, ["Yes", "no ", "0", "None", None])
    return [[rng.choice(values) for values in columns] for _ in range(count)]


def _make_malformed_files(valid_csv: bytes) -> list[bytes]:
    header, _, records = valid_csv.partition(b"\r\n")
    return [
        b"\xef\xbb\xbf" + valid_csv,
        b"\n\r\n" + header + b"\n\n" + records + b"\n",
        valid_csv + b"7,short",
        valid_csv + b'""\n  \n',
        valid_csv + b'7,"quoted"tail\n',
        valid_csv + b'7,"never closed\n',
        valid_csv + b"," * 12,
        valid_csv + b"7,caf\xe9\n",
        valid_csv + b'7,"' + b"long " * 40_000 + b'"\n',
        header,
        header.upper() + b"\n" + records,
        header.lower() + b",extra,extra\n" + records,
        b",".join(reversed(header.split(b","))) + b"\n" + records,
        header.rpartition(b",")[0] + b",other\n" + records,
        valid_csv.decode().encode("utf-16"),
        b"\n",
        b"",
    ]


def _make_archives() -> list[bytes | None]:
    members = make_valid_members()
    valid_zip = zip_bytes(members)
    variants = [
        zip_bytes(make_valid_members(seed) | {name: content})
        for name in ("program.csv", "contact.csv")
        for seed, content in enumerate([*_make_malformed_files(members[name]), None])
    ]
    nested = zip_bytes({f"export/{name}": content for name, content in members.items()})
    bad_checksum = valid_zip.replace(b"fundingsource", b"fundingsourcf")
    return [
        *variants,
        nested,
        bad_checksum,
        valid_zip[:-30],
        b"<html>Sign in</html>",
        b"",
        None,
        valid_zip,
    ]


def _make_pages(rng: random.Random, urls: Sequence[str]) -> list[dict]:
    anchor_templates = [
        '<a href="{}">x</a>',
        "<A class=dl\nHREF = '{}'>",
        "<a href={}>",
        '<a title="1 > 0" href="{}" href="second">',
        '<a href="{}?x=1&amp;y=&#50;">',
        '<a href="{} ">',
        '<!-- <a href="{}"> -->',
        "<script>'<a href=\"{}\">'</script>",
        '<area href="{}"><a data-href="no" name=top><a href>',
    ]
    invalid_urls = [
        export_url(month) for month in ("2025-13", "0000-01", "2025-6", "٢٠٢٥-01")
    ]
    pages = []
    for page_id in range(40):
        links = rng.choices([*urls, *invalid_urls], k=rng.randrange(12))
        html = "".join(rng.choice(anchor_templates).format(url) for url in links)
        pages.append(
            {
                "page_id": page_id,
                "page_url": f"https://{rng.choice('aaabcd')}.example/archives",
                "captured_at": START + timedelta(days=rng.randrange(4)),
                "html": html if rng.random() < 0.9 else None,
            }
        )
    return pages


def _make_downloads(rng: random.Random, urls: Sequence[str]) -> list[dict]:
    archives = _make_archives()
    outcomes = [{"http_status": rng.choice([200, 304, None])} for _ in archives * 2]
    outcomes[-12:] = [
        {"http_status": 404},
        {"http_status": 599},
        {"failure": "read_timeout"},
    ] * 4
    return [
        {
            "download_id": download_id,
            "url": rng.choice(urls[3:]),
            "fetched_at": START + timedelta(days=rng.randrange(3)),
            "content": content,
        }
        | outcome
        for download_id, (content, outcome) in enumerate(zip(archives * 2, outcomes))
    ]


def _make_queries(rng: random.Random) -> list[dict]:
    texts = [
        "cafes in Tor",
        " CAFES\u00a0in  tor\n",
        "cafés in tor",
        "banks",
        "\t",
        "",
        None,
    ]
    locations = [
        "47.1,-106.5",
        " 47.1 , -1.065e2 ",
        "0,180",
        "91,0",
        "1,2,3",
        "x,1",
        "",
        None,
    ]
    return [
        {
            "query_id": query_id,
            "runner_id": rng.choice([1, 1, 2, 3]),
            "submitted_at": START + timedelta(minutes=10 * rng.randrange(170)),
            "query_text": rng.choice(texts),
            "search_params": rng.choice(
                [
                    None,
                    {
                        "query": rng.choice(["other", "", None]),
                        "key": "FAKE",
                        "Key": "kept",
                    },
                    {"location": rng.choice(locations)},
                    {
                        "location": "47.1,-106.5",
                        "radius": rng.choice(["150", "0", "-1", "far"]),
                    },
                ]
            ),
            "field_mask": rng.choice(["name", "", None]),
            "details_params": rng.choice(
                [None, {}, {"fields": None}, {"language": "de"}]
            ),
        }
        for query_id in range(-5, 115)
    ]


def _make_place_result(
    rng: random.Random, place_id: str, place_ids: Sequence[str]
) -> dict:
    lat, lng = rng.choice(
        [(47.1, -106.5)] * 3 + [(0.0, 179.998), (0.0, -180.0), (89.998, 10.0)]
    )
    jitter = rng.choice([0, 0.003, 0.003])
    location = {"lat": lat + rng.random() * jitter, "lng": lng + rng.random() * jitter}
    statuses = ["OPERATIONAL"] * 4 + [
        "CLOSED_TEMPORARILY",
        "CLOSED_PERMANENTLY",
        "",
        None,
    ]
    fields = {
        "place_id": place_id if rng.random() < 0.75 else rng.choice(place_ids[:12]),
        "name": rng.choice(
            [f"Shop {place_id}", 'The "Tor" Café', ' the  "tor" café', "", None]
        ),
        "formatted_address": rng.choice(
            [
                "1 Main St, Tor, Velmia, 01001",
                "Tor,\u00a0KESK ,2",
                "Tor, Velmia",
                "a, ,b",
                None,
            ]
        ),
        "formatted_phone_number": rng.choice(VALUES_BY_COLUMN["phone"] + [None] * 20),
        "website": rng.choice(
            ["https://tor.example/?key=public", " two\r\nlines\\", "", None]
        ),
        "rating": rng.choice([4, 4.5, 3.25, 0.0005, None]),
        "user_ratings_total": rng.choice([0, 9, 10, 10, 250, None]),
        "business_status": rng.choice(statuses),
        "types": rng.choice(
            [["cafe", "food", "cafe"], ["cafe"], ["bank"], [None, "x"], [], None]
        ),
        "geometry": rng.choice(
            [{"location": location}] * 6 + [{"location": {"lat": 1}}, {}]
        ),
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _log(rng: random.Random, requests: Sequence[tuple[dict, dict]]) -> list[dict]:
    error_cases = [
        *(
            {"failure": kind}
            for kind in ("connect_timeout", "dns_failure", "read_timeout", "odd")
        ),
        {
            "failure": "connection_reset",
            "error_text": "reset for /s?key=FAKE-1&a=b or key=F2 again",
        },
        {"http_status": 429, "error_text": "HTTP 429 for /s?key=FAKE-1"},
        *(
            {"body": text}
            for text in (None, "", "<html>", '{"status": "OK"', "[]", "null", "{}")
        ),
        *(
            {"body": text}
            for text in ('{"status": "OK"} x', '[{"status": "OK"}]', "{'status': 1}")
        ),
        {"body": '{"status": "OK", "results": [], "result": null}'},
        {"body": '{"status": "OK", "results": [null], "result": {}}'},
        {"body": '{"status": "OK", "results": "none", "result": []}'},
        {"body": '{"status": "ok", "error": "wrong case"}'},
        {"body": '{"status": "ZERO_RESULTS", "error_message": "ignored"}'},
        {"body": '{"status": "NOT_FOUND"}'},
        {
            "body": '{"status": "OVER_QUERY_LIMIT", "error_message": "spent: key=FAKE-1"}'
        },
    ]
    rows = []
    for call_id, (key_columns, payload) in enumerate(requests):
        hour = rng.choice([0, 0, 0, 1, 2, 4, 5, 900])
        row = call(
            call_id,
            {"status": "OK"} | payload,
            seconds=3_600 * hour + rng.choice([0, 0.25, 1, 30, 60, 60.000001, 90, 121]),
            runner_id=rng.choice([1, 1, 1, 2, 3]),
            elapsed_ms=rng.choice([0, 150, 900, 29_900, None]),
            **key_columns,
        )
        row["logged_at"] += timedelta(hours=rng.choice([0, 0, 2_000]))
        if rng.random() < (0.9 if hour in (1, 2, 5) else 0.1):
            row |= rng.choice(error_cases)
        rows += [row] * rng.choice([1, 1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    months = [
        f"{year}-{month:02d}" for year in (2024, 2025) for month in (1, 2, 4, 5, 11)
    ]
    urls = [
        export_url(month + suffix)
        for month in months
        for suffix in ("", "_full", "&amp;b")
    ]
    place_ids = [*(f"id{number}" for number in range(110)), "ID1", "é🔋", ""]
    skewed_ids = place_ids + ["id0"] * 50

    def make_search_result() -> dict:
        return {
            "place_id": rng.choice([*skewed_ids, "uncalled", None]),
            "name": rng.choice(TEXTS),
        }

    search_requests = [
        (
            {"query_id": rng.randrange(-5, 125)},
            {"results": [make_search_result() for _ in range(size)]},
        )
        for size in rng.choices([1, 2, 5, 8], k=220)
    ]
    details_requests = [
        (
            {"place_id": place_id},
            {"result": _make_place_result(rng, place_id, place_ids)},
        )
        for place_id in rng.choices(skewed_ids, k=600)
    ]
    lookup_columns = ("row_no", "county", "state_id", "state", "fips", "is_appalachian")
    row_numbers = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 298)]
    lookup_csv = csv_bytes(
        ["COUNTY", "State ID", "STATE", "FIPS", "Is_Appalachian"],
        _make_county_rows(rng, 15),
    )
    months_by_table = {
        "programs": (1, 2, 4, 5, 6),
        "state_info": (3,),
        "contacts": (2, 4, 5),
    }
    return {
        "archive_pages": _make_pages(rng, urls),
        "archive_downloads": _make_downloads(
            rng, [url.replace("&amp;", "&") for url in urls]
        ),
        "lookup_files": [
            {
                "file_id": file_id,
                "file_path": f"lists/{file_id}.csv",
                "content": content,
            }
            for file_id, content in enumerate(
                [lookup_csv, *_make_malformed_files(lookup_csv), None]
            )
        ],
        "county_lookup": [
            dict(zip(lookup_columns, [row_no, *cells]))
            for row_no, cells in zip(row_numbers, _make_county_rows(rng, 300))
        ],
        **{
            t.landed_as: _make_export_rows(rng, t, months_by_table[t.landed_as])
            for t in EXPORT_TABLES
        },
        "place_queries": _make_queries(rng),
        "search_calls": _log(rng, search_requests),
        "details_calls": _log(rng, details_requests),
        "match_reviews": [
            {
                "review_id": review_id,
                "query_id": rng.randrange(-5, 115),
                "place_id": "id0",
                "relevant": rng.choice([0, 1, 2, None]),
            }
            for review_id in range(250)
        ],
    }
