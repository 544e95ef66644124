"""Test the column functions against Python's built-in string, number and HTML handling."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countyloom.functions import geo, numbers, text, times
from countyloom.functions.anchors import anchor_hrefs
from countyloom.functions.json_bodies import parse_json_object

batch_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def texts(alphabet):
    return st.lists(st.text(alphabet, max_size=10), min_size=60, max_size=120)


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return df.select(column_fn("value")).toArrow().column(0).to_pylist()


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


@batch_settings
@given(texts("aB é'É-ßǆ1.\t  \x1c\u200b🔋"))
def test_trimming_and_title_case_match_python(spark, values):
    assert evaluate(spark, text.trim_space, values) == [
        value.strip() for value in values
    ]
    assert evaluate(spark, text.title_case, values) == [
        value.title() for value in values
    ]
    normalized = [" ".join(value.lower().split()) or None for value in values]
    assert evaluate(spark, text.fold_text, values) == normalized


@batch_settings
@given(texts("0019+- é"))
def test_zero_padding_matches_python(spark, values):
    padded = evaluate(spark, lambda code: text.zero_pad(code, 5), values)
    assert padded == [value.zfill(5) for value in values]


@batch_settings
@given(texts("<<>a\n$1\\"))
def test_tag_stripping_matches_simple_regex(spark, values):
    stripped = [re.sub("<[^>]*>", "", value) for value in values]
    assert evaluate(spark, text.strip_tags, values) == stripped


@batch_settings
@given(texts("01799..e+- "))
def test_number_parsing_matches_exact_arithmetic(spark, values):
    def parse_float(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    def truncate_to_int64(value):
        in_range = parse_float(value) is not None and abs(parse_float(value)) < 2**63
        return int(Decimal(value)) if in_range else None

    assert evaluate(spark, numbers.plain_number, values) == list(
        map(parse_float, values)
    )
    assert evaluate(spark, numbers.whole_number, values) == list(
        map(truncate_to_int64, values)
    )


def test_clean_text(spark):
    cases = {
        "<p>a &amp; b</p><p>c</p>": "a &amp; bc",
        "a < b": "a < b",
        "<b> nan </b>": "",
        "finance": "finance",
        "N/A": "",
        " N/A": "N/A",
        None: "",
    }
    assert_cases(spark, text.clean_text, cases)


def test_whole_number_is_exact_at_int64_boundaries(spark):
    cases = {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
        "7\n": 7,
        "٧": None,
    }
    assert_cases(spark, numbers.whole_number, cases)


def test_budget_parsing_and_formatting(spark):
    number_cases = {
        "1e3": 1e3,
        "<p>7</p>": 7,
        "$5,000": 0,
        "5d": 0,
        "0x1p3": 0,
        "inf": 0,
        "1e999": 0,
    }
    assert_cases(spark, numbers.number_or_zero, number_cases)
    money_cases = {
        "$4.1 Million": 4_100_000,
        "1,234.5": 1234.5,
        "12,34": None,
        "$5 per year": None,
    }
    assert_cases(spark, numbers.money_amount, money_cases)
    format_cases = {
        4.0: "4",
        0.0005: "0.0005",
        -106.123456: "-106.123456",
        1e7: "10000000",
        None: None,
    }
    assert_cases(spark, numbers.number_text, format_cases, "double")


def test_phone_key_address_state_and_key_redaction(spark):
    # The phone numbers, addresses and API keys are dummy test data.
    assert_cases(
        spark,
        text.phone_key,
        {"(100) 555-0101": "1005550101", "+1 100 555 0101": None, "": None},
    )
    assert_cases(
        spark,
        text.address_state,
        {"1 St, Tor,  KESK , 2": "kesk", "a, b": None, "a,,b": None},
    )
    redaction_cases = {
        "?key=FAKE&a=1 key=F2 end key=": "?key=REDACTED&a=1 key=REDACTED end key=REDACTED"
    }
    assert_cases(spark, text.redact_keys, redaction_cases)


def test_anchor_hrefs(spark):
    cases = {
        "<A HREF='x'><a href=y/z><a\nhref = \" s \"><a href><a href=''>": [
            "x",
            "y/z",
            " s ",
            "",
            "",
        ],
        '<a title="1 > 0 href=no" href="x" href="second">': ["x"],
        '<a name=z><area href=x><abbr href=x><a data-href=x hreflang=y><link href="x">': [],
        "<!-- <a href=a> --><SCRIPT>'<a href=b>'</SCRIPT ><style><a href=c></style><a href=d>": [
            "d"
        ],
        '<img alt="<a href=x>"><p title="<!--">1 < 2 <a href=y>': ["y"],
        "<a href=x><!-- never closed <a href=y>": ["x"],
        '<a href="never closed><a href=y>': [],
        "<a href='a&amp;amp;b&lt;&#233;&#xE9;&#X1F50B;&eacute;'>": ["a&amp;b<éé🔋é"],
        "<a href='?a&copy=1&copy;&copy &nosuch;&#;&'>": ["?a&copy=1©© &nosuch;&#;&"],
        "<a href='&#0;&#xD800;&#99999999999;&#150;&#xFEFF;&#65'>": [
            "\ufffd\ufffd\ufffd–\ufeffA"
        ],
        "": [],
        None: None,
    }
    assert_cases(spark, anchor_hrefs, cases)


@pytest.mark.parametrize("piece", ["<", "<a ", "<a x='", "<!--", "<script ", "<a b=c "])
def test_pathological_html_parses_in_linear_time(spark, piece):
    html = piece * 200_000
    assert evaluate(spark, anchor_hrefs, [html]) == [[]]
    assert evaluate(spark, text.strip_tags, [html]) == [html]


def test_json_parsing_requires_single_well_formed_object(spark):
    def parse_status(body):
        return parse_json_object(body, "status: string")

    malformed = [
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        "{} x",
        "{}]",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += ['{"a": 1,}', '{"a": "\n"}', '{"a": "\\q"}', '{"status": "OK"', None]
    assert evaluate(spark, parse_status, malformed) == [None] * len(malformed)
    well_formed = [' {"status": "\\u004fK"}\n', '{"status": 1, "status": "OK"}']
    assert [
        parsed["status"] for parsed in evaluate(spark, parse_status, well_formed)
    ] == ["OK", "OK"]


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    schema = "rating: double, hits: array<struct<id: string>>, name: string"
    body = '{"rating": {"a": [1]}, "hits": [1, {"id": "x"}], "name": "kept"}'
    (parsed,) = evaluate(spark, lambda value: parse_json_object(value, schema), [body])
    assert (parsed["rating"], parsed["hits"], parsed["name"]) == (
        None,
        [None, {"id": "x"}],
        "kept",
    )


def test_time_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert evaluate(spark, times.epoch_micros, timestamps, "timestamp_ntz") == micros
    buckets = evaluate(
        spark, lambda ts: times.time_bucket(ts, times.HOUR), timestamps, "timestamp_ntz"
    )
    assert buckets == [value // times.HOUR for value in micros]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(spark, times.hour_start, timestamps, "timestamp_ntz") == hours


def test_great_circle_distances(spark):
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 0.0),
        (47.1, 8.0, 47.1, 8.0),
    ]
    df = spark.createDataFrame(point_pairs, ["a", "b", "c", "d"])
    distances = [
        row[0] for row in df.select(geo.haversine_distance_m(*df.columns)).collect()
    ]
    half_circumference = math.pi * geo.EARTH_RADIUS_M
    assert distances == pytest.approx([half_circumference / 180, half_circumference, 0])
