"""Tests for program version change detection and the columns it shuffles."""

from __future__ import annotations

import re
from datetime import date

from countyloom.plans.county.history import program_history
from tests.made_up import write_tables
from tests.support import assert_same_rows, get_physical_plan

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
TEXT_COLUMNS = ("summary", "websiteurl", "administrator", "fundingsource")
DEFAULTS = (-1, "Not Specified", 0.0)


def make_record(row_no, month, code, **fields):
    return {"row_no": row_no, "export_month": month, "code": code, **fields}


def test_text_columns_are_pruned_before_aggregation_and_windows(spark, awkward_dir):
    plan_lines = get_physical_plan(program_history(spark, awkward_dir)).splitlines()
    first_agg_index = max(
        n for n, line in enumerate(plan_lines) if "partial_min_by" in line
    )
    assert not re.findall(
        "|".join(TEXT_COLUMNS), "\n".join(plan_lines[: first_agg_index + 1])
    )


def test_text_change_creates_version_only_if_cleaned_text_differs(spark, tmp_path):
    # These text values are synthetic test data.
    changed = {
        **{column: ({column: "a"}, {column: "A"}) for column in TEXT_COLUMNS},
        "filled": ({}, {"summary": "0:"}),
        "moved": ({"summary": "a"}, {"websiteurl": "a"}),
        "split": (
            {"summary": "a:", "websiteurl": "b"},
            {"summary": "a", "websiteurl": ":b"},
        ),
        "long": ({"summary": "x" * 40_000 + "a"}, {"summary": "x" * 40_000 + "b"}),
    }
    unchanged = {
        "markup": (
            dict.fromkeys(TEXT_COLUMNS, "<p>é</p>"),
            dict.fromkeys(TEXT_COLUMNS, " é "),
        ),
        "missing": ({}, dict(zip(TEXT_COLUMNS, ["", "N/A", "<br>", " nan"]))),
    }
    records = [
        make_record(2 * n + month.month, month, code, **fields)
        for n, (code, snapshots) in enumerate((changed | unchanged).items())
        for month, fields in zip((JAN, FEB), snapshots)
    ]
    expected = [(code, 1, JAN, None, *DEFAULTS) for code in unchanged]
    for code in changed:
        expected += [(code, 1, JAN, FEB, *DEFAULTS), (code, 2, FEB, None, *DEFAULTS)]
    assert_same_rows(
        program_history(spark, write_tables(tmp_path, programs=records)), expected
    )


def test_versioning_handles_duplicates_missing_codes_and_empty_records(spark, tmp_path):
    records = [
        make_record(2, JAN, "repeated", summary="second"),
        *[make_record(1, JAN, "repeated")] * 2,
        make_record(3, FEB, "repeated"),
        make_record(4, JAN, "absent"),
        make_record(5, MAR, "absent"),
        make_record(None, FEB, "unnumbered", summary="ignored"),
        make_record(6, MAR, "unnumbered"),
        *(
            make_record(7 + n, MAR, code)
            for n, code in enumerate([None, "", "N/A", "Not Specified"])
        ),
    ]
    expected = [
        ("repeated", 1, JAN, MAR, *DEFAULTS),
        ("absent", 1, JAN, FEB, *DEFAULTS),
        ("absent", 2, MAR, None, *DEFAULTS),
        ("unnumbered", 1, FEB, None, *DEFAULTS),
    ]
    assert_same_rows(
        program_history(spark, write_tables(tmp_path, programs=records)), expected
    )
