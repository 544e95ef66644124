"""Read monthly exports: ZIP archives expected to contain the three export tables as CSV."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from countyloom.functions.columns import typed_literal
from countyloom.sources.csv_content import csv_records, inspect_csv
from countyloom.sources.tables import EXPORT_TABLES, STATE_ID, ExportTable
from countyloom.workspace import run_concurrently

OK = "OK"
NO_KEY = "NO_KEY"
MISSING_COLUMN = "MISSING_COLUMN"

_EXPECTED_COLUMNS = {table.member: table.columns for table in EXPORT_TABLES}


def inspect_archives(archives_df: DataFrame) -> DataFrame:
    """Validate the three members of each archive in `content`, adding `files` and `usable`.

    `files` extends the `inspect_csv` results with each member's `status` and its `missing` and
    `extra` columns. An archive is usable if every member is readable and either has all expected
    columns or has no state id column, in which case that member is skipped.
    """
    expected_expr = "_expected[file.member]"
    missing_expr = f"array_except({expected_expr}, file.header)"
    status_expr = f"""CASE WHEN file.fault IS NOT NULL THEN file.fault
        WHEN NOT array_contains(file.header, '{STATE_ID}') THEN '{NO_KEY}'
        WHEN size({missing_expr}) > 0 THEN '{MISSING_COLUMN}' ELSE '{OK}' END"""
    files_expr = f"""transform(files, file -> struct(
        file.member AS member, file.fault AS fault, file.detail AS detail, file.header AS header,
        file.records AS records, {status_expr} AS status, {missing_expr} AS missing,
        array_except(file.header, {expected_expr}) AS extra))"""
    return (
        inspect_csv(archives_df, list(_EXPECTED_COLUMNS), zipped=True)
        .withColumn(
            "_expected", typed_literal(_EXPECTED_COLUMNS, "map<string,array<string>>")
        )
        .withColumn("files", expr(files_expr))
        .withColumn(
            "usable",
            expr(f"forall(files, file -> file.status IN ('{OK}', '{NO_KEY}'))"),
        )
        .drop("_expected")
    )


def describe_archive_errors() -> Column:
    """Return an error message column explaining why an inspected archive is unusable."""
    reason = "coalesce(file.detail, 'lacks ' || array_join(file.missing, ', '))"
    return expr(
        f"""array_join(transform(filter(files, file -> file.status NOT IN ('{OK}', '{NO_KEY}')),
        file -> concat(file.member, ' is ', file.status, ': ', {reason})), '; ')"""
    )


def get_keyless_tables() -> Column:
    """Return the names of the tables in an inspected archive that have no state id column."""
    members = f"filter(files, file -> file.status = '{NO_KEY}').member"
    return expr(f"transform({members}, member -> substring_index(member, '.', 1))")


def extract_archive_records(inspected_df: DataFrame) -> DataFrame:
    """Extract records from all readable members as `(table_name, record_no, state_id, cells)`.

    Columns other than `content` and `files` are repeated on each record.
    """
    records_df = csv_records(inspected_df, _EXPECTED_COLUMNS, zipped=True)
    return records_df.selectExpr(
        *(name for name in inspected_df.columns if name not in ("content", "files")),
        "substring_index(member, '.', 1) AS table_name",
        "record_no",
        f"cells[0] AS {STATE_ID}",
        "slice(cells, 2, size(cells)) AS cells",
    )


def write_member_tables(
    inspected_df: DataFrame,
    source_col: str,
    write: Callable[[str, DataFrame], DataFrame],
) -> list[DataFrame]:
    """Extract persisted archives into the three export tables, with `source_col` and `record_no`.

    `write` is a commit's `replace` or `append` method. Each table reads only its own member, so
    every record is extracted and written once, and a large archive is split across three tasks.
    """

    def write_table(table: ExportTable) -> DataFrame:
        member_filter = (
            f"filter(files, file -> file.member = '{table.member}') AS files"
        )
        records_df = extract_archive_records(
            inspected_df.selectExpr(source_col, "content", member_filter)
        )
        cell_exprs = (
            f"cells[{index}] AS {name}" for index, name in enumerate(table.cells)
        )
        return write(
            table.name,
            records_df.selectExpr(source_col, "record_no", STATE_ID, *cell_exprs),
        )

    return run_concurrently(
        inspected_df.sparkSession,
        (partial(write_table, table) for table in EXPORT_TABLES),
    )
