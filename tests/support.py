"""Test helpers for reading and comparing results, and computing expected results with DuckDB."""

from __future__ import annotations

import csv
import io
import math
import zipfile
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from countyloom.sources.tables import SCHEMAS, table_path


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def read_csv_folder(folder: str) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by all CSV part files and their records in file order."""
    headers, records = set(), []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records


def read_workbook(path: str) -> tuple[str, list[tuple]]:
    """Return the name and rows of a workbook's only sheet, reading numeric cells as floats."""

    def parse_cell(cell: ElementTree.Element) -> str | float | None:
        text = "".join(cell.itertext())
        return text if cell.get("t") == "inlineStr" else float(text) if text else None

    with zipfile.ZipFile(path) as package:
        parts = {
            name: ElementTree.fromstring(package.read(name))
            for name in package.namelist()
        }
    (sheet,) = parts["xl/workbook.xml"].findall(".//{*}sheet")
    rows = parts["xl/worksheets/sheet1.xml"].findall(".//{*}row")
    assert [int(row.get("r")) for row in rows] == list(range(1, len(rows) + 1))
    return sheet.get("name"), [tuple(map(parse_cell, row)) for row in rows]


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted


def assert_same_rows(
    found: DataFrame | Iterable[tuple], wanted: Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    found = sorted(
        collect_rows(found) if isinstance(found, DataFrame) else found, key=_sort_key
    )
    wanted = sorted(wanted, key=_sort_key)
    for actual_row, expected_row in zip(found, wanted):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(found) == len(wanted)


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))
