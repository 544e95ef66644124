"""Load the county list, which determines the rows and row order of the county master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.functions.numbers import whole_number
from countyloom.functions.text import null_if_token, title_case, trim_space, zero_pad
from countyloom.operators.layout import conform_columns
from countyloom.operators.ordered import with_row_number, with_running_values
from countyloom.sinks.store import Store
from countyloom.sources.csv_content import csv_records, inspect_csv, read_files
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import checkpoint, run_concurrently

FIPS_WIDTH = 5

# SQL predicate for normalized rows: the FIPS code is five digits and not all zeros.
VALID_FIPS = r"coalesce(FIPS RLIKE r'^(?!00000)[0-9]{5}\z', false)"

# Maps the CSV headers of an uploaded county list to their landed column names.
FILE_HEADERS = {
    "COUNTY": "county",
    "State ID": "state_id",
    "STATE": "state",
    "FIPS": "fips",
    "Is_Appalachian": "is_appalachian",
}


def with_state_id(lookup: DataFrame) -> DataFrame:
    """Parse the raw `state_id` into `State_ID`, which is null if it is not a valid number."""
    return lookup.withColumn("State_ID", whole_number("state_id"))


def normalize_counties(counties: DataFrame, *leading_columns: str) -> DataFrame:
    """Select `leading_columns`, then the five county columns with names and codes normalized."""
    county, state, fips = (
        trim_space(null_if_token(name)) for name in ("county", "state", "fips")
    )
    return counties.select(
        *leading_columns,
        title_case(county).alias("County"),
        "State_ID",
        zero_pad(fips, FIPS_WIDTH).alias("FIPS"),
        title_case(state).alias("State"),
        null_if_token("is_appalachian").alias("Is_Appalachian"),
    )


def _conform_lookup(lookup: DataFrame) -> DataFrame:
    columns = ["row_no", "State_ID", "county", "state", "fips", "is_appalachian"]
    return conform_columns(with_state_id(lookup), columns, expr("string(NULL)"))


def filter_joinable_rows(lookup: DataFrame) -> DataFrame:
    """Return the raw rows with a valid state id. Other columns are filled with null if missing."""
    return _conform_lookup(lookup).filter("State_ID IS NOT NULL")


def get_normalized_counties(lookup: DataFrame) -> DataFrame:
    """Return the normalized rows with a valid state id, for callers that do not need an `ID`."""
    return normalize_counties(filter_joinable_rows(lookup), "row_no")


def get_numbered_counties(lookup: DataFrame) -> DataFrame:
    """Normalize the rows with a valid state id and assign a consecutive `ID` in file order."""
    # Filter last, so the list can be partitioned by row number alone, without parsing state ids.
    numbered = with_running_values(
        _conform_lookup(lookup), [], ["row_no"], {"ID": "int(State_ID IS NOT NULL)"}
    )
    return normalize_counties(numbered.filter("State_ID IS NOT NULL"), "ID", "row_no")


def _inspect_lists(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the raw records of the readable files, and all files with a `reason` if unreadable.

    Both DataFrames include `keyed`, which indicates whether the file has a `State ID` column.
    """
    member = "county list"
    inspected = checkpoint(inspect_csv(files, [member], zipped=False)).selectExpr(
        "*",
        "nvl2(files[0].fault, coalesce(files[0].detail, files[0].fault), NULL) AS reason",
        "array_contains(files[0].header, 'State ID') AS keyed",
    )
    csv_files = inspected.select("file_id", "content", "files", "keyed")
    cell_exprs = (
        f"cells[{index}] AS {name}" for index, name in enumerate(FILE_HEADERS.values())
    )
    records = csv_records(csv_files, {member: list(FILE_HEADERS)}, zipped=False)
    return records.selectExpr("file_id", "record_no", "keyed", *cell_exprs), inspected


class InvalidCountyListError(ValueError):
    """Raised when a county list cannot be used to build the master."""


def read_county_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` into one raw county list, numbered in file name order.

    Raises `InvalidCountyListError` if a file is unreadable or has no `State ID` column, so that
    counties are not silently dropped from the master.
    """
    files = read_files(spark, path)
    records, inspected = _inspect_lists(
        with_row_number(files, "file_id", ["file_path"])
    )
    invalid_files = inspected.filter("reason IS NOT NULL OR NOT keyed").select(
        "file_path", "reason"
    )
    if invalid_file := invalid_files.first():
        reason = invalid_file.reason or "it has no column State ID"
        raise InvalidCountyListError(f"cannot read {invalid_file.file_path}: {reason}")
    row_no = "shiftleft(file_id, 32) + record_no AS row_no"
    return checkpoint(records.selectExpr(row_no, *FILE_HEADERS.values()))


def load_list_files(files: DataFrame, store: Store) -> DataFrame:
    """Load uploaded lists into `county_lists` and `quarantine`, and return their union."""
    records, inspected = _inspect_lists(files)
    unreadable = inspected.filter("reason IS NOT NULL")[
        "file_id", "file_path", "reason", "content"
    ]
    # Each file was already read as a single value by one task, so its window partition is bounded.
    row_number_expr = (
        "bigint(row_number() OVER (PARTITION BY file_id ORDER BY record_no))"
    )
    numbered = (
        with_state_id(records)
        .filter("State_ID IS NOT NULL OR NOT keyed")
        .withColumn("ID", expr(row_number_expr))
    )

    with store.commit() as commit:
        loaded, quarantined = run_concurrently(
            store.spark,
            [
                lambda: commit.replace(
                    "county_lists", normalize_counties(numbered, "file_id", "ID")
                ),
                lambda: commit.replace("quarantine", unreadable),
            ],
        )
    return loaded.selectExpr(
        "file_id", "ID", "true AS readable", *loaded.columns[2:]
    ).unionByName(
        quarantined.selectExpr("file_id", "0L AS ID", "false AS readable"),
        allowMissingColumns=True,
    )


@job
def county_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the county list with normalized names and codes, numbered in file order.

    Rows without a numeric state id cannot be joined and are dropped. Duplicate counties are kept.
    """
    return get_numbered_counties(read_table(spark, data_dir, "county_lookup"))


@job
def lookup_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded county-list CSV files, and quarantine those that cannot be read.

    Columns are matched by header name. Each file's records are numbered from 1; an unreadable file
    is represented by one placeholder row with `ID` 0.
    """
    files = read_for_parsing(spark, data_dir, "lookup_files")
    return load_list_files(files, Store.open(spark, output_dir, "lookup_files_load"))
