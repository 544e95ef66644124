"""Build the county master: each county with its state's first program, state info and contact.

The exports are deduplicated to one profile per state before cleaning, so cleaning runs once per
state. The county list is then joined to this single lookup table, which is broadcast when its
measured size is small enough.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, transform

from countyloom.catalog import job
from countyloom.functions.columns import ColumnOrName, typed_literal
from countyloom.functions.numbers import number_or_zero
from countyloom.functions.text import NOT_SPECIFIED, clean_text, null_if_token
from countyloom.operators.joins import lookup_join
from countyloom.plans.county.exports import (
    Exports,
    get_first_records_by_state,
    get_latest_export_records,
    read_exports,
    find_tables_without_key,
)
from countyloom.plans.county.lookup import (
    get_numbered_counties,
    normalize_counties,
    filter_joinable_rows,
)
from countyloom.sinks.store import Commit, Store
from countyloom.sources.tables import (
    CONTACT,
    PROGRAM,
    STATE_INFO,
    ExportTable,
    read_table,
)
from countyloom.workspace import save_with_metric, run_concurrently

MASTER_TABLE = "county_master"

log = logging.getLogger(__name__)


class CleaningRule(NamedTuple):
    """A column's cleaning function and its SQL defaults for missing values and skipped tables."""

    clean: Callable[[ColumnOrName], Column] | None
    if_missing: str
    if_skipped: str = f"'{NOT_SPECIFIED}'"


KEY = CleaningRule(None, "NULL")
CODE = CleaningRule(None, "''")
VERBATIM = CleaningRule(null_if_token, f"'{NOT_SPECIFIED}'")
CLEANED = CleaningRule(clean_text, "''")
AMOUNT = CleaningRule(number_or_zero, "0D", "NULL")


class MasterColumn(NamedTuple):
    """A master column and its source: an export column, or the county list if `table` is None."""

    name: str
    treatment: CleaningRule
    table: ExportTable | None = None
    cell: str | None = None


# The master's columns in their published order.
MASTER_COLUMNS = (
    MasterColumn("ID", KEY),
    MasterColumn("County", VERBATIM),
    MasterColumn("State_ID", KEY),
    MasterColumn("FIPS", CODE),
    MasterColumn("State", VERBATIM),
    MasterColumn("Program_Name", VERBATIM, PROGRAM, "name"),
    MasterColumn("Code", VERBATIM, PROGRAM, "code"),
    MasterColumn("Program_Website_URL", CLEANED, PROGRAM, "websiteurl"),
    MasterColumn("Program_Summary", CLEANED, PROGRAM, "summary"),
    MasterColumn("State_Info_Intro", CLEANED, STATE_INFO, "introduction"),
    MasterColumn("State_Info_History", CLEANED, STATE_INFO, "history"),
    MasterColumn(
        "Renewable_Portfolio_Standard",
        CLEANED,
        STATE_INFO,
        "renewable_portfolio_standard",
    ),
    MasterColumn("Administrator", CLEANED, PROGRAM, "administrator"),
    MasterColumn("Funding_Source", CLEANED, PROGRAM, "fundingsource"),
    MasterColumn("Budget", AMOUNT, PROGRAM, "budget"),
    MasterColumn("Organizations", CLEANED, STATE_INFO, "organizations"),
    MasterColumn("Contact_First_Name", VERBATIM, CONTACT, "first_name"),
    MasterColumn("Contact_Last_Name", VERBATIM, CONTACT, "last_name"),
    MasterColumn("Contact_Organization_Name", CLEANED, CONTACT, "organization_name"),
    MasterColumn("Contact_Phone", CLEANED, CONTACT, "phone"),
    MasterColumn("Contact_Email", CLEANED, CONTACT, "email"),
    MasterColumn("Contact_Website_URL", CLEANED, CONTACT, "website_url"),
    MasterColumn("Contact_Address", CLEANED, CONTACT, "address"),
    MasterColumn("Contact_City", CLEANED, CONTACT, "city"),
    MasterColumn("Contact_Zip", CLEANED, CONTACT, "zip"),
    MasterColumn("Is_Appalachian", VERBATIM),
)
MASTER_NAMES = tuple(column.name for column in MASTER_COLUMNS)
STATE_COLUMNS = tuple(column for column in MASTER_COLUMNS if column.table)


def get_raw_cells(columns: Sequence[MasterColumn]) -> Column:
    """Return an array of the raw values for `columns` from a `get_first_records_by_state` row."""
    cells = (
        f"{table.name}.cells[{table.cells.index(cell)}]"
        for _, _, table, cell in columns
    )
    return expr(f"array({', '.join(cells)})")


def build_state_profiles(
    first_records: DataFrame,
    group_cols: Sequence[str] = (),
    columns: Sequence[MasterColumn] = STATE_COLUMNS,
) -> DataFrame:
    """Clean each state's first records into master columns, keyed by `group_cols` and `State_ID`."""
    # Clean columns that share a rule as one array to keep the generated code small.
    cleaned_arrays, select_exprs = {}, []
    for rule in dict.fromkeys(column.treatment for column in columns):
        rule_columns = [column for column in columns if column.treatment == rule]
        array_col = f"cleaned_{len(cleaned_arrays)}"
        cleaned_arrays[array_col] = transform(get_raw_cells(rule_columns), rule.clean)
        select_exprs += [
            f"{array_col}[{index}] AS {column.name}"
            for index, column in enumerate(rule_columns)
        ]
    return first_records.withColumns(cleaned_arrays).selectExpr(
        *group_cols, "state_key AS State_ID", *select_exprs
    )


def with_defaults(
    rows: DataFrame,
    skipped_tables: Column | Sequence[str],
    columns: Sequence[MasterColumn] = MASTER_COLUMNS,
    leading: Sequence[str] = (),
) -> DataFrame:
    """Select `leading` and `columns`, filling nulls left by the joins with default values.

    `skipped_tables` lists the tables that were not joined, either as a sequence that applies to all
    rows or as a per-row array column.
    """

    def build_fill_expr(column: MasterColumn) -> str:
        value = f"coalesce({column.name}, {column.treatment.if_missing})"
        if column.table:
            was_skipped = f"array_contains(_skipped, '{column.table.name}')"
            value = f"IF({was_skipped}, {column.treatment.if_skipped}, {value})"
        return f"{value} AS {column.name}"

    if not isinstance(skipped_tables, Column):
        skipped_tables = typed_literal(skipped_tables, "array<string>")
    return rows.withColumn("_skipped", skipped_tables).selectExpr(
        *leading, *map(build_fill_expr, columns)
    )


def assemble_master(
    counties: DataFrame,
    profiles: DataFrame,
    skipped_tables: Sequence[str] = (),
    leading: Sequence[str] = (),
) -> DataFrame:
    """Left join numbered counties to their state profiles without dropping or duplicating rows."""
    return with_defaults(
        lookup_join(counties, profiles, ["State_ID"]), skipped_tables, leading=leading
    )


def build_master(counties: DataFrame, exports: Exports) -> DataFrame:
    """Build the master from the numbered counties and each table's latest export."""
    profiles = build_state_profiles(
        get_first_records_by_state(get_latest_export_records(exports))
    )
    return assemble_master(counties, profiles, find_tables_without_key(exports))


def read_master_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Exports]:
    """Read the numbered counties and the landed exports concurrently."""
    counties, exports = run_concurrently(
        spark,
        [
            lambda: get_numbered_counties(read_table(spark, data_dir, "county_lookup")),
            lambda: read_exports(spark, data_dir),
        ],
    )
    return counties, exports


def publish_master(commit: Commit, master: DataFrame) -> DataFrame:
    """Overwrite the stored master and record its row and null counts as the commit's `report`."""
    null_counts_sql = ", ".join(f"count_if({name} IS NULL)" for name in MASTER_NAMES)
    written, (row_count, *null_counts) = save_with_metric(
        master,
        lambda rows: commit.replace(MASTER_TABLE, rows),
        expr(f"array(count(*), {null_counts_sql})"),
    )
    commit.progress["report"] = {
        "rows": row_count,
        "nulls": dict(zip(MASTER_NAMES, null_counts)),
    }
    log.info(
        "wrote the county master to %s: %s",
        commit.store.root,
        commit.progress["report"],
    )
    return written


@job
def county_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the 26-column county master from the latest landed export.

    Only the first record per state in each table is used. A table without a state id column is
    skipped; any other missing column fails the job.
    """
    master = build_master(*read_master_inputs(spark, data_dir))
    with Store.open(spark, output_dir, "county_master").commit() as commit:
        return publish_master(commit, master)


@job
def master_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the county master without building the full table."""
    first_rows = (
        filter_joinable_rows(read_table(spark, data_dir, "county_lookup"))
        .orderBy("row_no")
        .limit(rows)
    )
    numbered = first_rows.withColumn(
        "ID", expr("bigint(row_number() OVER (ORDER BY row_no))")
    )
    return build_master(
        normalize_counties(numbered, "ID"), read_exports(spark, data_dir)
    )
