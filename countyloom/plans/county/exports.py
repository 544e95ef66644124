"""Read the landed monthly exports and select each table's first record per state.

All three tables are mapped to a common schema, `(table_name, record_no, state_id, cells)`, which
records extracted from archives also use. A single aggregation can then deduplicate all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from countyloom.functions.numbers import state_key
from countyloom.operators.layout import require_columns
from countyloom.sources.tables import (
    EXPORT_TABLES,
    STATE_ID,
    ExportTable,
    read_as_stored,
)
from countyloom.workspace import run_concurrently

Exports = Mapping[ExportTable, DataFrame]

_RECORD = """export_month date, table_name string, record_no bigint, state_id string,
    cells array<string>"""


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read all months of the three landed export tables."""
    readers = (
        partial(read_as_stored, spark, data_dir, table.landed_as)
        for table in EXPORT_TABLES
    )
    return dict(zip(EXPORT_TABLES, run_concurrently(spark, readers)))


def map_tables(
    exports: Exports, transform: Callable[[DataFrame], DataFrame]
) -> Exports:
    """Apply `transform` to each export table."""
    return {table: transform(df) for table, df in exports.items()}


def newest_export(rows: DataFrame) -> DataFrame:
    """Return the rows for the table's latest `export_month`."""
    return rows.filter(
        col("export_month") == rows.selectExpr("max(export_month)").scalar()
    )


def earlier_exports(rows: DataFrame) -> DataFrame:
    """Return the rows for all months before the table's latest `export_month`."""
    return rows.filter(
        col("export_month") < rows.selectExpr("max(export_month)").scalar()
    )


def get_export_months(*tables: DataFrame) -> list[date]:
    """Return the distinct export months in ascending order.

    Collecting them is safe: there are at most twelve per year, regardless of table size.
    """
    months = reduce(DataFrame.union, (df.select("export_month") for df in tables))
    return sorted(row.export_month for row in months.distinct().collect())


def find_tables_without_key(exports: Exports) -> list[str]:
    """Return the names of the tables that are missing the state id join key."""
    return [table.name for table, df in exports.items() if STATE_ID not in df.columns]


def union_export_records(exports: Exports) -> DataFrame:
    """Union the tables that have a state id column, raising if they lack another required one."""
    records = [
        require_columns(
            df, ["row_no", "export_month", *table.columns], table.name
        ).selectExpr(
            "export_month",
            f"'{table.name}' AS table_name",
            "row_no AS record_no",
            STATE_ID,
            f"array({', '.join(table.cells)}) AS cells",
        )
        for table, df in exports.items()
        if STATE_ID in df.columns
    ]
    if not records:
        return next(iter(exports.values())).sparkSession.createDataFrame([], _RECORD)
    return reduce(DataFrame.union, records)


def get_first_records_by_state(
    records: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each table's first record per `group_keys` and `state_key`.

    Each table gets one `(record_no, cells)` struct column, which is null if it has no record.
    """
    agg_exprs = (
        expr(
            "min_by(struct(record_no, cells), record_no)"
            f" FILTER (WHERE table_name = '{table.name}') AS {table.name}"
        )
        for table in EXPORT_TABLES
    )
    return records.groupBy(*group_keys, state_key(STATE_ID).alias("state_key")).agg(
        *agg_exprs
    )


def get_latest_export_records(exports: Exports) -> DataFrame:
    """Union the records from the latest export month, determined separately for each table."""
    return union_export_records(map_tables(exports, newest_export))
