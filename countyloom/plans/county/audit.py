"""Lineage and completeness reports for the county master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit, transform

from countyloom.catalog import job
from countyloom.functions.numbers import state_key
from countyloom.functions.text import NOT_SPECIFIED, null_if_token
from countyloom.operators.joins import lookup_join
from countyloom.plans.county.exports import (
    get_first_records_by_state,
    get_latest_export_records,
    read_exports,
    find_tables_without_key,
)
from countyloom.plans.county.lookup import get_normalized_counties, filter_joinable_rows
from countyloom.plans.county.master import (
    MASTER_COLUMNS,
    STATE_COLUMNS,
    get_raw_cells,
    read_master_inputs,
    build_state_profiles,
    with_defaults,
)
from countyloom.sources.tables import CONTACT, PROGRAM, STATE_ID, STATE_INFO, read_table

_SHORT_NAMES = {"program": PROGRAM, "info": STATE_INFO, "contact": CONTACT}
_IS_DEFAULT = {
    "string": f"{{}} IN ('', '{NOT_SPECIFIED}')",
    "double": "{} = 0",
    "bigint": "false",
}


@job
def county_master_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each master row to its source county list, program, state and contact rows.

    All three export tables name their join key `state_id`, so each gets a distinct output column,
    which is null when that table has no record for the state.
    """
    counties, exports = read_master_inputs(spark, data_dir)
    key_aliases = {
        "state_id_master": PROGRAM,
        "state_id_stateinfo": STATE_INFO,
        "state_id": CONTACT,
    }
    sources = get_first_records_by_state(
        get_latest_export_records(exports).withColumn("cells", lit(0))
    ).selectExpr(
        "state_key AS lookup_state_id",
        *(
            f"{table.name}.record_no AS {prefix}_row_no"
            for prefix, table in _SHORT_NAMES.items()
        ),
        *(
            f"nvl2({table.name}, state_key, NULL) AS {name}"
            for name, table in key_aliases.items()
        ),
    )
    county_keys = counties.selectExpr(
        "ID", "State_ID AS lookup_state_id", "row_no AS lookup_row_no"
    )
    lineage = lookup_join(county_keys, sources, ["lookup_state_id"])
    return lineage.select(*county_keys.columns, *sources.columns[1:])


@job
def master_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each master column's non-null joined values and its final nulls and defaults."""
    exports = read_exports(spark, data_dir)
    non_null_flags = transform(
        get_raw_cells(STATE_COLUMNS), lambda cell: isnotnull(null_if_token(cell))
    )
    first_records = get_first_records_by_state(
        get_latest_export_records(exports)
    ).withColumn("delivered", non_null_flags)

    # The counts do not depend on row order, so any non-null number works as a placeholder `ID`.
    counties = get_normalized_counties(read_table(spark, data_dir, "county_lookup"))
    counties = counties.withColumnRenamed("row_no", "ID").selectExpr(
        "*", "struct(*) AS listed"
    )
    joined = lookup_join(
        counties, build_state_profiles(first_records, ["delivered"]), ["State_ID"]
    )
    master = with_defaults(
        joined, find_tables_without_key(exports), leading=["listed", "delivered"]
    )

    dtypes = dict(master.dtypes)
    profile_exprs = []
    for position, column in enumerate(MASTER_COLUMNS, 1):
        name = column.name
        if column.table:
            has_value = f"delivered[{STATE_COLUMNS.index(column)}]"
        else:
            has_value = f"listed.{name} IS NOT NULL"
        profile_exprs.append(
            f"""struct('{name}' AS column_name, {position} AS column_no, '{dtypes[name]}' AS data_type,
            count_if({has_value}) AS joined_non_null, count_if({name} IS NULL) AS final_nulls,
            count_if({_IS_DEFAULT[dtypes[name]].format(name)}) AS final_defaults)"""
        )
    totals = master.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
    return totals.selectExpr("inline(profiles)")


@job
def state_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per state, each source's rows and those dropped by first-record deduplication."""
    counties = filter_joinable_rows(read_table(spark, data_dir, "county_lookup"))
    export_records = get_latest_export_records(read_exports(spark, data_dir))
    keys = counties.selectExpr("State_ID AS state_key", "'lookup' AS source").union(
        export_records.select(state_key(STATE_ID), "table_name")
    )
    sources = {"lookup": "lookup"} | {
        prefix: table.name for prefix, table in _SHORT_NAMES.items()
    }
    counts = keys.groupBy("state_key").agg(
        *(
            expr(f"count_if(source = '{name}') AS {prefix}_rows")
            for prefix, name in sources.items()
        )
    )
    num_discarded = " + ".join(
        f"greatest({prefix}_rows - 1, 0)" for prefix in _SHORT_NAMES
    )
    is_complete = " AND ".join(f"{prefix}_rows > 0" for prefix in sources)
    return counts.selectExpr(
        "*", f"{num_discarded} AS discarded_rows", f"{is_complete} AS complete"
    )
