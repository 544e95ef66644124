"""Data quality checks and repairs for the county lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.operators.joins import lookup_join
from countyloom.operators.ranking import mode_per_key
from countyloom.operators.similarity import closest_match
from countyloom.plans.county.lookup import (
    VALID_FIPS,
    get_normalized_counties,
    get_numbered_counties,
    normalize_counties,
    with_state_id,
)
from countyloom.sinks.store import Store
from countyloom.sources.tables import read_table
from countyloom.workspace import checkpoint

# Maps each reason code to its failure condition on the normalized row and the raw column to report.
_VALIDATION_RULES = {
    "BAD_STATE_ID": ("State_ID IS NULL", "state_id"),
    "NO_COUNTY": ("coalesce(County, '') = ''", "county"),
    "NO_STATE": ("coalesce(State, '') = ''", "state"),
    "BAD_FIPS": (f"NOT {VALID_FIPS}", "fips"),
    "STATE_MISMATCH": ("State != '' AND State != usual_state", "state"),
}


def find_invalid_rows(lookup: DataFrame) -> DataFrame:
    """Return raw lookup rows that fail validation, with a `faults` array of `(reason, raw_value)`."""
    normalized = normalize_counties(
        with_state_id(lookup.selectExpr("*", "struct(*) AS raw")), "raw"
    )
    rows_with_state = normalized.filter("State_ID IS NOT NULL AND State != ''")
    most_common_names = mode_per_key(rows_with_state, ["State_ID"], "State").toDF(
        "State_ID", "usual_state"
    )
    checks_sql = ", ".join(
        f"IF({condition}, struct('{reason}' AS reason, raw.{raw_col} AS raw_value), NULL)"
        for reason, (condition, raw_col) in _VALIDATION_RULES.items()
    )
    return (
        lookup_join(normalized, most_common_names, ["State_ID"])
        .selectExpr("raw.*", f"array_compact(array({checks_sql})) AS faults")
        .filter("size(faults) > 0")
    )


def count_fips_mappings(counties: DataFrame) -> DataFrame:
    """Count rows as `support` for each `(FIPS, State_ID, County)` with a valid code and a name."""
    mappings = counties.groupBy("FIPS", "State_ID", "County").agg(
        expr("count(*) AS support")
    )
    return mappings.filter(f"County != '' AND {VALID_FIPS}")


@job
def lookup_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lookup rows that the master drops or keeps with invalid values, and report why.

    The reasons are an invalid state id, a missing county or state name, an invalid FIPS code, and a
    state name that differs from the most common one for that state id.
    """
    invalid_rows = find_invalid_rows(read_table(spark, data_dir, "county_lookup"))
    quarantined = Store.open(spark, output_dir, "lookup_quarantine").replace(
        "quarantine", invalid_rows
    )
    return quarantined.selectExpr("row_no", "inline(faults)")


@job
def fips_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find FIPS codes that map to multiple names or states, with the most common mapping of each."""
    mappings = count_fips_mappings(
        get_normalized_counties(read_table(spark, data_dir, "county_lookup"))
    )
    mapping_struct = (
        "struct(State_ID AS state_id, County AS county, support AS agreeing_rows)"
    )
    return (
        mappings.groupBy("FIPS")
        .agg(
            expr("count(*) AS readings"),
            expr("sum(support) AS lookup_rows"),
            expr(
                f"min_by({mapping_struct}, struct(-support, State_ID, County)) AS prevailing"
            ),
        )
        .filter("readings > 1")
        .selectExpr("FIPS AS fips", "readings", "lookup_rows", "prevailing.*")
    )


@job
def county_fips_repair(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest a FIPS code for each county without a valid one by fuzzy matching names in its state.

    Picks the name with the smallest edit distance, breaking ties by the most frequent code.
    """
    counties = checkpoint(
        get_numbered_counties(read_table(spark, data_dir, "county_lookup"))
    )
    invalid_fips_rows = counties.filter(f"County != '' AND NOT {VALID_FIPS}")
    candidates = count_fips_mappings(counties).toDF(
        "suggested_fips", "State_ID", "matched_county", "support"
    )
    suggestions = closest_match(
        invalid_fips_rows,
        candidates,
        by=["State_ID"],
        texts=("County", "matched_county"),
        prefer=["-support", "suggested_fips", "matched_county"],
        max_edits=max_edits,
    )
    return lookup_join(
        invalid_fips_rows, suggestions, ["State_ID", "County"]
    ).selectExpr(
        "ID",
        "County AS county",
        "suggested_fips",
        "matched_county",
        "distance",
        "support",
    )
