"""Cleaning and budget analysis for all incentive programs, not just the master's one per state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    octet_length,
    sha2,
    unhex,
)

from countyloom.catalog import job
from countyloom.functions.numbers import (
    UNKNOWN_STATE,
    money_amount,
    number_or_zero,
    plain_number,
    state_key,
)
from countyloom.functions.text import NOT_SPECIFIED, clean_text, null_if_token
from countyloom.operators.joins import lookup_join
from countyloom.operators.ordered import with_row_number
from countyloom.operators.quantiles import approximate_quantiles
from countyloom.operators.ranking import first_per_key
from countyloom.plans.county.exports import get_export_months, newest_export
from countyloom.plans.county.lookup import VALID_FIPS, get_normalized_counties
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import checkpoint, get_shuffle_partitions

_VERBATIM_COLUMNS = ("name", "code")
_CLEANED_COLUMNS = ("summary", "websiteurl", "administrator", "fundingsource")


def clean_programs(programs: DataFrame, *extra_cols: str) -> DataFrame:
    """Clean raw program rows using the county master's rules, passing `extra_cols` through."""
    return programs.select(
        "row_no",
        "export_month",
        state_key("state_id"),
        *(
            coalesce(null_if_token(name), lit(NOT_SPECIFIED))
            for name in _VERBATIM_COLUMNS
        ),
        *map(clean_text, _CLEANED_COLUMNS),
        number_or_zero("budget"),
        *extra_cols,
    ).toDF(
        "row_no",
        "export_month",
        "state_key",
        *_VERBATIM_COLUMNS,
        *_CLEANED_COLUMNS,
        "budget",
        *extra_cols,
    )


def text_digest() -> Column:
    """Return the SHA-256 of a raw row's cleaned text columns, or null if all are empty.

    Values are length-prefixed so that moving text between columns also changes the hash.
    """
    length_prefixed = (
        concat_ws(":", octet_length(text), text)
        for text in map(clean_text, _CLEANED_COLUMNS)
    )
    all_empty = lit("0:" * len(_CLEANED_COLUMNS))
    return unhex(sha2(nullif(concat(*length_prefixed), all_empty), 256))


def deduplicate_programs(programs: DataFrame, **derived_cols: Column) -> DataFrame:
    """Keep and clean the first row per export month and program code, dropping rows without a code.

    `derived_cols` are computed from the raw values before the shuffle, so source columns that the
    caller does not otherwise need are never shuffled.
    """
    with_code = programs.filter(null_if_token("code") != NOT_SPECIFIED).withColumns(
        derived_cols
    )
    return clean_programs(
        first_per_key(with_code, ["export_month", "code"], ["row_no"]), *derived_cols
    )


def read_current_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest export's programs that have a code, deduplicated by code."""
    return deduplicate_programs(newest_export(read_table(spark, data_dir, "programs")))


def read_distinct_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one `(fips, county, state_id)` per valid FIPS in a known state (under 100,000 rows)."""
    counties = get_normalized_counties(
        read_table(spark, data_dir, "county_lookup")
    ).filter(VALID_FIPS)
    deduplicated = first_per_key(counties, ["FIPS"], ["row_no"]).filter(
        f"State_ID != {UNKNOWN_STATE}"
    )
    return deduplicated.selectExpr(
        "FIPS AS fips", "County AS county", "State_ID AS state_id"
    )


@job
def programs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programs from all exports with cleaned text, a state key and a numeric budget.

    Markup and surrounding whitespace are stripped, except from name and code. An invalid state id
    becomes -1, and a budget that is not a plain number becomes 0.
    """
    return clean_programs(read_for_parsing(spark, data_dir, "programs"))


@job
def budget_text_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse budgets such as `$1.2 million` and flag the amounts that the master defaults to 0.

    `form` is `blank`, `plain` (a plain number), `money` (the entire text is a monetary amount) or
    `other` (no amount could be parsed).
    """
    programs = read_table(spark, data_dir, "programs")
    budget_texts = programs.select("row_no", clean_text("budget").alias("text"))
    parsed = budget_texts.withColumns(
        {"plain": plain_number("text"), "money": money_amount("text")}
    )
    return parsed.selectExpr(
        "row_no",
        """CASE WHEN text = '' THEN 'blank' WHEN plain IS NOT NULL THEN 'plain'
            WHEN money IS NOT NULL THEN 'money' ELSE 'other' END AS form""",
        "coalesce(plain, money) AS amount",
        "plain IS NULL AND coalesce(money, 0) != 0 AS zeroed",
    )


@job
def state_budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate program counts and budgets per export, by state and overall (`ALL`).

    Each row also includes the budget total from the previous export.
    """
    programs = read_table(spark, data_dir, "programs")
    # Programs without a code cannot be deduplicated, so use the row number as their key.
    keyed_programs = clean_programs(programs).selectExpr(
        "export_month",
        "code",
        f"IF(code = '{NOT_SPECIFIED}', row_no, NULL) AS uncoded_row",
        "row_no",
        "state_key",
        "budget",
    )
    group_cols = ["export_month", "state_key"]
    totals = (
        first_per_key(
            keyed_programs, ["export_month", "code", "uncoded_row"], ["row_no"]
        )
        .groupingSets([group_cols, ["export_month"]], *group_cols)
        .agg(
            expr("count(*) AS programs"),
            expr("count_if(budget > 0) AS funded"),
            expr("sum(budget) AS budget_total"),
            expr("max(budget) AS budget_max"),
        )
    )
    months = lit(get_export_months(programs)).cast("array<date>")
    previous_export_window = "PARTITION BY state_key ORDER BY place RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return totals.withColumn(
        "place", array_position(months, col("export_month"))
    ).selectExpr(
        "export_month",
        "coalesce(string(state_key), 'ALL') AS scope",
        "programs",
        "funded",
        "budget_total",
        "budget_max",
        f"max(budget_total) OVER ({previous_export_window}) AS previous_total",
    )


@job
def approx_budget_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 25th, 50th and 90th budget percentiles for each state.

    Only current programs with a plain, positive budget are included, since unparseable budgets
    also default to 0.
    """
    funded = read_current_programs(spark, data_dir).filter("budget > 0")
    probabilities = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    return approximate_quantiles(
        funded, ["state_key"], "budget", probabilities, count="programs"
    )


@job
def county_program_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all current programs in each county's state, ranked by budget.

    Programs are ranked once per state, before the join to counties.
    """
    programs = read_current_programs(spark, data_dir)
    programs = checkpoint(
        programs.selectExpr("state_key AS state_id", "code", "name", "budget")
    )
    ranked = with_row_number(
        programs, "budget_rank", ["-budget", "code"], by=["state_id"]
    )
    # Repartition explicitly because Spark's task sizing does not account for the join's fan-out.
    ranked = ranked.repartition(get_shuffle_partitions(ranked), "code")
    catalog = lookup_join(
        ranked, read_distinct_counties(spark, data_dir), ["state_id"], "inner"
    )
    return catalog.select(
        "fips", "code", "county", "state_id", "name", "budget", "budget_rank"
    )
