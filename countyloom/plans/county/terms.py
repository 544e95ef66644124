"""Extract structured program terms from summary and budget text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    transform,
    translate,
    try_element_at,
)

from countyloom.catalog import job
from countyloom.functions.anchors import decode_entities
from countyloom.functions.columns import typed_literal
from countyloom.functions.numbers import plain_number
from countyloom.functions.text import clean_text, fold_text, null_if_token
from countyloom.sources.tables import read_for_parsing

# Keyword vocabularies for incentive types, eligible sectors and technologies.
INCENTIVES = ("audit", "buyback", "exemption", "grant", "loan", "rebate", "tax credit")
SECTORS = (
    "agricultural",
    "commercial",
    "farm",
    "government",
    "industrial",
    "low-income",
    "multifamily",
    "municipal",
    "nonprofit",
    "residential",
    "school",
    "tribal",
)
TECHNOLOGIES = (
    "biomass",
    "fuel cell",
    "geothermal",
    "heat pump",
    "hydro",
    "insulation",
    "lighting",
    "solar",
    "storage",
    "weatherization",
    "wind",
)

_KILOWATTS = {"kw": 1, "kilowatt": 1, "mw": 1_000, "megawatt": 1_000}
_MONTHS = {"month": 1, "year": 12}
_DAYS = {"day": 1, "week": 7, "month": 30}
_PERCENT = {"%": 1, "percent": 1}

# Base-10 exponent for each magnitude suffix.
_SCALE_EXPONENTS = {
    "k": 3,
    "thousand": 3,
    "m": 6,
    "mm": 6,
    "million": 6,
    "b": 9,
    "bn": 9,
    "billion": 9,
}

# Maps each spelling of a rate unit to its canonical name.
_RATE_UNITS = {
    "w": "W",
    "watt": "W",
    "kw": "kW",
    "kilowatt": "kW",
    "mw": "MW",
    "megawatt": "MW",
    "kwh": "kWh",
    "kilowatt hour": "kWh",
    "mwh": "MWh",
    "megawatt hour": "MWh",
    "therm": "therm",
    "gallon": "gallon",
    "ton": "ton",
    "sq ft": "sq ft",
    "square foot": "sq ft",
}

_AT_MOST = "up to|at most|under|below|no more than|not exceed|not to exceed|capped at|maximum of"
_NUMBER = r"(?<![\d.,])(?:\d++(?:,\d{3})*+(?:\.\d++)?+|\.\d++)"
# Reject amounts with unrecognized trailing characters, such as `$5q` or `12,34`.
_AMOUNT = rf"{_NUMBER}(?: ?(?:{'|'.join(_SCALE_EXPONENTS)})\b)?+(?!\w|[.,]\d)"
_UNIT = "|".join(sorted(_RATE_UNITS, key=len, reverse=True)).replace(" ", "[ -]")
_PER_UNIT = rf"(?: ?/ ?| (?:per|an?|for each) (?:installed )?)({_UNIT})s?\b"
_RATE = rf"(\$ ?{_AMOUNT}|{_NUMBER} ?(?:¢|cents?\b)){_PER_UNIT}"

# Maps each output column to its unit conversion factors and (prefix, suffix) regex patterns.
_QUANTITIES = {
    "cost_share_percent": (_PERCENT, [("", r" of (?:\w++ ){0,3}?costs?\b")]),
    "supply_share_percent": (
        _PERCENT,
        [("", r" of (?:\w++ ){0,3}?(?:supply|sales|load)\b")],
    ),
    "max_system_kw": (
        _KILOWATTS,
        [(rf"\b(?:{_AT_MOST}|smaller than|less than) ", r"\b(?!.hour)")],
    ),
    "award_interval_months": (_MONTHS, [("every ", r"\b")]),
    "decision_days": (_DAYS, [("(?<!repaid |repayable )within ", r"\b")]),
}
_LOAN_QUANTITIES = {
    "interest_percent": (
        _PERCENT,
        [
            ("", r" (?:(?:fixed|annual|simple) )?(?:interest|apr)\b"),
            (r"\b(?:interest(?: rates?)?|apr)(?: of| is| at| as low as|:) ", ""),
        ],
    ),
    "term_months": (
        _MONTHS,
        [
            (r"\b(?:terms?|periods?|loans?)(?: of| is| for|:)? (?:up to )?", r"\b"),
            (
                r"\b(?:repaid|repayable|repayment|financed) (?:over|in|within) (?:up to )?",
                r"\b",
            ),
            ("", r" (?:term|loan|repayment|contract)s?\b"),
        ],
    ),
}
_EXCLUSIONS = (
    "’t qualify",
    "'t qualify",
    "not qualify",
    "not eligible",
    "ineligible",
    "excluded",
)
_REQUIREMENTS = (" must ", " require")


def _normalize_text(col_name: str) -> Column:
    """Normalize raw text, replacing HTML tags with spaces but keeping the `<` in `< 5 kW`."""
    # A single-element array evaluates the text once, however often decoding references it.
    untagged = array(
        regexp_replace(null_if_token(col_name), "</?[A-Za-z][^<>]*+>", " ")
    )
    return coalesce(fold_text(transform(untagged, decode_entities)[0]), lit(""))


def _contains_any(col_name: str, substrings: Iterable[str]) -> str:
    return " OR ".join(
        f"contains({col_name}, {substring!r})" for substring in substrings
    )


def _extract_max_quantity(
    units: Mapping[str, int], patterns: Iterable[tuple[str, str]]
) -> Column:
    """Extract the largest matching quantity from the summary, converted to the first of `units`."""
    # Prefilter sentences with a substring search, which is far cheaper than a regex.
    candidate_text = expr(
        f"array_join(filter(sentences, text -> {_contains_any('text', units)}), ' ')"
    )
    quantity_pattern = f"({_NUMBER}[ -]?(?:{'|'.join(units)}))s?"
    matches = (
        regexp_extract_all(candidate_text, lit(prefix + quantity_pattern + suffix))
        for prefix, suffix in patterns
    )
    factors = typed_literal(units, "map<string,double>")

    def to_base_unit(phrase: Column) -> Column:
        number = regexp_replace(phrase, r"[^\d.]", "").cast("double")
        return number * element_at(factors, regexp_replace(phrase, r"[\d., -]", ""))

    return array_max(transform(concat(*matches), to_base_unit))


def _parse_dollars(phrase: Column) -> Column:
    """Parse an amount such as `$2.5m`, `1,000` or `8 cents` into dollars."""
    exponents = typed_literal(
        _SCALE_EXPONENTS | {"": 0, "¢": -2, "cent": -2, "cents": -2},
        "map<string,string>",
    )
    exponent = try_element_at(exponents, regexp_replace(phrase, r"[$\d., ]", ""))
    # Scientific notation avoids the floating-point error of multiplying, e.g., 4.1 by a million.
    return concat(regexp_replace(phrase, r"[^\d.]", ""), lit("e"), exponent).try_cast(
        "double"
    )


def _find_keywords(vocabulary: tuple[str, ...], col_name: str = "offered") -> Column:
    match_exprs = (
        rf"IF(contains({col_name}, '{word}') AND {col_name} RLIKE r'\b(?<!non-){word}s?\b', '{word}', NULL)"
        for word in vocabulary
    )
    return expr(f"array_compact(array({', '.join(match_exprs)}))")


def _find_sentences_containing(substrings: Iterable[str]) -> Column:
    return expr(
        f"array_distinct(filter(sentences, text -> {_contains_any('text', substrings)}))"
    )


def extract_terms(programs: DataFrame) -> DataFrame:
    """Return one row of terms per raw program row. Terms missing from the text are null."""
    is_exclusion = _contains_any("text", _EXCLUSIONS)
    clauses_sql = (
        r"flatten(transform(sentences, text -> split(text, ';|,? but |,? while ')))"
    )
    normalized = (
        programs.select(
            "row_no",
            "export_month",
            null_if_token("code").alias("code"),
            _normalize_text("name").alias("name"),
            _normalize_text("summary").alias("summary"),
            lower(clean_text("budget")).alias("budget"),
        )
        .selectExpr("*", r"split(replace(summary, '. ', '.\n'), '\n') AS sentences")
        .selectExpr(
            "*",
            f"IF({_contains_any('summary', _EXCLUSIONS)}, {clauses_sql}, sentences) AS clauses",
        )
        .selectExpr(
            "*",
            f"concat_ws(' ', name, filter(clauses, text -> NOT ({is_exclusion}))) AS offered",
            f"concat_ws(' ', filter(clauses, text -> {is_exclusion})) AS refused",
        )
    )
    budget = col("budget")
    budget_match = regexp_substr(
        budget, lit(rf"\$ ?{_AMOUNT}(?!{_PER_UNIT})|^{_AMOUNT}\z")
    )
    cap_pattern = lit(rf"\$(?<=(?:{_AT_MOST}) \$)({_AMOUNT})(?!{_PER_UNIT})")
    rate, unit = (regexp_extract("summary", _RATE, group) for group in (1, 2))
    unit_names = typed_literal(_RATE_UNITS, "map<string,string>")
    term_cols = {
        "incentives": _find_keywords(INCENTIVES),
        "sectors": _find_keywords(SECTORS),
        "technologies": _find_keywords(TECHNOLOGIES),
        "requirements": _find_sentences_containing(_REQUIREMENTS),
        "exclusions": _find_sentences_containing(_EXCLUSIONS),
        **{name: _extract_max_quantity(*spec) for name, spec in _QUANTITIES.items()},
        "max_award": array_max(
            transform(regexp_extract_all("summary", cap_pattern), _parse_dollars)
        ),
        "budget_amount": coalesce(plain_number(budget), _parse_dollars(budget_match)),
        "budget_is_ceiling": budget.rlike(rf"\b(?:{_AT_MOST})\b"),
        "budget_is_yearly": budget.rlike(r"(?:per |a |/)(?:year|yr)\b|annual"),
        "budget_is_uncapped": budget.rlike(r"\bno (?:cap|limit)\b|unlimited"),
        "excluded_sectors": _find_keywords(SECTORS, "refused"),
        "rate": _parse_dollars(rate),
        "rate_unit": try_element_at(unit_names, translate(unit, "-", " ")),
        **{
            name: _extract_max_quantity(*spec)
            for name, spec in _LOAN_QUANTITIES.items()
        },
    }
    return normalized.withColumns(term_cols).select(
        "row_no", "export_month", "code", *term_cols
    )


@job
def program_terms_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract eligibility, rates, caps and periods from each program record as structured fields.

    If a summary states a quantity more than once, the maximum is used. For rates, in dollars per
    `rate_unit`, the first match is used. Rates are never parsed as caps or budgets, and keywords in
    exclusion clauses are not listed as offered.
    """
    return extract_terms(read_for_parsing(spark, data_dir, "programs"))
