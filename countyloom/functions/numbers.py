"""Strict number parsing that, unlike Spark's casts, rejects `5d`, `0x1p3` and `NaN`."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nanvl,
    regexp_replace,
    regexp_substr,
    translate,
    when,
)

from countyloom.functions.columns import ColumnOrName, as_column
from countyloom.functions.text import clean_text, trim_space

UNKNOWN_STATE = -1

# Scale word exponents, and a pattern for monetary amounts such as `250,000` or `$1.2 million`.
SCALE_WORDS = {"thousand": 3, "million": 6, "billion": 9}
MONEY_PATTERN = (
    rf"\$?(?:\d{{1,3}}(?:,\d{{3}})++|\d++)(?:\.\d++)?(?: (?i:{'|'.join(SCALE_WORDS)}))?"
)

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def _extract_decimal_literal(text: ColumnOrName) -> Column:
    return regexp_substr(trim_space(text), lit(_DECIMAL_PATTERN))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating `number` once.
    return nanvl(as_column(number) % math.inf, lit(None))


def plain_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal (optional sign, fraction, exponent) as a double; null if invalid."""
    return finite_or_null(_extract_decimal_literal(text).cast("double"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a decimal as an exact bigint, truncating toward zero; null if invalid or too large."""
    text = as_column(text)
    literal = _extract_decimal_literal(text)
    return (
        when(text.rlike(r"^\d{1,18}\z"), text.try_cast("bigint"))
        # Short-circuit fractions so exponents like `1e-999999999` never reach the decimal cast.
        .when(F.abs(literal.cast("double")) < 1, 0).otherwise(
            literal.try_cast("decimal(38,19)").try_cast("bigint")
        )
    )


def state_key(state_id: ColumnOrName) -> Column:
    """Return an export record's join key, mapping invalid state ids to `UNKNOWN_STATE`."""
    return coalesce(whole_number(state_id), lit(UNKNOWN_STATE))


def number_or_zero(cell: ColumnOrName) -> Column:
    """Clean a raw cell and parse it as a plain decimal, defaulting to 0 (e.g. for `$5,000`)."""
    return coalesce(plain_number(clean_text(cell)), lit(0.0))


def money_amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount, returning null unless the entire string matches."""
    literal = translate(regexp_substr(text, lit(rf"^{MONEY_PATTERN}\z")), "$,", "")
    # Use an exponent to avoid the floating-point error of multiplying, e.g. 4.1 by a million.
    for word, exponent in SCALE_WORDS.items():
        literal = regexp_replace(literal, f"(?i) {word}", f"e{exponent}")
    return literal.cast("double")


def number_text(number: ColumnOrName) -> Column:
    """Format a number for display: `4` and `0.0005` rather than `4.0` and `5.0E-4`."""
    return call_function("format_number", as_column(number), lit("0." + "#" * 40))
