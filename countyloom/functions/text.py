"""Text normalization for CSV cells, names, phone numbers and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    btrim,
    coalesce,
    contains,
    greatest,
    initcap,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rlike,
    size,
    split,
    trim,
    try_element_at,
    when,
)

from countyloom.functions.columns import ColumnOrName, as_column, typed_literal

NOT_SPECIFIED = "Not Specified"
NOT_AVAILABLE = "N/A"

# Strings treated as missing values when they match an entire CSV cell.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace (the last is the ideographic space, U+3000), plus U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_SPACES = r"\p{IsWhite_Space}\x1c-\x1f"
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def _is_null_token(cell: Column) -> Column:
    return array_contains(typed_literal(NULL_TOKENS, "array<string>"), cell)


def null_if_token(cell: ColumnOrName) -> Column:
    """Replace values in `NULL_TOKENS` with null, leaving all others unchanged."""
    cell = as_column(cell)
    return when(~_is_null_token(cell), cell)


def trim_space(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace from both ends; Spark's `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each run of cased letters: `o'DRAL-tor` becomes `O'Dral-Tor`."""
    # `initcap` only splits words on spaces, so insert a temporary space before each run.
    spaced = regexp_replace(text, f"{_CASED}+", " $0")
    capitalized = regexp_replace(initcap(spaced), f" (?={_CASED})", "")
    return when(rlike(text, lit(r"^[A-Za-z ]*+\z")), initcap(text)).otherwise(
        capitalized
    )


def zero_pad(code: ColumnOrName, width: int) -> Column:
    """Left-pad a code with zeros after its sign, if any. Longer codes are never truncated."""
    padded = lpad(code, greatest(length(code), lit(width)), "0")
    signed = regexp_replace(padded, r"^(0*)([+-])", "$2$1")
    return when(rlike(code, lit("^[+-]")), signed).otherwise(padded)


def strip_tags(text: ColumnOrName) -> Column:
    """Remove each span from `<` to the next `>`, leaving HTML entities unchanged."""
    # The second alternative consumes and restores an unclosed tag in one match, for linear time.
    return regexp_replace(text, "<(?:[^>]*+>|(?<=(<))([^>]*+))", "$1$2")


def clean_text(cell: ColumnOrName) -> Column:
    """Strip markup and surrounding whitespace; missing values and `nan` become empty strings."""
    cell = as_column(cell)
    stripped = when(contains(cell, lit("<")), strip_tags(cell)).otherwise(cell)
    text = when(~_is_null_token(cell), trim_space(stripped))
    # Wrap the text in an array to evaluate it once; null and `nan` then join to an empty string.
    return array_join(array_remove(array(text), "nan"), "")


def fold_text(text: ColumnOrName) -> Column:
    """Normalize text for comparison: lowercase, collapse whitespace and trim; null if empty."""
    # The pattern skips single spaces, which are by far the most common case.
    normalized = trim(
        regexp_replace(lower(text), f"[{_SPACES}](?:[{_SPACES}]++|(?<! ))", " ")
    )
    return nullif(normalized, lit(""))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of letters, returning an empty array for null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)


def phone_key(phone: ColumnOrName) -> Column:
    """Return the digits of a phone number if there are exactly ten, else null."""
    return regexp_substr(regexp_replace(phone, "[^0-9]+", ""), lit(r"^[0-9]{10}\z"))


def address_state(address: ColumnOrName) -> Column:
    """Extract the lowercase state from a `street, town, state, zip` address; null if absent."""
    parts = split(address, ",")
    state = lower(trim_space(try_element_at(parts, lit(-2))))
    return when(size(parts) >= 3, nullif(state, lit("")))


def redact_keys(text: ColumnOrName) -> Column:
    """Redact the value of every `key=` parameter, up to the next `&` or whitespace."""
    return regexp_replace(text, f"key=[^&{_SPACES}]*", "key=REDACTED")


def redact_api_keys_in_json(body: ColumnOrName, except_in: str) -> Column:
    """Redact every `key=` value in JSON or other text, skipping the string field `except_in`."""
    exempt_field_pattern = rf'"{except_in}"\s*+:\s*+"(?:[^"\\]++|\\.)*+"'
    pattern = rf'(?s)\G((?:{exempt_field_pattern}|(?!key=).)*+)key=[^&{_SPACES}"\\]*+'
    redacted = regexp_replace(body, pattern, "$1key=REDACTED")
    return when(contains(body, lit("key=")), redacted).otherwise(as_column(body))
