"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers.

The patterns use possessive quantifiers and match only from the start of a run of their characters.
They find the same matches as their backtracking equivalents, but in linear time and without
recursion, regardless of text or word length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from countyloom.llm.arrays import let, find_match_spans

_IDENTIFIER_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, entity: string>>"
)


class IdentifierKind(NamedTuple):
    """Rules for matching, validating and normalising one kind of identifier.

    `clue` is a cheap prefilter: only texts that pass it are searched for `pattern`.
    """

    name: str
    clue: Callable[[Column], Column]
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    normal_form: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = transform(split(value, r"\."), lambda octet: octet.try_cast("int"))
    return forall(octets, lambda octet: octet <= 255)


def _is_card_number(value: Column) -> Column:
    def add_digit_sum(acc: Column, x: Column) -> Column:
        return acc + when(x > 9, x - 9).otherwise(x)

    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted_digits = transform(
            reversed_digits, lambda digit, i: digit * (i % 2 + 1)
        )
        checksum = aggregate(weighted_digits, lit(0), add_digit_sum)
        return when(length(digits).between(12, 19), checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"

EMAIL = IdentifierKind(
    "email",
    lambda text: text.contains("@"),
    rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
)
IP = IdentifierKind(
    "ip",
    lambda text: text.rlike(r"\.[0-9]"),
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    _is_ip_address,
)
CARD = IdentifierKind(
    "card",
    lambda text: text.rlike("[0-9](?:[ -]?[0-9]){11}"),
    "[0-9](?:[ -]?[0-9])++",
    _is_card_number,
    _extract_digits,
)
PHONE = IdentifierKind(
    "phone",
    lambda text: text.contains("+"),
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda value: length(_extract_digits(value)).between(9, 15),
    _extract_digits,
)
IDENTIFIER_KINDS = (EMAIL, IP, CARD, PHONE)


def make_named_entity_kind(kind: str, names: Sequence[str]) -> IdentifierKind:
    """Build a kind that matches `names`, such as diagnoses, as case-insensitive whole words."""
    if not names or not all(names):
        raise ValueError("names must be given and may not be empty")
    longest_first = sorted(names, key=len, reverse=True)
    alternation = "|".join(
        r"\Q" + name.replace(r"\E", r"\E\\E\Q") + r"\E" for name in longest_first
    )
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    return IdentifierKind(kind, lambda text: text.rlike(pattern), pattern)


def find_identifiers(
    text: Column, kinds: Sequence[IdentifierKind] = IDENTIFIER_KINDS
) -> Column:
    """Return identifier spans sorted by start and then by kind, or an empty array for null text.

    Each span has its `kind`, that kind's index in `kinds` (`rank`) and its normalised `entity`.
    Matches of one kind are leftmost and non-overlapping. Invalid matches are dropped without
    rescanning their text.
    """

    def find_spans(rank: int, kind: IdentifierKind) -> Column:
        def to_span(match: Column) -> Column:
            entity = concat(lit(f"{kind.name}:"), kind.normal_form(match["value"]))
            return struct(
                match["start"], lit(rank), match["end"], lit(kind.name), entity
            )

        valid_matches = F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        spans = transform(valid_matches, to_span).cast(_IDENTIFIER_SPANS_TYPE)
        return when(kind.clue(text), spans).otherwise(
            array().cast(_IDENTIFIER_SPANS_TYPE)
        )

    return sort_array(
        concat(*(find_spans(rank, kind) for rank, kind in enumerate(kinds)))
    )
