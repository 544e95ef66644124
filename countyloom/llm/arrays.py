"""Column expressions for arrays and text spans, using only built-in functions.

Naive implementations take quadratic time on very long texts: `substring` scans UTF-8 from the
start, `aggregate` copies its accumulator array at every step, and `array_contains` is a linear
scan. These helpers run in at most O(n log n). Spans are structs with `start` and `end` as
zero-based code point offsets, with `end` exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def _powers_of_two(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the size of an array."""
    exponents = sequence(lit(0), length(F.bin(size(values))) - 1)
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum of non-negative integers, doubling the stride each step."""

    def combine_at_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values, lambda bound: aggregate(_powers_of_two(bound), bound, combine_at_stride)
    )


def sorted_contains(values: Column, target: Column) -> Column:
    """Check whether an ascending array contains a non-null target, using binary search.

    The array is evaluated at every step, so pass a plain column or one bound by `let`.
    """

    def binary_search(bound_target: Column) -> Column:
        def advance(i: Column, step: Column) -> Column:
            return when(get(values, i + step) <= bound_target, i + step).otherwise(i)

        candidate_index = aggregate(reverse(_powers_of_two(values)), lit(0), advance)
        return coalesce(get(values, candidate_index) == bound_target, lit(False))

    return let(target, binary_search)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the span and `value` of each leftmost, non-overlapping match of a pattern.

    The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(
            matches,
            prefix_scan(lengths, operator.add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def find_span_gaps(text: Column, spans: Column) -> Column:
    """Return the `start` and `value` of the text before each span and after the last one.

    Spans must be sorted by start. A span that starts inside an earlier one has an empty gap.
    """

    def extract_gaps(utf32_bytes: Column) -> Column:
        def build_gap(start: Column, end: Column) -> Column:
            num_bytes = coalesce(4 * end, length(utf32_bytes)) - 4 * start
            # The decoder strips a leading BOM, so prepend one to preserve any U+FEFF in the text.
            with_bom = concat(
                lit(_UTF32_BYTE_ORDER_MARK),
                substring(utf32_bytes, 4 * start + 1, num_bytes),
            )
            return struct(
                start.alias("start"), decode(with_bom, "UTF-32").alias("value")
            )

        gap_starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
        return zip_with(gap_starts, spans["start"], build_gap)

    return let(encode(text, "UTF-32"), extract_gaps)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with `replacement(span)`, merging overlaps. Sort spans by start first."""

    def build_segment(gap: Column, span: Column) -> Column:
        replacement_text = when(
            span["start"] >= gap["start"], replacement(span)
        ).otherwise("")
        return concat(gap["value"], replacement_text)

    def apply_replacements(bound_spans: Column) -> Column:
        segments = zip_with(
            find_span_gaps(text, bound_spans), bound_spans, build_segment
        )
        return when(size(bound_spans) > 0, array_join(segments, "")).otherwise(text)

    return let(spans, apply_replacements)
