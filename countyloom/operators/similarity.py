"""Exact edit-distance similarity joins that avoid comparing all pairs in a group.

If a string is split into `max_edits + 1` segments, at least one is unchanged by the allowed edits
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings are therefore bucketed using their
segments as blocking keys. Names with a common suffix, like "... Energy Office", produce oversized
buckets. These are stripped of their shared text and split again until the buckets are small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    inline,
    isnull,
    struct,
    when,
    xxhash64,
)

from countyloom.functions.columns import typed_literal
from countyloom.operators.joins import lookup_join
from countyloom.operators.ranking import first_per_key
from countyloom.workspace import (
    checkpoint,
    save_with_metric,
    repartition_to_cores,
    stage,
)

# A bucket is oversized if it exceeds either limit: comparisons per entry or total comparisons.
MAX_COMPARISONS_PER_ENTRY = 32
_BUCKET_PAIRS = 1_000_000


def _cuts(max_edits: int) -> Column:
    """Return the segments to extract: fixed for a candidate, all feasible alignments for a query.

    `longer` is the query length minus the candidate length. At least one matching segment has no
    more edits than segments before it, and likewise after it, which bounds its `shift`.
    """
    offsets = range(-max_edits, max_edits + 1)
    query_segments = [
        {"piece": index, "longer": length_diff, "shift": shift}
        for index in range(max_edits + 1)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
    ]
    candidate_segments = [
        seg for seg in query_segments if seg["longer"] == seg["shift"] == 0
    ]
    schema = "array<struct<piece: int, longer: int, shift: int>>"
    return when(col("seeks"), typed_literal(query_segments, schema)).otherwise(
        typed_literal(candidate_segments, schema)
    )


def _split_buckets(entries: DataFrame, max_edits: int, partners: int) -> DataFrame:
    """Split buckets by segment, keeping only those that contain both queries and candidates."""
    num_segments = max_edits + 1
    segmented = (
        entries.select("*", inline(_cuts(max_edits)))
        .selectExpr(
            "*",
            "length(rest) - longer AS whole",
            f"piece * whole DIV {num_segments} + shift AS start",
            f"(piece + 1) * whole DIV {num_segments} + shift AS stop",
        )
        .filter("whole >= 0 AND start >= 0 AND stop <= length(rest)")
        .selectExpr(
            "seeks",
            "entry",
            "xxhash64(bucket, whole, piece, substr(rest, start + 1, stop - start)) AS bucket",
            "concat(substr(rest, 1, start), substr(rest, stop + 1)) AS rest",
        )
    )
    is_oversized = f"pairs > least({partners} * entries, {_BUCKET_PAIRS})"
    buckets = (
        segmented.groupBy("bucket")
        .agg(
            expr("count(*) AS entries"),
            expr("double(count_if(seeks)) * count_if(NOT seeks) AS pairs"),
            expr("max(length(rest)) FILTER (WHERE NOT seeks) AS uncut"),
        )
        .filter("pairs > 0")
        .selectExpr("bucket", f"{is_oversized} AND uncut >= {num_segments} AS crowded")
    )
    return lookup_join(segmented, buckets, ["bucket"], "inner")


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which do not affect edit distances."""

    def common_prefix_length(text_sql: str) -> Column:
        # The common prefix of the minimum and maximum strings is shared by all strings in between.
        min_chars, max_chars = (
            f"split({agg_func}({text_sql}), '')" for agg_func in ("min", "max")
        )
        char_matches = (
            f"zip_with({min_chars}, {max_chars}, (a, b) -> a <=> b) || array(false)"
        )
        return expr(f"array_position({char_matches}, false) - 1")

    affix_lengths = (
        entries.groupBy("bucket")
        .agg(
            common_prefix_length("rest"),
            common_prefix_length("reverse(rest)"),
            expr("min(length(rest))"),
        )
        .toDF("bucket", "head", "tail", "shortest")
        .selectExpr("bucket", "head", "least(head + tail, shortest) AS shared")
    )
    return lookup_join(entries, affix_lengths, ["bucket"]).selectExpr(
        "seeks",
        "entry",
        "bucket",
        "substr(rest, head + 1, length(rest) - shared) AS rest",
    )


def _pairs_within_edit_distance(
    entries: DataFrame, max_edits: int, partners: int
) -> DataFrame:
    """Pair queries (`seeker`) with all candidates (`entry`) within `max_edits`; pairs may repeat."""
    pair_dfs = []
    while True:
        bucketed = _split_buckets(entries, max_edits, partners)
        bucketed, oversized_count = save_with_metric(
            bucketed, stage, count_if("crowded")
        )
        joinable = repartition_to_cores(bucketed.filter("NOT crowded"), "bucket")
        queries = joinable.filter("seeks").selectExpr(
            "bucket", "entry AS seeker", "rest AS sought"
        )
        pair_dfs.append(queries.join(joinable.filter("NOT seeks"), "bucket"))
        if not oversized_count:
            pairs = reduce(DataFrame.union, pair_dfs)
            return pairs.filter(f"levenshtein(sought, rest, {max_edits}) >= 0")
        entries = _trim_common_affixes(bucketed.filter("crowded"))


def closest_match(
    queries: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    texts: tuple[str, str],
    prefer: Sequence[str],
    max_edits: int = 2,
    partners: int = MAX_COMPARISONS_PER_ENTRY,
) -> DataFrame:
    """Match each distinct query string to the closest candidate in its `by` group by edit distance.

    `texts` names the query and candidate columns to compare, and the `prefer` sort order breaks
    ties. The result has `by`, the query string, the candidate's other columns and `distance`.
    Queries with no candidate within `max_edits` are omitted. `partners` is the number of
    comparisons per entry above which a bucket is split further; it never affects the result.
    """
    query_col, candidate_col = texts
    unique_queries = queries.select(*by, query_col).distinct()
    unique_candidates = first_per_key(candidates, [*by, candidate_col], prefer)
    fields = [
        *by,
        query_col,
        *(name for name in unique_candidates.columns if name not in by),
    ]
    joined = checkpoint(
        unique_queries.withColumn("rest", col(query_col))
        .join(
            unique_candidates.withColumn("rest", col(candidate_col)),
            [*by, "rest"],
            "full",
        )
        .select("rest", struct(*fields).alias("entry"), xxhash64(*by).alias("bucket"))
    )
    # An exact match is always the closest, so only unmatched queries need fuzzy matching.
    exact_matches = joined.filter(
        f"entry.{query_col} = entry.{candidate_col}"
    ).selectExpr("entry.*", "0")
    entries = joined.withColumn("seeks", isnull(f"entry.{candidate_col}"))
    fuzzy_matches = (
        _pairs_within_edit_distance(entries, max_edits, partners)
        .filter(" AND ".join(f"seeker.{name} = entry.{name}" for name in by))
        .selectExpr(
            *(
                f"{'seeker' if name == query_col else 'entry'}.{name}"
                for name in fields
            ),
            f"levenshtein(seeker.{query_col}, entry.{candidate_col}, {max_edits}) AS distance",
        )
    )
    closest = first_per_key(
        fuzzy_matches.filter("distance >= 0"), [*by, query_col], ["distance", *prefer]
    )
    return closest.union(exact_matches)
