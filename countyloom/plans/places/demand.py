"""Measure search demand and result stability to assess the benefit of caching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.functions.text import fold_text
from countyloom.operators.ordered import with_running_values
from countyloom.plans.places.search import (
    HAS_ID,
    read_search_outcomes,
    get_top_hits,
    filter_successful_searches,
)
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import checkpoint, save_with_metric

# Log2 of the HyperLogLog register count, chosen for a standard error below 1%.
SKETCH_BITS = 14


@job
def best_match_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeated search text's most frequent top hit and how often the top hit changed.

    Texts are compared ignoring case and spacing. A switch is a query whose top hit differs from
    that of the previous query with the same text.
    """
    searches = read_search_outcomes(spark, data_dir).withColumn(
        "search_text", fold_text("query_text")
    )
    top_hits = get_top_hits(searches, top=1, keep=["search_text", "submitted_at"]).drop(
        "name"
    )
    top_hits = checkpoint(top_hits.filter(f"{HAS_ID} AND search_text IS NOT NULL"))
    order_cols = ["submitted_at", "query_id"]
    per_place = (
        with_running_values(
            top_hits, ["search_text"], order_cols, previous={"previous_id": "place_id"}
        )
        .groupBy("search_text", "place_id")
        .agg(
            expr("count(*) AS wins"),
            expr("count_if(place_id != previous_id) AS switches"),
        )
    )
    return (
        per_place.groupBy("search_text")
        .agg(
            expr("sum(wins) AS queries"),
            expr("count(*) AS distinct_places"),
            expr("min_by(place_id, struct(-wins, place_id)) AS usual_place_id"),
            expr("max(wins) / sum(wins) AS usual_share"),
            expr("sum(switches) AS switches"),
        )
        .filter("queries > 1")
    )


@job
def frequent_search_texts(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return the search texts that account for at least one in every `one_in` queries.

    Counts are exact and use map-side aggregation, so no sketch is needed.
    """
    texts = read_table(spark, data_dir, "place_queries").select(fold_text("query_text"))
    counts = texts.toDF("search_text").groupBy("search_text").count()
    non_null_count = expr("coalesce(sum(nvl2(search_text, count, 0)), 0)")
    counts, total = save_with_metric(counts, checkpoint, non_null_count)
    frequent = counts.filter(f"search_text IS NOT NULL AND count * {one_in} >= {total}")
    return frequent.toDF("search_text", "estimated_queries")


@job
def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily search hit counts with approximate daily and cumulative distinct place counts.

    Includes hits at any rank from every successful call. The cumulative count estimates how many
    details lookups would still be needed with a cache.
    """
    searches = filter_successful_searches(
        read_for_parsing(spark, data_dir, "search_calls")
    )
    daily = (
        searches.selectExpr(
            "call_id", "date(called_at) AS day", "results.place_id AS ids"
        )
        .distinct()
        .selectExpr("day", "explode(ids) AS place_id")
        .filter(HAS_ID)
        .groupBy("day")
        .agg(
            expr("count(*) AS hits"),
            expr(f"hll_sketch_agg(place_id, {SKETCH_BITS}) AS sketch"),
        )
    )
    # The unpartitioned window is safe: it holds one sketch of a few kilobytes per calendar day.
    return daily.selectExpr(
        "day",
        "hits",
        "hll_sketch_estimate(sketch) AS places_that_day",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY day)) AS places_so_far",
    )
