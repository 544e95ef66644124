"""Stream the call logs into a lookup queue, business records and a list of closures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, explode, expr, sequence

from countyloom.catalog import job
from countyloom.functions.times import MINUTE, epoch_micros
from countyloom.operators.joins import lookup_join
from countyloom.operators.ordered import with_running_values
from countyloom.plans.places.details import observations
from countyloom.plans.places.search import (
    HAS_ID,
    get_top_hits,
    filter_successful_searches,
)
from countyloom.sinks.parts import IncrementalLoad, key_bucket, period
from countyloom.sinks.store import Commit, Store
from countyloom.streaming.follower import StreamProcessor, replay

# Maximum delay between a search and a matching details call from the same client.
MATCH_WINDOW = MINUTE

OPEN = "OPERATIONAL"
CLOSED = ("CLOSED_TEMPORARILY", "CLOSED_PERMANENTLY")


def stream_place_ids(search_calls: DataFrame, store: Store) -> StreamProcessor:
    """Append each place id from the top hits to `queue` in the batch where it first appears."""
    hits_df = get_top_hits(
        filter_successful_searches(search_calls), keep=["call_id"]
    ).filter(HAS_ID)
    # Unlike `dropDuplicates`, an aggregation combines rows for hot keys before the shuffle. In a
    # stream, `current_timestamp` is the batch timestamp, which stays the same on redelivery.
    place_ids_df = (
        hits_df.withColumn("batch_time", current_timestamp())
        .groupBy("place_id")
        .agg(
            expr("min(call_id) AS call_id"),
            expr("min(batch_time) = max(batch_time) AS new"),
        )
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append("queue", batch_df.filter("new").drop("new"))

    return StreamProcessor(place_ids_df, store, process_batch)


def _match_hits(events_df: DataFrame) -> DataFrame:
    """As-of join each hit to the first observation at or after it, scanning in reverse time order."""
    details_expr = "struct(moment, call_id, name, rating, business_status)"
    with_details_df = with_running_values(
        events_df,
        by=["period", "place_id", "runner_id"],
        order=["-moment", "rank", "-call_id"],
        previous={"details": f"IF(rank IS NULL, {details_expr}, NULL)"},
    )
    return with_details_df.filter(
        f"rank > 0 AND details.moment - moment <= {MATCH_WINDOW}"
    ).selectExpr(
        "call_id AS search_call_id",
        "rank",
        "query_id",
        "place_id",
        "details.call_id AS details_call_id",
        "details.name",
        "details.rating",
        "details.business_status",
        "period",
    )


def follow_matches(
    search_calls: DataFrame, details_calls: DataFrame, store: Store
) -> StreamProcessor:
    """Maintain `records`: each top hit with the details its client fetched right after the search.

    Hits and observations are stored in `events`, partitioned by `period`. Observations near the
    start of a period are also copied to the previous one, so each batch only needs to recompute
    matches for the affected periods.
    """
    searches_df = filter_successful_searches(search_calls)
    hits_df = get_top_hits(
        searches_df, keep=["call_id", "runner_id", "called_at"]
    ).filter(HAS_ID)
    observations_df = observations(details_calls).select(
        "place_id",
        "call_id",
        "runner_id",
        "called_at",
        "name",
        "rating",
        "business_status",
    )
    window_start = col("called_at") - timedelta(microseconds=MATCH_WINDOW)
    event_period = period(store, "called_at")
    lookback_period = period(store, window_start)
    hits_df = hits_df.drop("name").withColumn("period", event_period)
    observations_df = observations_df.withColumn(
        "period", explode(sequence(lookback_period, event_period))
    )
    events_df = hits_df.unionByName(observations_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        load = IncrementalLoad(commit, batch_df, col("period"))
        merged_df = load.rewrite("events", load.beside_stored("events").distinct())
        load.rewrite("records", _match_hits(merged_df))

    timestamped_df = events_df.withColumn("moment", epoch_micros("called_at")).drop(
        "called_at"
    )
    return StreamProcessor(timestamped_df, store, process_batch)


def follow_closures(details_calls: DataFrame, store: Store) -> StreamProcessor:
    """Maintain `closures`: places previously observed open whose latest known status is closed."""
    statuses_df = observations(details_calls).filter(
        col("business_status").isin(OPEN, *CLOSED)
    )
    is_open = f"business_status = '{OPEN}'"

    def compact_history(history_df: DataFrame) -> DataFrame:
        # Keep only the latest open observation, but all closed ones: a late-arriving open
        # observation may fall between any two of them.
        closed_call = expr(f"IF({is_open}, NULL, seen.call_id) AS closed_call")
        grouped = history_df.groupBy("place_id", "business_status", closed_call)
        return grouped.agg(expr("max(seen) AS seen")).drop("closed_call")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        load = IncrementalLoad(
            commit, compact_history(batch_df), key_bucket(store, "place_id")
        )
        history_df = load.rewrite(
            "sightings", compact_history(load.beside_stored("sightings"))
        )
        last_open_df = (
            history_df.filter(is_open)
            .groupBy("place_id")
            .agg(expr("max(seen) AS last_open"))
        )
        closures_df = (
            lookup_join(
                history_df.filter(f"NOT {is_open}"), last_open_df, ["place_id"], "inner"
            )
            .groupBy("place_id")
            .agg(
                expr("max_by(business_status, seen) AS business_status"),
                expr("max(last_open.called_at) AS last_open_at"),
                expr(
                    "min(seen.called_at) FILTER (WHERE seen > last_open) AS closed_since"
                ),
            )
        )
        load.rewrite("closures", closures_df.filter("closed_since IS NOT NULL"))

    timestamped_df = statuses_df.selectExpr(
        "place_id", "business_status", "struct(called_at, call_id) AS seen"
    )
    return StreamProcessor(timestamped_df, store, process_batch)


@job
def stream_new_place_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue each place id for a details lookup exactly once, when a search first returns it."""
    store = Store.open(spark, output_dir, "stream_new_place_ids")
    return (
        stream_place_ids(replay(store, data_dir, "search_calls"), store)
        .drain()
        .read("queue")
    )


@job
def stream_top_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join search and details responses into business records, regardless of arrival order.

    Each hit is matched to the first successful lookup of its place made by the same client within
    a minute after the search.
    """
    store = Store.open(spark, output_dir, "stream_top_matches")
    searches_df, details_df = (
        replay(store, data_dir, table) for table in ("search_calls", "details_calls")
    )
    return (
        follow_matches(searches_df, details_df, store)
        .drain()
        .read("records")
        .drop("period")
    )


@job
def stream_place_closures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a list of businesses that were previously observed open and are now closed.

    `closed_since` is the time of the first closed observation after the last open one. Places that
    reopen are removed from the list.
    """
    store = Store.open(spark, output_dir, "stream_place_closures")
    return (
        follow_closures(replay(store, data_dir, "details_calls"), store)
        .drain()
        .read("closures")
    )
