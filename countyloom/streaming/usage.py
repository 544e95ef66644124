"""Streaming usage metrics for the places API: hourly health and client sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from countyloom.catalog import job
from countyloom.functions.text import trim_space
from countyloom.functions.times import MINUTE, hour_start, time_bucket
from countyloom.plans.places.calls import union_call_logs, with_status
from countyloom.sinks.parts import IncrementalLoad, key_bucket, period
from countyloom.sinks.store import Commit, Store
from countyloom.streaming.follower import StreamProcessor, replay

SESSION_GAP_MINUTES = 30


def stream_hourly_health(calls: DataFrame, store: Store) -> StreamProcessor:
    """Maintain `hourly_health` from both call logs, recomputing the periods each batch affects."""
    group_keys = ["endpoint", "hour_start"]
    facts = with_status(calls).withColumn("hour_start", hour_start("called_at"))

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        load = IncrementalLoad(commit, batch, period(store, "hour_start"))
        # Duplicates share the same hour, so deduplicating the affected periods is sufficient.
        deduplicated = load.rewrite("calls", load.beside_stored("calls").distinct())
        health = deduplicated.groupBy(*group_keys).agg(
            expr("count(*) AS calls"),
            expr("count_if(status IN ('OK', 'ZERO_RESULTS')) AS answered"),
            expr("count_if(broken) AS broken_calls"),
            expr("count_if(status = 'OVER_QUERY_LIMIT') AS over_quota"),
            expr("avg(elapsed_ms) AS mean_elapsed_ms"),
            expr("max(elapsed_ms) AS max_elapsed_ms"),
        )
        load.rewrite("hourly_health", health)

    return StreamProcessor(
        facts.select(*group_keys, "call_id", "status", "broken", "elapsed_ms"),
        store,
        process_batch,
    )


def _merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each runner's spans into sessions when they overlap or are within `gap_minutes`.

    A runner has at most two spans per half hour, so the time range bounds the size of its window
    partition.
    """
    window_spec = "PARTITION BY runner_id ORDER BY started_at"
    max_prior_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    within_gap = f"started_at <= {max_prior_end} + INTERVAL {gap_minutes} MINUTES"
    sessionized = spans.withColumn(
        "opening", expr(f"IF({within_gap}, NULL, started_at)")
    )
    sessionized = sessionized.withColumn(
        "session", expr(f"max(opening) OVER ({window_spec})")
    )
    return sessionized.groupBy("runner_id", expr("session AS started_at")).agg(
        expr("max(ended_at) AS ended_at"),
        expr("sum(queries) AS queries"),
        expr("sum(blank_queries) AS blank_queries"),
    )


def follow_sessions(
    queries: DataFrame, store: Store, gap_minutes: int = SESSION_GAP_MINUTES
) -> StreamProcessor:
    """Maintain `sessions`, grouping each client's queries that are at most `gap_minutes` apart."""
    bucketed_queries = queries.select(
        "runner_id",
        "submitted_at",
        time_bucket("submitted_at", gap_minutes * MINUTE).alias("slot"),
        (coalesce(trim_space("query_text"), lit("")) == "").alias("blank"),
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        # Time buckets are as wide as the gap, so a client's queries in one bucket share a session.
        # This lets a high-volume client's queries be pre-aggregated before the shuffle.
        spans = (
            batch.groupBy("runner_id", "slot")
            .agg(
                expr("min(submitted_at) AS started_at"),
                expr("max(submitted_at) AS ended_at"),
                expr("count(*) AS queries"),
                expr("count_if(blank) AS blank_queries"),
            )
            .drop("slot")
        )
        load = IncrementalLoad(commit, spans, key_bucket(store, "runner_id"))
        load.rewrite(
            "sessions", _merge_spans(load.beside_stored("sessions"), gap_minutes)
        )

    return StreamProcessor(bucketed_queries, store, process_batch)


@job
def stream_api_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track calls, failures, quota errors and latency per endpoint and hour as the logs arrive."""
    store = Store.open(spark, output_dir, "stream_api_health")
    calls = union_call_logs(partial(replay, store, data_dir))
    return stream_hourly_health(calls, store).drain().read("hourly_health")


@job
def stream_runner_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each client's query stream; a late-arriving query may merge two sessions.

    A session ends after more than 30 minutes of inactivity.
    """
    store = Store.open(spark, output_dir, "stream_runner_sessions")
    queries = replay(store, data_dir, "place_queries")
    return follow_sessions(queries, store).drain().read("sessions")
