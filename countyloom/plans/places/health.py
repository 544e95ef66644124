"""Health metrics for the place service and its clients: request rates, outages and latency."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.functions.times import MILLISECOND, SECOND, epoch_micros, hour_start
from countyloom.operators.joins import lookup_join
from countyloom.operators.ordered import with_row_number, with_running_values
from countyloom.operators.quantiles import approximate_quantiles
from countyloom.plans.places.calls import union_call_logs, with_status
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import checkpoint


@job
def details_pacing_audit(
    spark: SparkSession, data_dir: str, pause_ms: int = 100
) -> DataFrame:
    """Report each client's peak details call rate and number of pauses shorter than `pause_ms`.

    Each call emits a +1 event when it starts and a -1 event one second later. Their running total
    is the call count in a one-second sliding window, regardless of burst size.
    """
    calls = read_table(spark, data_dir, "details_calls")
    calls = calls.select("runner_id", "call_id", "called_at", "elapsed_ms").distinct()
    calls = checkpoint(calls.withColumn("called_at", epoch_micros("called_at")))
    end_time_expr = f"called_at + bigint(coalesce(elapsed_ms, 0)) * {MILLISECOND}"
    events = calls.selectExpr(
        "runner_id",
        "call_id",
        f"stack(2, called_at, 1, {end_time_expr}, called_at + {SECOND}, -1, NULL) AS (moment, step, ends)",
    )
    running_totals = with_running_values(
        events,
        by=["runner_id"],
        order=["moment", "step", "call_id"],
        totals={"in_second": "step"},
        previous={"previous_end": "ends"},
    )
    pause_expr = "IF(step = 1, moment - previous_end, NULL)"
    return running_totals.groupBy("runner_id").agg(
        expr("count(ends) AS calls"),
        expr(f"count_if({pause_expr} < {pause_ms * MILLISECOND}) AS short_pauses"),
        expr(f"min({pause_expr}) / {MILLISECOND} AS min_pause_ms"),
        expr("max(in_second) AS peak_per_second"),
    )


@job
def api_outage_periods(
    spark: SparkSession, data_dir: str, min_calls: int = 5
) -> DataFrame:
    """Find consecutive hours in which at least half of all calls failed, for reprocessing.

    Both call logs are aggregated by clock hour, and hours with fewer than `min_calls` calls are
    ignored. `runners` is the number of clients with a failed call in the period.
    """
    calls = with_status(union_call_logs(partial(read_for_parsing, spark, data_dir)))
    hour = hour_start("called_at").alias("hour")
    hourly_runner_counts = checkpoint(
        calls.select("endpoint", "call_id", "runner_id", "broken", hour)
        .distinct()
        .groupBy("hour", expr("IF(broken, runner_id, NULL) AS hit_runner"))
        .agg(expr("count(*) AS calls"), expr("count_if(broken) AS broken_calls"))
    )
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in ("calls", "broken_calls")]
    outage_hours = hourly_runner_counts.groupBy("hour").agg(*sum_exprs)
    outage_hours = outage_hours.filter(
        f"calls >= {min_calls} AND 2 * broken_calls >= calls"
    )
    # Gaps and islands: hour minus row number is constant across consecutive outage hours.
    periods = with_row_number(outage_hours, "position", ["hour"]).selectExpr(
        "hour", "hour - position * INTERVAL 1 HOUR AS period"
    )
    return (
        lookup_join(hourly_runner_counts, periods, ["hour"], "inner")
        .groupBy("period")
        .agg(
            expr("min(hour) AS period_start"),
            expr("max(hour) + INTERVAL 1 HOUR AS period_end"),
            *sum_exprs,
            expr("count(DISTINCT hit_runner) AS runners"),
        )
        .drop("period")
    )


@job
def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per endpoint and day, including failed calls."""
    calls = union_call_logs(partial(read_table, spark, data_dir)).filter(
        "elapsed_ms IS NOT NULL"
    )
    latencies = calls.selectExpr(
        "endpoint", "call_id", "date(called_at) AS day", "elapsed_ms"
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return approximate_quantiles(
        latencies.distinct(),
        ["endpoint", "day"],
        "elapsed_ms",
        quantiles,
        count="calls",
    )
