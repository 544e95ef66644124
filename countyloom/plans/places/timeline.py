"""Place change history, point-in-time lookups and staleness checks.

The data may be skewed: one frequently polled place can account for a large share of observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.operators.ordered import with_row_number, with_running_values
from countyloom.plans.places.calls import CALL_ORDER
from countyloom.plans.places.details import with_details_outcome, read_observations
from countyloom.plans.places.search import HAS_ID, read_search_outcomes, get_top_hits
from countyloom.sources.tables import read_for_parsing
from countyloom.workspace import checkpoint

TRACKED_FIELDS = ("name", "address", "phone", "website", "business_status")

STALE_HOURS = 720


@job
def place_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to each place's name, address, phone, website or status between lookups.

    Fields missing from a lookup are ignored, and a field's first value does not count as a change.
    """
    observations = read_observations(spark, data_dir).select(
        "place_id", *CALL_ORDER, *TRACKED_FIELDS
    )
    last_value_exprs = {
        f"last_{name}": f"nvl2({name}, struct({name} AS value, called_at), NULL)"
        for name in TRACKED_FIELDS
    }
    observations = checkpoint(observations.distinct())
    comparison_structs = ", ".join(
        f"struct('{name}' AS field_name, last_{name} AS old, {name} AS new_value)"
        for name in TRACKED_FIELDS
    )
    return (
        with_running_values(
            observations, ["place_id"], CALL_ORDER, previous=last_value_exprs
        )
        .selectExpr("place_id", *CALL_ORDER, f"inline(array({comparison_structs}))")
        .filter("new_value != old.value")
        .selectExpr(
            "call_id",
            "field_name",
            "place_id",
            "called_at AS changed_at",
            "old.value AS old_value",
            "new_value",
            "old.called_at AS old_seen_at",
        )
    )


@job
def places_as_of_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top hit with the latest details as of the search time, and their age.

    This as-of join unions hits and observations into one timeline per place to avoid a range join.
    """
    hits = get_top_hits(
        read_search_outcomes(spark, data_dir), keep=["called_at"]
    ).filter(HAS_ID)
    observations = read_observations(spark, data_dir)
    observations = observations.select(
        "place_id", *CALL_ORDER, "rating", "business_status"
    ).distinct()
    events = checkpoint(
        hits.drop("name").unionByName(observations, allowMissingColumns=True)
    )
    # Nulls sort first, so an observation (null query_id) precedes searches with the same timestamp.
    order_by = ["called_at", "query_id", "rank", "call_id"]
    observation_expr = (
        "nvl2(call_id, struct(called_at, call_id, rating, business_status), NULL)"
    )
    return (
        with_running_values(
            events, ["place_id"], order_by, previous={"known": observation_expr}
        )
        .filter("query_id IS NOT NULL")
        .selectExpr(
            "query_id",
            "rank",
            "place_id",
            "known.call_id AS details_call_id",
            "bigint(called_at - known.called_at) AS age_seconds",
            "known.rating",
            "known.business_status",
        )
    )


def find_places_to_refresh(
    hits: DataFrame, calls: DataFrame, stale_hours: int
) -> DataFrame:
    """Return the places in `hits` that need a details lookup, given the history in `calls`.

    Each row has the `reason`, the number of `hits`, their highest `query_id`, and `last_good_at`.
    """
    agg_exprs = expr("count(*) AS hits"), expr("max(query_id) AS query_id")
    candidates = hits.filter(HAS_ID).groupBy("place_id").agg(*agg_exprs)
    call_summary = (
        with_details_outcome(calls)
        .groupBy("place_id")
        .agg(
            expr("max(struct(called_at, call_id, status)) AS last_call"),
            expr("max(called_at) FILTER (WHERE outcome = 'FOUND') AS last_good_at"),
        )
    )
    reason_expr = f"""CASE WHEN last_call IS NULL THEN 'NEVER_CALLED'
        WHEN last_call.status = 'NOT_FOUND' THEN NULL
        WHEN last_good_at IS NULL THEN 'NEVER_ANSWERED'
        WHEN now - last_good_at > INTERVAL {stale_hours} HOURS THEN 'STALE' END"""
    return (
        candidates.join(call_summary, "place_id", "left")
        .withColumn("now", calls.selectExpr("max(called_at)").scalar())
        .selectExpr(
            "place_id", f"{reason_expr} AS reason", "hits", "last_good_at", "query_id"
        )
        .filter("reason IS NOT NULL")
    )


@job
def details_refresh_worklist(
    spark: SparkSession, data_dir: str, stale_hours: int = STALE_HOURS
) -> DataFrame:
    """List places that are stale, never requested or never fetched successfully, most hits first.

    Age is measured from the latest logged call, so the result does not depend on wall-clock time.
    Ids whose latest status is `NOT_FOUND` are excluded to avoid wasted calls.
    """
    hits = get_top_hits(read_search_outcomes(spark, data_dir))
    places_to_refresh = find_places_to_refresh(
        hits, read_for_parsing(spark, data_dir, "details_calls"), stale_hours
    )
    return with_row_number(
        checkpoint(places_to_refresh.drop("query_id")),
        "priority",
        ["-hits", "place_id"],
    )
