"""Fetch and parse place details responses, and flatten successful calls into observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.operators.ranking import last_per_key
from countyloom.plans.places.calls import CALL_ORDER, with_status
from countyloom.plans.places.search import HAS_ID, get_top_hits, get_search_outcomes
from countyloom.plans.places.service import PlaceService, fetch_details, fetch_searches
from countyloom.sinks.store import Store
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import checkpoint

_RESULT_SCHEMA = """result: struct<place_id: string, name: string, formatted_address: string,
    formatted_phone_number: string, website: string, rating: double, user_ratings_total: bigint,
    business_status: string, types: array<string>,
    geometry: struct<location: struct<lat: double, lng: double>>>"""

# Maps each place column to its field path in a details result.
PLACE_FIELDS = {
    "returned_id": "place_id",
    "name": "name",
    "address": "formatted_address",
    "phone": "formatted_phone_number",
    "website": "website",
    "rating": "rating",
    "total_ratings": "user_ratings_total",
    "business_status": "business_status",
    "types": "types",
    "lat": "geometry.location.lat",
    "lng": "geometry.location.lng",
}


def with_details_outcome(calls: DataFrame) -> DataFrame:
    """Add `status`, `message`, `outcome` and a `place` struct with a `FOUND` result's fields."""
    fields = ", ".join(
        f"reply.result.{path} AS {name}" for name, path in PLACE_FIELDS.items()
    )
    return with_status(calls, _RESULT_SCHEMA).selectExpr(
        "*",
        "IF(status = 'OK' AND reply.result IS NOT NULL, 'FOUND', 'FAILED') AS outcome",
        f"struct({fields}) AS place",
    )


def read_latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest logged call for each requested id, parsed by `with_details_outcome`."""
    calls = read_table(spark, data_dir, "details_calls")
    return with_details_outcome(last_per_key(calls, ["place_id"], CALL_ORDER))


def observations(calls: DataFrame) -> DataFrame:
    """Return one flattened row per log row with a `FOUND` outcome, without deduplicating."""
    successful_calls = with_details_outcome(calls).filter("outcome = 'FOUND'")
    return successful_calls.select(
        "call_id", "place_id", "runner_id", "called_at", "place.*"
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full details log and return its `observations`."""
    return observations(read_for_parsing(spark, data_dir, "details_calls"))


@job
def place_details_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful details call into one typed row, with nulls for missing fields."""
    return (
        read_observations(spark, data_dir).drop("runner_id").dropDuplicates(["call_id"])
    )


@job
def place_details_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: PlaceService | None = None,
) -> DataFrame:
    """Fetch details once for each distinct place in the top hits and store the responses.

    If no `service` is given, responses are replayed from the call logs.
    """
    store = Store.open(spark, output_dir, "place_details_fetch")
    service = service or PlaceService.recorded(spark, data_dir)
    queries = read_table(spark, data_dir, "place_queries")
    hits = get_top_hits(
        get_search_outcomes(queries, fetch_searches(store, queries, service))
    )
    places_to_fetch = checkpoint(
        hits.filter(HAS_ID).groupBy("place_id").agg(expr("count(*) AS hits"))
    )
    responses = with_details_outcome(fetch_details(store, places_to_fetch, service))
    return places_to_fetch.join(responses, "place_id", "left").selectExpr(
        "place_id",
        "hits",
        "call_id",
        "status",
        "message",
        "coalesce(outcome, 'NOT_RECORDED') AS outcome",
    )
