"""Refresh the directory by fetching place details with per-row field masks and parameters."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, sha2, struct, to_json

from countyloom.catalog import job
from countyloom.operators.joins import lookup_join
from countyloom.plans.places.calls import details_params
from countyloom.plans.places.details import with_details_outcome
from countyloom.plans.places.directory import merge_calls, read_directory
from countyloom.plans.places.search import read_search_outcomes, get_top_hits
from countyloom.plans.places.service import PlaceService, fetch_lookups
from countyloom.plans.places.timeline import STALE_HOURS, find_places_to_refresh
from countyloom.sinks.csv_folder import write_csv
from countyloom.sinks.store import Store
from countyloom.sources.tables import read_for_parsing, read_table
from countyloom.workspace import checkpoint, run_concurrently

_SERIALIZED_PARAMS = """array_join(
    transform(array_sort(map_entries(params)), pair -> pair.key || '=' || pair.value), '&')"""


def refresh_places(
    store: Store, places: DataFrame, service: PlaceService, run: str
) -> DataFrame:
    """Fetch details for each row's `place_id` using its `field_mask` and `details_params`.

    Found places are merged into the stored directory. The result, also published as `refreshed` and
    `csv`, contains the other columns of `places`, the request `params`, the response's `call_id`,
    `status` and `outcome`, and the current directory values. Requests are deduplicated per `run`:
    restarting with the same name skips completed requests, while a new name sends them again.
    """
    passthrough_cols = [
        name for name in places.columns if name not in ("field_mask", "details_params")
    ]
    request_key = struct(lit(run), "place_id", expr("array_sort(map_entries(params))"))
    requests = places.select(*passthrough_cols, details_params().alias("params"))
    requests = checkpoint(
        requests.withColumn("request_id", sha2(to_json(request_key), 256))
    )
    unique_requests = requests.filter("place_id != ''").select(
        "request_id", "place_id", "params"
    )
    unique_requests = checkpoint(unique_requests.dropDuplicates(["request_id"]))

    responses = fetch_lookups(store, unique_requests, service).join(
        unique_requests.drop("params"), "request_id"
    )
    merge_calls(store, responses.withColumn("runner_id", lit(None).cast("long")))
    outcomes = with_details_outcome(responses).select(
        "request_id", "call_id", "status", "outcome"
    )
    directory = read_directory(store).join(unique_requests, "place_id", "left_semi")
    directory_cols = ["name", "phone", "business_status", "last_seen"]
    request_outcomes = lookup_join(requests, outcomes, ["request_id"])
    refreshed = lookup_join(
        request_outcomes, directory.select("place_id", *directory_cols), ["place_id"]
    ).selectExpr(
        *passthrough_cols,
        f"{_SERIALIZED_PARAMS} AS params",
        "call_id",
        "status",
        "coalesce(outcome, 'NOT_RECORDED') AS outcome",
        *directory_cols,
    )
    with store.commit() as commit:
        refreshed = commit.replace("refreshed", refreshed)
        write_csv(commit, "csv", refreshed, ["place_id", "params"])
    return refreshed


@job
def place_details_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: PlaceService | None = None,
    stale_hours: int = STALE_HOURS,
    replay_hours: int = 336,
) -> DataFrame:
    """Fetch details for missing and stale places, update the directory and export the results.

    Each request uses the field mask and parameters of the last query that found the place. Without
    a `service`, responses are replayed from the last `replay_hours` of the details log, and only
    earlier calls are treated as history.
    """
    store = Store.open(spark, output_dir, "place_details_refresh")
    call_log = read_table(spark, data_dir, "details_calls")
    history = read_for_parsing(spark, data_dir, "details_calls")
    latest_call_at = call_log.selectExpr("max(called_at)").first()[0]
    if service is None:
        cutoff = (
            f"TIMESTAMP_NTZ '{latest_call_at - timedelta(hours=replay_hours)}'"
            if latest_call_at
            else "NULL"
        )
        history, replay_log = history.filter(f"called_at < {cutoff}"), call_log.filter(
            f"called_at >= {cutoff}"
        )
        service = PlaceService.recorded(spark, data_dir, details_log=replay_log)

    hits = get_top_hits(read_search_outcomes(spark, data_dir))
    places_to_refresh = find_places_to_refresh(hits, history, stale_hours).join(
        read_table(spark, data_dir, "place_queries"), "query_id"
    )
    places_to_refresh = places_to_refresh.select(
        "place_id", "reason", "query_id", "field_mask", "details_params"
    )
    places_to_refresh, _ = run_concurrently(
        spark,
        [lambda: checkpoint(places_to_refresh), lambda: merge_calls(store, history)],
    )
    return refresh_places(store, places_to_refresh, service, run=str(latest_call_at))
