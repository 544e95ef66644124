"""Text search: fetch and classify responses, and extract ranked hits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from countyloom.catalog import job
from countyloom.operators.ranking import last_per_key
from countyloom.plans.places.calls import CALL_ORDER, with_status
from countyloom.plans.places.service import PlaceService, fetch_searches
from countyloom.sinks.store import Store
from countyloom.sources.tables import read_for_parsing, read_table

# Maximum number of hits per query to fetch details for.
TOP_HITS = 5

# SQL predicate for hits that have a place id to look up.
HAS_ID = "place_id != ''"

_RESULTS_SCHEMA = "results: array<struct<place_id: string, name: string>>"


def create_text_queries(
    spark: SparkSession, query_texts: Sequence[str], params: Mapping[str, str]
) -> DataFrame:
    """Create ad hoc queries. Their ids are content hashes, so stored responses are reused."""
    rows = [(text, dict(params)) for text in dict.fromkeys(query_texts)]
    queries = spark.createDataFrame(
        rows, "query_text string, search_params map<string,string>"
    )
    hash_input = "query_text, array_sort(map_entries(search_params))"
    return queries.selectExpr(f"xxhash64({hash_input}) AS query_id", "*")


def filter_successful_searches(calls: DataFrame) -> DataFrame:
    """Return search calls with status OK and their `results`, without deduplicating log rows."""
    return (
        with_status(calls, _RESULTS_SCHEMA)
        .filter("status = 'OK'")
        .selectExpr("*", "reply.results")
    )


def _parse_responses(calls: DataFrame) -> DataFrame:
    results_expr = "IF(status = 'OK', reply.results, NULL) AS results"
    parsed = with_status(calls, _RESULTS_SCHEMA)
    return parsed.selectExpr("query_id", *CALL_ORDER, "status", "message", results_expr)


def _with_outcome(queries: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    return queries.join(parsed_responses, "query_id", "left").selectExpr(
        "*",
        "coalesce(array_size(results), 0) AS found",
        f"least(found, {TOP_HITS}) AS to_process",
        """CASE WHEN call_id IS NULL THEN 'NOT_RECORDED' WHEN found > 0 THEN 'HITS'
            WHEN status = 'ZERO_RESULTS' THEN 'NO_RESULTS' ELSE 'ERROR' END AS outcome""",
    )


def get_search_outcomes(queries: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each query to its single response, if any, and add `outcome`, `results` and hit counts.

    Status OK with no hits is an `ERROR`, since the service reports empty results as `ZERO_RESULTS`.
    """
    return _with_outcome(queries, _parse_responses(responses))


def read_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read search outcomes directly from the call log.

    Equivalent to `get_search_outcomes`, for reports that do not need to store the responses.
    """
    calls = read_for_parsing(spark, data_dir, "search_calls")
    queries = read_table(spark, data_dir, "place_queries")
    # Parse before deduplicating to avoid shuffling response bodies. Few queries are sent twice, so
    # the extra parsing is cheap.
    return _with_outcome(
        queries, last_per_key(_parse_responses(calls), ["query_id"], CALL_ORDER)
    )


def get_top_hits(
    searches: DataFrame, top: int | None = TOP_HITS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `(query_id, rank, place_id, name)` and `keep` for each search's first `top` hits.

    The limit is applied before any filtering, so hits dropped downstream are not replaced.
    """
    results_expr = "results" if top is None else f"slice(results, 1, {top})"
    hits = searches.selectExpr("*", f"posexplode({results_expr}) AS (position, hit)")
    return hits.selectExpr(
        "query_id", "position + 1 AS rank", "hit.place_id", "hit.name", *keep
    )


@job
def place_search_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: PlaceService | None = None,
) -> DataFrame:
    """Run each query once, store the raw response and classify it as hits, no results or error.

    Without a `service`, responses are replayed from the call log.
    """
    store = Store.open(spark, output_dir, "place_search_fetch")
    queries = read_table(spark, data_dir, "place_queries")
    responses = fetch_searches(
        store, queries, service or PlaceService.recorded(spark, data_dir)
    )
    return get_search_outcomes(queries, responses).select(
        "query_id", "call_id", "status", "message", "outcome", "found", "to_process"
    )


@job
def search_hits_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit in each query's response, with its rank."""
    return get_top_hits(read_search_outcomes(spark, data_dir), top=None)
