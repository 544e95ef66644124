"""Build request parameters and normalize response statuses for place service calls."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, expr, lit

from countyloom.catalog import job
from countyloom.functions.json_bodies import parse_json_object
from countyloom.functions.text import redact_keys
from countyloom.sources.http import IS_HTTP_ERROR, SUCCEEDED
from countyloom.sources.tables import read_for_parsing, read_table

CALL_LOGS = {"search": "search_calls", "details": "details_calls"}

# When a request has multiple calls, the latest by these columns is used.
CALL_ORDER = ("called_at", "call_id")

# Defaults for a query with no field mask and for a failure with no error message.
DEFAULT_FIELD_MASK = (
    "name,formatted_address,geometry,rating,user_ratings_total,website,"
    "formatted_phone_number,business_status,place_id,type"
)
NO_MESSAGE = "No specific error message."

_ENVELOPE_FIELDS = "status: string, error_message: string, error: string"
_FAILURE_TYPE_SQL = f"""CASE
    WHEN failure IN ('connect_timeout', 'connection_reset', 'dns_failure') THEN 'CONNECTION_ERROR'
    WHEN failure = 'read_timeout' THEN 'TIMEOUT_ERROR'
    WHEN failure IS NOT NULL THEN 'REQUEST_ERROR'
    WHEN {IS_HTTP_ERROR} THEN 'HTTP_ERROR'
    WHEN reply IS NULL THEN 'JSON_ERROR' END"""
_MESSAGE_SQL = f"""CASE
    WHEN breakage = 'JSON_ERROR' THEN 'JSON_DECODE_ERROR'
    WHEN broken THEN coalesce(error_text, status)
    WHEN status IN ('OK', 'ZERO_RESULTS') THEN NULL
    ELSE coalesce(reply.error_message, reply.error, status, '{NO_MESSAGE}') END"""


def _build_request_params(name: str, value_sql: str, overrides: str) -> Column:
    """Merge a base parameter with a map of overrides, dropping null values and the API key."""
    overrides = f"coalesce({overrides}, map())"
    base = f"map('{name}', {value_sql})"
    merged = f"IF(map_contains_key({overrides}, '{name}'), {overrides}, map_concat({base}, {overrides}))"
    return expr(
        f"map_filter({merged}, (name, value) -> value IS NOT NULL AND name != 'key')"
    )


def search_params() -> Column:
    """Build the parameter map for a query's search request."""
    return _build_request_params("query", "query_text", "search_params")


def details_params() -> Column:
    """Build the parameter map for a query's details requests, excluding each hit's place id."""
    field_mask_sql = f"coalesce(nullif(field_mask, ''), '{DEFAULT_FIELD_MASK}')"
    return _build_request_params("fields", field_mask_sql, "details_params")


def with_status(calls: DataFrame, payload_schema: str | None = None) -> DataFrame:
    """Add the parsed `reply` along with `status`, `message` and `broken` columns.

    A call is `broken` if the service returned no JSON object. `payload_schema` declares the fields
    to parse in addition to status and error; omit it when only the status is needed.
    """
    schema = (
        f"{_ENVELOPE_FIELDS}, {payload_schema}" if payload_schema else _ENVELOPE_FIELDS
    )
    return (
        calls.withColumn(
            "reply", parse_json_object(expr(f"IF({SUCCEEDED}, body, NULL)"), schema)
        )
        .selectExpr(
            "*",
            f"{_FAILURE_TYPE_SQL} AS breakage",
            "coalesce(breakage, reply.status) AS status",
            "breakage IS NOT NULL AS broken",
        )
        .withColumn("message", redact_keys(expr(_MESSAGE_SQL)))
        .drop("breakage")
    )


def union_call_logs(read_log: Callable[[str], DataFrame]) -> DataFrame:
    """Union the search and details logs, tagged by `endpoint`. `read_log` loads a table by name."""
    logs = (
        read_log(table).selectExpr(
            f"'{endpoint}' AS endpoint",
            "call_id",
            "runner_id",
            "called_at",
            "elapsed_ms",
            "http_status",
            "failure",
            "error_text",
            "body",
        )
        for endpoint, table in CALL_LOGS.items()
    )
    return reduce(DataFrame.union, logs)


@job
def api_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each query's effective request parameters per endpoint, excluding the API key.

    A query's extra parameters override the search text or the field mask, and a null value removes
    a parameter.
    """
    params_by_endpoint = create_map(
        lit("search"), search_params(), lit("details"), details_params()
    )
    return (
        read_table(spark, data_dir, "place_queries")
        .select("query_id", explode(params_by_endpoint))
        .selectExpr(
            "query_id", "key AS endpoint", "explode(value) AS (param_name, param_value)"
        )
    )


@job
def api_call_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status and message for each logged call, covering transport, HTTP and JSON errors.

    A call is `broken` if it returned no JSON object. Successful calls have no message, and API keys
    in messages are redacted.
    """
    calls = with_status(union_call_logs(partial(read_for_parsing, spark, data_dir)))
    return calls.select("endpoint", "call_id", "status", "broken", "message").distinct()
