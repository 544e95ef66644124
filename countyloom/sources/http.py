"""Send a DataFrame of requests to an HTTP service, or replay responses from a call log.

A source is a function from requests to responses. Requests have a key column plus `url`, `params`
or both; responses have the key column and at most one row per request. A failed call also produces
a response row, with the error recorded in `failure` or `http_status`.
"""

from __future__ import annotations

import math
import socket
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError, URLError
from urllib.parse import quote, quote_plus, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from countyloom.operators.joins import fits_broadcast
from countyloom.operators.ranking import last_per_key
from countyloom.sinks.storage import Storage
from countyloom.sinks.store import Store
from countyloom.workspace import checkpoint, new_temp_path, save_with_metric

Source = Callable[[DataFrame], DataFrame]

# SQL predicates on a response row.
IS_HTTP_ERROR = "coalesce(http_status BETWEEN 400 AND 599, false)"
SUCCEEDED = f"(failure IS NULL AND NOT {IS_HTTP_ERROR})"

_RESPONSE_SCHEMA = pa.schema(
    {
        "called_at": pa.timestamp("us"),
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "failure": pa.string(),
        "error_text": pa.string(),
        "content": pa.binary(),
    }
)


def get_latest_calls(
    log_df: DataFrame, requests_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest logged call per requested key by `order`, which must end with the call id.

    Calls are ranked using only the key and ordering columns, so a hot key contributes one response
    body. If the selected ids are small enough to broadcast, the log is filtered before the shuffle
    and no other bodies are shuffled.
    """
    id_col = order[-1]
    latest_df = last_per_key(log_df.select(*keys, *order), keys, order)
    ids_df = latest_df.join(requests_df, list(keys), "left_semi").select(id_col)
    id_stats = array(F.count("*"), F.min(id_col), F.max(id_col))
    ids_df, (count, min_id, max_id) = save_with_metric(ids_df, checkpoint, id_stats)
    ids_df = broadcast(ids_df) if fits_broadcast(ids_df, 8 * count) else ids_df
    in_range_df = log_df.where(col(id_col).between(min_id, max_id))
    return in_range_df.join(ids_df, id_col, "left_semi").dropDuplicates([id_col])


def make_replay_source(log_df: DataFrame, key: str, order: Sequence[str]) -> Source:
    """Create a source that returns the latest logged response for each request key."""
    return lambda requests_df: get_latest_calls(log_df, requests_df, [key], order)


def _classify_failure(error: Exception) -> str:
    is_connect_error = isinstance(error, URLError)
    cause = error.reason if is_connect_error else error
    if isinstance(cause, socket.gaierror):
        return "dns_failure"
    if isinstance(cause, TimeoutError):
        return "connect_timeout" if is_connect_error else "read_timeout"
    return "connection_reset" if isinstance(cause, OSError) else "bad_request"


@dataclass(frozen=True)
class HttpClient:
    """Sends GET requests from `connections` tasks, rate limited to `requests_per_second` in total.

    The API key is added inside the task and redacted from responses, so it never appears in a
    DataFrame, query plan or log. `headers`, such as a user agent, are sent with every request.
    """

    api_key: str | None = field(default=None, repr=False)
    requests_per_second: float = 10.0
    connections: int = 4
    timeout_s: float = 30.0
    open_url: Callable = field(default=urllib.request.urlopen, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _exchange(self, url: str) -> dict:
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError("only http and https addresses are fetched")
        request = (
            urllib.request.Request(url, headers=dict(self.headers))
            if self.headers
            else url
        )
        try:
            with self.open_url(request, timeout=self.timeout_s) as response:
                return {"http_status": response.status, "content": response.read()}
        except HTTPError as error:
            return {
                "http_status": error.code,
                "failure": "redirect_loop" if error.code < 400 else None,
                "error_text": f"HTTP {error.code} for {url}",
                "content": error.read(),
            }

    def _get(self, url: str, params: dict[str, str]) -> dict:
        if self.api_key:
            params = params | {"key": self.api_key}
        url = quote(url, safe="%/:=&?~+!$,;'@()*[]#")
        if params:
            url += ("&" if "?" in url else "?") + urlencode(params)
        called_at = datetime.now(UTC).replace(tzinfo=None)
        start_time = time.monotonic()
        try:
            response = self._exchange(url)
        except (OSError, HTTPException, ValueError) as error:
            response = {
                "failure": _classify_failure(error),
                "error_text": f"{error} for {url}",
            }
        for secret in {self.api_key, quote_plus(self.api_key)} if self.api_key else ():
            if "error_text" in response:
                response["error_text"] = response["error_text"].replace(
                    secret, "REDACTED"
                )
            if "content" in response:
                response["content"] = response["content"].replace(
                    secret.encode(), b"REDACTED"
                )
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        return response | {"called_at": called_at, "elapsed_ms": elapsed_ms}

    def send(self, requests_df: DataFrame, key: str) -> DataFrame:
        """Return one response per request. Persist the result, or each action resends requests."""
        interval = self.connections / self.requests_per_second

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_start = time.monotonic()
            for batch in batches:
                for index, request in enumerate(batch.to_pylist()):
                    time.sleep(max(0.0, next_start - time.monotonic()))
                    next_start = time.monotonic() + interval
                    response = self._get(
                        request["url"] or "", dict(request.get("params") or ())
                    )
                    row = pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)
                    yield row.add_column(0, key, batch[key].slice(index, 1))

        response_fields = from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True)
        schema = StructType([requests_df.schema[key], *response_fields])
        return requests_df.repartition(self.connections, key).mapInArrow(
            fetch_partition, schema
        )


def _split_requests(
    requests_df: DataFrame, key: str, batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches of about `batch_size` requests, written once so each scans only its own rows."""
    requests_df, total = save_with_metric(requests_df, checkpoint, F.count("*"))
    if total <= batch_size:
        yield requests_df
        return
    spark = requests_df.sparkSession
    num_batches = math.ceil(total / batch_size)
    folder = new_temp_path(spark, "requests")
    bucketed_df = requests_df.withColumn("slice", pmod(xxhash64(key), lit(num_batches)))
    bucketed_df.repartition("slice").write.partitionBy("slice").parquet(folder)
    for name in Storage(spark, folder).names(f"{folder}/slice=*"):
        yield spark.read.schema(requests_df.schema).parquet(f"{folder}/{name}")


def fetch_missing(
    store: Store,
    table: str,
    requests_df: DataFrame,
    key: str,
    source: Source,
    batch_size: int | None = None,
    settled: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fetch and append responses for keys missing from `table`, and return the latest per key.

    If `batch_size` is set, responses are committed in batches of about that size, so an interrupted
    run loses at most one batch. If given, `settled` filters the stored responses to those considered
    final, and the remaining requests are retried.
    """
    progress = {}
    if table in store:
        completed_df = store.read(table)
        if settled:
            completed_df = settled(completed_df)
            progress = {f"{table}_retried": True}
        requests_df = requests_df.join(completed_df, key, "left_anti")
    for batch_df in (
        _split_requests(requests_df, key, batch_size) if batch_size else [requests_df]
    ):
        with store.commit(**progress) as commit:
            commit.append(
                table, source(batch_df).withColumn("attempt", lit(store.version))
            )
    responses_df = store.read(table)
    was_retried = f"{table}_retried" in store.progress
    return (
        last_per_key(responses_df, [key], ["attempt"]) if was_retried else responses_df
    )
