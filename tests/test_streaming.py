"""Tests for stream recovery and late data. Final results are also checked against SQL elsewhere."""

from __future__ import annotations

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from countyloom.catalog import get_all_jobs
from countyloom.sinks.store import Store
from countyloom.sources.tables import SCHEMAS, table_path
from countyloom.streaming import places, usage
from countyloom.streaming.follower import BATCH_BYTES, REPLAY_BATCHES
from tests.made_up import START, call, found, write_tables
from tests.support import assert_same_rows, collect_rows

STREAMING_JOBS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}
STATIC_TABLES = ("county_lookup", "state_info", "contacts")


def at(seconds):
    return START + timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds an input batch, restarts the stream and reads its output table."""
    batch_dirs = []

    def process_batch(build_follower, output_table, **rows_by_table):
        batch_dirs.append(
            write_tables(tmp_path / "in" / str(len(batch_dirs)), **rows_by_table)
        )
        streams = (
            spark.readStream.schema(SCHEMAS[name]).parquet(
                f"{tmp_path}/in/*/{name}.parquet"
            )
            for name in rows_by_table
        )
        return sorted(
            collect_rows(
                build_follower(*streams, Store(spark, tmp_path / "out"))
                .drain()
                .read(output_table)
            )
        )

    return process_batch


def land_input_files(source_dir, target_dir, shard_ids):
    """Copy static tables in full and the given shards (of three) of streamed tables as files."""
    for table in SCHEMAS:
        rows = pq.read_table(table_path(source_dir, table))
        table_dir = Path(table_path(target_dir, table))
        table_dir.mkdir(parents=True, exist_ok=True)
        if table in STATIC_TABLES:
            pq.write_table(rows, table_dir / "all.parquet")
            continue
        for shard_id in shard_ids:
            pq.write_table(rows[shard_id::3], table_dir / f"{shard_id}.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def disturbed_runs(spark, awkward_dir, tmp_path_factory):
    """Run each stream with injected failures and late files, then uninterrupted as a baseline."""
    original_publish = Store._publish
    failure_counts = Counter()
    lock = threading.Lock()

    def publish_with_failures(store, state):
        """Fail once just before the second batch's commit, and once just after it."""
        if store.root.endswith("stopped") and state["progress"].get("batch") == 1:
            with lock:
                failure_counts[store.root] += 1
            if failure_counts[store.root] == 2:
                original_publish(store, state)
            raise OSError("stopped")
        original_publish(store, state)

    def run_recovery_and_baseline(job, job_dir):
        input_dir = land_input_files(awkward_dir, job_dir / "in", [0])
        output_dir = str(job_dir / "stopped")
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped"):
                job(spark, input_dir, output_dir)
        job(spark, input_dir, output_dir)
        assert Store(spark, output_dir).progress["batch"] == REPLAY_BATCHES - 1
        return job(
            spark, land_input_files(awkward_dir, job_dir / "in", [1, 2]), output_dir
        ), job(spark, input_dir)

    job_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMING_JOBS}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_JOBS)
    ) as pool:
        patch.setattr(Store, "_publish", publish_with_failures)
        return {
            name: pool.submit(run_recovery_and_baseline, job, job_dirs[name])
            for name, job in STREAMING_JOBS.items()
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_commit_failures_and_late_files_do_not_change_results(disturbed_runs, name):
    # Exclude call_id because the call associated with a queued ID depends on arrival order.
    recovered_df, baseline_df = (
        df.drop("call_id") for df in disturbed_runs[name].result()
    )
    assert_same_rows(recovered_df, collect_rows(baseline_df))
    assert not baseline_df.isEmpty()


def test_rewritten_input_file_raises_error(spark, tmp_path):
    rows = [{"query_id": n, "runner_id": 1, "submitted_at": at(n)} for n in range(9)]
    output_dir = str(tmp_path / "out")
    usage.stream_runner_sessions(
        spark, write_tables(tmp_path, place_queries=rows[:1]), output_dir
    )
    with pytest.raises(ValueError, match="has changed since it was streamed"):
        usage.stream_runner_sessions(
            spark, write_tables(tmp_path, place_queries=rows), output_dir
        )


def test_batch_size_is_limited_by_bytes(spark, tmp_path, configure):
    configure(BATCH_BYTES[0], 1)
    rows = [call(call_id, "", query_id=call_id) for call_id in range(6)]
    writer = spark.createDataFrame(rows, SCHEMAS["search_calls"]).coalesce(1).write
    writer.option("maxRecordsPerFile", 1).parquet(table_path(tmp_path, "search_calls"))
    places.stream_new_place_ids(spark, str(tmp_path), str(tmp_path / "out"))
    assert Store(spark, tmp_path / "out").progress["batch"] == 5


def test_small_batch_reads_and_writes_only_affected_partitions(
    spark, deliver, tmp_path, monkeypatch
):
    def process_batch(*days):
        lookups = [found(day, "a", 86_400 * day) for day in days]
        deliver(
            places.follow_matches, "records", search_calls=[], details_calls=lookups
        )
        return Store(spark, tmp_path / "out").folders("events")

    before = process_batch(*range(40))
    original_read = Store._read
    read_paths = set()

    def record_read(store, table):
        read_paths.update(f"{store.root}/{folder}" for folder in table.parts.values())
        return original_read(store, table)

    monkeypatch.setattr(Store, "_read", record_read)
    after = process_batch(0, 39, 40)
    assert len(before) == 40 and len(after.items() - before.items()) == 3
    assert len(read_paths & set(before.values())) == 2


def test_late_query_merges_two_sessions(deliver):
    def process_batch(*minutes):
        rows = [
            {"query_id": m, "runner_id": 1, "submitted_at": at(60 * m)} for m in minutes
        ]
        return deliver(usage.follow_sessions, "sessions", place_queries=rows)

    assert process_batch(0, 60) == [
        (1, at(0), at(0), 1, 1),
        (1, at(3_600), at(3_600), 1, 1),
    ]
    assert process_batch(30, -30) == [(1, at(-1_800), at(3_600), 4, 4)]


def test_closures_are_updated_by_late_and_new_status_events(deliver):
    def process_batch(**seconds_by_status):
        rows = [
            found(second, "a", second, business_status=status)
            for status, seconds in seconds_by_status.items()
            for second in seconds
        ]
        return deliver(places.follow_closures, "closures", details_calls=rows)

    assert process_batch(CLOSED_TEMPORARILY=[20, 40], CLOSED_PERMANENTLY=[50]) == []
    assert process_batch(OPERATIONAL=[10]) == [
        ("a", "CLOSED_PERMANENTLY", at(10), at(20))
    ]
    assert process_batch(OPERATIONAL=[30]) == [
        ("a", "CLOSED_PERMANENTLY", at(30), at(40))
    ]
    assert process_batch(OPERATIONAL=[60]) == []


def test_late_lookup_with_earlier_event_time_replaces_match(deliver):
    def process_batch(searches, lookups):
        rows = deliver(
            places.follow_matches,
            "records",
            search_calls=searches,
            details_calls=lookups,
        )
        return [row[4] for row in rows]

    search = call(1, {"status": "OK", "results": [{"place_id": "a"}]}, 50, query_id=1)
    assert process_batch([], [found(7, "a", 110), found(8, "a", 49)]) == []
    assert process_batch([search], []) == [7]
    assert process_batch([], [found(9, "a", 70)]) == [9]
    assert process_batch([search], [found(6, "a", 71)]) == [9]
