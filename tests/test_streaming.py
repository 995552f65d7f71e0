"""Tests for stream batching, retries and exactly-once batch processing under failures.

All failures and truncated lines are simulated.
"""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from quotelake import catalog
from quotelake.functions.retries import RetryPolicy
from quotelake.functions.times import SECOND
from quotelake.jobs import write_log
from quotelake.jobs.ingest import replay_dead_letters
from quotelake.jobs.writes import WriteReport
from quotelake.operators import write_attempts
from quotelake.sources.dataset import SCHEMAS
from quotelake.streaming import feedback, ingest, runner
from quotelake.streaming.replay import replay
from tests import brute_force
from tests.support import (
    at,
    bar,
    delivery,
    landed,
    values,
    write_lines,
)

ONE_FILE_PER_BATCH = runner.Batching(every=None, max_files=1)
EVENT = {
    "coordinator_id": "c",
    "queue_size": 3,
    "capacity": 4,
    "level": "soft",
    "ts": 1.5,
}


@pytest.fixture
def bar_stream(spark, tmp_path):
    """Return a factory for streams over three files of one bar each, all in the same hour."""
    for minute in range(3):
        write_lines(tmp_path / f"inbox/{minute}.json", [bar(ts=at(minutes=minute))])

    def read_stream(batching=ONE_FILE_PER_BATCH):
        schema = catalog.to_ddl(catalog.BARS.fields)
        return runner.read_file_stream(
            spark, tmp_path / "inbox", schema, batching, "json"
        )

    return read_stream


def count_rows(store, batch, mark):
    return WriteReport(submitted=batch.count())


def run(store, stream_df, sink, name="job", **options):
    runner.start(
        store, name, stream_df, {"bars": sink}, ONE_FILE_PER_BATCH, **options
    ).awaitTermination()


@pytest.mark.parametrize(("max_bytes", "batches"), [(1, 3), (10_000, 1)])
def test_batches_are_bounded_by_size_and_drained_on_stop(
    store, bar_stream, max_bytes, batches
):
    batching = runner.Batching(every=SECOND / 20, max_bytes=max_bytes)
    query = runner.start(
        store, "job", bar_stream(batching), {"bars": count_rows}, batching
    )
    runner.drain(query)
    assert not query.isActive
    assert values(write_log.totals(store), "batches", "submitted") == [(batches, 3)]


def test_transient_failures_are_retried_and_logged(store, bar_stream):
    failures = [TimeoutError("slow"), OSError("device busy")]

    def flaky_sink(*batch):
        if failures:
            raise failures.pop()
        return count_rows(*batch)

    run(store, bar_stream(), flaky_sink)
    summary_df = write_attempts.summarize_sinks(
        write_log.read_write_attempts(store), ["bars"]
    )
    assert values(summary_df, "success_count", "failure_count", "rows_written") == [
        (3, 2, 3)
    ]


@pytest.mark.parametrize(("error", "attempts"), [(TimeoutError(), 5), (KeyError(), 1)])
def test_stream_fails_on_exhausted_retries_or_non_retryable_error(
    store, bar_stream, error, attempts
):
    def failing_sink(*batch):
        raise error

    with pytest.raises(StreamingQueryException):
        run(store, bar_stream(), failing_sink, retry=RetryPolicy(first_wait_ms=1))
    assert values(write_log.totals(store), "batches", "failures") == [(0, attempts)]


def test_row_sink_writes_typed_rows_for_tenant(tenant_store, bar_stream):
    run(tenant_store, bar_stream(runner.Batching()), ingest.row_sink("bars", "t1"))
    assert tenant_store.read(catalog.BARS).count() == 3


def test_failing_subscriber_is_isolated_and_catches_up_on_restart(store, bar_stream):
    def unavailable_sink(*batch):
        raise ConnectionRefusedError

    for second_sink, expected_failed in (
        (unavailable_sink, ["second"]),
        (count_rows, []),
    ):
        subscribers = {"first": count_rows, "second": second_sink}
        queries = runner.fan_out(
            store, "job", bar_stream(), subscribers, ONE_FILE_PER_BATCH
        )
        assert runner.drain_all(queries) == expected_failed
    assert values(write_log.totals(store), "sink", "submitted", "failures") == [
        ("first", 3, 0),
        ("second", 3, 1),
    ]


def test_replay_delivers_all_rows_in_order_in_bounded_batches(spark, store, tmp_path):
    batches = []

    def recording_sink(store, batch, mark):
        batches.append(values(batch, "id"))
        return WriteReport()

    history_df = spark.range(100).repartition(3)
    for stream_df in replay(
        history_df, col("id"), tmp_path / "replay", max_batch_rows=25
    ):
        run(store, stream_df, recording_sink)
    assert sum(batches, []) == list(range(100)) and len(batches) == 4


def test_large_file_is_written_in_bounded_sub_batches_with_custom_retry_predicate(
    store, tmp_path
):
    inbox = tmp_path / "inbox"
    write_lines(
        inbox / "feed.json", [delivery(seq, volume=seq) for seq in (5, 1, 4, 2, 3)]
    )
    sub_batches = []
    errors = [TimeoutError(), KeyError()]

    def flaky_sink(store, batch_df, mark):
        sub_batches.append(values(batch_df, "seq"))
        if sub_batches[-1] == [3, 4] and errors:
            raise errors.pop()
        return ingest.store_provider_bars(store, batch_df, mark)

    def run_stream():
        batching = runner.Batching(every=None, max_rows=2)
        feed_df = runner.read_file_stream(
            store.spark, inbox, SCHEMAS["ohlcv_feed"], batching, "json"
        )
        retry_policy = RetryPolicy(
            is_retryable=lambda error: isinstance(error, KeyError)
        )
        runner.start(
            store, "job", feed_df, {"bars": flaky_sink}, batching, retry_policy
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="TimeoutError"):
        run_stream()
    run_stream()
    assert sub_batches == [[1, 2], [3, 4], [3, 4], [3, 4], [5]]
    assert len(store.table(catalog.PROVIDER_BARS).snapshot().marks) == 1
    assert values(store.read(catalog.PROVIDER_BARS), "volume", "update_count") == [
        (5, 2)
    ]
    assert values(write_log.totals(store), "batches", "submitted", "failures") == [
        (3, 5, 2)
    ]
