"""Tests for streams backed by Spark's state store. The query restarts for each input batch."""

import random
import time
from functools import partial
from unittest import mock

import pytest

from quotelake import catalog
from quotelake.functions.times import MICROSECOND
from quotelake.jobs import write_log
from quotelake.sources.store import Store
from quotelake.streaming import ingest, runner, views
from quotelake.streaming.jobs import STREAM_JOBS
from tests import brute_force
from tests.support import START, land_and_stream, at, bar, signal, values


@pytest.fixture
def store(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Store(session, tmp_path / "store")


@pytest.fixture
def send(store, tmp_path):
    def run_job(job, *rows):
        stream_df = land_and_stream(store.spark, tmp_path / "in", job.source, rows)
        job.start(
            store, "job", stream_df, runner.Batching(every=None)
        ).awaitTermination()

    return run_job


def read_state_store(store):
    return store.spark.read.load(store.checkpoint("job"), "statestore")


def test_backpressure_level_stays_hard_until_queue_drains(store, send):
    op_sizes = [("put", 6), ("put", 8), ("get", 6), ("put", 7), ("get", 5), ("put", 7)]
    base_entry = {"coordinator_id": "c", "ts": START, "capacity": 10}
    log = [
        base_entry | {"entry_id": n, "op": op, "queue_size": size}
        for n, (op, size) in enumerate(op_sizes)
    ]
    for entries in log[:2], log[2:]:
        send(STREAM_JOBS["backpressure_from_state"], *entries)
    transitions = values(store.read(catalog.LEVEL_EVENTS), "entry_id", "level")
    assert transitions == [(0, "soft"), (1, "hard"), (4, "ok"), (5, "soft")]


def test_open_hours_use_state_and_late_or_corrected_hours_are_recomputed(store, send):
    def send_and_get_hours_from_state(*bars):
        with mock.patch.object(
            views, "recompute", wraps=views.recompute
        ) as recompute_spy:
            send(STREAM_JOBS["hourly_bars_from_state"], *bars)
        return values(
            recompute_spy.call_args.kwargs["ready"], "bucket_start", "bar_count"
        )

    def make_bar(hour, minute, high, **overrides):
        return (
            bar(ts=at(hours=hour, minutes=minute), high_price=high, updated_at=START)
            | overrides
        )

    assert send_and_get_hours_from_state(make_bar(0, 0, 9), make_bar(5, 0, 8)) == [
        (START, 1),
        (at(hours=5), 1),
    ]
    assert send_and_get_hours_from_state(make_bar(0, 1, 3), make_bar(5, 1, 4)) == [
        (at(hours=5), 2)
    ]
    assert send_and_get_hours_from_state(make_bar(5, 0, 2, updated_at=at(days=1))) == []
    assert values(
        store.read(catalog.HOURLY_BARS), "bucket_start", "high_price", "volume"
    ) == [
        (START, 9, 20),
        (at(hours=5), 4, 20),
    ]
    assert read_state_store(store).count() == 1


def test_deduplication_drops_duplicates_before_merge_but_keeps_corrections_and_replays(
    store, send
):
    job = STREAM_JOBS["signals_without_repeats"]
    old_ts = at(days=-9000)
    send(job, signal(1), signal(1), signal(2, signal_name="other"))
    send(job, signal(1), signal(5), signal(6, signal_name="other", score=0.5))
    send(job, signal(5), signal(3, score=0.9, received_at=old_ts))
    assert [
        n
        for _, n in values(
            write_log.read_write_attempts(store), "batch_id", "submitted"
        )
    ] == [2, 2, 1]
    stored = values(store.read(catalog.SIGNALS), "signal_name", "score")
    assert stored == [("other", 0.5), ("trend", None)]


def test_deduplication_state_expires_and_merge_handles_later_duplicates(store, send):
    short_ttl_dedup = partial(ingest.without_repeats, within=1000 * MICROSECOND)
    job = STREAM_JOBS["signals_without_repeats"]._replace(stateful=short_ttl_dedup)
    for rows in [signal(n) for n in range(20)], [signal(20, score=0.5)], [signal(1)]:
        send(job, *rows)
        time.sleep(0.01)
    assert read_state_store(store).count() == 1
    assert values(write_log.totals(store), "submitted") == [22]
    assert values(store.read(catalog.SIGNALS), "seq", "score") == [(20, 0.5)]
