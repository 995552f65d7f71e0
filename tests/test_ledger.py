"""Tests for the run ledger and the outbox. The invalid events and payloads are synthetic."""

import json

import pytest

from quotelake.catalog import OUTBOX, RUN_EVENTS
from quotelake.jobs import ledger, outbox
from quotelake.jobs.tracker import Run, sync_ledger
from quotelake.operators import runs
from tests.support import START, at, make_tracker_call, make_df, records, values


def record(store, *events):
    return ledger.record_events(store, make_df(store.spark, "run_events", events))


def test_invalid_and_orphaned_events_are_quarantined(spark, store):
    events = [
        make_tracker_call(1, 1, "start"),
        make_tracker_call(2, 1, "complete", status="done"),
        make_tracker_call(3, 2, "start", run_mode="test", job_name=None),
        make_tracker_call(4, 2, "progress"),
    ]
    for _ in range(2):
        ledger.build_ledger(store, make_df(spark, "run_events", events))
    assert values(ledger.job_runs(store), "run_id", "status") == [(1, "running")]
    assert values(store.quarantine(RUN_EVENTS).read(), "faults") == [
        ["domain:status"],
        ["required:job_name", "domain:run_mode"],
        ["unknown_run:run_id"],
    ]


def test_heartbeat_is_merged_into_metadata(spark):
    metadata_texts = ['{"node": {"n": 1.5}, "last_heartbeat": "old"}', None, "plain"]
    events = [
        make_tracker_call(run_id, run_id, "start", metadata=text)
        for run_id, text in enumerate(metadata_texts)
    ]
    events += [
        make_tracker_call(10, run_id, "progress", heartbeat=True) for run_id in range(3)
    ]
    actual = values(
        runs.build_runs_from_events(make_df(spark, "run_events", events)),
        "run_id",
        "metadata",
    )
    heartbeat = {"last_heartbeat": "2025-01-02T00:00:10.000000Z"}
    assert [json.loads(text) for _, text in actual] == [
        {"node": {"n": 1.5}, **heartbeat},
        heartbeat,
        {"original": "plain", **heartbeat},
    ]


def test_cleanup_keeps_active_runs_and_is_not_undone_by_replay(store):
    events = [make_tracker_call(run_id, run_id, "start") for run_id in (1, 2, 3)]
    events += [make_tracker_call(4, 1, "complete"), make_tracker_call(5, 2, "complete")]
    record(store, *events)
    assert [
        ledger.delete_expired_runs(store, 30, at(days=30, seconds=5)) for _ in range(2)
    ] == [1, 0]
    record(store, *events)
    assert values(ledger.job_runs(store), "run_id") == [2, 3]
    assert [runs.find(ledger.job_runs(store), run_id).count() for run_id in (1, 2)] == [
        0,
        1,
    ]


def test_tracked_runs_are_synced_to_ledger(store):
    with Run.start(store, "first", config={"a": 1, "b": 2}) as run:
        run.progress(10, symbols=["A"], min_ts=at(days=1), max_ts=at(days=2))
        run.progress(5, 1, min_ts=START)
    with pytest.raises(KeyError), Run.start(store, "second", config={"b": 2, "a": 1}):
        raise KeyError("gone")
    Run.start(store, "third", run_mode="backfill")
    sync_ledger(store)

    first, second, third = records(ledger.job_runs(store).orderBy("started_at"))
    assert (first["status"], first["rows_written"], first["rows_failed"]) == (
        "success",
        15,
        1,
    )
    assert (first["symbols"], first["min_ts"], first["max_ts"]) == (
        ["A"],
        START,
        at(days=2),
    )
    assert (second["status"], second["error_message"]) == (
        "failure",
        "KeyError: 'gone'",
    )
    fingerprints = [run["config_fingerprint"] for run in (first, second, third)]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert values(runs.find_stuck_runs(ledger.job_runs(store)), "job_name") == ["third"]


def test_rejects_invalid_run_mode_and_status(store):
    with pytest.raises(ValueError, match="mode"):
        Run.start(store, "job", run_mode="test")
    with pytest.raises(ValueError, match="status"):
        Run.start(store, "job").complete("running")


def test_outbox_keeps_first_valid_request_per_idempotency_key(spark, tenant_store):
    def enqueue_payloads(*payloads):
        request = {
            "idempotency_key": "k",
            "tenant_id": "t1",
            "job_type": "x",
            "created_at": START,
        }
        rows = [
            {**request, "request_id": i, "payload": text}
            for i, text in enumerate(payloads)
        ]
        return outbox.enqueue(tenant_store, make_df(spark, "outbox_requests", rows))

    first = enqueue_payloads("{cut", '{"n": 1}', '{"n": 2}')
    second = enqueue_payloads('{"n": 0}')
    assert (first.rejected, first.inserted, second.inserted) == (1, 1, 0)
    jobs = values(
        tenant_store.read(OUTBOX), "payload", "status", "priority", "ignored_count"
    )
    assert jobs == [('{"n": 1}', "queued", "medium", 1)]
    assert values(tenant_store.quarantine(OUTBOX).read(), "faults") == [
        ["type:payload"]
    ]
