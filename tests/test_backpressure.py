import json

from quotelake.jobs.backlog import bound_backlog
from quotelake.operators import backpressure, write_attempts
from tests.support import at, make_df, read_part_lines, signal, values


def make_coordinator_log(spark, entries):
    """Build a log for one coordinator, with entries one second apart and the first three duplicated."""
    rows = [
        {
            "entry_id": entry_id,
            "coordinator_id": "c",
            "ts": at(seconds=entry_id),
            **entry,
        }
        for entry_id, entry in enumerate(entries)
    ]
    return make_df(spark, "coordinator_log", rows + rows[:3])


def test_backpressure_level_is_raised_once_until_queue_drains(spark):
    queue_ops = [
        ("put", 5),
        ("put", 6),
        ("put", 8),
        ("get", 6),
        ("put", 9),
        ("get", 5),
        ("put", 8),
    ]
    log_df = make_coordinator_log(
        spark,
        [{"op": op, "queue_size": size, "capacity": 10} for op, size in queue_ops],
    )
    depth_df = backpressure.get_depth_entries(log_df)
    changes = values(backpressure.detect_level_changes(depth_df), "entry_id", "level")
    assert changes == [(1, "soft"), (2, "hard"), (5, "ok"), (6, "hard")]
    columns = ("start_entry_id", "hard_at", "recovered_at", "peak_size", "entry_count")
    assert values(backpressure.find_backpressure_episodes(depth_df), *columns) == [
        (1, at(seconds=2), at(seconds=5), 9, 5),
        (6, at(seconds=6), None, 8, 1),
    ]


def test_only_consecutive_failures_trip_circuit_breaker(spark):
    statuses = {"x": "failure", ".": "success", "?": None}
    log_df = make_coordinator_log(
        spark, [{"op": "write", "status": statuses[code]} for code in "x.x?xx.xx"]
    )
    trips_df = write_attempts.find_circuit_breaker_trips(log_df, threshold=2)
    assert values(
        trips_df, "entry_id", "failure_count", "half_open_at", "closed_at"
    ) == [
        (4, 3, at(seconds=65), at(seconds=6)),
        (8, 2, at(seconds=68), None),
    ]


def test_overflow_dead_letters_oldest_rows_idempotently(spark, store):
    feed_df = make_df(
        spark, "signal_feed", [signal(seq) for seq in (0, 0, 1, 2, 3, 4, 99)]
    )
    for _ in range(2):
        buffer_stats_df = bound_backlog(store, "backlog", feed_df, capacity=5)
    assert values(buffer_stats_df, "kept_rows", "dropped_rows") == [(5, 1)]
    assert values(store.topic("backlog").read("seq bigint"), "seq") == [1, 2, 3, 4, 99]
    (dead_letter,) = map(
        json.loads, read_part_lines(store.dead_letters("backlog").path)
    )
    assert (dead_letter["error"], dead_letter["items"][0]["seq"]) == ("overflow", 0)
