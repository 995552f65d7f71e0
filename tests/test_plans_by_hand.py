"""Test plans on small inputs against hand-computed results. Malformed lines are synthetic."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from quotelake import plans
from quotelake.functions.times import MICROSECOND, instant
from quotelake.plans.defaults import AS_OF
from tests.support import START, at, make_tracker_call, delivery, make_df, values

BATCHES = "worker_batches_written_total"
ERRORS = "worker_write_errors_total"


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan_name, table, rows):
        pq.write_table(
            make_df(spark, table, rows).toArrow(), tmp_path / f"{table}.parquet"
        )
        result_df = plans.get_plans_by_name()[plan_name](spark, str(tmp_path))
        return values(result_df, *result_df.columns)

    return run_plan


def series(metric, readings, **labels):
    """Build metric samples for emitter `e` from (seconds after START, value) pairs."""
    base_row = {"metric": metric, "emitter": "e", **labels}
    return [
        base_row | {"ts": at(seconds=second), "sample_value": v}
        for second, v in readings
    ]


def attempt(entry_id, **overrides):
    entry = {"entry_id": entry_id, "coordinator_id": "c", "ts": START, "op": "write"}
    return entry | {"status": "failure"} | overrides


def test_duplicate_keys_distinguish_replays_from_conflicting_versions(run):
    replays = [
        delivery(1, volume=math.nan, low_price=0.0),
        delivery(4, volume=math.nan, low_price=-0.0, symbol="aaa"),
    ]
    conflicts = [
        delivery(seq, symbol="B", volume=v) for seq, v in ((9, 1.0), (2, 2.0), (5, 1.0))
    ]
    unreported = [delivery(6, symbol="AAA ")] * 2 + [delivery(7, volume=None)]
    assert run(
        "feed_duplicate_keys", "ohlcv_feed", replays * 2 + conflicts + unreported
    ) == [
        ("p", "AAA", "5min", START, 2, 1, 1, 4),
        ("p", "B", "5min", START, 3, 2, 2, 9),
    ]


def test_resampled_hour_is_complete_only_if_all_corrected_bars_are_finite(run):
    bars = [
        delivery(n, ts=at(minutes=5 * n), open_price=n, close_price=n + 0.5)
        for n in range(24)
    ]
    later_deliveries = [
        bars[3] | {"seq": 30, "symbol": "aaa", "high_price": 7.0, "low_price": 0.1},
        bars[4] | {"seq": 31},
        bars[5] | {"seq": 32, "high_price": 99.0, "volume": None},
        bars[12] | {"seq": 33, "volume": math.inf},
        delivery(34, bar_interval="1h"),
        delivery(35, bar_interval="1min"),
    ]
    assert run("resample_provider_bars", "ohlcv_feed", later_deliveries + bars) == [
        ("p", "AAA", "1min", START, 1.0, 2.0, 0.5, 1.5, 10.0, 1, False),
        ("p", "AAA", "5min", START, 0.0, 7.0, 0.1, 11.5, 120.0, 12, True),
        ("p", "AAA", "5min", at(hours=1), 13.0, 2.0, 0.5, 23.5, 110.0, 11, False),
    ]


def test_counter_totals_sum_increases_across_counter_reset(run):
    restarted = series(
        BATCHES, [(0, 10), (30, 12), (30, 15), (60, 4), (90, math.nan)], worker="a"
    )
    others = series(BATCHES, [(0, 100), (30, 101)]) * 2 + series(ERRORS, [(0, 3)])
    ignored = series("coord_items_dropped_total", [(0, math.inf)]) + series(
        "other_total", [(0, 1)]
    )
    assert run("counter_totals", "metric_samples", restarted + others + ignored) == [
        (BATCHES, 2, 105.0, 10.0),
        (ERRORS, 1, 3.0, 0.0),
    ]


def test_write_error_ratio_divides_errors_by_batches_per_minute(run):
    samples = series(BATCHES, [(-1, 5), (59, 7), (60, 7), (150, 4)])
    samples += series(ERRORS, [(0, 1), (30, 3), (60, 4)], cause="a")
    samples += series(ERRORS, [(-70, 9), (10, 1)], cause="b")
    assert run("write_error_ratio", "metric_samples", samples) == [
        ("e", START, 3.0, 2.0, 1.5),
        ("e", at(minutes=1), 1.0, 0.0, None),
        ("e", at(minutes=2), 0.0, 4.0, 0.0),
    ]


def test_latest_gauges_return_last_finite_value_up_to_as_of_time(run):
    now = instant(AS_OF)
    depth = series("coord_queue_depth", [(0, 90), (30, 5), (30, 7), (60, math.nan)])
    (alive,) = series("coord_workers_alive", [(0, 2)], worker="a")
    samples = [
        *depth,
        alive | {"ts": now},
        alive | {"ts": now + MICROSECOND, "sample_value": 3.0},
    ]
    samples += series(BATCHES, [(0, 1)], emitter="other")
    assert run("latest_gauges", "metric_samples", samples) == [
        ("e", 7.0, 2.0, None, now)
    ]


def test_only_transient_failures_are_retried_up_to_four_times(run):
    log = [
        attempt(1, error_type="ReadTIMEOUT"),
        attempt(2, attempt=4, error_message="Temporarily away"),
        attempt(3, attempt=5, error_message="deadlock"),
        attempt(4, attempt=0, error_type="ValueError"),
        attempt(5, status="success", error_message="busy"),
        attempt(6, op="put", error_message="busy"),
    ]
    assert run("retry_schedule", "coordinator_log", log * 2) == [
        (1, "c", 1, True, "retry", 50, at(milliseconds=50)),
        (2, "c", 4, True, "retry", 400, at(milliseconds=400)),
        (3, "c", 5, True, "give_up", None, None),
        (4, "c", 1, False, "give_up", None, None),
    ]


def test_latency_histogram_is_cumulative_with_inclusive_upper_bounds(run):
    latencies = [0.025, 0.026, 1.0, 11.0, None, math.nan, math.inf]
    log = [
        attempt(entry_id, latency_s=latency)
        for entry_id, latency in enumerate(latencies)
    ]
    bounds = [0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, math.inf]
    counts = [0, 1, 2, 2, 2, 2, 3, 3, 3, 3, 4]
    log += [log[0], attempt(9, op="get", latency_s=0.1)]
    assert run("write_latency_histogram", "coordinator_log", log) == [
        (None, date(2025, 1, 2), *bucket) for bucket in zip(bounds, counts)
    ]


def test_latest_run_per_status_is_chosen_by_completion_time_then_run_id(run):
    events = [
        *(make_tracker_call(run_id, run_id, "start") for run_id in range(1, 6)),
        make_tracker_call(6, 6, "start", run_mode="trial"),
        make_tracker_call(
            10, 2, "progress", symbols=["A", None, "B"], max_ts=at(days=2)
        ),
        make_tracker_call(11, 2, "progress", max_ts=at(days=1)),
        make_tracker_call(12, 5, "progress", symbols=[]),
        make_tracker_call(20, 3, "complete"),
        make_tracker_call(21, 2, "complete", status="failure"),
        make_tracker_call(22, 2, "complete"),
        make_tracker_call(23, 1, "complete", event_ts=at(seconds=22)),
        make_tracker_call(24, 5, "complete", status="unknown"),
    ]
    assert run("job_last_completions", "run_events", events * 2) == [
        ("job", "running", 5, None, None, ""),
        ("job", "success", 2, at(seconds=22), at(days=2), "A, B"),
    ]
