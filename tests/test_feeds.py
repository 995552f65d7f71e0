import json
import math
import random
from pathlib import Path

import pytest

from quotelake.catalog import CONFIRMATION_TABLES, OUTBOX, PROVIDER_BARS, SIGNALS
from quotelake.functions.times import instant
from quotelake.jobs import feeds, loads, maintenance, outbox, write_log
from quotelake.jobs.backlog import bound_backlog
from quotelake.jobs.rejects import route
from quotelake.jobs.writes import WriteReport
from quotelake.operators.write_attempts import summarize_sinks
from tests.support import at, delivery, make_df, signal, values, write_lines


def write(store, *deliveries):
    return feeds.write_bars(store, make_df(store.spark, "ohlcv_feed", deliveries))


def test_only_changed_values_count_as_updates(store):
    close_prices = [1.0, 1.0, math.nan, math.nan, 0.0, -0.0, None]
    report = write(
        store,
        *(delivery(seq, close_price=price) for seq, price in enumerate(close_prices)),
    )
    assert report == WriteReport(submitted=7, rejected=1, inserted=1, updated=2)
    assert report.unchanged == 3
    stored_rows = values(
        store.read(PROVIDER_BARS), "created_at", "updated_at", "update_count"
    )
    assert stored_rows == [(at(seconds=0), at(seconds=4), 2)]
    assert values(store.quarantine(PROVIDER_BARS).read(), "faults") == [
        ["required:close_price"]
    ]


def test_rerun_and_identical_replay_are_no_ops(store):
    feed = [delivery(1), delivery(2, volume=5.0), delivery(3)]
    write(store, *feed)
    files = store.table(PROVIDER_BARS).data.files()
    report = write(store, *feed, delivery(4, symbol="aaa"))
    assert (
        report == WriteReport(submitted=4)
        and store.table(PROVIDER_BARS).data.files() == files
    )


@pytest.mark.parametrize("seq", [1, 3])
def test_conflicting_value_with_stale_seq_is_quarantined(store, seq):
    write(store, delivery(1), delivery(5))
    report = write(store, delivery(seq, volume=99.0), delivery(2, symbol="NEW"))
    assert report == WriteReport(submitted=2, rejected=1, inserted=1)
    assert values(store.read(PROVIDER_BARS), "volume") == [10.0, 10.0]
    rejected_df = store.quarantine(PROVIDER_BARS).read()
    assert values(rejected_df, "line_id", "faults") == [(seq, ["stale:seq"])]


def test_last_write_wins_without_seq_and_every_attempt_is_logged(spark, store):
    def write_on_day(day, *rows):
        return feeds.write_bars(
            store, make_df(spark, PROVIDER_BARS, rows), now=at(days=day)
        )

    other_bar = delivery(0, symbol="bbb")
    assert write_on_day(
        1, delivery(0), other_bar, other_bar, delivery(0, ts=None)
    ) == WriteReport(4, 1, 2, 0)
    assert [
        write_on_day(day, delivery(0, volume=5.0), other_bar).updated for day in (2, 3)
    ] == [1, 0]
    with pytest.raises(ValueError, match="no column seq"):
        write_on_day(
            4, delivery(0, symbol="NEW"), other_bar, other_bar | {"volume": 1.0}
        )
    assert values(store.read(PROVIDER_BARS), "symbol", "volume", "updated_at") == [
        ("AAA", 5.0, at(days=2)),
        ("BBB", 10.0, at(days=1)),
    ]
    summary_df = summarize_sinks(
        write_log.read_write_attempts(store), ["provider_bars"]
    ).filter("avg_latency_s > 0")
    assert values(summary_df, "success_count", "failure_count", "rows_written") == [
        (3, 1, 7)
    ]


def test_routing_is_deterministic_for_in_memory_feed_with_many_rejects(spark):
    rows = [delivery(0), *(delivery(seq, volume=None) for seq in range(1, 301))]
    routed_batches = []

    def capture_batch(df):
        routed_batches.append(values(df, "seq", "line_text"))
        return WriteReport()

    for _ in range(20):
        validated_df = feeds.validate_feed(
            make_df(spark, "ohlcv_feed", rows), PROVIDER_BARS
        )
        assert route(validated_df, capture_batch, capture_batch) == WriteReport(
            submitted=301, rejected=300
        )
    assert routed_batches == [routed_batches[0], [(0, None)]] * 20
    assert [json.loads(text)["seq"] for _, text in routed_batches[0]] == list(
        range(1, 301)
    )


def test_dead_letter_replay_is_lossless_and_preserves_newer_updates(spark, store):
    edge_cases = [
        signal(
            1,
            ts=at(microseconds=1),
            signal_value=-0.0,
            score=5e-324,
            metadata="not {json\n",
        ),
        signal(
            2,
            ts=at(days=1),
            signal_value=math.nan,
            score=-math.inf,
            metadata='{"a": 1.50}',
        ),
    ]
    rows = [
        *edge_cases,
        signal(3, signal_value=None),
        signal(4),
        signal(5, signal_value=0.1 + 0.2),
    ]
    bound_backlog(store, "signals", make_df(spark, "signal_feed", rows), capacity=1)
    feeds.write_signals(store, make_df(spark, "signal_feed", rows[-1:]))
    folder = store.dead_letters("signals").path
    # These lines are intentionally malformed.
    write_lines(
        Path(folder, "damaged.ndjson"),
        ["{cut", {"items": [signal(9, score="high"), 7]}],
    )

    reports = [feeds.replay_dead_letters(store, "signals", folder) for _ in range(2)]
    assert reports == [(WriteReport(6, 3, 2, 0), 1), (WriteReport(6, 3, 0, 0), 1)]
    expected = values(
        make_df(spark, SIGNALS, [*edge_cases, rows[-1]]), *SIGNALS.columns
    )
    assert repr(values(store.read(SIGNALS), *SIGNALS.columns)) == repr(expected)
    assert values(store.quarantine(SIGNALS).read(), "faults") == [
        ["malformed"],
        ["malformed"],
        ["required:signal_value"],
    ]
    assert feeds.replay_dead_letters(store, "signals", f"{folder}/none") == (
        WriteReport(),
        0,
    )


@pytest.mark.parametrize("tidy", [maintenance.compact, maintenance.merge_small_files])
def test_compaction_keeps_only_latest_confirmation_per_key(store, tidy):
    for seq in (1, 5, 7):
        write(store, delivery(seq))
    confirmations = store.table(CONFIRMATION_TABLES[PROVIDER_BARS])
    assert values(confirmations.read(), "seq") == [5, 7]
    tidy(confirmations)
    assert values(confirmations.read(), "seq") == [7]


def test_delivery_with_null_seq_is_quarantined(store):
    assert write(store, delivery(1) | {"seq": None}) == WriteReport(
        submitted=1, rejected=1
    )
    assert values(store.quarantine(PROVIDER_BARS).read(), "faults") == [
        ["required:seq"]
    ]


def test_provider_is_part_of_upsert_key(store):
    write(
        store,
        delivery(1, provider="a", symbol="spy"),
        delivery(2, provider="b", symbol="SPY"),
    )
    assert values(store.read(PROVIDER_BARS), "provider", "symbol") == [
        ("a", "SPY"),
        ("b", "SPY"),
    ]


def test_overlapping_writes_match_single_pass_over_feed(store):
    rng = random.Random(3)
    feed = [
        delivery(seq, ts=at(days=rng.randrange(12)), volume=rng.choice([1.0, 1.0, 2.0]))
        for seq in sorted(rng.sample(range(300_000), 200))
    ]
    expected = {}
    for row in feed:
        received_at = row["received_at"]
        volume, created_at, _, update_count = expected.get(
            row["ts"], (None, received_at, None, -1)
        )
        if volume != row["volume"]:
            expected[row["ts"]] = (
                row["volume"],
                created_at,
                received_at,
                update_count + 1,
            )

    reports = [write(store, *batch, *batch[:5]) for batch in (feed[:90], feed[60:])]
    columns = ("ts", "volume", "created_at", "updated_at", "update_count")
    assert {
        row[0]: row[1:] for row in values(store.read(PROVIDER_BARS), *columns)
    } == expected
    assert sum(report.updated for report in reports) == sum(
        row[3] for row in expected.values()
    )


def test_upsert_ignores_equivalent_json_metadata_but_applies_nulls(store):
    def write_signal(seq, **overrides):
        feed_df = make_df(store.spark, "signal_feed", [signal(seq, **overrides)])
        return feeds.write_signals(store, feed_df)

    write_signal(1, score=0.9, metadata='{"a": 1, "b": 2}')
    assert write_signal(2, score=0.9, metadata='{"b":2.0,"a":0,"a":1}').updated == 0
    assert write_signal(3).updated == 1
    assert values(store.read(SIGNALS), "score", "metadata", "update_count") == [
        (None, None, 1)
    ]


def test_missing_received_at_defaults_to_write_time(spark, store):
    started_at = instant()
    feeds.write_bars(
        store, make_df(spark, "ohlcv_feed", [delivery(1)]).drop("received_at")
    )
    assert started_at <= values(store.read(PROVIDER_BARS), "created_at")[0] <= instant()


def test_empty_feed_returns_empty_report_and_wrong_schema_raises(spark, store):
    empty_df = make_df(spark, "signal_feed", [])
    assert feeds.write_signals(store, empty_df) == WriteReport()
    with pytest.raises(ValueError, match="bar_interval"):
        feeds.write_bars(store, empty_df)


def test_plans_one_backfill_per_intraday_gap(spark, store):
    timestamps = [at(minutes=minute) for minute in (-20, 0, 5, 17)]
    bars_df = make_df(spark, PROVIDER_BARS, [delivery(0, ts=ts) for ts in timestamps])
    assert [outbox.plan_backfills(store, bars_df).inserted for _ in range(2)] == [1, 0]
    assert values(
        outbox.get_planned_backfills(store), "gap_start", "gap_end", "missing_bars"
    ) == [(at(minutes=10), at(minutes=17), 2)]
    assert values(store.read(OUTBOX), "job_type", "status") == [("backfill", "queued")]
