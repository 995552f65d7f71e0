"""Tests for stateful bounded queues. All failures are simulated."""

import json
import math
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelake.sources.dataset import SCHEMAS
from quotelake.sources.store import Store
from quotelake.streaming import runner
from quotelake.streaming.queues import (
    OUTCOME_SCHEMA,
    OVERFLOW_STRATEGIES,
    BoundedQueues,
    QueueReport,
    topic_sink,
)
from quotelake.streaming.spool import Spool
from tests import brute_force
from tests.support import land_and_stream, at, make_df, read_part_lines, signal, values

SCHEMA = SCHEMAS["signal_feed"]


@pytest.fixture
def queues(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return BoundedQueues(
        Store(session, tmp_path / "store"), "q", topic_sink("out"), 2, 1
    )


@pytest.fixture
def offer(tmp_path):
    def start_query(queues, *rows, max_rows=None):
        feed_df = land_and_stream(
            queues.store.spark, tmp_path / "in", "signal_feed", rows
        )
        return queues.start(feed_df, runner.Batching(every=None, max_rows=max_rows))

    return start_query


def delivered(queues):
    return queues.store.topic("out").read(f"{SCHEMA}, {OUTCOME_SCHEMA}")


def outcomes(queues):
    outcomes_df = delivered(queues).unionByName(queues.overflow(SCHEMA))
    return values(outcomes_df, "seq", "outcome", "settled_at", "queue_size")


def test_capacity_is_enforced_across_batches_and_other_keys_advance_idle_queue(
    queues, offer
):
    edge_row = signal(
        1,
        signal_value=math.nan,
        score=-math.inf,
        metadata='{"a": 1.50}\n',
        symbol="aaa",
    )
    runner.drain(offer(queues, edge_row, signal(2), signal(2)))
    assert queues.report() == QueueReport(
        offered=2, delivered=0, refused=0, dropped=0, waiting=2
    )

    other_key_row = signal(120, provider=None, symbol=None)
    runner.drain(
        offer(queues, signal(0), signal(2), signal(59), signal(60), other_key_row)
    )
    assert outcomes(queues) == [
        (1, "delivered", at(minutes=1), 1),
        (2, "delivered", at(minutes=2), 2),
        (59, "refused", at(seconds=59), 2),
    ]
    queues.finish(offer(queues))
    assert outcomes(queues)[3:] == [
        (60, "delivered", at(minutes=3), 2),
        (120, "delivered", at(minutes=3), 1),
    ]
    assert queues.report() == QueueReport(
        offered=5, delivered=4, refused=1, dropped=0, waiting=0
    )

    sent_df = make_df(queues.store.spark, "signal_feed", [edge_row])
    assert repr(values(delivered(queues), *sent_df.columns)[:1]) == repr(
        values(sent_df, *sent_df.columns)
    )
    dead_letters = map(json.loads, read_part_lines(queues.store.dead_letters("q").path))
    assert {r["items"][0]["seq"]: r["error"] for r in dead_letters} == {
        0: "stale",
        59: "overflow",
    }


@pytest.mark.parametrize("strategy", OVERFLOW_STRATEGIES)
def test_outcomes_are_unaffected_by_small_batches_and_mid_write_failure(
    queues, offer, strategy
):
    rng, calls = random.Random(2), []
    arrival_seconds = sorted(rng.choices(range(0, 600, 20), k=120))
    feed = [
        signal(
            seq,
            received_at=at(seconds=second),
            symbol=rng.choice(["a", "A", "A", "b", None]),
        )
        for seq, second in zip(rng.sample(range(1000), 120), arrival_seconds)
    ]

    def failing_sink(store, batch_df, mark):
        topic_sink("out")(store, batch_df, mark)
        calls.append(mark)
        if len(calls) == 2:
            raise KeyError("stopped")

    queues = replace(queues, sink=failing_sink, capacity=5, pace=2, strategy=strategy)
    with pytest.raises(StreamingQueryException, match="stopped"):
        runner.drain(offer(queues, *feed, *feed[::3], max_rows=55))
    assert max(values(queues.queues(), "waiting")) <= 5
    queues.finish(offer(queues, max_rows=55))
    expected = brute_force.simulate_queue_outcomes(feed, 5, 2, strategy)
    assert outcomes(queues) == sorted(
        (seq, *outcome) for seq, outcome in expected.items()
    )
    report = queues.report()
    assert report.offered == sum(report[1:4]) == 120 and report.delivered < 100


@pytest.mark.parametrize("wrong", [{"capacity": 0}, {"pace": 0}, {"strategy": "block"}])
def test_invalid_queue_config_is_rejected(queues, wrong):
    with pytest.raises(ValueError, match="at least 1|unknown strategy"):
        replace(queues, **wrong)


def test_empty_stream_produces_empty_report(queues, offer):
    queues.finish(offer(queues))
    assert queues.report() == QueueReport(0, 0, 0, 0, 0) and outcomes(queues) == []


@pytest.mark.parametrize("strategy", OVERFLOW_STRATEGIES)
def test_many_queues_share_state_rows_without_mixing_records(queues, offer, strategy):
    rng = random.Random(3)
    feed = [
        signal(seq, received_at=at(seconds=second), symbol=f"S{rng.randrange(1500)}")
        for seq, second in enumerate(sorted(rng.choices(range(0, 300, 10), k=7000)))
    ]
    queues = replace(queues, strategy=strategy)
    queues.finish(offer(queues, *feed, max_rows=4000))
    expected = brute_force.simulate_queue_outcomes(feed, 2, 1, strategy)
    assert outcomes(queues) == sorted(
        (seq, *outcome) for seq, outcome in expected.items()
    )
    assert values(queues.queues(), "waiting") == [0] * len(
        {row["symbol"] for row in feed}
    )
    checkpoint = runner.bounded_checkpoint_path(queues.store, "q")
    assert queues.store.spark.read.load(checkpoint, "statestore").count() <= 512


def test_large_batch_is_spooled_as_multiple_row_groups_for_parallel_reads(
    spark, tmp_path
):
    df = spark.range(250_000, numPartitions=1)
    Spool(spark, tmp_path).add_arrival("first", df, (), runner.DEFAULT_MAX_ROWS)
    (part_file,) = tmp_path.glob("first/part-*")
    assert pq.read_metadata(part_file).num_row_groups == 3
