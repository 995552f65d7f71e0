"""Throttle a live feed through persistent bounded queues, one per provider and symbol.

A row is offered to its queue at its `received_at`, with ties broken by `seq`. On every tick, each
queue delivers its oldest rows (FIFO) before accepting offers with the same timestamp. The clock is
event time: any incoming row advances it for all queues, so queues without input keep draining.

Queued rows are held in Spark's state store. Each row leaves the state exactly once, as a delivery
or as overflow. Both are committed under the batch's mark, so a restart neither loses nor duplicates
rows.

One call to the state function costs as much as processing hundreds of rows, and a batch may contain
only a few rows per queue. Queues are therefore hash-partitioned into shards, and each call
processes a whole shard.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    upper,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from quotelake.functions.json_values import to_json_line
from quotelake.functions.retries import RetryPolicy
from quotelake.functions.times import LOSSLESS_TIMESTAMP_OPTIONS, MINUTE, micros
from quotelake.jobs import write_log
from quotelake.jobs.writes import WriteReport
from quotelake.operators.validation import require_columns
from quotelake.sources.dead_letters import append_dead_letters
from quotelake.sources.folders import Folder
from quotelake.sources.rows import empty_dataframe
from quotelake.sources.store import Store
from quotelake.sources.table import Mark
from quotelake.streaming import runner

# When a queue is full, "error" refuses the incoming row and "drop_oldest" evicts the oldest one.
OVERFLOW_STRATEGIES = ("error", "drop_oldest")
OUTCOME_SCHEMA = "outcome string, settled_at timestamp, queue_size int"

# State is keyed by shard, so this must not change for the lifetime of a checkpoint.
_NUM_SHARDS = 512
_SETTLED_SCHEMA = "line_text string, queue_size int, outcome string, micros long"
_STATE_SCHEMA = (
    "queue array<string>, tick array<long>, last_micros array<long>, last_seq array<long>, "
    "waiting array<int>, line_text array<string>, queue_size array<int>"
)

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class QueueReport(NamedTuple):
    """Cumulative row counts. `offered` is the sum of the other four."""

    offered: int
    delivered: int
    refused: int
    dropped: int
    waiting: int


@dataclass(frozen=True)
class BoundedQueues:
    """Queues that each hold up to `capacity` rows and deliver up to `pace` rows per `tick`.

    `sink` receives the delivered rows with all their columns plus those in `OUTCOME_SCHEMA`;
    `queue_size` is the queue depth just after the row was offered. Overflow goes to the dead-letter
    queue `name`.
    """

    store: Store
    name: str
    sink: runner.Sink
    capacity: int
    pace: int
    strategy: str = "error"
    tick: timedelta = MINUTE

    def __post_init__(self) -> None:
        if min(self.capacity, self.pace, micros(self.tick) // 1000) < 1:
            raise ValueError(
                "capacity and pace must be at least 1, and a tick a millisecond"
            )
        if self.strategy not in OVERFLOW_STRATEGIES:
            raise ValueError(
                f"unknown strategy {self.strategy!r}; choose from {OVERFLOW_STRATEGIES}"
            )

    def start(
        self,
        feed: DataFrame,
        batching: runner.Batching = runner.Batching(),
        retry: RetryPolicy = RetryPolicy(),
    ) -> runner.RunningQuery:
        """Start the query, resuming from the checkpoint for this name with any rows still queued.

        Each input batch is sorted, but must not contain rows older than the previous batch. A
        duplicate of a queue's last offer is counted once. An earlier row, or one with a null
        `received_at` or `seq`, cannot be ordered; it does not count as an offer and is
        dead-lettered with the error `stale`.
        """
        require_columns(feed, ["provider", "symbol", "received_at", "seq"])
        max_rows = batching.max_rows or runner.DEFAULT_MAX_ROWS
        ordered_batching = replace(
            batching, max_rows=max_rows, order=("received_at", "seq")
        )
        sinks = {
            self.name: lambda _, settled_df, mark: self._hand_on(
                settled_df, feed.schema, mark
            )
        }
        return runner.start(
            self.store, self.name, feed, sinks, ordered_batching, retry, self._settled
        )

    def finish(self, query: runner.RunningQuery) -> None:
        """Process all available input, advance the clock until the queues drain, and stop `query`."""
        try:
            query.processAllAvailable()
            drain_tick = F.max(col("tick") + ceil(col("waiting") / self.pace))
            (last_tick,) = self.queues().where("waiting > 0").agg(drain_tick).first()
            if last_tick is not None:
                # The watermark starts at the epoch, and only timeouts strictly before it fire.
                clock_micros = max(last_tick * micros(self.tick), 2000)
                self._clock().add_text(
                    f"{clock_micros}.json", json.dumps({"micros": clock_micros})
                )
                query.processAllAvailable()
        finally:
            query.stop()

    def queues(self) -> DataFrame:
        """Return each `queue` with its last processed `tick` and its number of `waiting` rows."""
        spark = self.store.spark
        checkpoint = runner.bounded_checkpoint_path(self.store, self.name)
        if not Folder(spark, f"{checkpoint}/commits").last_name("[0-9]*"):
            return empty_dataframe(spark, "queue string, tick bigint, waiting int")
        shards_df = spark.read.load(checkpoint, "statestore").select(
            "value.groupState.*"
        )
        return shards_df.select(inline(arrays_zip("queue", "tick", "waiting")))

    def overflow(self, schema: str) -> DataFrame:
        """Read the refused or dropped rows using `schema`, plus the `OUTCOME_SCHEMA` columns."""
        dead_letter_schema = f"error string, metadata struct<{OUTCOME_SCHEMA}>, items array<struct<{schema}>>"
        dead_letters_df = self.store.dead_letters(self.name).read(
            dead_letter_schema, "json"
        )
        return dead_letters_df.where("error = 'overflow'").select(
            inline("items"), "metadata.*"
        )

    def report(self) -> QueueReport:
        totals_df = write_log.totals(self.store).where(col("stream") == self.name)
        settled, rejected = totals_df.select("submitted", "rejected").first() or (0, 0)
        (waiting,) = self.queues().agg(zeroifnull(F.sum("waiting"))).first()
        overflow_counts = (rejected, 0) if self.strategy == "error" else (0, rejected)
        return QueueReport(
            settled + waiting, settled - rejected, *overflow_counts, waiting
        )

    def _clock(self) -> Folder:
        """Return the folder of heartbeat timestamps, which advance the watermark without an offer."""
        return Folder(
            self.store.spark,
            f"{runner.bounded_checkpoint_path(self.store, self.name)}/clock",
        )

    def _settled(self, feed: DataFrame) -> DataFrame:
        # Spark drops rows that are behind the watermark, so offers have a null event time. A copy
        # of each row carries the timestamp, advances the watermark, and is then filtered out.
        offers_df = feed.select(
            to_json_line("provider", upper("symbol").alias("symbol")).alias("queue"),
            expr("received_at IS NOT NULL AND seq IS NOT NULL").alias("is_placed"),
            zeroifnull(unix_micros("received_at")).alias("micros"),
            zeroifnull("seq").cast("bigint").alias("seq"),
            to_json_line("*").alias("line_text"),
            array("received_at", lit(None)).alias("clock"),
        ).withColumn("clock", explode("clock"))
        self._clock().add_text("_clock", "")
        clock_df = feed.sparkSession.readStream.json(self._clock().path, "micros long")
        heartbeats_df = clock_df.select(timestamp_micros("micros").alias("clock"))
        simulator = _QueueSimulator(
            self.capacity, self.pace, micros(self.tick), self.strategy == "error"
        )
        return (
            offers_df.unionByName(heartbeats_df, allowMissingColumns=True)
            .withWatermark("clock", "0 seconds")
            .where("clock IS NULL")
            .withColumn("shard", pmod(xxhash64("queue"), lit(_NUM_SHARDS)))
            .groupBy("shard")
            .applyInPandasWithState(
                simulator.serve,
                _SETTLED_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def _hand_on(
        self, settled_df: DataFrame, schema: StructType, mark: Mark
    ) -> WriteReport:
        is_delivered, is_stale = (
            col("outcome") == outcome for outcome in ("delivered", "stale")
        )
        settled_df = settled_df.withColumn("settled_at", timestamp_micros("micros"))
        count_aggs = F.count("*"), count_if(is_delivered), count_if(is_stale)
        num_rows, num_delivered, num_stale = settled_df.agg(*count_aggs).first()
        outcome_columns = ("outcome", "settled_at", "queue_size")
        if num_delivered < num_rows:
            dead_letters = self.store.dead_letters(self.name)
            error = when(is_stale, "stale").otherwise("overflow")
            append_dead_letters(
                dead_letters,
                mark.name,
                settled_df.where(~is_delivered),
                error,
                outcome_columns,
            )
        if num_delivered:
            parsed_row = inline(
                array(from_json("line_text", schema, LOSSLESS_TIMESTAMP_OPTIONS))
            )
            self.sink(
                self.store,
                settled_df.where(is_delivered).select(parsed_row, *outcome_columns),
                mark,
            )
        return WriteReport(
            num_rows - num_stale,
            num_rows - num_stale - num_delivered,
            inserted=num_delivered,
        )


def topic_sink(name: str) -> runner.Sink:
    """Return a sink that appends rows unchanged to the topic `name`."""

    def append(store: Store, df: DataFrame, mark: Mark) -> WriteReport:
        store.topic(name).append(mark.name, df)
        return WriteReport()

    return append


class _ShardState(NamedTuple):
    """The `_STATE_SCHEMA` fields: five per-queue arrays, then the queued rows grouped by queue."""

    queue: np.ndarray
    tick: np.ndarray
    last_micros: np.ndarray
    last_seq: np.ndarray
    waiting: np.ndarray
    line_text: np.ndarray
    queue_size: np.ndarray


class _QueuedRows(NamedTuple):
    """Rows sorted by queue, then offer order. `owner` is the index of a row's queue in its shard."""

    owner: np.ndarray
    micros: np.ndarray
    line_text: np.ndarray


@dataclass(frozen=True)
class _QueueSimulator:
    """Vectorized queue simulation. It loops over the ticks that have offers, never over rows."""

    capacity: int
    pace: int
    tick_micros: int
    refuses: bool

    def serve(
        self, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Advance the queues in a shard that have incoming or queued rows."""
        dtypes = (object, np.int64, np.int64, np.int64, np.int64, object, np.int64)
        shard = _ShardState(
            *map(np.array, state.getOption or [[]] * len(dtypes), dtypes)
        )
        incoming_pdf = pd.concat(pdf_iter).drop_duplicates("line_text")
        shard, offers, stale, has_input = self._line_up(shard, incoming_pdf)

        now = np.maximum(shard.tick, shard.last_micros // self.tick_micros)
        if watermark_ms := state.getCurrentWatermarkMs():
            is_active = has_input | (shard.waiting > 0)
            now[is_active] = np.maximum(
                now[is_active], 1000 * watermark_ms // self.tick_micros
            )
        settled = []
        if len(now):
            settled, shard = self._run(shard, offers, now)
            state.update(tuple(field.tolist() for field in shard))
        if shard.waiting.any():
            next_tick_ms = (
                (int(now[shard.waiting > 0].min()) + 1) * self.tick_micros // 1000
            )
            state.setTimeoutTimestamp(max(next_tick_ms - 1, watermark_ms, 1))
        for lines, sizes, outcomes, times in (stale, *settled):
            if len(lines):
                yield pd.DataFrame(
                    {
                        "line_text": lines,
                        "queue_size": sizes,
                        "outcome": outcomes,
                        "micros": times,
                    }
                )

    def _line_up(
        self, shard: _ShardState, incoming_pdf: pd.DataFrame
    ) -> tuple[_ShardState, _QueuedRows, tuple, np.ndarray]:
        """Split the incoming rows into sorted offers and stale rows.

        Return the shard updated with new queues and last offers, the offers, the stale rows, and a
        mask of the queues that received any row.
        """
        queue_names, lines = (
            incoming_pdf[column].to_numpy(object) for column in ("queue", "line_text")
        )
        times, seqs = (
            incoming_pdf[column].to_numpy(np.int64) for column in ("micros", "seq")
        )
        is_orderable = incoming_pdf.is_placed.to_numpy(bool)
        num_known = len(shard.queue)
        queues = pd.unique(np.append(shard.queue, queue_names[is_orderable]))
        queue_idx = pd.Index(queues, object).get_indexer(queue_names)
        tick, last_micros, last_seq, waiting = (
            np.append(field, np.zeros(len(queues) - num_known, np.int64))
            for field in (shard.tick, shard.last_micros, shard.last_seq, shard.waiting)
        )

        known_idx = np.flatnonzero(is_orderable & (queue_idx < num_known))
        prev_micros = last_micros[queue_idx[known_idx]]
        prev_seq = last_seq[queue_idx[known_idx]]
        is_tied = times[known_idx] == prev_micros
        is_stale = ~is_orderable
        is_offer = is_orderable.copy()
        is_stale[known_idx] = (times[known_idx] < prev_micros) | (
            is_tied & (seqs[known_idx] < prev_seq)
        )
        is_offer[known_idx] = (times[known_idx] > prev_micros) | (
            is_tied & (seqs[known_idx] > prev_seq)
        )
        order = np.lexsort((seqs, times, queue_idx))
        order = order[is_offer[order]]

        first_idx = order[
            (np.diff(queue_idx[order], prepend=-1) != 0)
            & (queue_idx[order] >= num_known)
        ]
        last_idx = order[np.diff(queue_idx[order], append=-1) != 0]
        tick[queue_idx[first_idx]] = times[first_idx] // self.tick_micros
        last_micros[queue_idx[last_idx]], last_seq[queue_idx[last_idx]] = (
            times[last_idx],
            seqs[last_idx],
        )
        return (
            _ShardState(
                queues,
                tick,
                last_micros,
                last_seq,
                waiting,
                shard.line_text,
                shard.queue_size,
            ),
            _QueuedRows(queue_idx[order], times[order], lines[order]),
            (lines[is_stale], None, "stale", times[is_stale]),
            np.bincount(queue_idx[queue_idx >= 0], minlength=len(queues)) > 0,
        )

    def _run(
        self, shard: _ShardState, offers: _QueuedRows, now: np.ndarray
    ) -> tuple[list[tuple], _ShardState]:
        """Advance each queue to its tick in `now`; return the settled rows and the updated shard."""
        all_queues = np.arange(len(now))
        times = np.maximum(offers.micros, shard.tick[offers.owner] * self.tick_micros)
        ticks = times // self.tick_micros
        group_starts = np.flatnonzero(
            np.diff(offers.owner, prepend=-1) | np.diff(ticks, prepend=0)
        )
        # Each queue gets one simulation step per tick that has offers, plus a final step at `now`.
        queue_ends = np.searchsorted(offers.owner[group_starts], all_queues, "right")
        step_queues = np.insert(offers.owner[group_starts], queue_ends, all_queues)
        offer_counts = np.insert(
            np.diff(group_starts, append=len(ticks)), queue_ends, 0
        )
        step_ticks = np.insert(ticks[group_starts], queue_ends, now)
        is_first_step = np.diff(step_queues, prepend=-1) != 0
        prev_ticks = np.where(
            is_first_step, shard.tick[step_queues], np.roll(step_ticks, 1)
        )
        initial_sizes = iter(shard.waiting.tolist())
        size = 0
        backlogs = []
        dequeued = []
        for is_first, elapsed, count in zip(
            *(
                a.tolist()
                for a in (is_first_step, step_ticks - prev_ticks, offer_counts)
            )
        ):
            size = next(initial_sizes) if is_first else size
            dequeued.append(min(size, elapsed * self.pace))
            backlogs.append(size - dequeued[-1])
            size = min(backlogs[-1] + count, self.capacity)

        rows_ahead = np.repeat(backlogs, offer_counts) + _concat_ranges(offer_counts)
        dequeued = np.array(dequeued)
        sizes = np.minimum(rows_ahead + 1, self.capacity)
        is_full = rows_ahead >= self.capacity
        is_refused = is_full & self.refuses
        evicts_oldest = is_full & (not self.refuses)
        delivery_times = (
            np.repeat(prev_ticks, dequeued) + 1 + _concat_ranges(dequeued) // self.pace
        ) * self.tick_micros
        exit_times = np.append(delivery_times, times[evicts_oldest])
        exit_queues = np.append(
            np.repeat(step_queues, dequeued), offers.owner[evicts_oldest]
        )
        exit_order = np.lexsort((exit_times, exit_queues))
        outcomes = np.array(["dropped", "delivered"], object).take(
            exit_order < len(delivery_times)
        )
        refused_rows = (
            offers.line_text[is_refused],
            sizes[is_refused],
            "refused",
            times[is_refused],
        )

        # Admitted rows leave in FIFO order, whether they are delivered or dropped.
        entry_queues = np.append(
            np.repeat(all_queues, shard.waiting), offers.owner[~is_refused]
        )
        entry_order = np.argsort(entry_queues, kind="stable")
        lines = np.append(shard.line_text, offers.line_text[~is_refused])[entry_order]
        sizes = np.append(shard.queue_size, sizes[~is_refused])[entry_order]
        num_in, num_out = (
            np.bincount(idx, minlength=len(now)) for idx in (entry_queues, exit_queues)
        )
        is_removed = _concat_ranges(num_in) < np.repeat(num_out, num_in)
        removed_rows = (
            lines[is_removed],
            sizes[is_removed],
            outcomes,
            exit_times[exit_order],
        )
        return [removed_rows, refused_rows], shard._replace(
            tick=now,
            waiting=num_in - num_out,
            line_text=lines[~is_removed],
            queue_size=sizes[~is_removed],
        )


def _concat_ranges(counts: np.ndarray | list[int]) -> np.ndarray:
    """Concatenate `range(n)` for each `n` in `counts`."""
    return np.arange(np.sum(counts)) - np.repeat(np.cumsum(counts) - counts, counts)
