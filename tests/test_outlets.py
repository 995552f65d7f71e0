"""Tests for two-phase commit delivery. The failures and truncated lines are synthetic."""

import sys
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import collect_list, sort_array

from quotelake.functions.retries import RetryPolicy
from quotelake.functions.times import SECOND
from quotelake.streaming import buffer, runner
from quotelake.streaming.outlets import ParquetOutlet, start_delivery, read_published
from tests.support import (
    land_and_stream,
    landed,
    read_part_lines,
    records,
    signal,
    values,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyOutlet(ParquetOutlet):
    """An outlet that fails the first `times` writes of a batch containing `value` in `column`."""

    def __init__(self, folder, column, value, times):
        super().__init__(folder)
        self.refused = (column, value)
        self.times = times
        self.calls = Path(f"{folder.path}.calls")

    @contextmanager
    def stage(self, attempt):
        def write_or_fail(batch):
            if self.refused[1] in batch[self.refused[0]].to_pylist():
                self.calls.parent.mkdir(parents=True, exist_ok=True)
                with self.calls.open("a") as call_log:
                    call_log.write("x")
                if len(self.calls.read_text()) <= self.times:
                    raise KeyError("refused")
            write_batch(batch)

        with super().stage(attempt) as write_batch:
            yield write_or_fail


@pytest.fixture
def send(store, tmp_path):
    def run_delivery(outlet, seq_numbers):
        stream_df = land_and_stream(
            store.spark, tmp_path / "in", "signal_feed", list(map(signal, seq_numbers))
        )
        start_delivery(
            store, "job", stream_df, outlet, runner.Batching(None, max_rows=4)
        ).awaitTermination()

    return run_delivery


def published(store, outlet):
    return values(read_published(store.spark, outlet.path, "seq long"), "seq")


def get_row_group_sizes(outlet):
    footers = map(pq.read_metadata, Path(outlet.path, "files").iterdir())
    return sorted(
        [footer.row_group(n).num_rows for n in range(footer.num_row_groups)]
        for footer in footers
    )


def test_failed_delivery_is_rolled_back_and_retried_after_restart(store, send):
    outlet = FlakyOutlet(store.topic("out"), "seq", 15, times=1)
    send(outlet, range(10))
    with pytest.raises(StreamingQueryException, match="batch 2: KeyError"):
        send(outlet, range(10, 16))
    assert published(store, outlet) == list(range(10)) and get_row_group_sizes(
        outlet
    ) == [[4, 4, 2]]
    send(outlet, [])
    assert published(store, outlet) == list(range(16)) and get_row_group_sizes(
        outlet
    ) == [[4, 2], [4, 4, 2]]


def test_uncommitted_attempt_and_replayed_batch_are_not_published(store, send):
    outlet = ParquetOutlet(store.topic("out"))
    send(outlet, range(3))
    with outlet.stage("lost") as write_batch:
        write_batch(pa.table({"seq": [0]}))
    # Simulate a crash after the delivery but before Spark wrote the batch to its commit log.
    for commit_file in Path(store.checkpoint("job"), "commits").iterdir():
        commit_file.unlink()
    send(outlet, [])
    assert published(store, outlet) == [0, 1, 2] and get_row_group_sizes(outlet) == [
        [1],
        [3],
    ]


def test_repeated_commit_or_late_abort_keeps_published_rows(store):
    outlet = ParquetOutlet(store.topic("out"))
    with outlet.stage("only") as write_batch:
        write_batch(pa.table({"seq": [7]}))
    assert published(store, outlet) == []
    for operation in outlet.commit, outlet.commit, outlet.abort:
        operation("delivery", ["only"])
    assert published(store, outlet) == [7]


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes lines to the landing directory and starts a buffer on it."""

    def start_buffer(record_buffer, first_id, *texts):
        lines = records(landed(spark, texts, first_id=first_id))
        return record_buffer.start(
            land_and_stream(spark, tmp_path / "inbox", "landing_lines", lines)
        )

    return start_buffer


def read_batches(store):
    published_df = read_published(
        store.spark, store.topic("out").path, buffer.BATCH_SCHEMA
    )
    batches_df = published_df.groupBy("batch_no").agg(
        sort_array(collect_list("line_id")).alias("ids")
    )
    return values(batches_df, "batch_no", "ids")


def test_buffer_fills_batches_across_micro_batches_retries_and_restarts(store, land):
    outlet = FlakyOutlet(store.topic("out"), "batch_no", 2, times=7)
    fail_fast_buffer = buffer.RecordBuffer(store, "b", outlet, max_rows=3)
    retrying_buffer = replace(
        fail_fast_buffer,
        retry=RetryPolicy(first_wait_ms=1, is_retryable=lambda error: True),
    )
    land(
        fail_fast_buffer, 1, "{}", "", "# note", "{cut", "{}", "{}", "[]", "{}"
    ).awaitTermination()
    for record_buffer, texts, total_attempts in (fail_fast_buffer, ["{}"] * 6, 1), (
        retrying_buffer,
        [],
        6,
    ):
        with pytest.raises(StreamingQueryException, match="batch 2: KeyError"):
            land(record_buffer, 10, *texts).awaitTermination()
        assert len(outlet.calls.read_text()) == total_attempts
        assert read_batches(store) == [(1, [1, 5, 6])]

    land(retrying_buffer, 20, "{}").awaitTermination()
    for _ in range(2):
        retrying_buffer.flush()
    assert read_batches(store) == [
        (1, [1, 5, 6]),
        (2, [8, 10, 11]),
        (3, [12, 13, 14]),
        (4, [15, 20]),
    ]
    assert get_row_group_sizes(outlet) == [[2], [3], [3, 3]]
    assert len(read_part_lines(store.dead_letters("b").path)) == 2


def test_buffer_flushes_on_max_bytes_and_max_wait(store, land):
    outlet = ParquetOutlet(store.topic("out"))
    record_buffer = buffer.RecordBuffer(
        store, "b", outlet, max_bytes=4, max_wait=SECOND / 10
    )
    runner.drain(land(record_buffer, 1, *["{}"] * 5))
    assert read_batches(store) == [(1, [1, 2]), (2, [3, 4]), (3, [5])]
