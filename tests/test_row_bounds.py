"""Tests for streams with a row limit per micro-batch. All failures are simulated."""

import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from quotelake.catalog import BARS
from quotelake.jobs import write_log
from quotelake.jobs.ingest import ingest_lines
from quotelake.jobs.writes import WriteReport
from quotelake.sources.dataset import SCHEMAS
from quotelake.streaming import ingest, runner
from quotelake.streaming.row_source import BoundedStreamReader, WorkerFolder
from tests.support import (
    land_and_stream,
    bar,
    delivery,
    landed,
    read_part_lines,
    signal,
    values,
)

RUN_ONCE = runner.Batching(every=None)


@pytest.fixture
def reader(tmp_path):
    """Return a factory for readers that have only on-disk state, as after a stream restart."""

    def make_reader(max_rows, max_bytes=math.inf):
        inbox, state = (
            WorkerFolder((tmp_path / name).as_uri()) for name in ("in box", "state")
        )
        schema = pa.schema({"absent": pa.string(), "n": pa.int64()})
        return BoundedStreamReader(inbox, state, schema, max_rows, max_bytes)

    (tmp_path / "in box").mkdir()
    return make_reader


def write_inbox_file(tmp_path, name, numbers, group_rows):
    table = pa.table({"n": pa.array(numbers, pa.int32())})
    pq.write_table(table, tmp_path / "in box" / name, row_group_size=group_rows)


def batches(make_reader, start=None):
    """Read all available batches and return their rows per partition and the final offset."""
    batch_rows = []
    start = start or make_reader().initialOffset()
    while (end := make_reader().latestOffset()) != start:
        partitions = make_reader().partitions(start, end)
        batch_rows.append(
            [
                pa.Table.from_batches(make_reader().read(p))["n"].to_pylist()
                for p in partitions
            ]
        )
        start = end
    return batch_rows, start


def test_batches_split_only_row_groups_larger_than_max_rows(reader, tmp_path):
    write_inbox_file(tmp_path, "a", range(7), group_rows=3)
    write_inbox_file(tmp_path, "b", [], group_rows=3)
    write_inbox_file(tmp_path, "c", range(10, 19), group_rows=9)
    write_inbox_file(tmp_path, "_unfinished", [99], group_rows=1)
    assert batches(lambda: reader(max_rows=4))[0] == [
        [[0, 1, 2]],
        [[3, 4, 5], [6]],
        [[10, 11, 12, 13]],
        [[14, 15, 16, 17]],
        [[18]],
    ]


def test_byte_limit_allows_at_least_one_row_group_and_out_of_order_file_is_read(
    reader, tmp_path
):
    write_inbox_file(tmp_path, "z", range(4), group_rows=2)
    first_batches, offset = batches(lambda: reader(max_rows=100, max_bytes=1))
    write_inbox_file(tmp_path, "a", range(150_000), group_rows=150_000)
    later_batches, _ = batches(lambda: reader(max_rows=70_000), offset)
    assert first_batches == [[[0, 1]], [[2, 3]]]
    assert later_batches == [
        [list(range(i, min(i + 70_000, 150_000)))] for i in (0, 70_000, 140_000)
    ]


def test_large_file_is_streamed_in_bounded_batches_and_resumes_mid_file(
    spark, store, tmp_path
):
    land_and_stream(
        spark,
        tmp_path / "in",
        "signal_feed",
        [signal(n) for n in range(10)],
        row_group_size=2,
    )
    seen_batches, errors = [], [KeyError("stopped")]

    def recording_sink(store, batch_df, mark):
        if seen_batches and errors:
            raise errors.pop()
        seen_batches.append(values(batch_df, "seq"))
        return WriteReport()

    def run_stream():
        source = tmp_path / "in", SCHEMAS["signal_feed"]
        batching = runner.Batching(every=None, max_rows=4)
        runner.start_from_parquet(
            store, "job", *source, {"note": recording_sink}, batching
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream()
    run_stream()
    assert seen_batches == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_non_file_source_respects_row_limit_and_spool_is_cleaned_up(
    spark, tenant_store
):
    rate_df = spark.readStream.format("rate-micro-batch").load(rowsPerBatch=5)
    literal_cols = {name: lit(value) for name, value in delivery(0).items()}
    feed_df = rate_df.withColumns(
        literal_cols | {"seq": col("value"), "volume": col("value")}
    )
    ingest.start_tenant_feed(
        tenant_store, "feed", "t1", feed_df, 3, RUN_ONCE
    ).awaitTermination()
    assert values(
        write_log.read_write_attempts(tenant_store), "batch_id", "submitted"
    ) == [(0, 3), (1, 2)]
    assert values(tenant_store.read(BARS), "volume") == [4]
    assert read_part_lines(f"{tenant_store.root}/spools") == []
