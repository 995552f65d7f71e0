"""Deliver a stream of raw lines to a user-provided sink (`Outlet`) in small, size-bounded batches.

This is for sinks such as a service that accepts a thousand records per request, where one Spark job
per batch would be far too slow. Spark numbers the records in each micro-batch, and executors send
many batches to the sink in parallel. Records that do not fill a batch are buffered in a table until
the next micro-batch.

The full batches from a micro-batch are delivered in one two-phase commit (see `outlets`), so each
is published exactly once. The sink receives each batch as ordered rows of `BATCH_SCHEMA`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake.catalog import PENDING_RECORDS, to_ddl
from quotelake.functions.json_values import parse_json_object
from quotelake.functions.retries import RetryPolicy
from quotelake.functions.text_values import is_blank_or_comment
from quotelake.jobs.rejects import route
from quotelake.jobs.writes import WriteReport
from quotelake.operators.ordered import with_running_totals
from quotelake.operators.validation import collect_faults
from quotelake.session import cached
from quotelake.sources.store import Store
from quotelake.sources.table import FILE, Mark
from quotelake.streaming import runner
from quotelake.streaming.ingest import dead_letter
from quotelake.streaming.outlets import Outlet, deliver_batches

BATCH_SCHEMA = f"batch_no bigint, {to_ddl(PENDING_RECORDS.fields)}"


@dataclass(frozen=True)
class RecordBuffer:
    """A single buffer for records of all kinds and files, which must arrive in `line_id` order.

    A batch has at most `max_rows` records and is smaller than `max_bytes` excluding its last record.
    If set, `max_wait` is the trigger interval, and every micro-batch flushes the buffer. Batches are
    numbered from 1, without gaps if only the row count is limited.
    """

    store: Store
    name: str
    outlet: Outlet
    max_rows: int = 1000
    max_bytes: int | None = None
    max_wait: timedelta | None = None
    retry: RetryPolicy = RetryPolicy()

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        """Start the stream, resuming from its checkpoint. Without `max_wait`, stop once all
        available lines are processed. Lines that are not JSON objects are dead-lettered.
        """
        sinks = {self.name: self._take}
        no_retry = RetryPolicy(max_attempts=1)
        batching = runner.Batching(self.max_wait)
        return runner.start(self.store, self.name, lines_df, sinks, batching, no_retry)

    def flush(self) -> None:
        """Deliver all pending records. Call this at the end of the stream."""
        table = self.store.buffer(self.name)
        self._deliver(
            table.scan([]), Mark("flush", table.snapshot().number), everything=True
        )

    def _take(self, store: Store, lines_df: DataFrame, mark: Mark) -> WriteReport:
        text = col("line_text")
        validation_errors = collect_faults(
            when(parse_json_object(text, []).isNull(), "malformed")
        )
        write_valid = partial(
            self._deliver, mark=mark, everything=self.max_wait is not None
        )
        data_lines_df = lines_df.filter(~is_blank_or_comment(text))
        write_rejected = partial(dead_letter, store, self.name, mark)
        report = route(
            data_lines_df.withColumn("faults", validation_errors),
            write_valid,
            write_rejected,
        )
        return replace(report, inserted=report.accepted)

    def _deliver(
        self, incoming_df: DataFrame, mark: Mark, everything: bool
    ) -> WriteReport:
        table = self.store.buffer(self.name)
        snapshot = table.snapshot()
        if snapshot.has_applied(mark):
            return WriteReport()
        first_batch = max(
            (entry["counts"]["next_batch"] for entry in snapshot.marks.values()),
            default=1,
        )
        pending_df = table.scan(snapshot.files).drop(FILE)
        records_df = incoming_df.select(*PENDING_RECORDS.columns).union(pending_df)
        size_bytes = octet_length("line_text")
        with cached(
            with_running_totals(records_df, ["line_id"], place=lit(1), bytes=size_bytes)
        ) as offsets_df:
            (open_batch,) = offsets_df.agg(
                first_batch + self._cuts(count("*"), F.sum(size_bytes))
            ).first()
            next_batch = open_batch + everything
            batch_no = (first_batch + self._cuts(col("place"), col("bytes"))).alias(
                "batch_no"
            )
            batched_df = offsets_df.select(batch_no, *PENDING_RECORDS.columns)
            ready_df = batched_df.filter(col("batch_no") < next_batch)
            deliver_batches(ready_df, mark.name, self.outlet, self.retry)
            pending_files = snapshot.write(
                batched_df.filter(col("batch_no") == next_batch), in_ranges=False
            )
        snapshot.commit(pending_files, snapshot.files, mark, next_batch=next_batch)
        table.remove_own_obsolete_files()
        return WriteReport()

    def _cuts(self, row_offset: Column, byte_offset: Column) -> Column:
        """Count the batch boundaries before the record at the given row and byte offsets."""
        row_boundaries = call_function("div", row_offset, lit(self.max_rows))
        if self.max_bytes is None:
            return row_boundaries
        return row_boundaries + call_function(
            "div", zeroifnull(byte_offset), lit(self.max_bytes)
        )
