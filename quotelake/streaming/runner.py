"""Run streaming queries that write to a store, with batching, retries, draining and fan-out.

A sink is a function `(store, batch, mark) -> WriteReport`. After a restart, Spark may replay a
batch with the same `mark`. Writes are idempotent: the store's tables and logs commit each mark
only once.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotelake.functions.retries import RetryPolicy
from quotelake.functions.times import SECOND, to_interval_string
from quotelake.jobs.write_log import logged
from quotelake.jobs.writes import WriteReport
from quotelake.session import cached, checkpoint_with_metrics, run_concurrently
from quotelake.sources.folders import Folder
from quotelake.sources.ndjson import to_lines
from quotelake.sources.rows import empty_dataframe
from quotelake.sources.store import Store
from quotelake.sources.table import Mark
from quotelake.streaming.row_source import read_bounded_stream
from quotelake.streaming.spool import Spool

Sink = Callable[[Store, DataFrame, Mark], WriteReport]
# Transforms the stream before it reaches the sinks, keeping its state in Spark's state store.
StatefulTransform = Callable[[DataFrame], DataFrame]

# Default for streams that require a row limit: one task can hold this many rows of a hot key.
DEFAULT_MAX_ROWS = 2_000_000

_POLL_INTERVAL = SECOND / 10

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batching:
    """Trigger and size settings for micro-batches.

    `every` is the trigger interval; with None, the stream processes the available data and stops.
    A batch is limited to `max_files` files if that is set, and otherwise to about `max_bytes`.

    With `max_rows`, input reaches the sinks in batches of at most that many rows, sorted by the
    `order` columns. The limit may change between runs, but should not be added or removed.
    """

    every: timedelta | None = 5 * SECOND
    max_bytes: int | None = 64 << 30
    max_files: int | None = None
    max_rows: int | None = None
    order: Sequence[str] = ("seq",)

    @property
    def trigger(self) -> dict[str, object]:
        if self.every is None:
            return {"availableNow": True}
        return {"processingTime": to_interval_string(self.every)}


@dataclass(frozen=True)
class QueryChain:
    """A pipeline of streaming queries, each feeding the next, managed as a single query.

    Python data sources do not support the `availableNow` trigger, so with `until_idle`,
    `awaitTermination` processes the available data and then stops the chain.
    """

    queries: Sequence[StreamingQuery]
    until_idle: bool
    tidy: Callable[[], None] = lambda: None

    @property
    def isActive(self) -> bool:
        return all(query.isActive for query in self.queries)

    def processAllAvailable(self) -> None:
        for query in self.queries:
            # The first call may return after a source poll that began before the input arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        try:
            if self.until_idle:
                self.processAllAvailable()
            while not self.until_idle and not any(
                query.awaitTermination(1) for query in self.queries
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        self.tidy()


RunningQuery = StreamingQuery | QueryChain


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batching: Batching = Batching(),
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files under `path` as a stream. `start` also accepts any other streaming source.

    Text input keeps its `_metadata` column, which `start` uses to pass numbered lines to the sinks.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batching.max_files:
        reader = reader.option("maxFilesPerTrigger", batching.max_files)
    elif batching.max_bytes:
        reader = reader.option("maxBytesPerTrigger", batching.max_bytes)
    stream_df = reader.load(str(path), file_format)
    return stream_df.select("*", "_metadata") if file_format == "text" else stream_df


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    sinks: Mapping[str, Sink],
    batching: Batching = Batching(),
    retry: RetryPolicy = RetryPolicy(),
    stateful: StatefulTransform | None = None,
) -> RunningQuery:
    """Start a query that writes each batch to all `sinks`, resuming from the checkpoint for `name`.

    Every attempt is logged. If `retry` cannot recover from a failure, the stream stops with the
    batch uncommitted.

    Few sources can limit a batch by row count. With a row limit, each input batch is therefore read
    once and staged in a spool, sorted and in row groups that fit the limit. A second query, started
    by `start_from_parquet`, writes from the spool to the sinks.
    """
    if batching.max_rows is None:
        return _start_query(
            store,
            name,
            store.checkpoint(name),
            stream_df,
            sinks,
            batching,
            retry,
            stateful,
        )

    spool = Spool(store.spark, f"{store.root}/spools/{name}")
    schema = _normalize_batch(stream_df).schema
    consumer = start_from_parquet(
        store, name, spool.path, schema, sinks, batching, retry, stateful
    )

    def clean_up_spool() -> None:
        if progress := consumer.queries[0].lastProgress:
            offsets = (
                source["endOffset"] or {}
                for source in json.loads(progress.json)["sources"]
            )
            spool.remove_own_arrivals(
                max((offset.get("finished", "") for offset in offsets), default="")
            )

    def write_to_spool(batch_df: DataFrame, mark: Mark) -> None:
        clean_up_spool()
        spool.add_arrival(
            mark.name, _normalize_batch(batch_df), batching.order, batching.max_rows
        )

    try:
        producer = _start_foreach_batch(
            stream_df, write_to_spool, store.checkpoint(name), batching
        )
    except BaseException:
        consumer.stop()
        raise
    return replace(consumer, queries=[producer, *consumer.queries], tidy=clean_up_spool)


def start_from_parquet(
    store: Store,
    name: str,
    path: str,
    schema: str | StructType,
    sinks: Mapping[str, Sink],
    batching: Batching,
    retry: RetryPolicy = RetryPolicy(),
    stateful: StatefulTransform | None = None,
) -> QueryChain:
    """Like `start` with a row limit, but read the Parquet files under `path` directly, without
    staging a copy. Rows are read in their stored order. See `read_bounded_stream`.
    """
    checkpoint = bounded_checkpoint_path(store, name)
    input_dir = Folder(store.spark, path)
    state_dir = Folder(store.spark, f"{checkpoint}/files")
    stream_df = read_bounded_stream(
        input_dir, schema, state_dir, batching.max_rows or 0, batching.max_bytes
    )
    query = _start_query(
        store,
        name,
        checkpoint,
        stream_df,
        sinks,
        Batching(_POLL_INTERVAL),
        retry,
        stateful,
    )
    return QueryChain([query], until_idle=batching.every is None)


def bounded_checkpoint_path(store: Store, name: str) -> str:
    """Return the checkpoint path for the offsets and state of a row-limited stream."""
    return store.checkpoint(f"{name}.bounded")


def drain(query: RunningQuery) -> None:
    """Process all available data, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def fan_out(
    store: Store,
    name: str,
    stream_df: DataFrame,
    subscribers: Mapping[str, Sink],
    batching: Batching = Batching(),
) -> dict[str, RunningQuery]:
    """Start an independent query for each subscriber.

    A failed or slow subscriber does not block the others, and catches up from its own checkpoint
    when restarted.
    """
    return {
        subscriber: start(
            store, f"{name}.{subscriber}", stream_df, {subscriber: sink}, batching
        )
        for subscriber, sink in subscribers.items()
    }


def drain_all(queries: Mapping[str, RunningQuery]) -> list[str]:
    """Drain every subscriber and return the names of those that failed.

    Their errors are recorded in the write log.
    """
    failed = []
    for subscriber, query in queries.items():
        try:
            drain(query)
        except StreamingQueryException:
            logger.warning("the subscriber %s failed; the others go on", subscriber)
            failed.append(subscriber)
    return failed


def _start_query(
    store: Store,
    name: str,
    checkpoint: str,
    stream_df: DataFrame,
    sinks: Mapping[str, Sink],
    batching: Batching,
    retry: RetryPolicy,
    stateful: StatefulTransform | None,
) -> StreamingQuery:
    def write_to_sink(sink_name: str, df: DataFrame, mark: Mark) -> None:
        attempt_write = partial(sinks[sink_name], store, df, mark)
        retry.run(partial(logged, store, sink_name, attempt_write, name, mark))

    def write_batch(batch_df: DataFrame, mark: Mark) -> None:
        df = _normalize_batch(batch_df)
        with cached(df) if len(sinks) > 1 else nullcontext():
            run_concurrently(
                store.spark,
                [partial(write_to_sink, sink_name, df, mark) for sink_name in sinks],
            )

    def write_updates(batch_df: DataFrame, mark: Mark) -> None:
        # State is committed only if the whole batch is evaluated, which a sink does not guarantee.
        updates_df, (row_count,) = checkpoint_with_metrics(batch_df, count("*"))
        if row_count:
            # The union rebinds the updates to the store's session, where AQE is not disabled.
            write_batch(
                empty_dataframe(store.spark, updates_df.schema.toDDL()).union(
                    updates_df
                ),
                mark,
            )

    if stateful is None:
        return _start_foreach_batch(stream_df, write_batch, checkpoint, batching)
    return _start_foreach_batch(
        stateful(stream_df), write_updates, checkpoint, batching, "update"
    )


def _start_foreach_batch(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, Mark], None],
    checkpoint: str,
    batching: Batching,
    output_mode: str = "append",
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a stream with a new checkpoint gets new marks.
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, Mark(query_id, batch_id))

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        **batching.trigger
    )
    return writer.start(outputMode=output_mode, checkpointLocation=checkpoint)


def _normalize_batch(batch_df: DataFrame) -> DataFrame:
    return to_lines(batch_df, None) if "_metadata" in batch_df.columns else batch_df
