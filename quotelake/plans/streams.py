"""Run the streaming jobs by replaying a dataset's historical records.

The records are replayed in several batches. Each job is drained and stopped after every batch,
then restarted from its checkpoint for the next one.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length, upper, when

from quotelake import catalog
from quotelake.catalog import BARS, FACT_TABLES, TABLES_BY_KIND, TENANTS, TableSpec
from quotelake.functions.times import SECOND, Instant, instant
from quotelake.jobs import write_log
from quotelake.jobs.ledger import job_runs
from quotelake.jobs.writes import WriteReport
from quotelake.operators.merge import ACTION, INSERT, UPDATE
from quotelake.plans.defaults import AS_OF, TENANT, create_store
from quotelake.session import run_concurrently
from quotelake.sources.dataset import SCHEMAS, Dataset
from quotelake.sources.store import Store
from quotelake.sources.table import Mark
from quotelake.streaming import (
    buffer,
    editions,
    feedback,
    ingest,
    outlets,
    queues,
    runner,
    views,
)
from quotelake.streaming.jobs import STREAM_JOBS, StreamJob
from quotelake.streaming.replay import replay

DEFAULT_BATCHING = runner.Batching(every=SECOND / 20, max_bytes=4 << 30)
# Order-sensitive jobs read and sort each input batch in full before splitting it by rows and bytes.
UNBOUNDED_BATCHING = runner.Batching(max_bytes=None)
ORDERED_BATCHING = replace(DEFAULT_BATCHING, max_rows=20_000_000)

# The column that defines arrival order for each source table.
_ARRIVAL_ORDER_COLUMNS = {
    "bars": "updated_at",
    "ohlcv_feed": "received_at",
    "signal_feed": "seq",
    "run_events": "event_ts",
    "coordinator_log": "entry_id",
}


def stream_bars_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed bars into the bars table and return the rows for the ingested keys."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset, TENANTS, BARS)
    sinks = ingest.line_sinks(["bars"])
    _replay_stream(
        store, dataset.landed("bars"), "line_id", StreamJob("landing_lines", sinks)
    )
    ingested_df = store.read(BARS).filter(col("seq").isNotNull())
    return ingested_df.select(*BARS.columns, col("seq").alias("line_id"))


def stream_all_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a mixed stream to the four fact tables and return the write counts per sink."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset, TENANTS, *FACT_TABLES)
    _replay_stream(
        store, dataset.landed(*TABLES_BY_KIND), "line_id", STREAM_JOBS["landed_lines"]
    )
    row_count_dfs = [
        store.read(spec).agg(lit(kind).alias("sink"), count("*").alias("table_rows"))
        for kind, spec in TABLES_BY_KIND.items()
    ]
    sink_stats_df = (
        reduce(DataFrame.union, row_count_dfs)
        .join(write_log.totals(store), "sink", "left")
        .fillna(0)
    )
    return sink_stats_df.selectExpr(
        "sink AS kind",
        "submitted - rejected AS lines_written",
        "rejected AS lines_rejected",
        "inserted AS rows_inserted",
        "table_rows",
    )


def stream_bounded_batches(
    spark: SparkSession, data_dir: str, *, max_rows: int = 1000
) -> DataFrame:
    """Publish a mixed stream in batches of `max_rows` records and return per-batch statistics."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    outlet = outlets.ParquetOutlet(store.topic("batches"))
    record_buffer = buffer.RecordBuffer(store, "records", outlet, max_rows)
    for stream in replay(
        dataset.landed(*TABLES_BY_KIND), col("line_id"), f"{store.root}/replay"
    ):
        record_buffer.start(stream).awaitTermination()
    record_buffer.flush()
    count_columns = ("bar_rows", "fundamental_rows", "news_rows", "option_rows")
    return (
        outlets.read_published(spark, outlet.path, buffer.BATCH_SCHEMA)
        .groupBy("batch_no")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in zip(TABLES_BY_KIND, count_columns)
            ),
            F.sum(octet_length("line_text")).alias("byte_count"),
        )
    )


def stream_news_to_outlet(
    spark: SparkSession, data_dir: str, *, max_rows: int = 1000
) -> DataFrame:
    """Stream news to an external sink using two-phase commit and return the published rows."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    batching = replace(DEFAULT_BATCHING, max_rows=max_rows)
    outlet = outlets.ParquetOutlet(store.topic("news"))
    for stream in replay(
        dataset["news"], col("updated_at"), f"{store.root}/replay", DEFAULT_BATCHING
    ):
        runner.drain(outlets.start_delivery(store, "news", stream, outlet, batching))
    return outlets.read_published(spark, outlet.path, SCHEMAS["news"])


def stream_feed_to_tenant_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str = TENANT,
    max_rows: int | None = None,
) -> DataFrame:
    """Upsert a provider feed into a tenant's bars and label each row as an insert or update.

    The feed is replayed in at least two batches. By default, each write batch is capped at about a
    third of the feed.
    """
    dataset = Dataset(spark, data_dir)
    started_at = instant()
    store = create_store(dataset, TENANTS, BARS)
    feed_df = dataset["ohlcv_feed"]
    max_rows = max_rows or min(feed_df.count() // 3 + 1, ORDERED_BATCHING.max_rows)
    for stream in replay(
        feed_df, col("received_at"), f"{store.root}/replay", min_batches=2
    ):
        runner.drain(
            ingest.start_tenant_feed(
                store, "feed", tenant, stream, max_rows, DEFAULT_BATCHING
            )
        )
    action = when(col("created_at").between(started_at, instant()), INSERT).otherwise(
        UPDATE
    )
    ingested_df = store.read(BARS).filter(col("seq").isNotNull())
    return ingested_df.select(*BARS.columns, "seq", action.alias(ACTION))


def stream_bounded_queues(
    spark: SparkSession, data_dir: str, *, capacity: int = 5, pace: int = 2
) -> DataFrame:
    """Return each signal's outcome in a bounded per-symbol queue, for each overflow strategy."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    schema = SCHEMAS["signal_feed"]

    def run_strategy(strategy: str) -> DataFrame:
        sink = queues.topic_sink(strategy)
        replay_dir = f"{store.root}/replay-{strategy}"
        bounded_queues = queues.BoundedQueues(
            store, strategy, sink, capacity, pace, strategy
        )
        stream = None
        for stream in replay(
            dataset["signal_feed"], col("received_at"), replay_dir, min_batches=2
        ):
            runner.drain(bounded_queues.start(stream, DEFAULT_BATCHING))
        if stream is not None:
            bounded_queues.finish(bounded_queues.start(stream, DEFAULT_BATCHING))
        delivered_df = store.topic(strategy).read(f"{schema}, {queues.OUTCOME_SCHEMA}")
        outcomes_df = delivered_df.unionByName(bounded_queues.overflow(schema))
        return outcomes_df.withColumns(
            {"strategy": lit(strategy), "symbol": upper("symbol")}
        )

    strategy_dfs = run_concurrently(
        spark,
        [partial(run_strategy, strategy) for strategy in queues.OVERFLOW_STRATEGIES],
    )
    return reduce(DataFrame.union, strategy_dfs).select(
        "strategy", "seq", "provider", "symbol", "outcome", "settled_at", "queue_size"
    )


def stream_rollup_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up streamed minute bars by hour and return every initial and restated revision."""
    store = _run_job(spark, data_dir, "bar_editions")
    editions.flush(store)
    return _read_table(store, catalog.BAR_REVISIONS)


def stream_provider_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the OHLCV feed into provider bars, applying corrections and ignoring duplicates."""
    store = _run_job(spark, data_dir, "provider_bars")
    return _read_table(store, catalog.PROVIDER_BARS)


def stream_signals_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the signal feed into the store and return the latest version of each signal."""
    store = _run_job(spark, data_dir, "signals")
    return _read_table(store, catalog.SIGNALS)


def stream_signals_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the signal stream before merging and return the latest version of each signal."""
    store = _run_job(spark, data_dir, "signals_without_repeats")
    return _read_table(store, catalog.SIGNALS)


def stream_signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of new and updated signals, without duplicates or no-op replays."""
    store = _run_job(spark, data_dir, "signal_changes")
    return ingest.signal_changes(store).drop("metadata")


def stream_active_signals(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the current value of each signal and whether it is active."""
    store = _run_job(spark, data_dir, "current_signals")
    return views.current_signals(store, as_of)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars in `updated_at` order and return the latest prices table."""
    store = _run_job(spark, data_dir, "latest_prices")
    return _read_table(store, catalog.LATEST_PRICES)


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars in `updated_at` order and return the hourly rollup."""
    store = _run_job(spark, data_dir, "hourly_bars")
    return _read_table(store, catalog.HOURLY_BARS)


def stream_hourly_bars_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup, keeping open windows in state and recomputing only the others."""
    store = _run_job(spark, data_dir, "hourly_bars_from_state")
    return _read_table(store, catalog.HOURLY_BARS)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run events and return each run's status, counters and last heartbeat."""
    store = _run_job(spark, data_dir, "job_runs")
    return job_runs(store).select(
        "run_id",
        "job_name",
        "status",
        "rows_written",
        "rows_failed",
        "started_at",
        "last_heartbeat",
        "completed_at",
    )


def stream_backpressure_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one soft, hard or recovered backpressure event per queue depth threshold crossing."""
    store = _run_job(spark, data_dir, "backpressure")
    return _read_table(store, catalog.LEVEL_EVENTS)


def stream_backpressure_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit backpressure events, tracking each coordinator's level in Spark's state store."""
    store = _run_job(spark, data_dir, "backpressure_from_state")
    return _read_table(store, catalog.LEVEL_EVENTS)


def stream_publish_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid feedback events and return their message envelopes."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    _replay_stream(
        store, dataset.landed("feedback"), "line_id", STREAM_JOBS["feedback"]
    )
    return feedback.published(store)


def stream_feedback_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out feedback with a simulated sink outage and return the archive counts and levels."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    sinks = {
        "down": _failing_sink,
        "archive": feedback.archive,
        "levels": feedback.keep_levels,
    }
    lines = dataset.landed("feedback")
    for stream in replay(
        lines, col("line_id"), f"{store.root}/replay", DEFAULT_BATCHING
    ):
        runner.drain_all(
            runner.fan_out(store, "feedback", stream, sinks, DEFAULT_BATCHING)
        )
    archive_counts_df = (
        feedback.read_feedback_archive(store).groupBy("coordinator_id").count()
    )
    levels_df = _read_table(store, catalog.FEEDBACK_LEVELS).drop("ts")
    return archive_counts_df.withColumnRenamed("count", "archived_events").join(
        levels_df, "coordinator_id"
    )


def _run_job(spark: SparkSession, data_dir: str, job_name: str) -> Store:
    dataset = Dataset(spark, data_dir)
    job = STREAM_JOBS[job_name]
    store = create_store(dataset)
    _replay_stream(store, dataset[job.source], _ARRIVAL_ORDER_COLUMNS[job.source], job)
    return store


def _replay_stream(
    store: Store, source_df: DataFrame, order_column: str, job: StreamJob
) -> None:
    source_batching, job_batching = (
        (UNBOUNDED_BATCHING, ORDERED_BATCHING)
        if job.needs_order
        else (DEFAULT_BATCHING, DEFAULT_BATCHING)
    )
    for stream in replay(
        source_df, col(order_column), f"{store.root}/replay", source_batching
    ):
        runner.drain(job.start(store, "replay", stream, job_batching))


def _read_table(store: Store, spec: TableSpec) -> DataFrame:
    return store.read(spec).select(*spec.columns)


def _failing_sink(store: Store, lines: DataFrame, mark: Mark) -> WriteReport:
    raise ConnectionRefusedError("the subscriber is down")
