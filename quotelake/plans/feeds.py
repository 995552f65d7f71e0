"""Load provider feeds and detect duplicate keys and gaps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.catalog import FEED_TABLES, PROVIDER_BARS, SIGNALS, TableSpec
from quotelake.functions.times import Instant, instant
from quotelake.jobs import feeds, loads, outbox
from quotelake.jobs.backlog import bound_backlog
from quotelake.operators.feeds import accepted, find_duplicate_keys, union_feeds
from quotelake.operators.rollups import resample
from quotelake.plans.defaults import create_store, load_provider_bars
from quotelake.session import run_concurrently
from quotelake.sources.dataset import FEED_BY_TABLE, SCHEMAS, Dataset
from quotelake.sources.table import Mark
from quotelake.streaming.ingest import upsert_feed

_AUDIT_COLUMNS = ("created_at", "updated_at", "update_count")


def write_provider_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full OHLCV feed and return the provider bars with their audit columns."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    feeds.write_bars(store, dataset["ohlcv_feed"])
    return store.read(PROVIDER_BARS).select(*PROVIDER_BARS.columns, *_AUDIT_COLUMNS)


def write_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full signal feed and return the signals with their audit columns."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    feeds.write_signals(store, dataset["signal_feed"])
    return store.read(SIGNALS).select(*SIGNALS.columns, *_AUDIT_COLUMNS)


def replay_feed_dead_letters(
    spark: SparkSession, data_dir: str, *, capacity: int = 100
) -> DataFrame:
    """Upsert each symbol's latest bars and signals, then replay the dead-lettered overflow."""
    dataset = Dataset(spark, data_dir)
    replayed_at = instant()
    store = create_store(dataset)

    def load_and_replay_overflow(spec: TableSpec) -> None:
        bound_backlog(store, spec.name, dataset[FEED_BY_TABLE[spec]], capacity)
        retained_df = store.topic(spec.name).read(SCHEMAS[FEED_BY_TABLE[spec]])
        upsert_feed(spec, store, retained_df, Mark("kept", 0))
        dead_letter_path = store.dead_letters(spec.name).path
        feeds.replay_dead_letters(store, spec.name, dead_letter_path, now=replayed_at)

    run_concurrently(
        spark, [partial(load_and_replay_overflow, spec) for spec in FEED_TABLES]
    )
    is_replayed = (col("updated_at") == replayed_at).alias("replayed")
    return union_feeds(
        {spec: store.read(spec) for spec in FEED_TABLES}, "seq", is_replayed
    )


def tracked_provider_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each load in the feed as a tracked, atomic job and return the outcomes."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    loads.run_loads(store, dataset["ohlcv_feed"])
    return loads.get_load_outcomes(store)


def backfill_merge_report(
    spark: SparkSession,
    data_dir: str,
    *,
    delivered_from: Instant = "2025-05-01T00:00:00Z",
) -> DataFrame:
    """Load rows received before `delivered_from`, merge the rest, and return the merge counts."""
    dataset = Dataset(spark, data_dir)
    store = create_store(dataset)
    feed_df = dataset["ohlcv_feed"]
    is_backfill = col("received_at") >= instant(delivered_from)
    initial_df = accepted(feed_df.filter(~is_backfill), PROVIDER_BARS)
    feeds.apply_in_any_order(store, PROVIDER_BARS, initial_df)
    return feeds.merge_backfill(store, feed_df.filter(is_backfill))


def feed_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bar keys a provider sent more than once, as exact duplicates or conflicting versions."""
    return find_duplicate_keys(Dataset(spark, data_dir)["ohlcv_feed"], PROVIDER_BARS)


def resample_provider_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the feed's corrected minute bars to hourly bars, flagging incomplete hours."""
    return resample(load_provider_bars(spark, data_dir))


def plan_gap_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue a backfill job for each gap in the intraday provider bars and return the gaps."""
    store = create_store(Dataset(spark, data_dir))
    outbox.plan_backfills(store, load_provider_bars(spark, data_dir))
    return outbox.get_planned_backfills(store)
