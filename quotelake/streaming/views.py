"""Sinks that incrementally maintain derived tables.

Each sink merges its batch with the stored rows. The tables are the only state, so no watermark is
needed and late data is never dropped. Rows with a null key are ignored.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros

from quotelake.catalog import (
    BARS,
    CURRENT_SIGNALS,
    HOURLY_BARS,
    INTRADAY_BARS,
    LATEST_PRICES,
    LEVEL_EVENTS,
    QUEUE_LEVELS,
    SIGNALS,
)
from quotelake.functions.times import HOUR, Instant, instant
from quotelake.jobs.rollups import recompute
from quotelake.jobs.writes import WriteReport, merge_aggregates, append, upsert
from quotelake.operators import backpressure, feeds, prices, signals
from quotelake.operators.ordered import keep_last_per_group, last_by
from quotelake.session import cached
from quotelake.sources.store import Store
from quotelake.sources.table import Mark

INTRADAY_TIMEFRAMES = ("1s", "1m", "5m")


def keep_latest_prices(store: Store, bars: DataFrame, mark: Mark) -> WriteReport:
    """Upsert the latest close for each symbol. A late bar never overwrites a newer one."""
    closes_df = prices.get_latest_closes(bars.dropna(subset=BARS.key))
    return merge_aggregates(
        store.table(LATEST_PRICES), closes_df, prices.latest_close_aggs(), mark
    )


def filter_intraday_bars(bars: DataFrame) -> DataFrame:
    """Return the intraday bars with non-null keys, which feed the hourly rollup."""
    return bars.dropna(subset=BARS.key).filter(
        col("timeframe").isin(*INTRADAY_TIMEFRAMES)
    )


def keep_hourly_bars(
    store: Store, bars: DataFrame, mark: Mark, ready: DataFrame | None = None
) -> WriteReport:
    """Upsert intraday bars and recompute the affected hours, so duplicate bars are counted once.

    The version of a bar with the latest `updated_at` is kept, falling back to arrival time.
    `ready` holds precomputed hourly bars, which are not recomputed.
    """
    intraday_table = store.table(INTRADAY_BARS)
    now = lit(instant())
    version_ts = coalesce("updated_at", now) if "updated_at" in bars.columns else now
    versions_df = filter_intraday_bars(bars).select(
        *BARS.columns, unix_micros(version_ts).alias("seq")
    )
    with cached(keep_last_per_group(versions_df, BARS.key, "seq")) as deduped_df:
        upsert(intraday_table, deduped_df, only_newer=True, mark=mark)
        report = recompute(
            store.table(HOURLY_BARS),
            HOUR,
            intraday_table,
            deduped_df,
            ready=ready,
            mark=mark,
        )
    return replace(report, submitted=report.inserted + report.updated)


def keep_current_signals(store: Store, feed: DataFrame, mark: Mark) -> WriteReport:
    """Upsert the latest value of each signal, breaking timestamp ties by `seq`."""
    value_columns = [*(field.name for field in CURRENT_SIGNALS.value_fields), "seq"]
    latest_aggs = last_by(value_columns, struct("ts", "seq"))
    partials_df = (
        feeds.accepted(feed, SIGNALS).groupBy(*CURRENT_SIGNALS.key).agg(*latest_aggs)
    )
    return merge_aggregates(
        store.table(CURRENT_SIGNALS), partials_df, latest_aggs, mark
    )


def current_signals(
    store: Store, as_of: Instant | None = None, span: timedelta = signals.ACTIVE_WINDOW
) -> DataFrame:
    """Return the stored signals, with `is_active` set for those seen within `span`."""
    signals_df = store.read(CURRENT_SIGNALS).select(
        *CURRENT_SIGNALS.key, "ts", "signal_value", "score"
    )
    return signals_df.withColumn("is_active", signals.is_recent(as_of, span))


def raise_backpressure(store: Store, log: DataFrame, mark: Mark) -> WriteReport:
    """Append an event for each backpressure level change. Batches must arrive in `entry_id` order.

    Events are written before the queue levels are updated, so after a failure between the two
    writes, the replay derives the same events and skips them.
    """
    entries_df = backpressure.get_depth_entries(log)
    marker_aggs = backpressure.latest_marker_aggs()
    changes_df = backpressure.detect_level_changes(entries_df, store.read(QUEUE_LEVELS))
    report = append(store.table(LEVEL_EVENTS), changes_df, mark)
    merge_aggregates(
        store.table(QUEUE_LEVELS),
        entries_df.groupBy(*QUEUE_LEVELS.key).agg(*marker_aggs),
        marker_aggs,
        mark,
        lambda queues_df: queues_df.withColumn("level", backpressure.level()),
    )
    return replace(report, submitted=report.inserted)
