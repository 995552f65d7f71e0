"""Queries over stored signals.

Each query covers all providers and symbols; use `only` to filter the input first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    sort_array,
    xxhash64,
)

from quotelake.catalog import SIGNALS
from quotelake.functions.times import DAY, MINUTE, Instant, instant, utc_date
from quotelake.operators.ordered import top_n_per_group, keep_last_per_group

ACTIVE_WINDOW = 5 * MINUTE

# 2^14 sketch buckets give a standard error of 0.8% in at most 16 KiB per group.
_SKETCH_PRECISION = 14


def only(
    signals: DataFrame,
    provider: str | None = None,
    symbol: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Filter signals by provider, symbol (case-insensitive) and name. Unset filters match all."""
    if provider is not None:
        signals = signals.filter(col("provider") == provider)
    if symbol is not None:
        signals = signals.filter(col("symbol") == symbol.upper())
    return signals.filter(col("signal_name").isin(*names)) if names else signals


def is_recent(as_of: Instant | None, lookback: timedelta) -> Column:
    """Check whether a signal is at most `lookback` old. Signals dated after `as_of` also match."""
    return col("ts") >= instant(as_of) - lookback


def get_latest_signals(signals: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest `limit` signals per provider and symbol, with their rank in `place`."""
    order = [desc("ts"), asc("signal_name")]
    return top_n_per_group(
        signals.select(*SIGNALS.columns), ["provider", "symbol"], order, limit
    )


def get_signal_history(
    signals: DataFrame, start: Instant, end: Instant | None = None, limit: int = 1000
) -> DataFrame:
    """Apply `get_latest_signals` to the inclusive range from `start` to `end` (default: now)."""
    return get_latest_signals(
        signals.filter(col("ts").between(instant(start), instant(end))), limit
    )


def get_active_signals(
    signals: DataFrame,
    as_of: Instant | None = None,
    lookback: timedelta = ACTIVE_WINDOW,
) -> DataFrame:
    """Return the latest value of each signal seen within `lookback`."""
    recent_signals = signals.select(*SIGNALS.columns).filter(is_recent(as_of, lookback))
    return keep_last_per_group(recent_signals, SIGNALS.series, "ts").select(
        *SIGNALS.columns
    )


def signal_metric_aggs() -> list[Column]:
    """Return the aggregate expressions for per-signal metrics."""
    return [
        count("*").alias("signal_count"),
        F.min("signal_value").alias("min_value"),
        F.max("signal_value").alias("max_value"),
        avg("signal_value").alias("avg_value"),
        F.min("ts").alias("earliest_ts"),
        F.max("ts").alias("latest_ts"),
    ]


def provider_summary_aggs() -> list[Column]:
    """Return the aggregate expressions for the per-provider summary."""
    return [
        count("*").alias("total_signals"),
        count_distinct("symbol").alias("unique_symbols"),
        count_distinct("signal_name").alias("unique_signal_types"),
        F.min("ts").alias("earliest_signal_ts"),
        F.max("ts").alias("latest_signal_ts"),
    ]


def compute_signal_metrics(
    signals: DataFrame, as_of: Instant | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Compute count, range and mean per signal over `lookback`; inactive signals have count 0."""
    metrics = _aggregate_recent(
        signals, SIGNALS.series, is_recent(as_of, lookback), signal_metric_aggs()
    )
    return metrics.fillna({"signal_count": 0})


def summary(
    signals: DataFrame, as_of: Instant | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Summarize each provider's signals over `lookback`; inactive providers have counts of 0."""
    metrics = _aggregate_recent(
        signals, ["provider"], is_recent(as_of, lookback), provider_summary_aggs()
    )
    return metrics.fillna(0)


def build_signal_catalog(signals: DataFrame) -> DataFrame:
    """List each signal name with its row count, providers and time range."""
    return signals.groupBy("signal_name").agg(
        count("*").alias("signal_count"),
        sort_array(collect_set("provider")).alias("providers"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def estimate_daily_distinct_counts(raw_feed: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols and signals per provider and day.

    Replayed rows do not affect HyperLogLog sketches, so this runs on the raw feed without
    deduplication and shuffles only the sketches.
    """

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64(*columns), _SKETCH_PRECISION)
        )

    return raw_feed.groupBy("provider", utc_date("ts").alias("signal_day")).agg(
        approx_distinct("symbol").alias("approx_symbols"),
        approx_distinct("symbol", "ts", "signal_name").alias("approx_signals"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _aggregate_recent(
    signals: DataFrame,
    keys: Sequence[str],
    recency_filter: Column,
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate recent rows, keeping every group. Only key columns are read from older rows."""
    groups = signals.groupBy(*keys).count().drop("count")
    return groups.join(
        signals.filter(recency_filter).groupBy(*keys).agg(*aggs), list(keys), "left"
    )
