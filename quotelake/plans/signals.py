"""Queries over the model signals loaded from the signal feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotelake.catalog import SIGNALS
from quotelake.functions.times import Instant
from quotelake.operators import signal_prices, signals
from quotelake.operators.feeds import accepted
from quotelake.plans.defaults import AS_OF, load_provider_bars, load_signals
from quotelake.sources.dataset import Dataset


def signals_latest(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the latest `limit` signals per provider and symbol."""
    return signals.get_latest_signals(load_signals(spark, data_dir), limit)


def signals_history(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = ("trend_score", "mean_revert"),
    start: Instant = "2025-05-01T00:00:00Z",
    as_of: Instant = AS_OF,
) -> DataFrame:
    """Return the named signals from `start` to `as_of` for every provider and symbol."""
    return signals.get_signal_history(
        signals.only(load_signals(spark, data_dir), names=names), start, as_of
    )


def signal_metrics(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Compute the count, range and mean of each signal over the last 24 hours."""
    return signals.compute_signal_metrics(load_signals(spark, data_dir), as_of)


def signals_active(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the latest value of each signal seen in the last five minutes."""
    return signals.get_active_signals(load_signals(spark, data_dir), as_of)


def signal_summary(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Summarize each provider's signals over the last 24 hours."""
    return signals.summary(load_signals(spark, data_dir), as_of)


def signal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct signal names with their row counts, providers and time ranges."""
    return signals.build_signal_catalog(load_signals(spark, data_dir))


def approx_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and signal counts per provider and day from the raw feed."""
    return signals.estimate_daily_distinct_counts(
        accepted(Dataset(spark, data_dir)["signal_feed"], SIGNALS)
    )


def signals_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each signal to the close of the latest completed five-minute bar."""
    dataset = Dataset(spark, data_dir)
    bars_df = load_provider_bars(spark, data_dir)
    timestamps_df = (
        dataset["signal_feed"].select("ts").union(dataset["ohlcv_feed"].select("ts"))
    )
    return signal_prices.with_last_close(
        load_signals(spark, data_dir), bars_df, times=timestamps_df
    )


def signal_return_fit(
    spark: SparkSession, data_dir: str, *, test_from: Instant = "2025-06-01T00:00:00Z"
) -> DataFrame:
    """Regress the next five-minute return on each signal and evaluate on a later holdout set."""
    bars_df = load_provider_bars(spark, data_dir)
    return signal_prices.fit_return_regression(
        load_signals(spark, data_dir), bars_df, test_from
    )
