"""Dashboard and alert queries over scraped metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.times import Instant
from quotelake.operators import alerts, metrics
from quotelake.plans.defaults import AS_OF
from quotelake.sources.dataset import Dataset


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second ingest counter rates for each minute, handling counter resets."""
    rates_df = metrics.counter_rates(_load_samples(spark, data_dir))
    return rates_df.withColumnRenamed("window_start", "minute_start")


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ingest counters across all instances, both as reported and adjusted for resets."""
    return metrics.counter_totals(_load_samples(spark, data_dir))


def write_error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of write errors to written batches per coordinator and minute."""
    ratios_df = metrics.write_error_ratio(_load_samples(spark, data_dir))
    return ratios_df.withColumnRenamed("window_start", "minute_start")


def histogram_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p95 and p99 write latency per worker and five-minute window."""
    return metrics.compute_histogram_quantiles(_load_samples(spark, data_dir))


def latest_gauges(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Return each coordinator's latest queue depth, live worker count and circuit breaker state."""
    return metrics.latest_gauges(_load_samples(spark, data_dir), as_of)


def alert_high_drift_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a service's schema drift rate stayed high for ten minutes."""
    return alerts.find_high_rate_periods(_load_samples(spark, data_dir))


def alert_stale_drift(
    spark: SparkSession, data_dir: str, *, as_of: Instant = AS_OF
) -> DataFrame:
    """Find schemas that last drifted over 30 minutes ago or have gone unchecked for 48 hours."""
    return alerts.find_stale_drift(_load_samples(spark, data_dir), as_of)


def alert_sustained_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which schema drift or registry issues lasted long enough to fire an alert."""
    return alerts.find_sustained_conditions(_load_samples(spark, data_dir))


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["metric_samples"]
