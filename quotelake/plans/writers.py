"""Reports on buffered writers: backpressure, overflow, retries and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs.backlog import bound_backlog
from quotelake.operators import backpressure, write_attempts
from quotelake.plans.defaults import create_store
from quotelake.sources.dataset import Dataset


def backpressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backpressure episodes in the queue depth history, with their severity and duration."""
    return backpressure.find_backpressure_episodes(
        backpressure.get_depth_entries(_read_coordinator_log(spark, data_dir))
    )


def drop_oldest_overflow(
    spark: SparkSession, data_dir: str, *, capacity: int = 100
) -> DataFrame:
    """Keep the latest `capacity` signals per symbol, dead-letter the rest, and count both."""
    dataset = Dataset(spark, data_dir)
    return bound_backlog(
        create_store(dataset), "signal_backlog", dataset["signal_feed"], capacity
    )


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether and when to retry each failed write."""
    return write_attempts.retry_schedule(_read_coordinator_log(spark, data_dir))


def circuit_breaker_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find write failure streaks that trip a coordinator's circuit breaker, and when it closes."""
    return write_attempts.find_circuit_breaker_trips(
        _read_coordinator_log(spark, data_dir)
    )


def sink_write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute write counts, success rate and mean latency per coordinator and sink."""
    return write_attempts.summarize_sinks(_read_coordinator_log(spark, data_dir))


def write_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of write latency per sink and day."""
    return write_attempts.compute_latency_histogram(
        _read_coordinator_log(spark, data_dir)
    )


def approx_write_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 write latency per sink."""
    return write_attempts.compute_latency_percentiles(
        _read_coordinator_log(spark, data_dir)
    )


def _read_coordinator_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["coordinator_log"]
