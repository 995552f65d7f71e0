"""Compute dashboard metrics from scraped gauge, counter and histogram samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quotelake.functions.numbers import is_finite
from quotelake.functions.times import HOUR, MINUTE, Instant, bucket_start, instant
from quotelake.operators.histograms import interpolate_quantiles
from quotelake.operators.ordered import with_preceding_aggregates

SERIES_KEYS = ("metric", "emitter", "worker", "cause", "track", "schema_name", "le")
# Each series is processed in time blocks of this width.
SERIES_BLOCK_WIDTH = HOUR / 2

BATCHES_WRITTEN = "worker_batches_written_total"
WRITE_ERRORS = "worker_write_errors_total"
WRITE_LATENCY = "worker_write_latency_seconds_bucket"
INGEST_COUNTERS = (
    "coord_items_submitted_total",
    "coord_items_dropped_total",
    BATCHES_WRITTEN,
    WRITE_ERRORS,
)
COORDINATOR_GAUGES = {
    "queue_depth": "coord_queue_depth",
    "workers_alive": "coord_workers_alive",
    "circuit_state": "coord_circuit_state",
}


def filter_finite_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    return samples.filter(col("metric").isin(*metrics) & is_finite("sample_value"))


def deduplicate_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Keep one finite value per series and timestamp, taking the maximum if scrapes conflict."""
    return (
        filter_finite_samples(samples, *metrics)
        .groupBy(*SERIES_KEYS, "ts")
        .agg(F.max("sample_value").alias("sample_value"))
    )


def with_increases(samples: DataFrame, *metrics: str) -> DataFrame:
    """Add the `previous` value and the `increase` since then to each counter sample.

    A decrease is treated as a counter reset, so the increase is the full current value. Both
    columns are null for the first sample of a series.
    """
    with_previous = with_preceding_aggregates(
        deduplicate_samples(samples, *metrics),
        SERIES_KEYS,
        ["ts"],
        bucket_start("ts", SERIES_BLOCK_WIDTH),
        previous=(F.max, struct("ts", "sample_value")),
    )
    value = col("sample_value")
    previous = col("previous.sample_value")
    increase = when(value < previous, value).otherwise(value - previous)
    return with_previous.withColumns({"previous": previous, "increase": increase})


def get_counter_increases(samples: DataFrame, *metrics: str) -> DataFrame:
    return with_increases(samples, *metrics).filter(col("increase").isNotNull())


def counter_rates(
    samples: DataFrame,
    counters: Sequence[str] = INGEST_COUNTERS,
    width: timedelta = MINUTE,
) -> DataFrame:
    """Compute per-second rates, attributing each increase to the window it was observed in."""
    return (
        get_counter_increases(samples, *counters)
        .groupBy("metric", "emitter", "worker", "cause", _window_start(width))
        .agg((F.sum("increase") / width.total_seconds()).alias("rate_per_s"))
    )


def counter_totals(
    samples: DataFrame, counters: Sequence[str] = INGEST_COUNTERS
) -> DataFrame:
    """Sum each counter's current value and reset-adjusted increase across all series."""
    per_series = (
        with_increases(samples, *counters)
        .groupBy(*SERIES_KEYS)
        .agg(
            max_by("sample_value", "ts").alias("current"),
            F.sum("increase").alias("increase"),
        )
    )
    return per_series.groupBy("metric").agg(
        count("*").alias("series_count"),
        F.sum("current").alias("current_total"),
        zeroifnull(F.sum("increase")).alias("total_increase"),
    )


def write_error_ratio(samples: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Compute the ratio of write errors to batches written, per coordinator and window."""

    def sum_increases(metric: str) -> Column:
        return zeroifnull(F.sum(when(col("metric") == metric, col("increase"))))

    return (
        get_counter_increases(samples, WRITE_ERRORS, BATCHES_WRITTEN)
        .groupBy("emitter", _window_start(width))
        .agg(
            sum_increases(WRITE_ERRORS).alias("error_increase"),
            sum_increases(BATCHES_WRITTEN).alias("batch_increase"),
        )
        .withColumn("error_ratio", try_divide("error_increase", "batch_increase"))
    )


def compute_histogram_quantiles(
    samples: DataFrame, histogram: str = WRITE_LATENCY, width: timedelta = 5 * MINUTE
) -> DataFrame:
    """Estimate quantiles from a histogram's bucket counters, per worker and window."""
    buckets = (
        get_counter_increases(samples.filter(col("le").isNotNull()), histogram)
        .groupBy("emitter", "worker", _window_start(width), "le")
        .agg(F.sum("increase").alias("count"))
    )
    return interpolate_quantiles(buckets, ["emitter", "worker", "window_start"])


def latest_value(condition: Column | None = None) -> Column:
    """Return an aggregate for the latest sample's value, taking the maximum on a tie."""
    sample = struct("ts", "sample_value")
    return F.max(sample if condition is None else when(condition, sample)).sample_value


def latest_gauges(
    samples: DataFrame,
    as_of: Instant | None = None,
    gauges: Mapping[str, str] = COORDINATOR_GAUGES,
) -> DataFrame:
    """Return each emitter's latest gauge values at `as_of`, with one column per gauge."""
    gauge_aggs = [
        latest_value(col("metric") == gauges[name]).alias(name) for name in gauges
    ]
    return (
        filter_finite_samples(samples, *gauges.values())
        .filter(col("ts") <= instant(as_of))
        .groupBy("emitter")
        .agg(*gauge_aggs, F.max("ts").alias("last_sample_at"))
    )


def _window_start(width: timedelta) -> Column:
    return bucket_start("ts", width).alias("window_start")
