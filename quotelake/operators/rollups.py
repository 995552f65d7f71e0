"""Open-high-low-close (OHLC) rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from quotelake.catalog import BARS, PROVIDER_BARS
from quotelake.functions.numbers import is_finite
from quotelake.functions.times import FIRST_MONDAY, HOUR, bucket_start, micros
from quotelake.operators.feeds import INTRADAY_STEPS, bar_interval_micros


def bucket(width: timedelta) -> Column:
    """Return the start of a bar's time bucket. Days start at midnight UTC and weeks on Monday."""
    return bucket_start("ts", width, FIRST_MONDAY).alias("bucket_start")


def ohlcv_aggs() -> list[Column]:
    """Return aggregates that combine bars into one OHLCV bar with a `bar_count`.

    The open comes from the first bar and the close from the last, even if null; high, low and
    volume ignore nulls.
    """
    return [
        min_by("open_price", "ts").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "ts").alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    ]


def roll_up(
    bars: DataFrame, width: timedelta, keys: Sequence[str] = BARS.series
) -> DataFrame:
    """Aggregate to one bar per series and bucket, with the first and last input timestamps."""
    ts_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    return bars.groupBy(*keys, bucket(width)).agg(*ohlcv_aggs(), *ts_bounds)


def resample(provider_bars: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Roll up stored provider bars with intervals shorter than `width`, and flag complete buckets.

    Bars with a NaN or infinite value are dropped, which leaves their bucket incomplete.
    """
    finer_intervals = [
        interval for interval, step in INTRADAY_STEPS.items() if step < width
    ]
    all_finite = reduce(
        and_, (is_finite(field.name) for field in PROVIDER_BARS.value_fields)
    )
    eligible_bars = provider_bars.filter(
        col("bar_interval").isin(finer_intervals) & all_finite
    )
    return (
        roll_up(eligible_bars, width, PROVIDER_BARS.series)
        .withColumn(
            "is_complete", col("bar_count") * bar_interval_micros() >= micros(width)
        )
        .drop("first_ts", "last_ts")
    )
