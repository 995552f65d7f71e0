"""Deduplication and data quality checks for sequenced feeds of provider bars and signals."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    lag,
    lit,
    map_from_arrays,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from quotelake.catalog import PROVIDER_BARS, TableSpec
from quotelake.functions.times import HOUR, MINUTE, micros, micros_between, utc_date
from quotelake.operators.ordered import keep_last_per_group
from quotelake.operators.validation import normalise_rows

INTRADAY_STEPS = {"1min": MINUTE, "5min": 5 * MINUTE, "1h": HOUR}


def accepted(feed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop deliveries with a null in any required column and convert symbols to upper case."""
    required_cols = [field.name for field in spec.fields if field.required]
    return normalise_rows(
        feed_df.filter(" AND ".join(f"{name} IS NOT NULL" for name in required_cols)),
        spec,
    )


def deduplicate_feed(feed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest accepted delivery per key, which is the table's state after the feed."""
    return keep_last_per_group(accepted(feed_df, spec), spec.key, "seq")


def to_tenant_bars(
    feed_df: DataFrame, tenant_id: str, *extra_cols: Column | str
) -> DataFrame:
    """Map provider bars to the tenant bars schema, leaving the value columns unchanged.

    The vendor is the part of the provider name before the first underscore.
    """
    interval = col("bar_interval")
    timeframe = (
        when(interval == "1min", "1m")
        .when(interval == "5min", "5m")
        .otherwise(interval)
    )
    return feed_df.select(
        "ts",
        lit(tenant_id).alias("tenant_id"),
        substring_index("provider", "_", 1).alias("vendor"),
        "symbol",
        timeframe.alias("timeframe"),
        *(field.name for field in PROVIDER_BARS.value_fields),
        *extra_cols,
    )


def union_feeds(
    tables: Mapping[TableSpec, DataFrame], *extra_cols: Column | str
) -> DataFrame:
    """Union provider bars and signals, using the interval or signal name as `series`."""
    tagged_dfs = [
        df.withColumns({"table_name": lit(spec.name), "series": col(spec.series[-1])})
        for spec, df in tables.items()
    ]
    value_cols = [field.name for spec in tables for field in spec.value_fields]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return union_df.select(
        "table_name", "provider", "symbol", "series", "ts", *value_cols, *extra_cols
    )


def find_duplicate_keys(feed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys delivered more than once. One version indicates a replay; several, a conflict."""
    versions_df = (
        accepted(feed_df, spec)
        .select(*spec.columns, "seq")
        .distinct()
        .groupBy(*spec.columns)
        .agg(
            count("*").alias("rows"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
    )
    return (
        versions_df.groupBy(*spec.key)
        .agg(
            F.sum("rows").alias("delivery_count"),
            count("*").alias("version_count"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
        )
        .filter(col("delivery_count") > 1)
    )


def bar_interval_micros(intervals: Mapping[str, timedelta] = INTRADAY_STEPS) -> Column:
    """Return the duration of `bar_interval` in microseconds, or null if it is not in `intervals`."""
    durations = [
        lit(micros(duration)).cast("bigint") for duration in intervals.values()
    ]
    return map_from_arrays(lit(list(intervals)), array(*durations))[col("bar_interval")]


def find_intraday_gaps(
    bars_df: DataFrame, intervals: Mapping[str, timedelta] = INTRADAY_STEPS
) -> DataFrame:
    """Find gaps between consecutive stored provider bars of a series within a UTC day.

    Nights and weekends do not count as gaps, so the window is partitioned by series and day.
    """
    series_keys = PROVIDER_BARS.series
    day_window = Window.partitionBy(*series_keys, utc_date("ts")).orderBy("ts")
    interval_micros = bar_interval_micros(intervals)
    expected_ts = timestamp_micros(
        unix_micros(lag("ts").over(day_window)) + interval_micros
    )
    return (
        bars_df.filter(col("bar_interval").isin(*intervals))
        .select(
            *series_keys, expected_ts.alias("gap_start"), col("ts").alias("gap_end")
        )
        .filter(col("gap_start") < col("gap_end"))
        .withColumn(
            "missing_bars",
            ceil(micros_between("gap_start", "gap_end") / interval_micros),
        )
    )
