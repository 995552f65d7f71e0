"""Compute the editions (published versions) of hourly bars in a rollup that refreshes hourly.

A refresh includes deliveries that were received strictly before it and whose hour has ended. Each
delivery is therefore due at exactly one refresh, and an hour gets a new edition at every refresh
that changes one of its bars. All editions are computed with window functions and one aggregation,
avoiding a separate pass per refresh.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    dense_rank,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    sequence,
    struct,
    when,
    zeroifnull,
)

from quotelake.catalog import LATEST_REVISIONS, PROVIDER_BARS
from quotelake.functions.times import EPOCH, HOUR, MINUTE, bucket_start, shift_timestamp
from quotelake.operators.ordered import keep_last_per_group
from quotelake.operators.rollups import bucket, ohlcv_aggs

REFRESH_DELAY = 10 * MINUTE


def due_at(delay: timedelta = REFRESH_DELAY) -> Column:
    """Return the first refresh time that includes a delivery. Refreshes run `delay` past the hour."""
    refresh_after_receipt = shift_timestamp(
        bucket_start("received_at", HOUR, EPOCH + delay), HOUR
    )
    refresh_after_hour_end = shift_timestamp(bucket_start("ts", HOUR), HOUR + delay)
    return greatest(refresh_after_receipt, refresh_after_hour_end).alias("due_at")


def build_next_editions(
    due_df: DataFrame, published_df: DataFrame, latest_editions_df: DataFrame
) -> DataFrame:
    """Build the editions that follow `latest_editions_df` by applying the deliveries in `due_df`.

    `published_df` holds the bars of the latest editions. A late delivery whose edition is already
    published goes into the next one. Deliveries are deduplicated map-side, so a task processing an
    hour receives at most one row per bar and refresh.
    """
    hour_keys = list(LATEST_REVISIONS.key)
    value_cols = [field.name for field in PROVIDER_BARS.value_fields]
    bars_df = due_df.unionByName(published_df, allowMissingColumns=True).select(
        *PROVIDER_BARS.columns, "seq", "due_at", bucket(HOUR)
    )
    previous_df = latest_editions_df.selectExpr(
        *hour_keys, "published_at AS last_at", "edition AS last_edition"
    )
    refresh_at = when(
        isnotnull("due_at"), greatest("due_at", shift_timestamp("last_at", HOUR))
    )
    deduped_df = keep_last_per_group(bars_df, [*hour_keys, "ts", "due_at"], "seq").join(
        previous_df, hour_keys, "left"
    )
    partitioned_df = deduped_df.withColumn("due_at", refresh_at).repartition(*hour_keys)

    # Published bars have a null `due_at`, so they sort first and share the last edition's number.
    bar_window = Window.partitionBy(*hour_keys, "ts").orderBy("due_at")
    hour_window = Window.partitionBy(*hour_keys)
    edition_number = dense_rank().over(hour_window.orderBy("due_at")) + zeroifnull(
        "last_edition"
    )
    has_published = bool_or(isnull("due_at")).over(hour_window).cast("int")
    versions_df = (
        keep_last_per_group(partitioned_df, [*hour_keys, "ts", "due_at"], "seq")
        .withColumn("wins", col("seq") == F.max("seq").over(bar_window))
        .filter("wins")
        .withColumn(
            "repeats", struct(*value_cols) == lag(struct(*value_cols)).over(bar_window)
        )
        .filter("repeats IS NOT TRUE")
        .withColumn("since", edition_number - has_published)
    )
    valid_until = coalesce(
        lead("since").over(bar_window) - 1, F.max("since").over(hour_window)
    )
    return (
        versions_df.withColumn("until", valid_until)
        .withColumn("edition", explode(sequence("since", "until")))
        .filter(col("edition") > zeroifnull("last_edition"))
        .groupBy(*hour_keys, "edition")
        .agg(F.max("due_at").alias("published_at"), *ohlcv_aggs())
    )
