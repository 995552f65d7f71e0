"""Prometheus-style cumulative histograms and quantile estimation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bounds: Sequence[float],
    count_col: str,
) -> DataFrame:
    """Count the values at or below each upper bound `le` per group, including a +Inf bucket."""
    buckets = [
        struct(
            lit(float(bound)).alias("le"),
            count_if(col(value_col) <= bound).alias(count_col),
        )
        for bound in (*bounds, math.inf)
    ]
    counts_df = df.groupBy(*keys).agg(array(*buckets).alias("buckets"))
    return counts_df.select(*keys, inline("buckets"))


def interpolate_quantiles(
    buckets_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Linearly interpolate quantiles from histograms with one (`le`, `count`) row per bucket.

    Quantiles above the highest finite bound are clamped to it. Empty histograms produce no row.
    """
    histogram_window = Window.partitionBy(*keys)
    ordered_window = histogram_window.orderBy("le")
    le, count = col("le"), col("count")
    windowed_df = buckets_df.withColumns(
        {
            "total": F.max(when(le == math.inf, count)).over(histogram_window),
            "lower": lag(le, 1, 0.0).over(ordered_window),
            "below": lag(count, 1, 0.0).over(ordered_window),
        }
    )

    def estimate_quantile(q: float) -> Column:
        rank = q * col("total")
        lower_bound = col("lower")
        count_below = col("below")
        interpolated = lower_bound + (le - lower_bound) * try_divide(
            rank - count_below, count - count_below
        )
        return min_by(
            when(le == math.inf, lower_bound).otherwise(interpolated),
            when(count >= rank, le),
        )

    return (
        windowed_df.filter(col("total") > 0)
        .groupBy(*keys, "total")
        .agg(*(estimate_quantile(q).alias(name) for name, q in quantiles.items()))
    )
