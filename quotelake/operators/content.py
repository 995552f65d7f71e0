"""Reconcile two DataFrames using aggregates, without shuffling their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64


class ContentMismatchError(RuntimeError):
    """Raised when a copy's row count or checksum does not match the source."""


def require_same_rows(
    source_df: DataFrame, copy_df: DataFrame, label: str
) -> tuple[int, int]:
    """Verify that row counts and order-independent checksums match, and return both counts."""
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = xxhash64(*source_df.columns, *map(isnull, source_df.columns))
    source_stats_df, copy_stats_df = (
        df.agg(lit(index), count("*"), F.sum(row_hash.cast("decimal(38,0)")))
        for index, df in enumerate((source_df, copy_df))
    )
    (_, *expected), (_, *actual) = sorted(
        source_stats_df.union(copy_stats_df).collect()
    )
    if actual != expected:
        raise ContentMismatchError(
            f"{label} differs: rows and checksum are {actual}, not {expected}"
        )
    return expected[0], actual[0]


def count_deletions(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    *retained_aggs: Column,
) -> DataFrame:
    """Count deleted and retained rows per group in `before_df`, and aggregate the retained rows."""
    before_counts_df = before_df.groupBy(*keys).agg(count("*").alias("rows_deleted"))
    after_counts_df = after_df.groupBy(*keys).agg(
        count("*").alias("rows_kept"), *retained_aggs
    )
    return (
        before_counts_df.join(after_counts_df, list(keys), "left")
        .fillna({"rows_kept": 0})
        .withColumn("rows_deleted", col("rows_deleted") - col("rows_kept"))
    )
