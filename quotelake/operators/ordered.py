"""Skew-resistant, order-dependent operators for groups that may be too large for one task.

A window partitioned by a symbol, series or key shuffles the whole group to one task. These
operators produce the same results while keeping a hot key distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    spark_partition_id,
    stack,
    struct,
    xxhash64,
)

from quotelake.functions.arrays import nested_literal, count_less_than
from quotelake.functions.times import bucket_start, shift_timestamp
from quotelake.session import checkpointed

Aggregate = Callable[[str], Column]

BLOCKS_PER_TASK = 4
MAX_BLOCKS = 4096


def quantile_boundaries(df: DataFrame, column: Column | str) -> Column:
    """Return an aggregate of integer boundaries that split `df` evenly, a few blocks per task."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(BLOCKS_PER_TASK * num_partitions, MAX_BLOCKS)
    quantiles = ", ".join(f"{block / num_blocks}D" for block in range(1, num_blocks))
    return percentile_approx(column, expr(f"array({quantiles})"), 8 * num_blocks)


def block_index(boundaries: Sequence[int] | None, value: Column) -> Column:
    """Return the block index of `value`, from 0 to `len(boundaries)`. Null maps to block 0."""
    return count_less_than(nested_literal(boundaries or [], "array<bigint>"), value)


def sequence_block_index(df: DataFrame, seq_column: str) -> Column:
    """Return each row's block index by sequence number, however sparse the numbers are.

    Triggers a Spark job that scans only `seq_column`.
    """
    return block_index(
        df.agg(quantile_boundaries(df, seq_column)).first()[0], col(seq_column)
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **agg_specs: tuple[Aggregate, Column],
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group. Null keys compare equal.

    Each keyword maps an output column to `(F.max | F.min | F.sum, value)`. For the previous row,
    use `F.max` of a struct that starts with the sort key; for a row number, use `F.sum` of ones.

    `block` splits a group into contiguous ranges and must be non-decreasing in `order`. Each block
    is aggregated map-side, a window over the group accumulates one row per block, and the result
    seeds a regular window within the block. No window partition holds more than one block, or more
    than one row per block.
    """
    aggs = {name: agg_func(name) for name, (agg_func, _) in agg_specs.items()}

    def running_aggs(
        partition_by: Sequence[str], *order_by: Column | str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: agg.over(preceding) for name, agg in aggs.items()}

    values = {name: value for name, (_, value) in agg_specs.items()}
    block_keys = [*keys, "_block"]
    with_blocks = df.withColumns({"_block": block, "_seed": lit(False), **values})
    seeds = (
        with_blocks.groupBy(*block_keys)
        .agg(lit(True).alias("_seed"), *(agg.alias(name) for name, agg in aggs.items()))
        .withColumns(running_aggs(keys, "_block"))
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in agg_specs))
    )
    return (
        with_blocks.unionByName(seeds, allowMissingColumns=True)
        # Force a shuffle, or input already partitioned by `keys` alone would stay that way.
        .repartition(*block_keys)
        .withColumns(running_aggs(block_keys, desc("_seed"), *order))
        .filter(~col("_seed"))
        .drop("_block", "_seed")
    )


def with_running_totals(
    df: DataFrame, order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column per keyword with the sum of its value over all preceding rows in `order`."""
    # Checkpoint because range boundaries are sampled and could differ between evaluations.
    partitioned = df.repartitionByRange(*order)
    with_range_id = checkpointed(partitioned.withColumn("_range", spark_partition_id()))
    sums = {name: (F.sum, value) for name, value in values.items()}
    with_totals = with_preceding_aggregates(
        with_range_id, [], order, col("_range"), **sums
    )
    return with_totals.drop("_range").fillna(0, list(values))


def trailing_sum(
    df: DataFrame, keys: Sequence[str], time: str, value: str, span: timedelta
) -> DataFrame:
    """Compute each row's `trailing_sum` of `value` over (time - span, time] within its group.

    With blocks of width `span`, that range is a prefix of one block plus a suffix of the previous
    one. Each row is therefore duplicated into the next block at its expiry time. Both parts are
    running sums, so the cost is linear and no subtraction is needed.
    """
    amount = coalesce(value, lit(0.0))
    zero = lit(0.0)
    arrival = (col(time), amount, zero, lit(True))
    expiry = (shift_timestamp(time, span), zero, amount, lit(False))
    block_window = Window.partitionBy(*keys, "_block")
    current_block_sum = F.sum("new").over(block_window.orderBy(time))
    previous_block_sum = F.sum("old").over(
        block_window.orderBy(desc(time), desc("own"))
    )
    return (
        df.select(
            *keys, stack(lit(2), *arrival, *expiry).alias(time, "new", "old", "own")
        )
        .withColumn("_block", bucket_start(time, span))
        .withColumn("trailing_sum", current_block_sum + previous_block_sum)
        .filter("own")
        .select(*keys, time, "trailing_sum")
    )


def last_by(columns: Sequence[str], order: Column | str) -> list[Column]:
    """Return aggregates that take `columns`, including nulls, from the row with maximum `order`.

    One aggregate per column, rather than one over a struct, lets Catalyst prune unused columns
    and use a hash aggregate. Rows that tie on `order` must be exact duplicates.
    """
    return [max_by(column, order).alias(column) for column in columns]


def first_by(columns: Sequence[str], order: Column | str) -> list[Column]:
    """Like `last_by`, but take `columns` from the row with minimum `order`."""
    return [min_by(column, order).alias(column) for column in columns]


def keep_last_per_group(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the last row of each group by the `order` columns, using map-side aggregation."""
    value_columns = [column for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(
        *last_by(value_columns, struct(*order) if order[1:] else order[0])
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark applies the per-group limit before the shuffle, but only for limits up to a threshold.
    Above that threshold, a salted first pass does the same.
    """

    def take_top_n(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order)
        )
        return input_df.withColumn("place", row_number).filter(col("place") <= limit)

    conf = df.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = take_top_n(df, *keys, pmod(xxhash64(*df.columns), lit(num_salts)))
    return take_top_n(df, *keys)
