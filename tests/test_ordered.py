"""Compare the block-partitioned operators with plain Python loops on generated rows."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, zeroifnull

from quotelake.functions.times import floor_to_multiple
from quotelake.operators import ordered
from quotelake.sources.rows import from_records
from tests.support import at, records, values

keys = st.sampled_from(["a", "a", "b", None])
amounts = st.none() | st.integers(-5, 5)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    pairs=st.lists(st.tuples(keys, amounts), min_size=20, max_size=60),
    width=st.sampled_from([1, 3, 7, 100]),
)
def test_running_aggregates_are_independent_of_block_size(spark, pairs, width):
    rows = [{"key": key, "amount": amount} for key, amount in pairs]
    result_df = ordered.with_preceding_aggregates(
        from_records(spark, rows, "key string, amount int", first_seq=-9),
        ["key"],
        ["seq"],
        floor_to_multiple(col("seq"), width),
        total=(F.sum, col("amount")),
        least=(F.min, col("amount")),
    )
    actual = sorted(records(result_df), key=lambda row: row["seq"])
    assert len(actual) == len(pairs)
    for i, row in enumerate(actual):
        preceding = [
            amount
            for key, amount in pairs[:i]
            if key == row["key"] and amount is not None
        ]
        assert row["total"] == (sum(preceding) if preceding else None)
        assert row["least"] == min(preceding, default=None)


@few_examples
@given(
    points=st.dictionaries(st.tuples(keys, st.integers(-20, 20)), amounts, min_size=20),
    span=st.integers(1, 9),
)
def test_trailing_sum_uses_half_open_window(spark, points, span):
    rows = [
        {"key": key, "ts": at(minutes=minute), "x": x}
        for (key, minute), x in points.items()
    ]
    df = from_records(spark, rows, "key string, ts timestamp, x double")
    result_df = ordered.trailing_sum(df, ["key"], "ts", "x", timedelta(minutes=span))
    expected = {
        (key, at(minutes=minute)): sum(
            points.get((key, minute - lag)) or 0 for lag in range(span)
        )
        for key, minute in points
    }
    assert {
        (row["key"], row["ts"]): row["trailing_sum"] for row in records(result_df)
    } == expected


@pytest.mark.parametrize("number", ["id", "1735776000000000000 + id * id * 1000"])
def test_skewed_key_is_spread_across_partitions_for_dense_and_sparse_sequences(
    spark, number
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = 200_000
    skewed_df = session.range(row_count).selectExpr(
        "id", "id < 0 AS key", f"{number} AS seq"
    )
    skewed_df = skewed_df.repartition("key")
    block_index = ordered.sequence_block_index(skewed_df, "seq")
    assert (
        skewed_df.select(block_index).distinct().count() == 8 * ordered.BLOCKS_PER_TASK
    )

    numbered_df = ordered.with_preceding_aggregates(
        skewed_df, ["key"], ["seq"], block_index, before=(F.sum, lit(1))
    )
    by_partition = numbered_df.filter(zeroifnull("before") == col("id")).groupBy(
        spark_partition_id()
    )
    partition_sizes = values(by_partition.count(), "count")
    assert sum(partition_sizes) == row_count and max(partition_sizes) <= row_count / 3


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_with_small_and_large_limits(spark, limit):
    df = spark.range(30_002).withColumn("key", col("id") < 2)
    top_df = ordered.top_n_per_group(df, ["key"], [desc("id")], limit)
    large_group = [(False, rank, 30_002 - rank) for rank in range(1, limit + 1)]
    assert values(top_df, "key", "place", "id") == [
        *large_group,
        (True, 1, 1),
        (True, 2, 0),
    ]
