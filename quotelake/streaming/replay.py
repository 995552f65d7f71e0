"""Replay historical data through a streaming job, for example to run a backfill."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, format_string, percentile_approx

from quotelake.functions.arrays import nested_literal, count_less_than
from quotelake.sources.folders import Folder
from quotelake.streaming.runner import Batching, read_file_stream

# Number of evenly spaced quantiles, computed in the same pass as the row count.
_NUM_STEPS = 4096


def replay(
    history_df: DataFrame,
    order_by: Column,
    folder: str,
    batching: Batching = Batching(max_bytes=None),
    *,
    min_batches: int = 3,
    max_batch_rows: int = 500_000_000,
) -> Iterator[DataFrame]:
    """Replay `history_df` in batches ordered by `order_by`, a numeric or timestamp column.

    After moving each batch to the input folder, yield the stream so that the caller can start a
    job on it and drain it:

        for stream in replay(feed, F.col("seq"), folder):
            drain(start(store, "bars", stream, sinks))

    A batch has one file per scan task and is moved only while no job is running. A size limit in
    `batching` splits it into several micro-batches. The file source does not guarantee their order,
    so order-dependent sinks need a row limit instead.
    """
    spark = history_df.sparkSession
    keyed_df = history_df.withColumn("_arrival", order_by.cast("double"))
    fractions = nested_literal(
        [step / _NUM_STEPS for step in range(_NUM_STEPS)], "array<double>"
    )
    num_rows, quantiles = keyed_df.agg(
        count("*"), percentile_approx("_arrival", fractions, _NUM_STEPS)
    ).first()
    num_batches = max(min_batches, math.ceil(num_rows / max_batch_rows))
    boundaries = [
        quantiles[_NUM_STEPS * i // num_batches]
        for i in range(1, num_batches)
        if quantiles
    ]
    batch_index = count_less_than(
        nested_literal(boundaries, "array<double>"), col("_arrival")
    )
    batched_df = keyed_df.withColumn("batch", format_string("%06d", batch_index)).drop(
        "_arrival"
    )

    root = Folder(spark, folder)
    batched_df.write.partitionBy("batch").parquet(f"{root.path}/staged")
    for partition_dir in Folder(spark, f"{root.path}/staged").names():
        root.rename(
            f"staged/{partition_dir}", f"inbox/{partition_dir.removeprefix('batch=')}"
        )
        yield read_file_stream(spark, f"{root.path}/inbox", history_df.schema, batching)
