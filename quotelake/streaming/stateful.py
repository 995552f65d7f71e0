"""Streaming views that keep their state in Spark's state store instead of rereading it each batch.

Each view consists of a stream transformation, for `runner.start(stateful=...)`, and a sink for its
output. They write the same rows to the same tables as their counterparts in `views`.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming.state import GroupState

from quotelake.catalog import BARS, HOURLY_BARS, INTRADAY_BARS, LEVEL_EVENTS
from quotelake.functions.times import HOUR, to_interval_string
from quotelake.jobs.writes import WriteReport, append
from quotelake.operators import backpressure
from quotelake.operators.rollups import ohlcv_aggs
from quotelake.sources.store import Store
from quotelake.sources.table import Mark
from quotelake.streaming import views

_LEVELS = ["ok", "soft", "hard"]
_STATE_SCHEMA = "last_entry long, level int"


def level_changes(log: DataFrame) -> DataFrame:
    """Return an event for each backpressure level change. Batches must arrive in `entry_id` order.

    The state for each coordinator is its current level and its last entry ID, which is used to drop
    duplicates. Only entries with a target level are shuffled. A single task holds all of a
    coordinator's entries in a batch, so set a row limit on the batches.
    """

    def detect_transitions(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_entry_id, level = state.getOption or (None, 0)
        entries = (
            pd.concat(pdf_iter).drop_duplicates("entry_id").sort_values("entry_id")
        )
        if last_entry_id is not None:
            entries = entries[entries.entry_id > last_entry_id]
        if len(entries):
            # The level is the running maximum of the target levels since the last reset to "ok".
            target_levels = np.append(level, entries.pull)
            reset_offsets = np.cumsum(target_levels == 0) * len(_LEVELS)
            levels = (
                np.maximum.accumulate(reset_offsets + target_levels) - reset_offsets
            )
            state.update((int(entries.entry_id.iloc[-1]), int(levels[-1])))
            yield entries[np.diff(levels) != 0]

    target_level_idx = array_position(lit(_LEVELS), backpressure.target_level()) - 1
    entries_df = backpressure.get_depth_entries(log).select(
        "entry_id",
        "coordinator_id",
        unix_micros("ts").alias("micros"),
        "queue_size",
        "capacity",
        target_level_idx.cast("int").alias("pull"),
    )
    transitions_df = (
        entries_df.where("pull IS NOT NULL")
        .groupBy("coordinator_id")
        .applyInPandasWithState(
            detect_transitions, entries_df.schema, _STATE_SCHEMA, "update", "NoTimeout"
        )
    )
    decoded_columns = {
        "ts": timestamp_micros("micros"),
        "pull": lit(_LEVELS)[col("pull")],
    }
    return backpressure.to_level_events(transitions_df.withColumns(decoded_columns))


def store_level_changes(store: Store, events: DataFrame, mark: Mark) -> WriteReport:
    inserted_count = append(store.table(LEVEL_EVENTS), events, mark).inserted
    return WriteReport(submitted=inserted_count, inserted=inserted_count)


def with_open_hours(bars: DataFrame, lateness: timedelta = 2 * HOUR) -> DataFrame:
    """Return each batch's intraday bars together with the open hourly windows they updated.

    Hourly rows have a non-null `bucket_start`. A window stays open, and in state, until bars from
    `lateness` after its end have been seen. It is omitted once it has closed or has received a
    duplicate bar, because a running high cannot be corrected.
    """
    intraday_df = views.filter_intraday_bars(bars)
    hourly_df = (
        intraday_df.withWatermark("ts", to_interval_string(lateness))
        .groupBy(*BARS.series, window("ts", to_interval_string(HOUR)))
        .agg(*ohlcv_aggs(), size(collect_set("ts")).alias("distinct_bars"))
        .where("bar_count = distinct_bars")
        .withColumn("bucket_start", col("window.start"))
    )
    return intraday_df.unionByName(
        hourly_df.select(*HOURLY_BARS.columns), allowMissingColumns=True
    )


def store_hours(store: Store, rows: DataFrame, mark: Mark) -> WriteReport:
    """Write the hourly bars aggregated in state, and recompute any other hour that received a bar.

    Late bars are therefore never dropped. If another stream has ever written bars, the state is
    incomplete and every affected hour is recomputed.
    """
    is_hourly = col("bucket_start").isNotNull()
    is_only_writer = store.table(INTRADAY_BARS).snapshot().marks.keys() <= {mark.source}
    hourly_df = rows.where(is_hourly) if is_only_writer else None
    return views.keep_hourly_bars(store, rows.where(~is_hourly), mark, hourly_df)
