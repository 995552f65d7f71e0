"""Backpressure detection for buffered writer queues.

A queue becomes `soft` when a put leaves it more than 50% full and `hard` at 80%. It returns to `ok`
only when a get drains it to 50% or less. The level at any entry can therefore be derived from three
running maxima, or markers: the IDs of the latest soft, hard and drain entries. This avoids a
sequential scan of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    min_by,
    when,
)

from quotelake.catalog import LEVEL_EVENTS, QUEUE_LEVELS
from quotelake.functions.numbers import utilization
from quotelake.operators.ordered import with_preceding_aggregates, sequence_block_index

HIGH_WATERMARK_PERCENT = 80
LOW_WATERMARK_PERCENT = 50

_MARKER_COLUMNS = [field.name for field in QUEUE_LEVELS.bookkeeping]


def get_depth_entries(
    log_df: DataFrame,
    high_percent: int = HIGH_WATERMARK_PERCENT,
    low_percent: int = LOW_WATERMARK_PERCENT,
) -> DataFrame:
    """Return valid put and get entries, copying the entry ID into each applicable marker column."""
    queue_size = col("queue_size")
    entry_id = col("entry_id")
    capacity = col("capacity").cast("bigint")
    high_watermark = greatest(floor(capacity * high_percent / 100), lit(1))
    low_watermark = floor(capacity * low_percent / 100)
    is_put = col("op") == "put"
    is_get = col("op") == "get"
    return log_df.filter(
        (is_put | is_get) & queue_size.isNotNull() & (capacity > 0)
    ).select(
        "entry_id",
        "coordinator_id",
        "ts",
        "queue_size",
        "capacity",
        entry_id.alias("last_entry"),
        when(is_put & (queue_size > low_watermark), entry_id).alias("last_soft"),
        when(is_put & (queue_size >= high_watermark), entry_id).alias("last_hard"),
        when(is_get & (queue_size <= low_watermark), entry_id).alias("last_drain"),
    )


def latest_marker_aggs() -> list[Column]:
    """Return aggregates that reduce entries or prior results to the markers that determine a level."""
    return [F.max(name).alias(name) for name in _MARKER_COLUMNS]


def level() -> Column:
    """Derive the backpressure level from a row's marker columns."""

    def is_after_last_drain(marker_col: str) -> Column:
        return coalesce(
            col(marker_col) > col("last_drain"), col(marker_col).isNotNull()
        )

    is_hard = is_after_last_drain("last_hard")
    is_soft = is_after_last_drain("last_soft")
    return when(is_hard, "hard").when(is_soft, "soft").otherwise("ok")


def target_level() -> Column:
    """Return the target level of a `get_depth_entries` row, or null if it triggers no watermark."""
    return when(greatest("last_soft", "last_hard", "last_drain").isNotNull(), level())


def detect_level_changes(
    entries_df: DataFrame, prior_state_df: DataFrame | None = None
) -> DataFrame:
    """Return an event for each level change, resuming from the markers in `prior_state_df`."""
    is_transition = (
        "pull != level_before AND NOT (pull = 'soft' AND level_before = 'hard')"
    )
    return to_level_events(
        _with_previous_level(entries_df, prior_state_df).filter(is_transition)
    )


def to_level_events(transitions_df: DataFrame) -> DataFrame:
    """Convert level transitions to `LEVEL_EVENTS` rows, using `pull` as the new level."""
    event_columns = {
        "level": col("pull"),
        "reason": when(col("pull") == "ok", "queue_recovered"),
        "utilization": utilization(col("queue_size"), col("capacity")),
    }
    return transitions_df.withColumns(event_columns).select(*LEVEL_EVENTS.columns)


def find_backpressure_episodes(entries_df: DataFrame) -> DataFrame:
    """Find each period from a queue leaving `ok` until it recovers, with its severity and length."""
    target = col("pull")
    entry_id = col("entry_id")
    return (
        _with_previous_level(entries_df)
        .filter((col("level_before") != "ok") | (target != "ok"))
        .groupBy("coordinator_id", "last_drain")
        .agg(
            F.min(entry_id).alias("start_entry_id"),
            min_by("ts", entry_id).alias("started_at"),
            min_by("ts", when(target == "hard", entry_id)).alias("hard_at"),
            F.max(when(target == "ok", col("ts"))).alias("recovered_at"),
            F.max("queue_size").alias("peak_size"),
            count("*").alias("entry_count"),
        )
        .selectExpr("start_entry_id", "* EXCEPT (start_entry_id, last_drain)")
    )


def _with_previous_level(
    entries_df: DataFrame, prior_state_df: DataFrame | None = None
) -> DataFrame:
    """Return new entries with the previous level (`level_before`) and target level (`pull`), if any."""
    df = entries_df.distinct().withColumn("pull", target_level())
    if prior_state_df is not None:
        prior_markers_df = prior_state_df.select("coordinator_id", *_MARKER_COLUMNS)
        df = df.unionByName(prior_markers_df, allowMissingColumns=True)
    marker_aggs = {name: (F.max, col(name)) for name in _MARKER_COLUMNS}
    entry_id = col("entry_id")
    block = sequence_block_index(entries_df, "entry_id")
    return (
        with_preceding_aggregates(
            df, ["coordinator_id"], [entry_id], block, **marker_aggs
        )
        .filter(coalesce(entry_id > col("last_entry"), entry_id.isNotNull()))
        .withColumn("level_before", level())
    )
