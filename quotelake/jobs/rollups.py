"""Incrementally refresh bar rollups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotelake.catalog import BARS, DAILY_BARS
from quotelake.functions.times import DAY, MICROSECOND, Instant, chunk_start, instant
from quotelake.jobs.writes import WriteReport, upsert
from quotelake.operators.rollups import bucket, roll_up
from quotelake.operators.spans import ChunkRanges
from quotelake.session import cached
from quotelake.sources.store import Store
from quotelake.sources.table import Mark, Table


def refresh_daily_bars(
    store: Store,
    bars: DataFrame,
    since: Instant | None = None,
    *,
    now: Instant | None = None,
) -> WriteReport:
    """Recompute each series' days with a bar written at or after `since` (default: all days)."""
    table = store.table(DAILY_BARS)
    if since is None:
        return _upsert_buckets(table, roll_up(bars, DAY), now)
    return recompute(
        table, DAY, bars, bars.filter(col("updated_at") >= instant(since)), now=now
    )


def recompute(
    table: Table,
    width: timedelta,
    bars: DataFrame | Table,
    changed: DataFrame,
    *,
    ready: DataFrame | None = None,
    now: Instant | None = None,
    mark: Mark | None = None,
) -> WriteReport:
    """Recompute the buckets, at most a day wide, that contain any of the `changed` bars.

    Each bucket is recomputed from all its `bars`, because a high or low cannot be corrected
    incrementally. Precomputed buckets in `ready` are used as is instead. Unchanged buckets are not
    written.
    """
    key = list(table.spec.key)
    columns = table.spec.columns
    ready = (table.scan([]) if ready is None else ready).select(*columns)
    affected_keys = changed.select(*BARS.series, bucket(width)).distinct()
    with cached(affected_keys.join(ready, key, "anti")) as pending_keys:
        ranges = ChunkRanges(
            pending_keys, "bucket_start", chunk_start("bucket_start", BARS.chunk_days)
        )
        if isinstance(bars, Table):
            bars = bars.scan(bars.snapshot().files_in(ranges.chunks))
        buckets = roll_up(
            bars.filter(ranges.cover("ts", longer_by=width - MICROSECOND)), width
        )
        recomputed = buckets.join(pending_keys, key, "semi").select(*columns)
        return _upsert_buckets(table, recomputed.union(ready), now, mark)


def _upsert_buckets(
    table: Table, buckets: DataFrame, now: Instant | None, mark: Mark | None = None
) -> WriteReport:
    rows = buckets.select(*table.spec.columns)
    return upsert(table, rows, now=now, only_changed=True, mark=mark)
