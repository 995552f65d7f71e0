"""Publish hourly bars from a live feed of minute bars, restate them, and retain every revision.

The clock is driven by the feed: a refresh is due once a row received at or after its time has
arrived. Until then its rows are buffered in a pending table. Published bars are also retained, so
an hour can be restated no matter how late a bar or correction arrives.

Each batch appends its revisions, then upserts the latest revisions and their bars, and finally
removes the published rows from the pending table. Every step is idempotent, so retrying a batch
that failed between steps applies only the remaining ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, unix_micros, when

from quotelake.catalog import (
    BAR_REVISIONS,
    LATEST_REVISIONS,
    PROVIDER_BARS,
    PUBLISHED_BARS,
    UNPUBLISHED_BARS,
)
from quotelake.functions.numbers import is_finite
from quotelake.functions.times import HOUR, MICROSECOND
from quotelake.jobs.feeds import validate_feed
from quotelake.jobs.rejects import route
from quotelake.jobs.writes import WriteReport, append, upsert
from quotelake.operators.editions import due_at, build_next_editions
from quotelake.operators.ordered import keep_last_per_group
from quotelake.operators.rollups import bucket
from quotelake.operators.spans import ChunkRanges
from quotelake.operators.validation import require_columns
from quotelake.session import cached, checkpoint_with_metrics, run_concurrently
from quotelake.sources.store import Store
from quotelake.sources.table import FILE, Mark
from quotelake.streaming.ingest import dead_letter

INTERVALS = ("1min", "5min")


def publish(store: Store, feed: DataFrame, mark: Mark) -> WriteReport:
    """Publish the revisions that are due. Batches must be ordered by `received_at`.

    `inserted` counts the published revisions. Rows with a null, NaN or infinity are dead-lettered.
    """
    require_columns(feed, ["received_at"])
    required_columns = [
        name for name in ("received_at", "load_id") if name in feed.columns
    ]
    checks = [
        *(when(isnull(name), f"required:{name}") for name in required_columns),
        *(
            when(~is_finite(field.name), f"range:{field.name}")
            for field in PROVIDER_BARS.value_fields
        ),
    ]

    def write(valid_df: DataFrame, clock: int) -> WriteReport:
        eligible_df = valid_df.filter(col("bar_interval").isin(*INTERVALS))
        incoming_df = eligible_df.select(*PROVIDER_BARS.columns, "seq", due_at())
        return _refresh_editions(
            store, incoming_df, unix_micros("due_at") <= clock, mark
        )

    validated_df = validate_feed(feed, PROVIDER_BARS, None, *checks)
    on_rejects = partial(dead_letter, store, BAR_REVISIONS.name, mark)
    return route(
        validated_df, write, on_rejects, clock=F.max(unix_micros("received_at"))
    )


def flush(store: Store) -> WriteReport:
    """Publish all pending bars at the end of the stream, using their scheduled due times."""
    pending_table = store.table(UNPUBLISHED_BARS)
    mark = Mark("flush", pending_table.snapshot().number)
    return _refresh_editions(store, pending_table.scan([]).drop(FILE), lit(True), mark)


def _refresh_editions(
    store: Store, incoming_df: DataFrame, is_due: Column, mark: Mark
) -> WriteReport:
    table = store.table(UNPUBLISHED_BARS)
    snapshot = table.snapshot()
    if snapshot.has_applied(mark):
        return WriteReport(**snapshot.counts_at(mark))
    pending_df = keep_last_per_group(
        table.read().unionByName(incoming_df), UNPUBLISHED_BARS.key, "seq"
    )
    pending_df, (num_due,) = checkpoint_with_metrics(pending_df, count_if(is_due))
    num_published = (
        _publish_due(store, pending_df.filter(is_due), mark) if num_due else 0
    )
    remaining_files = snapshot.write(pending_df.filter(~is_due), in_ranges=False)
    snapshot.commit(remaining_files, snapshot.files, mark, inserted=num_published)
    table.remove_own_obsolete_files()
    return WriteReport(inserted=num_published)


def _publish_due(store: Store, due_df: DataFrame, mark: Mark) -> int:
    history_table, latest_table, bars_table = map(
        store.table, (BAR_REVISIONS, LATEST_REVISIONS, PUBLISHED_BARS)
    )
    hour_key = list(LATEST_REVISIONS.key)
    with cached(
        due_df.select(*PROVIDER_BARS.series, bucket(HOUR)).distinct()
    ) as affected_hours_df:
        ranges = ChunkRanges(affected_hours_df, "bucket_start", latest_table.chunk())
        revisions_df, bars_df = (
            t.scan(t.snapshot().files_in(ranges.chunks))
            for t in (latest_table, bars_table)
        )
        bars_df = bars_df.filter(ranges.cover("ts", HOUR - MICROSECOND)).select(
            "*", bucket(HOUR)
        )
        revisions_df = revisions_df.filter(ranges.cover("bucket_start"))
        existing_dfs = (
            df.join(affected_hours_df, hour_key, "semi")
            for df in (bars_df, revisions_df)
        )
        num_published = append(
            history_table, build_next_editions(due_df, *existing_dfs), mark
        ).inserted

    snapshot = history_table.snapshot()
    unapplied_df = history_table.scan(
        snapshot.files_after(latest_table.snapshot().position_in(BAR_REVISIONS.name))
    )
    latest_df = keep_last_per_group(
        unapplied_df.drop(FILE), hour_key, "edition"
    ).withColumn("seq", col("edition"))
    history_mark = Mark(BAR_REVISIONS.name, snapshot.number)
    updates = [
        partial(upsert, latest_table, latest_df, only_newer=True, mark=history_mark),
        partial(
            upsert,
            bars_table,
            keep_last_per_group(due_df, PROVIDER_BARS.key, "seq"),
            only_newer=True,
            mark=mark,
        ),
    ]
    run_concurrently(store.spark, updates)
    return num_published
