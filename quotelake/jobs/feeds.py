"""Idempotent writes for provider bar and model signal feeds.

A feed has the columns of its target table. If it also has `seq`, a sequence number that increases
across writes, rows are applied in that order; otherwise the last write wins. Rows changed by a
sequenced feed are timestamped with its `received_at`, falling back to the write time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull

from quotelake.catalog import (
    CONFIRMATION_TABLES,
    FEED_TABLES,
    LOAD_ID,
    PROVIDER_BARS,
    SEQ,
    SIGNALS,
    TableSpec,
    to_ddl,
    get_table_spec,
)
from quotelake.functions.json_values import to_json_line
from quotelake.functions.times import Instant, chunk_start, instant
from quotelake.jobs.rejects import quarantine, route
from quotelake.jobs.write_log import logged
from quotelake.jobs.writes import (
    ReplayReport,
    WriteReport,
    apply_changes,
    merge_into,
    upsert,
)
from quotelake.operators import feeds, landing, merge
from quotelake.operators.merge import ACTION, INSERT, KEEP, UPDATE
from quotelake.operators.ordered import keep_last_per_group, quantile_boundaries
from quotelake.operators.validation import (
    validate_rows,
    is_valid,
    require_columns,
    missing_seq_fault,
)
from quotelake.session import cached, checkpointed
from quotelake.sources.dead_letters import read_dead_letters
from quotelake.sources.store import Store
from quotelake.sources.table import Mark, Snapshot, Table


def write_bars(
    store: Store, feed_df: DataFrame, *, now: Instant | None = None
) -> WriteReport:
    """Write a feed of provider bars, quarantining rows that contain a null."""
    return _write_feed(store, PROVIDER_BARS, feed_df, now)


def write_signals(
    store: Store, feed_df: DataFrame, *, now: Instant | None = None
) -> WriteReport:
    """Write a feed of signals. Metadata counts as changed only if its parsed JSON differs."""
    return _write_feed(store, SIGNALS, feed_df, now)


def validate_feed(
    feed_df: DataFrame,
    spec: TableSpec,
    now: Instant | None = None,
    *extra_checks: Column,
) -> DataFrame:
    """Validate a sequenced feed and add a `faults` column. Raise if required columns are missing."""
    required_cols = [*spec.columns, "seq"]
    require_columns(feed_df, required_cols)
    optional_cols = [
        name for name in ("received_at", "load_id") if name in feed_df.columns
    ]
    validated_df = validate_rows(
        feed_df.select(*required_cols, *optional_cols),
        spec,
        missing_seq_fault(),
        *extra_checks,
    )
    if "received_at" in optional_cols:
        return validated_df
    return validated_df.withColumn("received_at", lit(instant(now)))


def apply_feed_in_order(
    store: Store,
    spec: TableSpec,
    validated_df: DataFrame,
    on_invalid: Callable[[DataFrame], object],
    on_stale: Callable[[DataFrame], object],
    mark: Mark | None = None,
    on_changes: Callable[[DataFrame], object] | None = None,
) -> WriteReport:
    """Apply valid records as if one at a time, counting and timestamping every actual change.

    A late record, whose `seq` precedes those of earlier writes, cannot be applied in order. If it
    conflicts with the stored row, it is rejected and passed to `on_stale`. `on_changes` receives
    the records that cause an insert or update. Both callbacks run before the table is committed.

    As in `apply_in_any_order`, each key's highest `seq` is stored in its row or, if the row does
    not need rewriting, in the confirmations table.
    """
    confirmations_snapshot = store.table(CONFIRMATION_TABLES[spec]).snapshot()

    def reject_stale(stale_df: DataFrame) -> None:
        error_cols = {
            "faults": lit(["stale:seq"]),
            "line_text": to_json_line(*spec.columns, "seq"),
        }
        on_stale(stale_df.withColumns(error_cols))

    def merge_valid_rows(valid: DataFrame, cuts: list[int]) -> WriteReport:
        updates_df = valid.drop("faults", "line_text")

        def write_changes(snapshot: Snapshot, existing_df: DataFrame) -> WriteReport:
            upserts = merge.SequencedUpserts(
                existing_df, updates_df, spec, snapshot.last_seq, cuts
            )
            if on_changes:
                on_changes(upserts.effective())
            return apply_changes(
                snapshot, upserts.outcomes(), mark, confirmations_snapshot, reject_stale
            )

        return merge_into(
            store.table(spec),
            updates_df.select(*spec.key).distinct(),
            write_changes,
            mark,
        )

    return route(
        validated_df,
        merge_valid_rows,
        on_invalid,
        cuts=quantile_boundaries(validated_df, "seq"),
    )


def apply_in_any_order(
    store: Store,
    spec: TableSpec,
    valid: DataFrame,
    mark: Mark | None = None,
    now: Instant | None = None,
) -> WriteReport:
    """Upsert the valid record with the highest `seq` per key, regardless of batch order."""
    stored_cols = [
        field.name for field in spec.stored_fields if field.name in valid.columns
    ]
    latest_df = keep_last_per_group(valid.select(*stored_cols), spec.key, "seq")
    return _upsert_changed(store, spec, latest_df, now=now, only_newer=True, mark=mark)


def replay_dead_letters(
    store: Store, table: str, path: str, *, now: Instant | None = None
) -> ReplayReport:
    """Replay the records in a feed's dead-letter files. A missing file is treated as empty.

    The highest `seq` wins, so an old dead letter never overwrites a correction and replays are
    idempotent. Items that are still invalid are quarantined.
    """
    spec = get_table_spec(table, FEED_TABLES)
    with cached(
        landing.extract_raw_dead_letter_items(read_dead_letters(store.spark, path))
    ) as dead_letters_df:
        skipped_count = dead_letters_df.filter(col("items").isNull()).count()
        items_df = landing.parse_typed_items(
            dead_letters_df, to_ddl([*spec.fields, SEQ, LOAD_ID])
        )
        validated_df = (
            validate_rows(items_df, spec, missing_seq_fault())
            .withColumn("faults", expr("if(malformed, array('malformed'), faults)"))
            .withColumn("line_text", when(~is_valid(), col("item_text")))
            .drop("malformed", "item_text")
        )
        write_valid = partial(apply_in_any_order, store, spec, now=now)
        replay = partial(
            route,
            validated_df,
            write_valid,
            partial(quarantine, store, spec, from_files=True),
        )
        return ReplayReport(logged(store, spec.name, replay), skipped_count)


def merge_backfill(
    store: Store, feed_df: DataFrame, *, now: Instant | None = None
) -> DataFrame:
    """Upsert backfilled bars over the stored ones and count the outcomes per provider and chunk.

    Counts are computed from the table after the write. `kept` rows were not in the backfill;
    `unchanged` rows were in it with identical values.
    """
    table = store.table(PROVIDER_BARS)
    write_time = instant(now)
    group_cols = [
        "provider",
        chunk_start("ts", PROVIDER_BARS.chunk_days).alias("chunk_start"),
    ]
    with cached(
        feeds.deduplicate_feed(feed_df.drop("received_at"), PROVIDER_BARS)
    ) as backfill_df:
        input_counts_df = checkpointed(
            backfill_df.groupBy(*group_cols).agg(count("*").alias("delivered"))
        )
        _upsert_changed(store, PROVIDER_BARS, backfill_df, now=write_time)

    actions_df = table.read().select(*group_cols, merge.action_at(write_time))
    inserted, updated, unmodified = (
        count_if(col(ACTION) == action) for action in (INSERT, UPDATE, KEEP)
    )
    unchanged = zeroifnull(F.sum("delivered")) - inserted - updated
    return (
        actions_df.unionByName(input_counts_df, allowMissingColumns=True)
        .groupBy("provider", "chunk_start")
        .agg(
            inserted.alias("inserted"),
            updated.alias("updated"),
            unchanged.alias("unchanged"),
            (unmodified - unchanged).alias("kept"),
        )
    )


def _upsert_changed(
    store: Store, spec: TableSpec, df: DataFrame, **options
) -> WriteReport:
    table = store.table(spec)
    confirmations = store.table(CONFIRMATION_TABLES[spec])
    return upsert(table, df, only_changed=True, confirmations=confirmations, **options)


def _write_feed(
    store: Store, spec: TableSpec, feed_df: DataFrame, now: Instant | None
) -> WriteReport:
    quarantine_rows = partial(quarantine, store, spec)

    def validate_and_write() -> WriteReport:
        if "seq" in feed_df.columns:
            return apply_feed_in_order(
                store,
                spec,
                validate_feed(feed_df, spec, now),
                quarantine_rows,
                quarantine_rows,
            )
        require_columns(feed_df, spec.columns)
        validated_df = validate_rows(feed_df.select(*spec.columns), spec)
        return route(
            validated_df,
            partial(_upsert_unordered, store.table(spec), now=now),
            quarantine_rows,
        )

    return logged(store, spec.name, validate_and_write)


def _upsert_unordered(
    table: Table, valid: DataFrame, now: Instant | None
) -> WriteReport:
    """Upsert rows that have no `seq`, raising if rows with the same key have conflicting values.

    An existing row keeps its `seq`, so replaying its original record does not revert this write.
    """
    spec = table.spec
    null_seq = lit(None).cast("bigint").alias("seq")
    with cached(valid.select(*spec.columns, null_seq).distinct()) as distinct_df:
        if (
            duplicate_key := distinct_df.groupBy(*spec.key)
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"the input has no column seq to decide between {duplicate_key}"
            )
        return upsert(table, distinct_df, now=now, only_changed=True, spared=["seq"])
