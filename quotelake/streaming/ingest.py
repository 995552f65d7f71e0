"""Streaming sinks that ingest incoming records.

Late rows are never dropped. If a source has sequence numbers, the highest one per key wins
regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    current_timestamp,
    lit,
    md5,
    struct,
    unhex,
    when,
)

from quotelake.catalog import (
    BARS,
    TABLES_BY_KIND,
    NUMBERED_BY,
    PROVIDER_BARS,
    SIGNALS,
    TENANTS,
    TableSpec,
    to_ddl,
    get_table_for_kind,
)
from quotelake.functions.json_values import to_json_line
from quotelake.functions.retries import RetryPolicy
from quotelake.functions.times import MINUTE, to_interval_string
from quotelake.jobs.feeds import apply_in_any_order, validate_feed, apply_feed_in_order
from quotelake.jobs.ingest import (
    INGEST_ORDER_COLUMNS,
    validate_tenant_rows,
    upsert_last,
    upsert_rows,
)
from quotelake.jobs.ledger import record_events
from quotelake.jobs.rejects import route
from quotelake.jobs.writes import WriteReport, upsert
from quotelake.operators.feeds import to_tenant_bars
from quotelake.operators.ordered import keep_last_per_group
from quotelake.operators.tenancy import require_tenant, resolve_tenant
from quotelake.operators.validation import (
    validate_json_lines,
    is_valid,
    require_columns,
)
from quotelake.session import rebalance_scan
from quotelake.sources.dead_letters import append_dead_letters
from quotelake.sources.ndjson import FILE_ORDER
from quotelake.sources.store import Store
from quotelake.sources.table import Mark
from quotelake.streaming import runner
from quotelake.streaming.runner import Sink

SIGNAL_CHANGES = "signal_changes"

_ORIGIN_COLUMNS = ("session_tenant", "file_path", "line_id", "seq")


def line_sinks(kinds: Sequence[str] = tuple(TABLES_BY_KIND)) -> dict[str, Sink]:
    """Return one sink per kind, each upserting that kind's landed NDJSON lines into its table."""

    def upsert_kind(
        kind: str, spec: TableSpec, store: Store, lines_df: DataFrame, mark: Mark
    ) -> WriteReport:
        return _upsert_lines(
            store,
            spec,
            lines_df.filter(col("kind") == kind),
            mark,
            INGEST_ORDER_COLUMNS,
        )

    return {
        kind: partial(upsert_kind, kind, get_table_for_kind(kind)) for kind in kinds
    }


def file_sink(kind: str, tenant: str | None) -> Sink:
    """Return a sink for a text stream of one tenant's NDJSON files. The latest batch wins."""
    spec = get_table_for_kind(kind)
    session_tenant = require_tenant(tenant)

    def upsert_files(store: Store, lines_df: DataFrame, mark: Mark) -> WriteReport:
        tenant_lines_df = lines_df.withColumn("session_tenant", lit(session_tenant))
        return _upsert_lines(store, spec, tenant_lines_df, mark, FILE_ORDER)

    return upsert_files


def row_sink(kind: str, tenant: str | None) -> Sink:
    """Return a sink for one tenant's rows that already have the table's types; see `upsert_rows`."""
    return lambda store, df, mark: upsert_rows(store, kind, df, tenant, mark=mark)


def start_tenant_feed(
    store: Store,
    name: str,
    tenant: str | None,
    feed: DataFrame,
    max_rows: int,
    batching: runner.Batching = runner.Batching(),
    retry: RetryPolicy = RetryPolicy(),
) -> runner.RunningQuery:
    """Stream a provider's sequenced bars from any source into the bars of a tenant (name or id).

    Batches are capped at `max_rows` rows. For each bar, the row with the highest `seq` in this
    feed overwrites all values, including those written by another feed or a batch load. A row with
    a value that does not fit its column is dead-lettered in its original form. Per-batch counts
    are recorded in the write log.
    """
    require_columns(feed, [*PROVIDER_BARS.columns, "seq"])
    tenant_id = resolve_tenant(store.read(TENANTS), tenant)
    batching = replace(batching, max_rows=max_rows, order=())
    sinks = {BARS.name: partial(_upsert_tenant_feed, name, tenant_id)}
    return runner.start(store, name, feed, sinks, batching, retry)


def store_provider_bars(store: Store, feed: DataFrame, mark: Mark) -> WriteReport:
    """Upsert provider bars and corrections. Identical replays leave `updated_at` unchanged."""
    return upsert_feed(PROVIDER_BARS, store, feed, mark)


def store_signals(store: Store, feed: DataFrame, mark: Mark) -> WriteReport:
    """Upsert the latest version of each signal. Identical replays leave `updated_at` unchanged."""
    return upsert_feed(SIGNALS, store, feed, mark)


def upsert_feed(
    spec: TableSpec, store: Store, feed: DataFrame, mark: Mark
) -> WriteReport:
    """Upsert the row with the highest `seq` for each key and dead-letter invalid rows."""
    write = partial(apply_in_any_order, store, spec, mark=mark)
    return route(
        validate_feed(feed, spec), write, partial(dead_letter, store, spec.name, mark)
    )


def without_repeats(stream: DataFrame, within: timedelta = 10 * MINUTE) -> DataFrame:
    """Drop exact duplicates of rows that arrived during the preceding `within` interval.

    This filters out redeliveries from an at-least-once source before they reach the sinks.
    Corrections and replays with a new `seq` differ in at least one column, so they always pass
    through. Duplicates that arrive after the interval also pass, but are no-ops in the merge.

    The watermark uses processing time, so no row is late unless the driver's clock moves back by
    more than `within`. The state holds one digest per distinct row in the interval.
    """
    dedup_columns = {
        "_digest": unhex(md5(to_json_line("*"))),
        "_arrived": current_timestamp(),
    }
    watermarked_df = stream.withColumns(dedup_columns).withWatermark(
        "_arrived", to_interval_string(within)
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["_digest"]).drop(
        *dedup_columns
    )


def store_and_pass_on_signals(store: Store, feed: DataFrame, mark: Mark) -> WriteReport:
    """Upsert signals and publish the new and changed ones. Batches must be ordered by `seq`.

    Changes are detected against the signals table, so replays are recognised however late they
    arrive, without a growing state store. Changes are published before the table is written, so a
    failure between the two steps repeats only the table write.
    """

    def publish(changes_df: DataFrame) -> None:
        store.topic(SIGNAL_CHANGES).append(mark.name, changes_df)

    def on_stale(stale_df: DataFrame) -> None:
        dead_letter(
            store, SIGNALS.name, Mark(f"{mark.source}.stale", mark.position), stale_df
        )

    validated_df = validate_feed(feed, SIGNALS)
    on_rejects = partial(dead_letter, store, SIGNALS.name, mark)
    return apply_feed_in_order(
        store, SIGNALS, validated_df, on_rejects, on_stale, mark, publish
    )


def signal_changes(store: Store) -> DataFrame:
    """Read all changes published by `store_and_pass_on_signals`."""
    return store.topic(SIGNAL_CHANGES).read(
        f"seq bigint, {to_ddl(SIGNALS.fields)}, action string"
    )


def track_runs(store: Store, events: DataFrame, mark: Mark) -> WriteReport:
    """Record run events in the ledger. The ledger is idempotent, so `mark` is not needed."""
    return record_events(store, events)


def dead_letter(store: Store, name: str, mark: Mark, rejects: DataFrame) -> None:
    """Append a batch's rejected rows to the dead-letter queue `name`, with `faults` as the error."""
    origin_columns = [column for column in _ORIGIN_COLUMNS if column in rejects.columns]
    error = array_join("faults", ", ")
    append_dead_letters(
        store.dead_letters(name), mark.name, rejects, error, origin_columns
    )


def _upsert_lines(
    store: Store, spec: TableSpec, lines_df: DataFrame, mark: Mark, order: Sequence[str]
) -> WriteReport:
    validated_df = validate_json_lines(
        rebalance_scan(lines_df), spec, store.read(TENANTS)
    )
    write = partial(
        upsert_last, store.table(spec), order=order, only_newer=True, mark=mark
    )
    return route(validated_df, write, partial(dead_letter, store, spec.name, mark))


def _upsert_tenant_feed(
    name: str, tenant_id: str, store: Store, feed: DataFrame, mark: Mark
) -> WriteReport:
    def write(valid_df: DataFrame) -> WriteReport:
        latest_df = keep_last_per_group(
            valid_df.select(*BARS.columns, "seq"), BARS.key, "seq"
        )
        tagged_df = latest_df.withColumn(NUMBERED_BY.name, lit(name))
        return upsert(store.table(BARS), tagged_df, only_newer=True, mark=mark)

    bars_df = to_tenant_bars(feed, tenant_id, "seq", struct("*").alias("delivery"))
    raw_json = when(~is_valid(), to_json_line("delivery.*"))
    validated_df = validate_tenant_rows(store, BARS, bars_df, tenant_id).withColumn(
        "line_text", raw_json
    )
    return route(
        validated_df.drop("delivery"), write, partial(dead_letter, store, name, mark)
    )
