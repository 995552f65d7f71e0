"""Load tenants' bars, fundamentals, news and option snapshots into their tables.

Every load validates its input, quarantines invalid rows and upserts the rest, with the last row
per key overwriting all values. Loads are idempotent: a rerun neither loses nor duplicates rows.

Parsing is the expensive step, so its result is checkpointed to avoid recomputing it when an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from quotelake.catalog import (
    BARS,
    FACT_TABLES,
    NEWS,
    TENANTS,
    TableSpec,
    get_record_kind,
    get_table_for_kind,
    get_table_spec,
)
from quotelake.functions.times import Instant, instant
from quotelake.jobs.rejects import quarantine, route
from quotelake.jobs.write_log import logged
from quotelake.jobs.writes import ReplayReport, WriteReport, read_matching_rows, upsert
from quotelake.operators import landing, merge, news, validation
from quotelake.operators.ordered import keep_last_per_group
from quotelake.operators.tenancy import require_tenant, with_known_tenant
from quotelake.session import cached, checkpointed, rebalance_scan
from quotelake.sources.csv_files import CsvFormat, read_csv_records, split_csv_lines
from quotelake.sources.dead_letters import read_dead_letters
from quotelake.sources.ndjson import FILE_ORDER, read_lines
from quotelake.sources.store import Store
from quotelake.sources.table import Mark, Table

# Landed lines are numbered across files, so `line_id` alone gives a total order.
INGEST_ORDER_COLUMNS = ("line_id",)


def ingest_ndjson(
    store: Store,
    kind: str,
    path: str,
    tenant: str | None,
    *,
    now: Instant | None = None,
) -> WriteReport:
    """Load plain or gzipped NDJSON files of one record kind for the given tenant ID."""
    spec = get_table_for_kind(kind)
    lines_df = read_lines(store.spark, path, require_tenant(tenant))
    return ingest_lines(store, spec, lines_df, order=FILE_ORDER, now=now)


def ingest_lines(
    store: Store,
    spec: TableSpec,
    lines_df: DataFrame,
    *,
    order: Sequence[str] = INGEST_ORDER_COLUMNS,
    now: Instant | None = None,
) -> WriteReport:
    """Load NDJSON lines, each for the tenant in its `session_tenant` column."""
    validated_df = validation.validate_json_lines(
        rebalance_scan(lines_df), spec, store.read(TENANTS)
    )
    return _load_validated_rows(store, spec, validated_df, order, now)


def preview_lines(
    store: Store,
    spec: TableSpec,
    lines_df: DataFrame,
    order: Sequence[str] = INGEST_ORDER_COLUMNS,
) -> DataFrame:
    """Dry-run a load of `lines_df` and return row counts per tenant and vendor.

    Of the rows that the load would write, `new_rows` would be inserted, `changed_rows` would be
    updated with different values, and `same_rows` already match the stored values.
    """
    validated_df = validation.validate_json_lines(
        rebalance_scan(lines_df), spec, store.read(TENANTS)
    )
    table = store.table(spec)
    with _deduplicate_rows(
        table, validated_df.filter(validation.is_valid()), order
    ) as deduped_df, cached(deduped_df):
        (existing_df,) = read_matching_rows(deduped_df, table.snapshot())
        changes_df = merge.compute_upsert_changes(
            existing_df, deduped_df, spec, instant(), only_changed=True
        )
        action = col(merge.ACTION)
        insert_count, update_count = (
            count_if(action == action_type)
            for action_type in (merge.INSERT, merge.UPDATE)
        )
        return checkpointed(
            deduped_df.unionByName(changes_df, allowMissingColumns=True)
            .groupBy("tenant_id", "vendor")
            .agg(
                insert_count.alias("new_rows"),
                update_count.alias("changed_rows"),
                (count_if(action.isNull()) - insert_count - update_count).alias(
                    "same_rows"
                ),
            )
        )


def restore_csv(
    store: Store,
    table: str,
    path: str,
    tenant: str | None,
    layout: CsvFormat = CsvFormat(),
    *,
    columns: Sequence[str] | None = None,
    update: Sequence[str] | None = None,
    now: Instant | None = None,
) -> WriteReport:
    """Restore plain or gzipped CSV files into a fact table.

    `columns` lists the files' columns in order and defaults to the table's columns. `update` lists
    the columns to overwrite in existing rows and defaults to all columns in the files.
    """
    spec = get_table_spec(table, FACT_TABLES)
    file_spec, spared = _resolve_restore_columns(spec, columns, update)
    records_df = read_csv_records(
        store.spark, path, file_spec, require_tenant(tenant), layout
    )
    return _restore_records(
        store, spec, file_spec, rebalance_scan(records_df), FILE_ORDER, spared, now
    )


def restore_csv_lines(
    store: Store,
    spec: TableSpec,
    lines_df: DataFrame,
    layout: CsvFormat = CsvFormat(),
    *,
    columns: Sequence[str] | None = None,
    update: Sequence[str] | None = None,
    now: Instant | None = None,
) -> WriteReport:
    """Restore landed CSV lines, each for its own `session_tenant`. See `restore_csv`."""
    file_spec, spared = _resolve_restore_columns(spec, columns, update)
    records_df = split_csv_lines(rebalance_scan(lines_df), file_spec, layout)
    return _restore_records(
        store, spec, file_spec, records_df, INGEST_ORDER_COLUMNS, spared, now
    )


def replay_dead_letters(
    store: Store,
    path: str,
    tenant: str | None,
    kind: str = "bars",
    *,
    now: Instant | None = None,
) -> ReplayReport:
    """Replay the items in dead-letter files. A missing file is treated as empty."""
    spec = get_table_for_kind(kind)
    lines_df = read_dead_letters(store.spark, path, require_tenant(tenant))
    return replay_lines(store, lines_df, spec, order=FILE_ORDER, now=now)


def replay_lines(
    store: Store,
    lines_df: DataFrame,
    spec: TableSpec = BARS,
    *,
    order: Sequence[str] = INGEST_ORDER_COLUMNS,
    now: Instant | None = None,
) -> ReplayReport:
    """Replay dead-letter lines item by item, so that an invalid item does not affect the others."""
    with cached(
        landing.parse_dead_letter_records(rebalance_scan(lines_df))
    ) as records_df:
        skipped_count = records_df.filter(col("items").isNull()).count()
        items_df = landing.explode_dead_letter_items(records_df)
        validated_df = validation.validate_json_lines(
            items_df, spec, store.read(TENANTS)
        )
        return ReplayReport(
            _load_validated_rows(store, spec, validated_df, (*order, "item"), now),
            skipped_count,
        )


def upsert_rows(
    store: Store,
    kind: str,
    df: DataFrame,
    tenant: str | None,
    *,
    now: Instant | None = None,
    mark: Mark | None = None,
) -> WriteReport:
    """Upsert rows that have the table's columns. Values that don't fit their type fail validation.

    Duplicate keys are resolved by the `seq` column. Without it, duplicate keys raise an error.
    """
    spec = get_table_for_kind(kind)
    validation.require_columns(df, spec.columns)
    if "seq" not in df.columns:
        key_counts_df = (
            validation.normalise_rows(df, spec).groupBy(*_get_dedup_key(spec)).count()
        )
        if duplicate_key := key_counts_df.filter(col("count") > 1).first():
            raise ValueError(
                f"the input has no column seq to decide between copies of {duplicate_key}"
            )
        df = df.withColumn("seq", lit(0))
    return _load_validated_rows(
        store, spec, validate_tenant_rows(store, spec, df, tenant), ["seq"], now, mark
    )


def validate_tenant_rows(
    store: Store, spec: TableSpec, df: DataFrame, tenant: str | None
) -> DataFrame:
    """Validate typed, sequenced rows for a write as `tenant` and add a `faults` column."""
    with_tenant_df = df.withColumn("session_tenant", lit(require_tenant(tenant)))
    return validation.validate_rows(
        with_known_tenant(with_tenant_df, store.read(TENANTS)),
        spec,
        validation.unknown_tenant_fault(),
        validation.tenant_mismatch_fault(),
        validation.missing_seq_fault(),
    )


def upsert_last(
    table: Table,
    valid: DataFrame,
    order: Sequence[str],
    *,
    now: Instant | None = None,
    only_newer: bool = False,
    spared: Sequence[str] = (),
    mark: Mark | None = None,
) -> WriteReport:
    """Upsert the latest valid row per key, or per story for news."""
    with _deduplicate_rows(table, valid, order) as deduped_df:
        return upsert(
            table, deduped_df, now=now, only_newer=only_newer, spared=spared, mark=mark
        )


@contextmanager
def _deduplicate_rows(
    table: Table, valid: DataFrame, order: Sequence[str]
) -> Iterator[DataFrame]:
    spec = table.spec
    latest_df = keep_last_per_group(
        valid.select(*spec.columns, *order), _get_dedup_key(spec), *order
    )
    # Only `line_id` is comparable across loads, so no other ordering column is stored as `seq`.
    seq = col("line_id") if order[0] == "line_id" else lit(None).cast("bigint")
    deduped_df = latest_df.select(*spec.columns, seq.alias("seq"))
    if spec is not NEWS:
        yield deduped_df
        return
    with cached(deduped_df) as stories_df:
        yield news.with_row_ids(
            stories_df,
            *read_matching_rows(stories_df, table.snapshot(), on=news.STORY_KEYS),
        )


def _get_dedup_key(spec: TableSpec) -> tuple[str, ...]:
    return news.STORY_KEYS if spec is NEWS else spec.key


def _resolve_restore_columns(
    spec: TableSpec, columns: Sequence[str] | None, update: Sequence[str] | None
) -> tuple[TableSpec, list[str]]:
    """Return `spec` projected to `columns`, and the columns that a restore must not overwrite."""
    columns = spec.columns if columns is None else columns
    update = columns if update is None else update
    fields_by_name = {field.name: field for field in spec.fields}
    if invalid_cols := [
        name
        for name in columns
        if name not in fields_by_name or columns.count(name) > 1
    ]:
        raise ValueError(
            f"the columns {invalid_cols} are repeated or unknown in {spec.name}"
        )
    if missing_cols := [
        name for name in (*_get_dedup_key(spec), *update) if name not in columns
    ]:
        raise ValueError(f"the files must also hold the columns {missing_cols}")
    spared = [
        name for name in fields_by_name if name not in (*_get_dedup_key(spec), *update)
    ]
    return replace(spec, fields=tuple(fields_by_name[name] for name in columns)), spared


def _restore_records(
    store: Store,
    spec: TableSpec,
    file_spec: TableSpec,
    records_df: DataFrame,
    order: Sequence[str],
    spared: Sequence[str],
    now: Instant | None,
) -> WriteReport:
    validated_df = validation.validate_csv_records(
        records_df, file_spec, store.read(TENANTS)
    )
    null_cols = {
        field.name: lit(None).cast(field.type)
        for field in spec.fields
        if field not in file_spec.fields
    }
    return _load_validated_rows(
        store, spec, validated_df.withColumns(null_cols), order, now, spared=spared
    )


def _load_validated_rows(
    store: Store,
    spec: TableSpec,
    validated_df: DataFrame,
    order: Sequence[str],
    now: Instant | None,
    mark: Mark | None = None,
    spared: Sequence[str] = (),
) -> WriteReport:
    write_valid = partial(
        upsert_last, store.table(spec), order=order, now=now, spared=spared, mark=mark
    )
    quarantine_rows = partial(quarantine, store, spec, from_files="file_path" in order)
    load = partial(route, validated_df, write_valid, quarantine_rows)
    # Streaming micro-batches have a `mark` and are logged by the stream itself.
    return load() if mark else logged(store, get_record_kind(spec), load)
