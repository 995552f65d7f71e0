"""Table maintenance: import, compaction, retention and deletes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    lit,
    regexp_extract,
    struct,
)

from quotelake.catalog import (
    CONFIRMATION_TABLES,
    FACT_TABLES,
    NEWS,
    TableSpec,
    get_table_spec,
)
from quotelake.functions.times import DAY, Instant, chunk_start, instant
from quotelake.jobs.writes import (
    DeleteReport,
    WriteReport,
    delete_where,
    vacuum_after_delete,
    insert_absent,
)
from quotelake.operators.content import require_same_rows
from quotelake.operators.news import deduplicate_stories
from quotelake.operators.ordered import keep_last_per_group
from quotelake.operators.selection import Selection
from quotelake.operators.tenancy import require_tenant
from quotelake.session import checkpointed, run_concurrently
from quotelake.sources.dataset import Dataset
from quotelake.sources.store import Store
from quotelake.sources.table import FILE, Snapshot, Table, chunk_of, is_compacted

SMALL_FILE_BYTES = 16 << 20


def import_tables(
    store: Store, source: Store | Dataset, specs: Sequence[TableSpec]
) -> list[WriteReport]:
    """Copy source rows unchanged into the store's time chunks, skipping keys that already exist."""
    tasks = [
        partial(insert_absent, store.table(spec), source.read(spec)) for spec in specs
    ]
    return run_concurrently(store.spark, tasks)


def list_chunks(table: Table) -> DataFrame:
    """Return each chunk's bounds, row and series counts, and first and last timestamps."""
    spec = table.spec
    return (
        table.read()
        .groupBy(chunk_start(spec.time_column, spec.chunk_days).alias("chunk_start"))
        .agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(spec.time_column).alias("first_time"),
            F.max(spec.time_column).alias("last_time"),
            count_distinct(struct(*spec.series)).alias("segment_count"),
        )
        .withColumn("chunk_end", date_add("chunk_start", spec.chunk_days))
    )


def compact(table: Table, before: Instant | None = None) -> list[str]:
    """Rewrite chunks as compressed files sorted by series and time, and return the chunk names.

    With `before`, only chunks that end by then are considered. Chunks unchanged since their last
    compaction are skipped. The new files are committed only after verifying that they contain the
    same rows.
    """
    snapshot = table.snapshot()
    candidate_files = (
        snapshot.files if before is None else snapshot.files_before(before)
    )
    chunks = {chunk_of(file) for file in candidate_files if not is_compacted(file)}
    if old_files := [file for file in candidate_files if chunk_of(file) in chunks]:
        new_files = snapshot.write(
            rows := _read_rows_to_retain(table, old_files), compact=True
        )
        require_same_rows(rows, table.scan(new_files).drop(FILE), "the rewrite")
        snapshot.commit(new_files, old_files)
    return sorted(chunks)


def compact_cold_chunks(table: Table, as_of: Instant | None = None) -> DataFrame:
    """Compact chunks older than the table's `cold_after_days` and return stats for all chunks."""
    if table.spec.cold_after_days is None:
        raise ValueError(f"{table.spec.name} has no age at which its chunks turn cold")
    snapshot_before = table.snapshot()
    compacted_chunks = compact(table, instant(as_of) - table.spec.cold_after_days * DAY)
    return (
        list_chunks(table)
        .join(_get_chunk_sizes(snapshot_before, "bytes_before"), "chunk_start")
        .join(_get_chunk_sizes(table.snapshot(), "bytes_after"), "chunk_start")
        .select(
            "table_name",
            "chunk_start",
            col("chunk_start").cast("string").isin(compacted_chunks).alias("compacted"),
            "row_count",
            "segment_count",
            "bytes_before",
            "bytes_after",
        )
    )


def merge_small_files(table: Table, smaller_than: int = SMALL_FILE_BYTES) -> int:
    """Merge the small files in each chunk that has several, and return the number replaced.

    Every streaming micro-batch adds small files. Large files are not read, so this stays cheap
    regardless of chunk size.
    """
    snapshot = table.snapshot()
    sizes = table.data.sizes(
        [file for file in snapshot.files if not is_compacted(file)]
    )
    small_files = [
        row.file for row in sizes.filter(col("length") < smaller_than).collect()
    ]
    files_per_chunk = Counter(map(chunk_of, small_files))
    if files_to_merge := [
        file for file in small_files if files_per_chunk[chunk_of(file)] > 1
    ]:
        snapshot.commit(
            snapshot.write(_read_rows_to_retain(table, files_to_merge)), files_to_merge
        )
    return len(files_to_merge)


def apply_retention(
    store: Store, table_name: str, days: int, as_of: Instant | None = None
) -> DeleteReport:
    """Delete rows that are more than `days` old.

    Fully expired chunks are dropped, and only the chunk containing the cutoff is rewritten.
    """
    spec = get_table_spec(table_name)
    cutoff = instant(as_of) - days * DAY

    def delete_expired(table: Table) -> int:
        snapshot = table.snapshot()
        expired_files = snapshot.files_before(cutoff)
        dropped_count = table.scan(expired_files).count()
        snapshot.commit(drop=expired_files)

        snapshot = table.snapshot()
        is_expired = col(spec.time_column) < cutoff
        return dropped_count + delete_where(
            snapshot, is_expired, snapshot.files_between(None, cutoff)
        )

    tables = {
        s.name: store.table(s) for s in (CONFIRMATION_TABLES.get(spec), spec) if s
    }
    return vacuum_after_delete(
        {name: delete_expired(table) for name, table in tables.items()}, tables.values()
    )


def delete_slice(
    store: Store, table_name: str, tenant: str | None, selection: Selection
) -> int:
    """Delete one tenant's selected rows from a fact table and return the number deleted."""
    spec = get_table_spec(table_name, FACT_TABLES)
    condition = (col("tenant_id") == require_tenant(tenant)) & selection.matches(spec)
    snapshot = store.table(spec).snapshot()
    return delete_where(
        snapshot, condition, snapshot.files_between(selection.start, selection.end)
    )


def deduplicate_news(store: Store) -> DataFrame:
    """Deduplicate the news table to one row per story and return the stories with copy counts.

    Duplicates of a story share its timestamp, so only chunks containing duplicates are rewritten.
    """
    table = store.table(NEWS)
    snapshot = table.snapshot()
    stories = checkpointed(deduplicate_stories(table.scan(snapshot.files).drop(FILE)))
    chunk = table.chunk().cast("string")
    chunks_with_duplicates = (
        stories.filter(col("copy_count") > 1).select(chunk).distinct()
    )
    if chunks := {name for (name,) in chunks_with_duplicates.collect()}:
        files = [file for file in snapshot.files if chunk_of(file) in chunks]
        snapshot.commit(snapshot.write(stories.filter(chunk.isin(chunks))), files)
    return stories


def _read_rows_to_retain(table: Table, files: Sequence[str]) -> DataFrame:
    """Read `files`, dropping superseded confirmations since only the latest per key matters."""
    rows = table.scan(files).drop(FILE)
    if table.spec in CONFIRMATION_TABLES.values():
        return keep_last_per_group(rows, table.spec.key, "seq").select(*rows.columns)
    return rows


def _get_chunk_sizes(snapshot: Snapshot, size_column: str) -> DataFrame:
    sizes = snapshot.table.data.sizes(snapshot.files)
    chunk = regexp_extract("file", "/chunk=(.+)/", 1).try_cast("date")
    return sizes.groupBy(chunk.alias("chunk_start")).agg(
        F.sum("length").alias(size_column)
    )
