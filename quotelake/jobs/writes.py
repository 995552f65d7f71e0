"""Keyed writes to a stored table: upsert, insert if absent, merge aggregates, append and delete.

Write cost scales with the batch, not the table. Scans are pruned to the batch's time ranges, stored
rows with other keys are filtered out before any shuffle, and only files containing a changed row
are rewritten; new keys just add files. Unchanged rows in a rewritten file are copied without a
shuffle, unless the file is tiny. Counts are collected during the write. Apart from those, the
driver only collects chunk names, file names and bitmaps of replaced rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.functions.times import Instant, instant
from quotelake.operators import merge
from quotelake.operators.spans import ChunkRanges
from quotelake.session import cached, write_with_metrics, run_concurrently
from quotelake.sources.table import FILE, Mark, Snapshot, Table

# Smaller files are rewritten together with the changed rows so small files do not accumulate.
_MIN_BROADCAST_BYTES = 256 << 10


@dataclass(frozen=True)
class WriteReport:
    """Row counts for a write, by outcome."""

    submitted: int = 0
    rejected: int = 0
    inserted: int = 0
    updated: int = 0

    @property
    def accepted(self) -> int:
        return self.submitted - self.rejected

    @property
    def unchanged(self) -> int:
        """Count of accepted no-op rows: replays, duplicates and rows superseded in the batch."""
        return max(self.accepted - self.inserted - self.updated, 0)


class ReplayReport(NamedTuple):
    """Write counts for replayed dead-letter items, and the number of undecodable lines."""

    items: WriteReport
    skipped_lines: int


class DeleteReport(NamedTuple):
    """Deleted row counts per table, and the obsolete data files still on disk.

    Deleted rows are no longer visible to readers. However, a job only removes files written by its
    own run, so the delete is not `finished` until the store's operator removes `files_left`.
    """

    deleted: dict[str, int]
    files_left: list[str]

    @property
    def finished(self) -> bool:
        return not self.files_left


def read_overlapping_rows(incoming: DataFrame, *snapshots: Snapshot) -> list[DataFrame]:
    """Return each snapshot's rows within the ranges covered by `incoming`.

    The tables must share a key. Ranges are on the time column, or on the key if there is none.
    """
    return _prune_to_batch_ranges(incoming, snapshots)[0]


def read_matching_rows(
    incoming: DataFrame, *snapshots: Snapshot, on: Collection[str] = ()
) -> list[DataFrame]:
    """Filter `read_overlapping_rows` to the keys of a cached batch, plus rare hash collisions.

    Keys are matched on a single 64-bit hash. If the batch is small enough, Spark broadcasts its
    hashes and no stored rows are shuffled. Otherwise Spark builds a runtime Bloom filter that drops
    non-matching rows during the scan. All overlapping rows are shuffled only if the batch is too
    large for that filter (see `session`). If given, `on` overrides the join key.
    """
    spec = snapshots[0].table.spec
    key = on or spec.key
    overlapping, range_filter = _prune_to_batch_ranges(incoming, snapshots, key)
    key_casts = (
        f"CAST(`{field.name}` AS {field.type})"
        for field in spec.stored_fields
        if field.name in key
    )
    key_hash = f"xxhash64({', '.join(key_casts)})"
    # The filter keeps the whole batch, but Spark only builds a Bloom filter from a filtered side.
    hashes = incoming.filter(range_filter).selectExpr(f"{key_hash} AS _key_hash")
    return [
        rows.join(hashes, expr(f"{key_hash} = _key_hash"), "semi")
        for rows in overlapping
    ]


def apply_changes(
    snapshot: Snapshot,
    merge_result: DataFrame,
    mark: Mark | None = None,
    confirmation_snapshot: Snapshot | None = None,
    on_stale: Callable[[DataFrame], object] | None = None,
) -> WriteReport:
    """Commit the result of a merge operator.

    Keys confirmed as unchanged are recorded in `confirmation_snapshot`, and stale deliveries are
    passed to `on_stale`. Both happen before the commit, so an interrupted batch is retried and
    neither is lost.
    """
    if not snapshot.chunks:
        return append_rows(snapshot, merge_result, mark, are_changes=True)
    table = snapshot.table
    is_changed = merge.needs_write()

    def write_changes() -> list[str]:
        changes = merge_result.filter(is_changed)
        updates = changes.filter(col(FILE).isNotNull())
        large_files = sorted(
            file
            for file in replaced_files
            if table.data.size(file) >= _MIN_BROADCAST_BYTES
        )
        if small_files := sorted(set(replaced_files).difference(large_files)):
            unchanged_rows = table.scan(small_files).join(
                updates, list(table.spec.key), "anti"
            )
            changes = changes.unionByName(unchanged_rows, allowMissingColumns=True)
        write_tasks = (
            [partial(snapshot.write, changes)] if inserted or replaced_files else []
        )
        copy_tasks = (
            [partial(snapshot.write_without, large_files, updates)]
            if large_files
            else []
        )
        return [
            file
            for files in run_concurrently(table.spark, write_tasks + copy_tasks)
            for file in files
        ]

    def write_confirmations() -> None:
        confirmation_snapshot.commit(
            confirmation_snapshot.write(
                merge_result.filter(merge.is_confirmation()), in_ranges=False
            )
        )

    with cached(merge_result):
        # The files to replace must be known before the write, so this pass populates the cache.
        _, (replaced_files, inserted, updated, n_confirmed, n_stale, last_seq) = (
            write_with_metrics(
                merge_result,
                lambda rows: rows.write.save(format="noop", mode="append"),
                collect_set(when(is_changed, col(FILE))),
                count_if(col(merge.ACTION) == merge.INSERT),
                zeroifnull(F.sum(merge.UPDATE_COUNT)),
                count_if(merge.is_confirmation()),
                F.count(merge.STALE if on_stale else lit(None)),
                _max_seq(merge_result),
            )
        )
        if n_stale:
            stale_rows = merge_result.filter(isnotnull(merge.STALE))
            on_stale(stale_rows.select(*table.spec.key, f"{merge.STALE}.*"))
        confirmation_tasks = (
            [write_confirmations] if confirmation_snapshot and n_confirmed else []
        )
        added_files, *_ = run_concurrently(
            table.spark, [write_changes, *confirmation_tasks]
        )
    snapshot.commit(
        added_files, replaced_files, mark, last_seq, inserted=inserted, updated=updated
    )
    return WriteReport(rejected=n_stale, inserted=inserted, updated=updated)


def append_rows(
    snapshot: Snapshot,
    rows: DataFrame,
    mark: Mark | None = None,
    *,
    in_ranges: bool = True,
    are_changes: bool = False,
) -> WriteReport:
    """Commit rows without replacing any. With `are_changes`, also report their update counts."""
    partitioned = snapshot.deal(rows, in_ranges)
    update_count = (
        "update_count"
        if are_changes and "update_count" in partitioned.columns
        else lit(0)
    )
    metrics = F.count("*"), zeroifnull(F.sum(update_count)), _max_seq(partitioned)
    files, (inserted, updated, last_seq) = write_with_metrics(
        partitioned, snapshot.write_dealt, *metrics
    )
    snapshot.commit(files, (), mark, last_seq, inserted=inserted, updated=updated)
    return WriteReport(inserted=inserted, updated=updated)


def merge_into(
    table: Table,
    incoming: DataFrame,
    write: Callable[..., WriteReport],
    mark: Mark | None = None,
    extra_snapshots: Sequence[Snapshot] = (),
) -> WriteReport:
    """Call `write(snapshot, stored)` with the stored rows matching the distinct incoming keys.

    Matching rows from `extra_snapshots` are passed as additional arguments. The write is skipped
    if the table has already applied `mark`.
    """
    snapshot = table.snapshot()
    if snapshot.has_applied(mark):
        return WriteReport(**snapshot.counts_at(mark))
    if not snapshot.chunks:
        return write(
            snapshot,
            *(s.table.scan([], numbered=True) for s in (snapshot, *extra_snapshots)),
        )
    # Caching gives the batch a known size, which Spark uses to choose the join strategy.
    with cached(incoming):
        return write(
            snapshot, *read_matching_rows(incoming, snapshot, *extra_snapshots)
        )


def upsert(
    table: Table,
    rows: DataFrame,
    *,
    now: Instant | None = None,
    only_changed: bool = False,
    only_newer: bool = False,
    spared: Collection[str] = (),
    mark: Mark | None = None,
    confirmations: Table | None = None,
) -> WriteReport:
    """Upsert rows with distinct keys; see `merge.compute_upsert_changes` for the options.

    With `only_changed`, a later row that matches the stored values causes no rewrite. Its key and
    `seq` are appended to `confirmations`, so `only_newer` can still detect that a row sequenced
    between the two is stale.
    """
    options = {"only_changed": only_changed, "only_newer": only_newer, "spared": spared}
    confirmation_snapshot = confirmations and confirmations.snapshot()

    def write(
        snapshot: Snapshot, stored: DataFrame, *confirmed_rows: DataFrame
    ) -> WriteReport:
        newer_rows = (
            merge.filter_newer_rows(rows, *confirmed_rows, table.spec)
            if confirmed_rows
            else rows
        )
        merge_result = merge.compute_upsert_changes(
            stored, newer_rows, table.spec, instant(now), **options
        )
        return apply_changes(snapshot, merge_result, mark, confirmation_snapshot)

    return merge_into(
        table,
        rows,
        write,
        mark,
        [confirmation_snapshot] if confirmation_snapshot and only_newer else [],
    )


def merge_aggregates(
    table: Table,
    partials: DataFrame,
    aggregates: Sequence[Column],
    mark: Mark,
    finalize: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> WriteReport:
    """Merge partial aggregates into the stored ones, applying `finalize` to add derived columns."""

    def write(snapshot: Snapshot, stored: DataFrame) -> WriteReport:
        changes = merge.merge_partial_aggregates(
            stored, partials, table.spec, aggregates
        )
        return apply_changes(snapshot, finalize(changes), mark)

    report = merge_into(table, partials, write, mark)
    return replace(report, submitted=report.inserted + report.updated)


def insert_absent(table: Table, rows: DataFrame) -> WriteReport:
    """Insert rows whose key is not yet stored, leaving existing rows unchanged.

    `rows` must have distinct keys. If the table has an `added_in` column, it records the version
    that added each row.
    """

    def write(snapshot: Snapshot, stored: DataFrame) -> WriteReport:
        new_rows = rows.join(stored, list(table.spec.key), "anti")
        versioned = new_rows.withColumn("added_in", lit(snapshot.number + 1))
        return append_rows(snapshot, versioned, in_ranges=not table.spec.bucket)

    return merge_into(table, rows, write)


def append(table: Table, rows: DataFrame, mark: Mark) -> WriteReport:
    """Append `rows` once per `mark`, without checking for existing keys."""
    snapshot = table.snapshot()
    if snapshot.has_applied(mark):
        return WriteReport(**snapshot.counts_at(mark))
    return append_rows(snapshot, rows, mark)


def delete_where(
    snapshot: Snapshot, condition: Column, files: Collection[str] | None = None
) -> int:
    """Delete rows matching `condition`, scanning only `files` if given, and return the count."""
    table = snapshot.table
    files_to_scan = snapshot.files if files is None else files
    if not files_to_scan:
        return 0
    matches_per_file = dict(
        table.scan(files_to_scan).filter(condition).groupBy(FILE).count().collect()
    )
    if matches_per_file:
        remaining_rows = table.scan(matches_per_file).filter(
            ~condition | condition.isNull()
        )
        snapshot.commit(snapshot.write(remaining_rows), matches_per_file)
    return sum(matches_per_file.values())


def vacuum_after_delete(
    deleted: Mapping[str, int], tables: Iterable[Table]
) -> DeleteReport:
    """Remove the obsolete files this run wrote to `tables`, and report any that remain."""
    files_left = []
    for table in tables:
        table.remove_own_obsolete_files()
        files_left += table.obsolete_data_files()
    return DeleteReport(
        {name: count for name, count in deleted.items() if count}, files_left
    )


def _prune_to_batch_ranges(
    incoming: DataFrame, snapshots: Sequence[Snapshot], key: Collection[str] = ()
) -> tuple[list[DataFrame], Column]:
    """Return the rows for `read_overlapping_rows` and the predicate for the batch's ranges.

    If a join `key` is given, the rows are numbered, and a batch for a single tenant or provider
    reads only that tenant's or provider's rows, regardless of its size.
    """
    spec = snapshots[0].table.spec
    numbered = bool(key)
    if not any(snapshot.chunks for snapshot in snapshots):
        return [
            snapshot.table.scan([], numbered=numbered) for snapshot in snapshots
        ], lit(True)
    range_column = spec.time_column or spec.key[0]
    has_owner = spec.series and spec.series[0] in key
    owner_hash = xxhash64(col(spec.series[0]).cast("string")) if has_owner else 0
    ranges = ChunkRanges(
        incoming,
        range_column,
        *(snapshot.table.chunk() for snapshot in snapshots),
        tag=owner_hash,
    )
    range_filter = ranges.cover(range_column)
    snapshot_chunks = zip(snapshots, (ranges.chunks, *ranges.coarser_chunks))
    scans = (
        s.table.scan(s.files_in(chunks), numbered=numbered)
        for s, chunks in snapshot_chunks
    )
    return [
        rows.filter(range_filter & ranges.cover_tags()) for rows in scans
    ], range_filter


def _max_seq(rows: DataFrame) -> Column:
    return F.max("seq" if "seq" in rows.columns else lit(None).cast("bigint"))
