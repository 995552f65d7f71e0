"""Tests for stored tables: atomic commits, partition pruning and the data each write touches."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, explode, input_file_name, lit, sequence, when

from quotelake.catalog import BARS, OUTBOX
from quotelake.functions.times import SECOND
from quotelake.jobs.maintenance import merge_small_files
from quotelake.jobs.writes import (
    append,
    delete_where,
    insert_absent,
    read_overlapping_rows,
    upsert,
)
from quotelake.sources.folders import Folder
from quotelake.sources.store import Store
from tests.support import START, at, bar, make_df, values

WEEKS = [at(weeks=week) for week in range(3)]


@pytest.fixture
def table(spark, store):
    """Return a table with two bars in each of three weekly partitions."""
    rows = [bar(ts=week, symbol=symbol) for week in WEEKS for symbol in ("AAA", "BBB")]
    upsert(store.table(BARS), make_df(spark, BARS, rows), now=START)
    return store.table(BARS)


def test_unwritten_table_is_empty(store):
    assert store.read(BARS).columns == [field.name for field in BARS.stored_fields]
    assert store.read(BARS).count() == 0


def test_upsert_overwrites_all_values_and_preserves_created_at(spark, table):
    batch_df = make_df(
        spark, BARS, [bar(close_price=None, volume=11), bar(symbol="NEW")]
    )
    report = upsert(table, batch_df, now=at(days=1))
    assert (report.inserted, report.updated) == (1, 1)
    columns = (
        "symbol",
        "close_price",
        "volume",
        "created_at",
        "updated_at",
        "update_count",
    )
    assert values(table.read(end=WEEKS[1]), *columns) == [
        ("AAA", None, 11, START, at(days=1), 1),
        ("BBB", 1, 10, START, START, 0),
        ("NEW", 1, 10, at(days=1), at(days=1), 0),
    ]


def test_reads_and_merges_prune_non_overlapping_partitions(spark, table):
    week_df = table.read(WEEKS[1], WEEKS[2])
    assert len(week_df.inputFiles()) == 1 and values(week_df, "ts") == [WEEKS[1]] * 2
    assert (
        len(
            read_overlapping_rows(make_df(spark, BARS, [bar()]), table.snapshot())[
                0
            ].inputFiles()
        )
        == 1
    )


def test_insert_absent_does_not_update_existing_rows(spark, table):
    batch_df = make_df(spark, BARS, [bar(volume=99), bar(symbol="NEW", volume=99)])
    assert [insert_absent(table, batch_df).inserted for _ in range(2)] == [1, 0]
    assert values(table.read().filter("volume = 99"), "symbol") == ["NEW"]


def test_reads_have_snapshot_isolation(table):
    before_df = table.read()
    assert delete_where(table.snapshot(), lit(True)) == 6
    assert (before_df.count(), table.read().count()) == (6, 0)


def test_delete_keeps_rows_where_condition_is_null(table):
    assert delete_where(table.snapshot(), when(col("symbol") == "AAA", True)) == 3
    assert values(table.read(), "symbol") == ["BBB"] * 3


def test_commit_does_not_list_old_versions_or_untouched_partitions(spark, store, table):
    upsert(table, make_df(spark, BARS, [bar(volume=11)]))
    writer = Store(spark, store.root).table(BARS)
    before = writer.snapshot().chunks
    with (
        mock.patch.object(Folder, "last_name", side_effect=AssertionError),
        mock.patch.object(Folder, "names", side_effect=AssertionError),
        mock.patch.object(
            writer.listings, "read_text", wraps=writer.listings.read_text
        ) as read_spy,
    ):
        upsert(writer, make_df(spark, BARS, [bar(volume=12)]))
        after = writer.snapshot().chunks
    read_spy.assert_called_once_with(before["2025-01-02"])
    assert list(json.loads(writer.listings.read_text(after["2025-01-02"]))) == [
        "2025-01-02"
    ]
    assert values(table.read(), "volume") == [10] * 5 + [12]


def test_reader_finds_latest_version_after_obsolete_files_are_deleted(
    spark, store, table
):
    table.snapshot()
    writer = Store(spark, store.root).table(BARS)
    for volume in (11, 12):
        upsert(writer, make_df(spark, BARS, [bar(volume=volume)]))
    for path in writer.obsolete_files():
        Path(path).unlink()
    assert values(table.read(), "volume") == [10] * 5 + [12]


def test_outbox_insert_reads_only_matching_buckets(spark, store):
    outbox = store.table(OUTBOX)
    jobs_df = make_df(
        spark, OUTBOX, [{"idempotency_key": f"key {i}"} for i in range(200)]
    )
    insert_absent(outbox, jobs_df)
    (overlapping_df,) = read_overlapping_rows(jobs_df.limit(1), outbox.snapshot())
    assert len(overlapping_df.inputFiles()) == 1 < len(outbox.snapshot().files)
    assert insert_absent(outbox, jobs_df).inserted == 0


def test_skewed_series_in_one_partition_is_written_by_multiple_tasks(spark, store):
    series_df = make_df(spark, BARS, [bar()]).drop("ts")
    ts_col = explode(sequence(lit(START), lit(at(days=3)), lit(SECOND)))
    insert_absent(store.table(BARS), series_df.withColumn("ts", ts_col))
    rows_per_file = values(store.read(BARS).groupBy(input_file_name()).count(), "count")
    assert max(rows_per_file) < sum(rows_per_file) / 3


def test_obsolete_files_from_earlier_runs_are_listed_but_not_removed(
    spark, store, table
):
    later_store = Store(spark, store.root)
    delete_where(later_store.table(BARS).snapshot(), col("ts") == START)
    later_store.table(BARS).remove_own_obsolete_files()
    data_file, manifest_file = map(Path, later_store.obsolete_files())
    assert data_file.exists() and data_file.parent.name == "chunk=2025-01-02"
    assert manifest_file.name == "0000000001.json"

    table.remove_own_obsolete_files()
    assert not data_file.parent.exists() and table.read().count() == 4


def test_files_from_in_progress_write_are_not_obsolete(spark, table):
    snapshot = table.snapshot()
    files = snapshot.write(make_df(spark, BARS, [bar(symbol="NEW")]))
    table.remove_own_obsolete_files()
    assert table.obsolete_files() == []
    snapshot.commit(files)
    assert table.read().count() == 7


def test_store_path_supports_special_characters(spark, tmp_path):
    table = Store(spark, tmp_path / "a b+c%20é" / "day=1").table(BARS)
    for volume in (1, 2):
        upsert(table, make_df(spark, BARS, [bar(volume=volume)]))
    assert values(table.read(), "volume") == [2]
