from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake.catalog import BARS, DAILY_BARS, FACT_TABLES, NEWS, TENANTS
from quotelake.jobs import maintenance, rollups, tenants
from quotelake.jobs.writes import insert_absent, upsert
from quotelake.sources.dataset import Dataset
from quotelake.sources.store import Store
from tests.support import START, at, bar, make_df, landed, values


def add_bars(store, *rows):
    insert_absent(store.table(BARS), make_df(store.spark, BARS, rows))
    return store.table(BARS)


def list_chunk_partitions(table):
    return sorted({path.name for path in Path(table.data.path).glob("*/chunk=*")})


def test_import_is_idempotent(spark, store, data_root):
    dataset = Dataset(spark, data_root / "sf0.001")
    first, second = (
        maintenance.import_tables(store, dataset, FACT_TABLES) for _ in range(2)
    )
    assert [report.inserted for report in first] == [
        dataset.read(spec).count() for spec in FACT_TABLES
    ]
    assert {report.inserted for report in second} == {0}
    assert {store.table(spec).snapshot().number for spec in FACT_TABLES} == {1}


def test_retention_drops_rewrites_or_keeps_each_partition(store):
    table = add_bars(store, *(bar(ts=at(days=day)) for day in (0, 8, 9, 15)))
    latest_file = table.snapshot().files[-1]
    reports = [
        maintenance.apply_retention(store, "bars", 1, at(days=10)) for _ in range(2)
    ]
    assert reports == [({"bars": 2}, []), ({}, [])]
    assert values(table.read(), "ts") == [at(days=9), at(days=15)]
    assert latest_file in table.snapshot().files
    assert list_chunk_partitions(table) == ["chunk=2025-01-09", "chunk=2025-01-16"]


def test_retention_requires_time_partitioned_table(store):
    with pytest.raises(ValueError, match="not divided by time"):
        maintenance.apply_retention(store, "tenants", 1)


@pytest.mark.parametrize(
    "delete",
    [
        lambda store: tenants.purge_tenants(store, ["one"]),
        lambda store: maintenance.apply_retention(store, "bars", 1, at(days=9)),
    ],
)
def test_delete_stays_unfinished_until_reported_files_are_removed(
    spark, tenant_store, delete
):
    bars = bar(), bar(ts=at(days=7)), bar(ts=at(days=8), tenant_id="t2")
    table = add_bars(tenant_store, *bars)
    report = delete(Store(spark, tenant_store.root))
    assert report.deleted["bars"] == 2 and not report.finished
    assert delete(Store(spark, tenant_store.root)) == ({}, report.files_left)

    for path in report.files_left:
        Path(path).unlink()
    assert delete(Store(spark, tenant_store.root)).finished
    assert values(table.scan(table.data.files()), "tenant_id") == ["t2"]


def test_add_tenant_is_idempotent(store):
    ids = [
        tenants.add_tenant(store, "desk", name, {"limits": {"burst": 5}})
        for name in "AB"
    ]
    assert values(store.read(TENANTS), "id", "display_name") == [(ids[1], "A")]
    with pytest.raises(ValueError, match="length:tenant_id"):
        tenants.add_tenant(store, "x" * 51)


def test_deduplicate_news_keeps_latest_record(spark, store):
    story = {"published_at": START, "tenant_id": "t", "vendor": "v", "title": "Up"}
    rows = [
        {**story, "id": story_id, "updated_at": at(days=day)}
        for story_id, day in zip("abc", (2, 2, 1))
    ]
    rows.append({**story, "id": "d", "title": "Up "})
    rows.append({**story, "id": "e", "published_at": at(days=99)})
    insert_absent(store.table(NEWS), make_df(spark, "news", rows))
    assert values(maintenance.deduplicate_news(store), "copy_count") == [1, 1, 3]
    assert values(store.read(NEWS), "id") == ["b", "d", "e"]


def test_daily_refresh_lowers_corrected_high_and_skips_unchanged_days(spark, store):
    def upsert_and_refresh(day, *rows):
        upsert(store.table(BARS), make_df(spark, BARS, rows), now=at(days=day))
        return rollups.refresh_daily_bars(
            store, store.read(BARS), at(days=day), now=at(days=day)
        )

    later_bars = (bar(ts=at(hours=23), high_price=2), bar(ts=at(days=1), high_price=4))
    upsert_and_refresh(5, bar(high_price=9), *later_bars)
    assert upsert_and_refresh(6, bar(high_price=1)).updated == 1
    assert rollups.refresh_daily_bars(store, store.read(BARS), at(days=6)).updated == 0
    assert values(
        store.read(DAILY_BARS), "bucket_start", "high_price", "volume", "updated_at"
    ) == [
        (START, 2, 20, at(days=6)),
        (at(days=1), 4, 10, at(days=5)),
    ]
