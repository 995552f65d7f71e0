import csv
import itertools
import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from quotelake.catalog import BARS, NEWS
from quotelake.jobs import export, ingest, maintenance
from quotelake.jobs.writes import insert_absent
from quotelake.operators.content import ContentMismatchError, require_same_rows
from quotelake.operators.selection import Selection
from quotelake.operators.tenancy import TenantNotSetError
from quotelake.sources.csv_files import read_csv
from tests.support import START, at, bar, make_df, read_part_lines, values

EXACT_PRICE = Decimal("999999999999.00000001")


@pytest.fixture
def filled(spark, tenant_store):
    rows = [
        bar(ts=at(days=day, microseconds=1), close_price=EXACT_PRICE)
        for day in (9, 0, 4, 20)
    ]
    rows += [bar(symbol="BBB", open_price=0, volume=None), bar(tenant_id="t2")]
    insert_absent(tenant_store.table(BARS), make_df(spark, BARS, rows))
    return tenant_store


def test_ndjson_export_filters_by_tenant_and_selection_in_time_order(filled, tmp_path):
    path = tmp_path / "bars.ndjson.gz"
    selection = Selection(symbol="aaa", end=at(days=20))
    bytes_written = export.dump_ndjson(filled, "bars", path, "t1", selection)
    rows = [json.loads(line, parse_float=Decimal) for line in read_part_lines(path)]
    assert [row["ts"][:10] for row in rows] == [
        "2025-01-02",
        "2025-01-06",
        "2025-01-11",
    ]
    assert list(rows[0]) == BARS.columns and rows[0]["close_price"] == EXACT_PRICE
    assert bytes_written == sum(part.stat().st_size for part in path.glob("part-*.gz"))


def test_csv_export_has_header_and_selected_columns(filled, tmp_path):
    selection = Selection(equal_to={"open_price": 0})
    export.dump_csv(
        filled, "bars", tmp_path / "out", "t1", selection, ["open_price", "volume"]
    )
    assert list(csv.reader(read_part_lines(tmp_path / "out"))) == [
        ["open_price", "volume"],
        ["0.00000000", ""],
    ]


def test_export_raises_on_unknown_table_unset_tenant_or_existing_path(store, tmp_path):
    with pytest.raises(ValueError, match="unknown table"):
        export.dump_ndjson(store, "signals", tmp_path / "a", "t1")
    with pytest.raises(TenantNotSetError):
        export.dump_ndjson(store, "bars", tmp_path / "a", None)
    with pytest.raises(AnalysisException, match="already exists"):
        export.dump_ndjson(store, "bars", tmp_path, "t1")


@pytest.mark.parametrize(
    ("dump", "load"),
    [(export.dump_ndjson, ingest.ingest_ndjson), (export.dump_csv, ingest.restore_csv)],
)
def test_deleted_slice_is_restored_from_export(filled, tmp_path, dump, load):
    original_rows = values(filled.read(BARS), *BARS.columns)
    dump(filled, "bars", tmp_path / "dump.gz", "t1")
    assert maintenance.delete_slice(filled, "bars", "t1", Selection(vendor="acme")) == 5
    assert load(filled, "bars", tmp_path / "dump.gz", "t1").inserted == 5
    assert values(filled.read(BARS), *BARS.columns) == original_rows


def test_recovery_drill_restores_slice_for_all_tenants(filled, tmp_path):
    original_rows = values(filled.read(BARS), *BARS.columns)
    assert (
        export.recovery_drill(filled, Selection(symbol="AAA", end=at(days=5)), tmp_path)
        == 3
    )
    assert values(filled.read(BARS), *BARS.columns) == original_rows


def test_manifest_matches_exported_files_per_tenant(filled, tmp_path):
    manifest_df = export.dump_all(filled, tmp_path / "all", Selection(timeframe="1m"))
    assert manifest_df.count() == 8
    exports = values(manifest_df, "file_name", "tenant_id", "row_count", "byte_count")
    for file_name, tenant_id, row_count, byte_count in exports:
        lines = read_part_lines(tmp_path / "all" / file_name / f"tenant={tenant_id}")
        assert (len(lines), sum(len(line) + 1 for line in lines)) == (
            row_count,
            byte_count,
        )
        rows = list(map(json.loads, lines))
        expected_order = sorted((tenant_id, row["ts"]) for row in rows)
        assert [(row["tenant_id"], row["ts"]) for row in rows] == expected_order


def test_file_names_are_sanitized():
    selection = Selection(vendor="a b/c\\d", start="2025-01-02T03:04:05Z")
    name = selection.file_name(export.FILE_NAME_TEMPLATE, NEWS)
    assert name == "news-ab_c_d-ALL-2025-01-02T030405Z-MAX.ndjson.gz"


def test_csv_backup_round_trips_arbitrary_text(spark, store, tmp_path):
    # Synthetic titles: every short combination of characters that can break CSV parsing.
    chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "\u2028", "é"]
    texts = [None, "null", "\\N", "x" * 50_000]
    texts += [
        "".join(combo)
        for size in range(4)
        for combo in itertools.product(chars, repeat=size)
    ]
    key = {"published_at": START, "tenant_id": "t", "vendor": "v"}
    rows = [
        {**key, "id": str(i), "title": text, "url": text}
        for i, text in enumerate(texts)
    ]
    insert_absent(store.table(NEWS), make_df(spark, "news", rows))
    path = tmp_path / "news.csv.gz"
    assert export.back_up_csv(store, "news", path) == (len(texts), len(texts))
    assert set(values(read_csv(spark, path, NEWS.fields), "url")) == set(texts)


def test_value_in_wrong_column_raises_content_mismatch(spark):
    original_df, copy_df = (
        make_df(spark, BARS, [row]) for row in (bar(open_price=2), bar(high_price=2))
    )
    with pytest.raises(ContentMismatchError):
        require_same_rows(original_df, copy_df, "the copy")
