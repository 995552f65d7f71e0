"""Tests for ingesting tenant files. The invalid records are synthetic."""

import gzip
import json
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, substring_index

from quotelake.catalog import BARS, NEWS, OPTIONS, TENANTS, to_ddl
from quotelake.jobs import export, ingest
from quotelake.jobs.writes import WriteReport, insert_absent
from quotelake.operators import validation
from quotelake.operators.tenancy import TenantNotSetError
from quotelake.sources.csv_files import CsvFormat, read_csv_records
from quotelake.sources.dead_letters import read_dead_letters
from quotelake.sources.ndjson import FILE_ORDER, read_lines
from quotelake.sources.rows import from_records
from quotelake.sources.store import Store
from tests.support import (
    START,
    as_line,
    at,
    bar,
    make_df,
    landed,
    records,
    values,
    write_lines,
)


def story(**overrides):
    return {
        "published_at": START,
        "tenant_id": "t1",
        "vendor": "acme",
        "title": "Up",
        **overrides,
    }


def check(store, spec, lines, tenant="t1"):
    validated_df = validation.validate_json_lines(
        landed(store.spark, lines, tenant=tenant), spec, store.read(TENANTS)
    )
    return records(validated_df.orderBy("line_id"))


def test_validation_reports_every_violated_rule(tenant_store):
    cases = [
        (bar(extra=[1]), []),
        (as_line(bar()) + " trailing", ["malformed"]),
        (bar(ts=None, vendor=5), ["required:ts", "type:vendor"]),
        (bar(ts="2025-02-30", volume="7.5"), ["type:ts", "type:volume"]),
        (bar(symbol="x" * 21, timeframe="y" * 16), ["length:symbol"]),
        (bar(close_price="999999999999.999999995"), ["range:close_price"]),
        (
            bar(close_price="Infinity", volume=2**63),
            ["type:close_price", "range:volume"],
        ),
        (as_line(bar()).replace('"volume": 10', '"volume": 1e999'), ["range:volume"]),
        (bar(close_price=True, volume=" 7"), ["type:close_price", "type:volume"]),
        (bar(tenant_id="t2"), ["tenancy:tenant_id"]),
        (bar(tenant_id="one"), ["unknown_tenant:tenant_id", "tenancy:tenant_id"]),
        (bar(tenant_id=1), ["type:tenant_id"]),
    ]
    validated = check(tenant_store, BARS, [line for line, _ in cases])
    assert [row["faults"] for row in validated] == [faults for _, faults in cases]


def test_values_are_coerced_to_column_types(tenant_store):
    line = bar(symbol="aaa ", close_price="-0.123456785", open_price=1e-9, volume="7.0")
    (row,) = check(tenant_store, BARS, ["", "  # comment", line])
    assert (row["symbol"], row["volume"], row["open_price"]) == ("AAA ", 7, 0)
    assert row["close_price"] == Decimal("-0.12345679")


def test_sentiment_range_is_checked_before_rounding(tenant_store):
    validated = check(
        tenant_store,
        NEWS,
        [story(sentiment_score=score) for score in (1.00001, "-0.99995")],
    )
    assert [row["faults"] for row in validated] == [["range:sentiment_score"], []]
    assert validated[1]["sentiment_score"] == -1


def test_options_require_valid_type_expiry_and_session_tenant(tenant_store):
    option = bar(expiry="2025-03-21T00:00", option_type="c", strike=10)
    (row,) = check(tenant_store, OPTIONS, [option], tenant=None)
    assert row["faults"] == ["type:expiry", "domain:option_type", "tenancy:tenant_id"]


def test_files_load_in_order_and_rerun_adds_no_duplicates(tenant_store, tmp_path):
    first_file_lines = [bar(volume=1), "{broken", bar(volume=2), bar(symbol="b")]
    write_lines(tmp_path / "in/1.ndjson", first_file_lines)
    write_lines(tmp_path / "in/2.ndjson.gz", ["# later", bar(symbol="B", volume=None)])
    first, second = (
        ingest.ingest_ndjson(
            tenant_store, "bars", tmp_path / "in", "t1", now=at(days=day)
        )
        for day in (1, 2)
    )
    assert first == WriteReport(submitted=5, rejected=1, inserted=2)
    assert second == WriteReport(submitted=5, rejected=1, updated=2)
    assert values(
        tenant_store.read(BARS), "symbol", "volume", "created_at", "updated_at"
    ) == [
        ("AAA", 2, at(days=1), at(days=2)),
        ("B", None, at(days=1), at(days=2)),
    ]
    quarantined_df = tenant_store.quarantine(BARS).read()
    assert values(quarantined_df, "line_text", "faults") == [("{broken", ["malformed"])]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    texts = [str(number) if number % 7 else "" for number in range(3000)]
    files = {"a.txt": texts[:1300], "b.gz": texts[1300:1400], "c.txt": texts[1400:]}
    for name, file_lines in files.items():
        write_lines(tmp_path / name, file_lines)
    lines = values(read_lines(session, tmp_path), *FILE_ORDER, "line_text")
    assert [text for _, _, text in lines] == texts
    assert len({line[:2] for line in lines}) == len(texts)


def test_upsert_matches_keys_with_extreme_timestamps(spark, tenant_store):
    timestamps = (
        "0001-01-01T00:00:00+05:00",
        "1500-03-01",
        "9999-12-31T23:59:59-05:00",
    )
    lines_df = landed(spark, [bar(ts=ts) for ts in timestamps])
    reports = [ingest.ingest_lines(tenant_store, BARS, lines_df) for _ in range(2)]
    assert [(report.inserted, report.updated) for report in reports] == [(3, 0), (0, 3)]


def test_rejects_unknown_kind_unknown_table_and_unset_tenant(store):
    with pytest.raises(ValueError, match="unknown kind"):
        ingest.ingest_ndjson(store, "trades", "anywhere", "t1")
    with pytest.raises(ValueError, match="unknown table"):
        ingest.restore_csv(store, "tenants", "anywhere", "t1")
    with pytest.raises(TenantNotSetError):
        ingest.ingest_ndjson(store, "bars", "anywhere", None)


def test_news_upsert_updates_all_duplicates_and_keeps_ids_stable(spark, tenant_store):
    insert_absent(
        tenant_store.table(NEWS), make_df(spark, "news", [story(id="x"), story(id="y")])
    )
    lines_df = landed(spark, [story(url="new"), story(symbol="aaa")])
    states = []
    for _ in range(2):
        ingest.ingest_lines(tenant_store, NEWS, lines_df)
        states.append(values(tenant_store.read(NEWS), "symbol", "id", "url"))
    assert states[0] == states[1] and len(states[0]) == 3
    assert states[0][:2] == [(None, "x", "new"), (None, "y", "new")]


def test_csv_restore_applies_format_and_quarantines_invalid_records(
    tenant_store, tmp_path
):
    lines = [
        '2025-01-02T00:00:00Z;t1;"a;""b""\nc";AAA;1m;1.5;;\\N;2;7',
        "2025-01-02T00:00:00Z;t1;acme;aaa;1m;;;;;",
        "2025-01-02T00:00:00Z;t1;acme;AAA;1m;;;;;7.0",
        "2025-01-02T00:00:00Z;t1;acme;AAA;1m",
        "2025-01-02T00:00:00Z;t1;acme;AAA;1m;;;;;7;8",
    ]
    path = write_lines(tmp_path / "bars.csv.gz", lines)
    csv_format = CsvFormat(delimiter=";", header=False, null_text="\\N", multiline=True)
    report = ingest.restore_csv(tenant_store, "bars", path, "t1", csv_format)
    assert report == WriteReport(submitted=5, rejected=4, inserted=1)
    assert values(
        tenant_store.read(BARS), "vendor", "high_price", "low_price", "volume"
    ) == [('a;"b"\nc', None, None, 7)]
    faults = values(tenant_store.quarantine(BARS).read(), "faults")
    assert faults == [["case:symbol"], ["malformed"], ["malformed"], ["type:volume"]]


def test_dead_letters_are_replayed_item_by_item(tenant_store, tmp_path):
    batches = [
        {"items": [bar(volume=1), "text", bar(volume=2)]},
        '{"items": [',
        {"error": "empty"},
    ]
    path = write_lines(tmp_path / "dead.ndjson", batches)
    for _ in range(2):
        report = ingest.replay_dead_letters(tenant_store, path, "t1")
        assert (
            report.skipped_lines,
            report.items.submitted,
            report.items.rejected,
        ) == (2, 3, 1)
        assert values(tenant_store.read(BARS), "volume") == [2]
    assert tenant_store.quarantine(BARS).read().count() == 1
    assert values(
        read_dead_letters(tenant_store.spark, path, max_records=2), "line_id"
    ) == [1, 2]


def test_missing_dead_letter_file_is_treated_as_empty(tenant_store, tmp_path):
    assert ingest.replay_dead_letters(tenant_store, tmp_path / "none", "t1") == (
        WriteReport(),
        0,
    )


def test_typed_rows_are_checked_for_tenancy_and_duplicate_keys(spark, tenant_store):
    df = make_df(spark, BARS, [bar(symbol="aaa"), bar(tenant_id="t2")])
    report = ingest.upsert_rows(tenant_store, "bars", df, "t1")
    assert report == WriteReport(submitted=2, rejected=1, inserted=1)
    assert values(tenant_store.read(BARS), "tenant_id", "symbol") == [("t1", "AAA")]
    with pytest.raises(ValueError, match="seq"):
        ingest.upsert_rows(
            tenant_store, "bars", df.union(make_df(spark, BARS, [bar()])), "t1"
        )


def test_typed_rows_are_matched_on_rounded_key(spark, tenant_store):
    option_df = make_df(spark, OPTIONS, [bar(expiry=START.date(), option_type="C")])
    for strike in (12.345, 12.35):
        df = option_df.withColumn("strike", lit(strike))
        ingest.upsert_rows(tenant_store, "options", df, "t1")
    assert values(tenant_store.read(OPTIONS), "strike") == [Decimal("12.35")]


@pytest.mark.parametrize("sent_as", ["double", "string"])
def test_typed_rows_are_validated_before_casting(spark, tenant_store, sent_as):
    cases = [
        (0.123456785, 7.0, []),
        (1.0, 7.5, ["type:volume"]),
        (1e15, 7.0, ["range:close_price"]),
        (math.nan, 2.0**63, ["type:close_price", "range:volume"]),
    ]
    schema = re.sub(r"decimal\(20,8\)|bigint", "double", to_ddl(BARS.fields))
    input_rows = [
        bar(symbol="aaa", close_price=price, volume=volume)
        for price, volume, _ in cases
    ]
    df = from_records(spark, input_rows, schema, first_seq=0)
    typed_df = df.withColumns(
        {name: col(name).cast(sent_as) for name in ("close_price", "volume")}
    )
    assert ingest.upsert_rows(tenant_store, "bars", typed_df, "t1") == WriteReport(
        4, 3, 1, 0
    )
    assert values(tenant_store.read(BARS), "close_price", "volume") == [
        (Decimal("0.12345679"), 7)
    ]
    rejected = values(
        tenant_store.quarantine(BARS).read(), "line_id", "faults", "line_text"
    )
    assert [faults for _, faults, _ in rejected] == [faults for *_, faults in cases[1:]]
    raw_record = json.loads(rejected[0][2])
    assert (raw_record["symbol"], float(raw_record["volume"])) == ("aaa", 7.5)


@pytest.mark.parametrize("unfit", [{"volume": 7.5}, {"close_price": 1e15}])
def test_in_memory_records_raise_on_truncation_or_overflow(spark, unfit):
    with pytest.raises(ValueError, match="whole number|does not fit"):
        make_df(spark, BARS, [bar(**unfit)])


def test_multi_file_load_writes_one_quarantine_file(tenant_store, tmp_path):
    for number in range(40):
        write_lines(
            tmp_path / f"in{number % 2}/{number}.ndjson", ["{broken", f"line {number}"]
        )
    for folder in ("in0", "in1", "in0"):
        ingest.ingest_ndjson(tenant_store, "bars", tmp_path / folder, "t1")
    quarantine = tenant_store.quarantine(BARS)
    assert (quarantine.read().count(), len(quarantine.snapshot().files)) == (80, 2)


def test_invalid_lines_are_quarantined_once_regardless_of_partitioning(
    tenant_store, tmp_path
):
    def ingest_and_get_line_ids(max_partition_bytes):
        session = tenant_store.spark.newSession()
        session.conf.set("spark.sql.files.minPartitionNum", "1")
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        input_dir = tmp_path / "drops"
        ingest.ingest_ndjson(Store(session, tenant_store.root), "bars", input_dir, "t1")
        lines_df = read_lines(session, input_dir).filter("file_path LIKE '%/a.ndjson'")
        return tuple(values(lines_df, "line_id"))

    write_lines(tmp_path / "drops/a.ndjson", ["{cut", bar(), "{cut"])
    single_file_ids = ingest_and_get_line_ids("128m")
    write_lines(tmp_path / "drops/b.ndjson", [bar(), bar(), "{cut"])
    shared_partition_ids = ingest_and_get_line_ids("128m")
    split_file_ids = ingest_and_get_line_ids("100")
    assert len({single_file_ids, shared_partition_ids, split_file_ids}) == 3
    file_names = values(
        tenant_store.quarantine(BARS).read(), substring_index("file_path", "/", -1)
    )
    assert file_names == ["a.ndjson", "a.ndjson", "b.ndjson"]


def test_rejects_gzip_file_without_gz_extension(tenant_store, tmp_path):
    (tmp_path / "bars.ndjson").write_bytes(gzip.compress(as_line(bar()).encode()))
    with pytest.raises(Exception, match="bars.ndjson is gzip"):
        ingest.ingest_ndjson(tenant_store, "bars", tmp_path / "bars.ndjson", "t1")
    assert tenant_store.quarantine(BARS).read().isEmpty()


def test_preview_reports_changes_without_writing(spark, tenant_store):
    insert_absent(
        tenant_store.table(BARS), make_df(spark, BARS, [bar(), bar(symbol="B")])
    )
    lines = [
        bar(volume=1),
        bar(),
        bar(symbol="b", volume=None),
        bar(vendor="other"),
        "{broken",
    ]
    preview_df = ingest.preview_lines(tenant_store, BARS, landed(spark, lines))
    assert values(preview_df, *preview_df.columns) == [
        ("t1", "acme", 0, 1, 1),
        ("t1", "other", 1, 0, 0),
    ]
    assert tenant_store.table(BARS).snapshot().number == 1


def test_audit_counts_violations_per_rule(spark, tenant_store):
    df = make_df(
        spark, BARS, [bar()] * 3 + [bar(symbol="low", tenant_id="t9"), bar(ts=None)]
    )
    audit_df = validation.count_rule_violations(
        df, BARS, tenant_store.read(TENANTS)
    ).filter("violations > 0")
    assert dict(values(audit_df, "rule", "violations")) == {
        "case": 1,
        "duplicate_key": 2,
        "required": 1,
        "unknown_tenant": 1,
    }


def test_csv_restore_updates_only_selected_columns(spark, tenant_store, tmp_path):
    def upsert_bars(*bars):
        ingest.upsert_rows(tenant_store, "bars", make_df(spark, BARS, bars), "t1")

    columns = ["volume", "low_price", *reversed(BARS.key)]
    upsert_bars(bar(low_price=1, volume=None))
    export.dump_csv(tenant_store, "bars", f"{tmp_path}/dump", "t1", columns=columns)
    new_line = "7,4,1m,NEW,acme,t1,2025-01-02"
    invalid_line = "7.0,4,1m,BAD,acme,t1,2025-01-02"
    write_lines(tmp_path / "dump/more.csv", [",".join(columns), new_line, invalid_line])
    upsert_bars(bar(low_price=2, close_price=3, volume=99))

    report = ingest.restore_csv(
        tenant_store,
        "bars",
        f"{tmp_path}/dump",
        "t1",
        columns=columns,
        update=["volume"],
    )
    assert report == WriteReport(submitted=3, rejected=1, inserted=1, updated=1)
    assert values(
        tenant_store.read(BARS), "symbol", "low_price", "close_price", "volume"
    ) == [
        ("AAA", 2, 3, None),
        ("NEW", 4, None, 7),
    ]


@pytest.mark.parametrize(
    ("columns", "update", "named"),
    [
        ([*BARS.key, "price"], None, "price"),
        ([*BARS.key[:-1], "volume"], None, "timeframe"),
        (BARS.key, ["volume"], "volume"),
    ],
)
def test_csv_restore_rejects_invalid_column_selection(store, columns, update, named):
    with pytest.raises(ValueError, match=named):
        ingest.restore_csv(
            store, "bars", "anywhere", "t1", columns=columns, update=update
        )


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    lines = [
        f"2025-01-02,t1,acme,AAA,1m,1,1,1,1,{volume}" for volume in range(-1, 20_000)
    ]
    path = write_lines(tmp_path / "large.csv", lines)
    bars_df = read_csv_records(session, path, BARS, "t1", CsvFormat())
    assert bars_df.rdd.getNumPartitions() > 8
    sorted_rows = values(bars_df, "line_id", "record.volume")
    assert [int(volume) for _, volume in sorted_rows] == list(range(20_000))
