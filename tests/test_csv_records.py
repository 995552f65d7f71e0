"""Tests for CSV with multiline fields. The edge-case and malformed inputs are synthetic."""

import csv
import itertools

import pytest

from quotelake.catalog import NEWS, Field
from quotelake.jobs import ingest
from quotelake.jobs.writes import WriteReport
from quotelake.sources import csv_records
from quotelake.sources.csv_files import CsvFormat, read_csv
from tests.support import jobs_of, values


@pytest.fixture
def in_splits_of(spark):
    def make_session(split_size):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
        session.conf.set("spark.sql.files.openCostInBytes", "1")
        return session

    return make_session


def read_record_texts(session, path, header=True):
    records_df = csv_records.read_records(session, path, ",", header)
    return [
        text for *_, text in values(records_df, "file_path", "line_id", "line_text")
    ]


@pytest.mark.parametrize("split_bytes", [7, 10_000])
def test_reads_records_across_split_boundaries(in_splits_of, tmp_path, split_bytes):
    expected = ['1,"a\n\n""b"",\r\nc"', "2,plain", '3,"\n","x\n"', '4,5" disk', '5,""']
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join(["", '"two\nlines",title', *expected, ""]).encode()
    )
    (tmp_path / "b.csv").write_text('id,title\n\n6,"no\nend of line"')
    assert read_record_texts(in_splits_of(split_bytes), tmp_path) == [
        *expected,
        '6,"no\nend of line"',
    ]


def test_parallel_read_of_large_file_matches_spark_multiline_reader(
    in_splits_of, tmp_path
):
    chars = ['"', ";", "\\", "\n", "\r", " ", "#", "﻿", "é"]
    texts = [
        "".join(combo)
        for size in range(1, 5)
        for combo in itertools.product(chars, repeat=size)
    ]
    rows = [
        (row_id, text, text[::-1])
        for row_id, text in enumerate([*texts, "long\n" * 9000])
    ]
    with open(path := tmp_path / "large.csv", "w", newline="") as file:
        writer = csv.writer(
            file, delimiter=";", lineterminator="\n", quoting=csv.QUOTE_NONNUMERIC
        )
        writer.writerows([("id", "title", "url"), *rows])

    session = in_splits_of("8k")
    csv_format = CsvFormat(delimiter=";", multiline=True)
    df = read_csv(
        session, path, [Field("id", "int"), Field("title"), Field("url")], csv_format
    )
    reader = session.read.options(**csv_format.options, header=True, multiLine=True)
    with jobs_of(session) as job_ids:
        assert values(df, *df.columns) == rows
    assert values(reader.csv(str(path), df.schema), *df.columns) == rows
    tracker = session.sparkContext.statusTracker()
    (scan_stage_id,) = tracker.getJobInfo(min(job_ids)).stageIds
    assert tracker.getStageInfo(scan_stage_id).numTasks > 20


def test_unclosed_quote_keeps_all_lines_and_bounds_record_size(
    in_splits_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_RUNAWAY_BYTES", 1000)
    lines = ['0,"never closed', *(f"{row_id},text" for row_id in range(1, 1000))]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    records = read_record_texts(in_splits_of(500), tmp_path, header=False)
    assert "\n".join(records) == "\n".join(lines) and max(map(len, records)) < 1600


def test_restores_multiline_news_and_quarantines_only_malformed_record(
    tenant_store, tmp_path
):
    lines = [
        ",".join(NEWS.columns),
        '2025-01-02,t1,acme,,"Up\nand down","",0.5',
        '"too\nfew",t1',
    ]
    (tmp_path / "news.csv").write_text(
        "\n".join([*lines, "2025-01-03,t1,acme,AAA,Flat,,"])
    )
    report = ingest.restore_csv(tenant_store, "news", tmp_path / "news.csv", "t1")
    assert report == WriteReport(submitted=3, rejected=1, inserted=2)
    assert values(tenant_store.read(NEWS), "title", "url") == [
        ("Flat", None),
        ("Up\nand down", ""),
    ]
    rejected_df = tenant_store.quarantine(NEWS).read()
    assert values(rejected_df, "line_text", "faults") == [
        ('"too\nfew",t1', ["malformed"])
    ]
