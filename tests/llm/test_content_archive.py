import gzip
import hashlib
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, substring

from quotelake.llm import content_archive, queries, warc
from quotelake.llm.content_archive import (
    read_archive,
    to_revisit_records,
    write_archive,
)
from tests.llm import corpus
from tests.llm.corpus import to_sorted_tuples

# All pages, URLs and records in this module are synthetic.
SHARED = "<p>" + "text " * 50
JUST_ENOUGH = "é" * 50
TOO_SMALL = "x" * 99
PAGES = [
    (7, "http://example.com/b", SHARED),
    (3, "http://example.com/ä\r\nWARC-Type: metadata", SHARED),
    (3, "http://example.com/same-id", SHARED),
    (None, None, SHARED),
    (11, "http://example.com/c", JUST_ENOUGH),
    *[(12, "http://example.com/c", JUST_ENOUGH)] * 2,
    (21, "http://example.com/d", TOO_SMALL),
    (22, "http://example.com/e", TOO_SMALL),
    (31, "http://example.com/f", None),
    (32, "", ""),
    (
        41,
        "http://example.com/g",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 50_000,
    ),
]
THIRD_PARTY_HEADER = (
    b"WARC/1.0\r\nwarc-type:  response\r\nX-Odd: \xff\xfe\r\nWARC-Record-ID: <urn:x:%d>\r\n"
    b"content-type: application/http\r\ncontent-length: 275\r\n\r\nHTTP/1.0 200 OK\r\n\r\n"
)


@pytest.fixture
def pages(spark):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return corpus.with_conflicting_columns(df)


@pytest.fixture
def records(pages):
    return warc.build_response_records(pages, "2025-07-01T00:00:00Z")


def test_deduplicates_large_enough_payloads_to_lowest_page_id(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    original_ids = {7: 3, None: 3, 12: 11}
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        warc_type = "revisit" if page_id in original_ids else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (page_id, len(payload), digest, warc_type, original_ids.get(page_id))
        )
    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)


def test_archive_deduplicates_payloads_and_round_trips_records(
    spark, records, tmp_path
):
    write_archive(
        corpus.with_conflicting_columns(records), str(tmp_path), records_per_slot=1
    )
    restored_df = read_archive(spark, str(tmp_path)).select(records.columns)
    assert to_sorted_tuples(restored_df.collect()) == to_sorted_tuples(
        records.collect()
    )
    slot_counts = spark.read.parquet(f"{tmp_path}/payloads").select("n_slots").collect()
    assert sorted(row.n_slots for row in slot_counts) == [1, 2, 2, 3, 4]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_warc_files_round_trip(spark, records, tmp_path, compression):
    warc.write_warc_files(records, f"{tmp_path}/files", compression)
    actual = warc.read_warc_files(spark, f"{tmp_path}/files").collect()
    assert sorted(row[1:] for row in actual) == sorted(
        row[1:] for row in records.collect()
    )
    assert len({row.record_id for row in actual}) == len(PAGES)


def test_third_party_records_preserve_bytes_and_export_as_revisits(spark, tmp_path):
    payload = bytes(range(256))
    raw_records = [THIRD_PARTY_HEADER % i + payload + warc.RECORD_END for i in range(2)]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, raw_records)))
    write_archive(
        warc.read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/archive"
    )
    archived_df = (
        read_archive(spark, f"{tmp_path}/archive").coalesce(1).sort("record_id")
    )

    warc.write_warc_files(archived_df, f"{tmp_path}/exact", "none")
    assert next(tmp_path.glob("exact/part-*")).read_bytes() == b"".join(raw_records)

    warc.write_warc_files(to_revisit_records(archived_df), f"{tmp_path}/lean")
    field_names = ("WARC-Type", "WARC-Refers-To", "X-Odd")
    deduped_df = warc.read_warc_files(spark, f"{tmp_path}/lean").sort("record_id")
    fields_df = deduped_df.select(
        *(warc.field(col("header"), name) for name in field_names), "payload"
    )
    assert list(map(tuple, fields_df.collect())) == [
        ("response", None, "\xff\xfe", payload),
        ("revisit", "<urn:x:0>", "\xff\xfe", b""),
    ]


@pytest.mark.parametrize("end", [3, 60, -200, -1])
def test_truncated_file_raises(end):
    record = THIRD_PARTY_HEADER % 0 + bytes(256) + warc.RECORD_END
    with pytest.raises(ValueError):
        list(warc.parse_records(io.BytesIO(record[:end])))


def test_swapped_or_missing_payload_raises(spark, records, tmp_path):
    # Deliberately corrupt the archive.
    write_archive(records, f"{tmp_path}/good")
    headers_df = spark.read.parquet(f"{tmp_path}/good/headers")
    payloads_df = spark.read.parquet(f"{tmp_path}/good/payloads")
    swapped_df = payloads_df.withColumn(
        "compressed", lit(payloads_df.first().compressed)
    )
    for name, corrupted_df in ("swapped", swapped_df), (
        "missing",
        payloads_df.limit(1),
    ):
        headers_df.write.parquet(f"{tmp_path}/{name}/headers")
        corrupted_df.write.parquet(f"{tmp_path}/{name}/payloads")
        with pytest.raises(PySparkException, match="missing or damaged payload"):
            read_archive(spark, f"{tmp_path}/{name}").collect()


def test_digest_collision_raises(records, tmp_path, monkeypatch):
    monkeypatch.setattr(
        content_archive, "_sha256", lambda payload: substring(payload, 1, 0)
    )
    with pytest.raises(PySparkException, match="different payloads share the digest"):
        write_archive(records, str(tmp_path))


def test_empty_input_writes_empty_archive(spark, records, tmp_path):
    write_archive(records.limit(0), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
