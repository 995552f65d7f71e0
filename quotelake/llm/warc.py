"""Build, read and write WARC 1.1 records as DataFrame rows.

Each record is a row with `record_id` (a long used as the sort key), `header` and `payload`. The
header contains all bytes before the payload: the WARC fields and, for HTTP messages, the HTTP
status line and headers. A serialized record is the header, the payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import itertools
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    shiftrightunsigned,
    substr,
    substring_index,
    xxhash64,
)

from quotelake.llm.expressions import bind_once

RECORD_END = b"\r\n\r\n"

_LINE_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_BATCH = 64


def build_response_records(pages_df: DataFrame, fetched_at: str) -> DataFrame:
    """Build a response record from each `page_id`, `url` and `html` row, keyed by page ID.

    `fetched_at` is the WARC date, such as `2025-07-01T00:00:00Z`. Null HTML becomes an empty
    payload and a null URL becomes `about:blank`; line breaks in URLs are percent-encoded. Duplicate
    rows produce identical records, and other columns are ignored.
    """
    page_id = col("page_id").cast("long")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce(col("url"), lit("about:blank"))
    url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    id_hash = md5(concat_ws(" ", page_id, url, xxhash64(payload), lit(fetched_at)))
    urn = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    fields = {
        "WARC-Type": lit("response"),
        "WARC-Record-ID": urn,
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), sha2(payload, 256)),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header).cast("long") + length(payload),
    }
    header = concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    return pages_df.select(page_id, header, payload).toDF(
        "record_id", "header", "payload"
    )


def field(header: Column, name: str) -> Column:
    """Extract a WARC field's value by case-insensitive name, or null if the field is missing."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(_extract_warc_fields(header), lit(pattern)), 0)


def record_bytes(header: Column, payload: Column) -> Column:
    return concat(header, payload, lit(RECORD_END))


def build_revisit_header(
    header: Column, original_uri: Column, payload_digest: Column
) -> Column:
    """Convert a response header to a revisit header referencing the record with the same payload."""
    replaced_fields = "WARC-Type|WARC-Block-Digest|WARC-Payload-Digest|Content-Length"

    def rewrite_header(warc_fields: Column) -> Column:
        http_header = substr(header, length(warc_fields) + len(RECORD_END) + 1)
        fields = {
            "WARC-Type": lit("revisit"),
            "WARC-Profile": lit(_REVISIT_PROFILE),
            "WARC-Refers-To": original_uri,
            "WARC-Payload-Digest": concat(lit("sha256:"), payload_digest),
            "Content-Length": length(http_header),
        }
        retained_fields = regexp_replace(
            warc_fields, rf"(?i)\r\n({replaced_fields}):[^\r\n]*", ""
        )
        return concat(
            encode(_format_header(retained_fields, fields), "ISO-8859-1"), http_header
        )

    return bind_once(_extract_warc_fields(header), rewrite_header)


def write_warc_files(
    records_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write records to a new directory at `path`. Each part file is a valid WARC file."""
    body = concat("header", "payload").cast("string")
    records_df.select(body).write.text(path, compression, lineSep=RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files at `path`, up to 2 GB per file.

    The record ID is a hash of the file path plus the record's index in the file. A truncated or
    non-WARC file fails the job.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_id, content in zip(
                batch["first_id"].to_pylist(), batch["content"]
            ):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
                records = parse_records(
                    gzip.GzipFile(fileobj=stream) if is_gzipped else stream
                )
                rows = (
                    (record_id, *record)
                    for record_id, record in enumerate(records, first_id)
                )
                while chunk := list(itertools.islice(rows, _RECORDS_PER_BATCH)):
                    columns = [list(column) for column in zip(*chunk)]
                    yield pa.record_batch(
                        columns, names=["record_id", "header", "payload"]
                    )

    first_id = shiftrightunsigned(xxhash64("path"), 2).alias("first_id")
    files_df = spark.read.format("binaryFile").load(path).select(first_id, "content")
    return files_df.mapInArrow(
        parse_batches, "record_id long, header binary, payload binary"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed WARC stream."""
    while warc_header := stream.readline():
        if not warc_header.startswith(b"WARC/"):
            raise ValueError("a WARC record must start with its version")
        while not warc_header.endswith(RECORD_END) and (line := stream.readline()):
            warc_header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a WARC record does not end where its Content-Length says")
        is_http = re.search(
            rb"(?i)\r\nContent-Type:[ \t]*application/http", warc_header
        )
        separator_match = is_http and re.search(rb"\r?\n\r?\n", block)
        payload_start = separator_match.end() if separator_match else 0
        yield warc_header + block[:payload_start], block[payload_start:]


def _extract_warc_fields(header: Column) -> Column:
    """Extract the version line and WARC fields, decoded as one character per byte."""
    return substring_index(decode(header, "ISO-8859-1"), RECORD_END.decode(), 1)


def _format_header(start_line: str | Column, fields: dict[str, Column]) -> Column:
    """Format a header as the start line, the non-null fields and a trailing blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(start_line), *lines, lit(_LINE_END))
