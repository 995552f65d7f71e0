"""A content-addressed archive of WARC records (see `warc`).

An archive is a directory containing two Parquet tables. `payloads` stores the deduplicated,
compressed payloads, keyed by SHA-256 digest. `headers` stores each record's raw header bytes and
payload digest; it is written last, so its presence marks the archive as complete. Joining the two
reconstructs every record byte for byte.

Digests are verified twice. On write, payloads with the same digest must also match on length and on
an independent hash. On read, each payload is checked against its stored digest.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
    pmod,
    raise_error,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from quotelake.llm import warc
from quotelake.llm.frames import skew_safe_left_join
from quotelake.session import checkpointed

RECORDS_PER_SLOT = 1000

_PAYLOAD_SCHEMA = "digest binary, n_slots long, compressed binary"
_HEADER_SCHEMA = (
    "record_id long, header binary, digest binary, slot long, is_revisit boolean, "
    "original_id long, original_uri string"
)
# Payloads are already compressed; small row groups keep reader memory usage low.
_PAYLOAD_WRITE_OPTIONS = {"compression": "none", "parquet.block.size": str(16 << 20)}
_MAX_URI_CHARS = 256


def write_archive(
    records: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    records_per_slot: int = RECORDS_PER_SLOT,
) -> None:
    """Write rows of `record_id`, `header` and `payload` to a new archive directory at `path`.

    Among responses that share a payload of at least `min_revisit_bytes`, the one with the lowest id
    is the original and the rest are marked as its revisits. Rows tied for the lowest id are all
    originals; a null id is never chosen as the lowest. Records that share a payload are salted into
    slots of about `records_per_slot`, so a very common payload does not skew the join on read.

    Null headers and payloads are stored as empty, and long ones are not truncated. Duplicate rows
    are preserved. Other columns are ignored, and empty input produces an empty archive.
    """
    header, payload = (coalesce(name, lit(b"")) for name in ("header", "payload"))
    digest = _sha256(payload).alias("digest")
    uri = warc.field(header, "WARC-Record-ID")
    record_metadata = checkpointed(
        records.select(
            col("record_id").cast("long"),
            header.alias("header"),
            digest,
            length(payload).alias("n_bytes"),
            xxhash64(payload, length(payload)).alias("check"),
        )
    ).withColumn(
        "may_revisit",
        warc.field(header, "WARC-Type").eqNullSafe("response")
        & (col("n_bytes") >= min_revisit_bytes),
    )
    candidate = struct(
        "record_id", when(length(uri) <= _MAX_URI_CHARS, uri).alias("uri")
    )
    is_eligible = col("may_revisit") & col("record_id").isNotNull()
    verified_count = when(F.min("check") == F.max("check"), count("*"))
    duplicate_groups = checkpointed(
        record_metadata.groupBy("digest")
        .agg(
            F.min(when(is_eligible, candidate)).alias("original"),
            verified_count.otherwise(
                _raise_payload_error("different payloads share the digest")
            ).alias("n_rows"),
        )
        .filter("n_rows > 1")
        .withColumn("n_slots", ceil(col("n_rows") / records_per_slot))
    )

    compressed = arrow_udf(_compress, "binary")(payload)
    payloads = (
        records.select(digest, compressed.alias("compressed"))
        .groupBy("digest")
        .agg(
            ceil(count("*") / records_per_slot).alias("n_slots"),
            any_value("compressed").alias("compressed"),
        )
    )
    payloads.write.options(**_PAYLOAD_WRITE_OPTIONS).parquet(f"{path}/payloads")

    original = col("original")
    is_revisit = (
        col("may_revisit")
        & original.isNotNull()
        & ~original["record_id"].eqNullSafe(col("record_id"))
    )
    headers = skew_safe_left_join(
        record_metadata, duplicate_groups, "digest", "header"
    ).select(
        "record_id",
        "header",
        "digest",
        pmod(xxhash64("record_id", "header"), coalesce("n_slots", lit(1))).alias(
            "slot"
        ),
        is_revisit.alias("is_revisit"),
        when(is_revisit, original["record_id"]).alias("original_id"),
        when(is_revisit, original["uri"]).alias("original_uri"),
    )
    headers.write.parquet(f"{path}/headers", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive, restoring the original `record_id`, `header` and `payload` of every record.

    The result also has `payload_digest` (hex), `is_revisit` and, for revisits, `original_id` and
    `original_uri`. Reading a payload that is missing or does not match its digest fails the job.
    """
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    replicated_payloads = payloads.withColumn(
        "slot", explode(sequence(lit(0), col("n_slots") - 1))
    )
    payload = arrow_udf(_decompress, "binary")("compressed")
    verified_payload = when(_sha256(col("payload")) == col("digest"), col("payload"))
    return (
        headers.join(replicated_payloads, ["digest", "slot"], "left")
        .withColumn("payload", payload)
        .select(
            "record_id",
            "header",
            verified_payload.otherwise(
                _raise_payload_error("missing or damaged payload")
            ).alias("payload"),
            lower(F.hex("digest")).alias("payload_digest"),
            "is_revisit",
            "original_id",
            "original_uri",
        )
    )


def to_revisit_records(records: DataFrame) -> DataFrame:
    """Rewrite the revisits in `read_archive` output as WARC revisit records with empty payloads."""
    is_revisit = col("is_revisit")
    header = col("header")
    revisit_header = warc.build_revisit_header(
        header, col("original_uri"), col("payload_digest")
    )
    return records.withColumns(
        {
            "header": when(is_revisit, revisit_header).otherwise(header),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )


def _sha256(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _raise_payload_error(reason: str) -> Column:
    return raise_error(concat(lit(f"{reason} "), lower(F.hex("digest"))))


def _compress(payloads: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    return pa.array(
        (compress(payload.as_py()) for payload in payloads),
        pa.binary(),
        size=len(payloads),
    )


def _decompress(blobs: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = (decompress(blob.as_py()) if blob.is_valid else None for blob in blobs)
    return pa.array(payloads, pa.binary(), size=len(blobs))
