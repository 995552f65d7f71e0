"""Read and write newline-delimited text files, uncompressed or gzipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    raise_error,
    startswith,
    when,
)

from quotelake.catalog import TableSpec, to_ddl
from quotelake.functions.json_values import to_json_line

# Sort key for lines read from files: path, then position within the file.
FILE_ORDER = ("file_path", "line_id")

_GZIP_MAGIC = b"\x1f\x8b\x08"


def compression_for(path: str) -> str:
    return "gzip" if str(path).rstrip("/").endswith(".gz") else "none"


def with_origin(scan_df: DataFrame, tenant: str | None) -> DataFrame:
    """Add `line_id`, `file_path` and `session_tenant` columns to a direct file scan.

    `line_id` increases monotonically within a file without an extra counting pass: it is the byte
    offset of the row's split plus the row's number within its partition. This works because a split
    has no more rows than bytes, and only a file's last split shares a partition with other splits.
    """
    index_in_partition = monotonically_increasing_id() % (1 << 33)
    return scan_df.withColumns(
        {
            "line_id": col("_metadata.file_block_start") + index_in_partition + 1,
            "file_path": col("_metadata.file_path"),
            "session_tenant": lit(tenant).cast("string"),
        }
    )


def to_lines(text_df: DataFrame, tenant: str | None) -> DataFrame:
    """Convert a text scan or micro-batch to lines with source metadata, tagged with `tenant`."""
    lines_df = with_origin(text_df, tenant).withColumnRenamed("value", "line_text")
    return lines_df.select("line_id", "file_path", "session_tenant", "line_text")


def read_lines(spark: SparkSession, path: str, tenant: str | None = None) -> DataFrame:
    """Read lines from a file, directory or glob, tagged with `tenant`.

    Spark detects gzip only by file extension, so a gzip file without `.gz` fails the read.
    """
    lines_df = to_lines(spark.read.text(str(path), recursiveFileLookup=True), tenant)
    gzip_error = raise_error(
        concat("file_path", lit(" is gzip; its name must end in .gz"))
    )
    is_gzip = startswith(left("line_text", lit(3)).cast("binary"), lit(_GZIP_MAGIC))
    return lines_df.withColumn(
        "line_text", when(is_gzip, gzip_error).otherwise(col("line_text"))
    )


def write_ndjson(
    df: DataFrame, columns: Sequence[str], path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write `df` in order as part files in the new directory `path`; gzip if it ends in .gz."""
    lines_df = df.select(*partition_cols, to_json_line(*columns).alias("value"))
    lines_df.write.partitionBy(*partition_cols).text(
        str(path), compression=compression_for(path)
    )


def read_dump(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read an NDJSON dump exactly as written, keeping each row's raw `line_text`.

    Nothing is normalized or quarantined: a line that does not match the schema fails the read.
    """
    record = from_json(
        "line_text", to_ddl(spec.fields), {"mode": "FAILFAST", "timeZone": "UTC"}
    )
    return read_lines(spark, path).select(inline(array(record)), "line_text")
