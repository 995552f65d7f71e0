"""Read and write dead-letter files: NDJSON records of {ts, error, metadata, items}."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    struct,
    to_json,
    translate,
    when,
)

from quotelake.functions.json_values import is_json, to_json_line
from quotelake.functions.times import instant
from quotelake.sources.dataset import LINES_SCHEMA
from quotelake.sources.event_log import EventLog
from quotelake.sources.ndjson import FILE_ORDER, read_lines
from quotelake.sources.rows import empty_dataframe


def append_dead_letters(
    dlq: EventLog,
    batch_name: str,
    df: DataFrame,
    error: Column,
    metadata_cols: Sequence[str],
) -> None:
    """Append a dead-letter record for each row's `line_text`, unless the batch is already committed.

    Writing one record per row keeps lines small. Valid JSON is embedded without re-serializing, so
    numbers are preserved exactly. Any other text is encoded as a JSON string.
    """
    text = col("line_text")
    # Line breaks in valid JSON can only be whitespace, so they are safe to replace.
    single_line_json = when(is_json(text), translate(text, "\r\n", "  "))
    item = coalesce(single_line_json, to_json(text.cast("variant")), lit("null"))
    envelope = to_json_line(
        lit(instant().timestamp()).alias("ts"),
        error.alias("error"),
        struct(*metadata_cols).alias("metadata"),
    )
    envelope_prefix = regexp_replace(envelope, r"\}\z", "")
    records_df = df.select(concat(envelope_prefix, lit(',"items":['), item, lit("]}")))
    dlq.append(batch_name, records_df.toDF("value"), "text")


def read_dead_letters(
    spark: SparkSession,
    path: str,
    tenant: str | None = None,
    max_records: int | None = None,
) -> DataFrame:
    """Read dead-letter lines, optionally only the first `max_records`. Empty if `path` is missing."""
    try:
        lines_df = EventLog(spark, path).scan(
            lambda scan_path: read_lines(spark, scan_path, tenant)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_dataframe(spark, LINES_SCHEMA).drop("kind")
    return (
        lines_df
        if max_records is None
        else lines_df.orderBy(*FILE_ORDER).limit(max_records)
    )
