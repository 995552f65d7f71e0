"""File statistics and dead-letter parsing for raw text in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    octet_length,
    posexplode,
    to_json,
    when,
    zeroifnull,
)

from quotelake.functions.json_values import (
    as_array,
    as_number,
    as_string,
    extract_raw_elements,
    parse_json_object,
)
from quotelake.functions.retries import is_transient_error
from quotelake.functions.text_values import is_blank_or_comment
from quotelake.session import with_parsed_column_once

_LINEAGE_COLUMNS = ("line_id", "file_path", "session_tenant")


def build_file_report(lines_df: DataFrame) -> DataFrame:
    """Report skipped, record and malformed line counts and record sizes per kind and file."""
    line = col("line_text")
    line_type = (
        when(is_blank_or_comment(line), "skipped")
        .when(parse_json_object(line, []).isNotNull(), "record")
        .otherwise("malformed")
    )
    record_size = when(
        col("shape") == "record", octet_length(line).cast("bigint")
    ).otherwise(0)
    return (
        with_parsed_column_once(lines_df, "shape", line_type)
        .groupBy("kind", "file_path")
        .agg(
            count("*").alias("line_count"),
            *(
                count_if(col("shape") == name).alias(f"{name}_lines")
                for name in ("skipped", "record", "malformed")
            ),
            F.sum(record_size).alias("record_bytes"),
            F.max(record_size).alias("max_record_bytes"),
        )
    )


def parse_dead_letter_records(lines_df: DataFrame) -> DataFrame:
    """Parse dead-letter lines into `epoch`, `error_text` and `items`; `is_record` flags valid ones."""
    record = parse_json_object(col("line_text"), ["ts", "error", "items"])
    return (
        with_parsed_column_once(lines_df, "record", record)
        .withColumns(
            {
                "is_record": col("record").isNotNull(),
                "epoch": coalesce(as_number(col("record.ts")), lit(0.0)),
                "error_text": coalesce(as_string(col("record.error")), lit("")),
                "items": as_array(col("record.items")),
            }
        )
        .drop("record", "line_text")
    )


def explode_dead_letter_items(records_df: DataFrame) -> DataFrame:
    """Explode dead-letter records into one JSON line per item, with its array index in `item`."""
    items_df = records_df.select(
        *_LINEAGE_COLUMNS, posexplode("items").alias("item", "value")
    )
    return items_df.select(
        *_LINEAGE_COLUMNS, "item", to_json("value").alias("line_text")
    )


def extract_raw_dead_letter_items(lines_df: DataFrame) -> DataFrame:
    """Extract each dead-letter line's `items` as raw JSON text, or null if it cannot be decoded."""
    return lines_df.select(
        *_LINEAGE_COLUMNS,
        extract_raw_elements(col("line_text"), "items").alias("items"),
    )


def parse_typed_items(dead_letters_df: DataFrame, schema: str) -> DataFrame:
    """Deserialize items from `extract_raw_dead_letter_items` using the `schema` they were written with.

    Each row also includes the lineage columns, the raw `item_text` and a `malformed` flag.
    """
    options = {"columnNameOfCorruptRecord": "malformed", "timeZone": "UTC"}
    record = from_json("item_text", f"{schema}, malformed string", options)
    items_df = dead_letters_df.select(
        *_LINEAGE_COLUMNS, posexplode("items").alias("item", "item_text")
    )
    parsed_df = items_df.select("*", inline(array(record)))
    return parsed_df.withColumn("malformed", col("malformed").isNotNull())


def triage_dead_letters(records_df: DataFrame) -> DataFrame:
    """Summarize dead-letter records by error and flag the errors that are retryable."""
    return (
        records_df.filter("is_record")
        .groupBy("error_text")
        .agg(
            is_transient_error("error_text").alias("retryable"),
            count("*").alias("record_count"),
            F.sum(zeroifnull(array_size("items"))).alias("item_count"),
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
        )
    )
