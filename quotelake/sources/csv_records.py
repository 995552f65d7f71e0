"""Split multiline CSV files into records in parallel, using multiple tasks per file.

A task that starts in the middle of such a file cannot tell whether it is inside a quoted field, so
Spark's built-in reader uses one task per file. However, a line starts inside a quoted field if and
only if an odd number of quotes precede it. That parity is a prefix sum: each split is aggregated
independently, and one row per split carries the running totals forward.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from quotelake.operators.ordered import with_preceding_aggregates
from quotelake.sources.ndjson import FILE_ORDER, with_origin

# How far a record may extend beyond its split. With this limit, an unclosed quote turns the rest
# of the file into several malformed records rather than one too large for a task's memory.
_RUNAWAY_BYTES = 1 << 26


def read_records(
    spark: SparkSession, path: str, delimiter: str, header: bool
) -> DataFrame:
    """Return `file_path`, `line_id` and `line_text` per record, skipping headers and empty lines.

    Records end in LF or CRLF. A lone quote in the middle of a field, as in `5" disk`, is literal.
    """
    scan_df = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
    text = col("value")
    delimiter_pattern = re.escape(delimiter)
    quote_pattern = lit(
        rf'"(?:(?<=\A"|{delimiter_pattern}")|(?={delimiter_pattern}|\r?\z))'
    )
    quote_parity = regexp_count(replace(text, lit('""')), quote_pattern) % 2
    split_cols = ("_metadata.file_block_start", "_metadata.file_block_length")
    lines_df = with_origin(scan_df, None).select(
        *FILE_ORDER, text, quote_parity.alias("toggles"), *split_cols
    )
    is_non_empty = ~text.isin("", "\r")
    quote_state_df = with_preceding_aggregates(
        lines_df,
        ["file_path"],
        ["line_id"],
        col("file_block_start"),
        toggled=(F.sum, col("toggles")),
        opened_in=(F.max, when(col("toggles") == 1, col("line_id"))),
        opened_by=(
            F.max,
            expr("if(toggles = 1, file_block_start + file_block_length, NULL)"),
        ),
        first_filled=(F.min, when(is_non_empty, col("line_id"))),
    )
    starts_in_quotes = zeroifnull("toggled") % 2 == 1
    record_id = when(starts_in_quotes, col("opened_in")).otherwise(col("line_id"))
    if header:
        quote_state_df = quote_state_df.filter(record_id > col("first_filled"))

    # Only lines that belong to multiline records are shuffled again.
    is_multiline = starts_in_quotes | (col("toggles") == 1)
    bytes_past_split = when(
        starts_in_quotes, col("file_block_start") - col("opened_by")
    )
    sorted_lines = sort_array(collect_list(struct("line_id", text)))["value"]
    multiline_df = (
        quote_state_df.filter(is_multiline)
        .groupBy(
            "file_path",
            record_id,
            floor(greatest(bytes_past_split, lit(0)) / _RUNAWAY_BYTES),
        )
        .agg(
            F.min("line_id").alias("line_id"),
            array_join(sorted_lines, "\n").alias("value"),
        )
    )
    columns = (
        "file_path",
        "line_id",
        regexp_replace(text, r"\r\z", "").alias("line_text"),
    )
    return (
        quote_state_df.filter(~is_multiline & is_non_empty)
        .select(*columns)
        .union(multiline_df.select(*columns))
    )
