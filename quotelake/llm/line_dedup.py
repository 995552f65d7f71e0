"""Remove boilerplate (lines that appear on many distinct sites) using only built-in functions.

A line repeated within one site may be real content, while a line found on many sites is typically a
banner, menu or licence. Distinct sites per line are estimated with a HyperLogLog sketch, which
supports map-side aggregation and stays small however common the line is. Exact counts are computed
only when the estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    octet_length,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quotelake.llm.expressions import (
    bind_once,
    digest,
    doc_id,
    has_word,
    indices,
    row_key,
    words,
)
from quotelake.llm.frames import skew_safe_left_join, unique_column_name
from quotelake.session import checkpointed

SKETCH_BITS = 12

_STANDARD_ERROR_MARGIN = 6


def compute_line_frequencies(
    docs: DataFrame,
    min_sites: int = 5,
    site_column: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return frequency statistics for each line that occurs more than once.

    The columns are `line_hash` (MD5), `n_rows` (occurrence count), `n_sites`, `is_exact` (whether
    `n_sites` is an exact count rather than an estimate) and `is_boilerplate`.

    Lines are split on `\\n` and compared exactly. Blank lines are skipped, and null sites do not
    count towards `n_sites`.
    """
    return _count_sites_per_line(
        _explode_lines(docs, site_column), min_sites, sketch_bits
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site_column: str = "source",
    sketch_bits: int = SKETCH_BITS,
    count_as: str | None = None,
    spare_copies: bool = False,
    min_words: int = 0,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from each document's text.

    Every occurrence is removed; the remaining lines, including blank ones, keep their order.
    `n_chars`, if present, is recomputed for modified texts. `count_as` names an output column for
    the number of lines removed. A row is dropped if it loses lines and has fewer than `min_words`
    words left.

    A text that would lose over half its bytes is likely a syndicated article rather than a page
    with boilerplate. With `spare_copies`, each line of such texts is retained in the one that would
    lose the most bytes, with ties broken by lowest id, so exactly one copy of the article is intact.

    Null texts stay null, long texts are processed in full, and texts that are entirely boilerplate
    become empty. Rows with a null site are cleaned, but neither they nor duplicate rows increase a
    line's site count. Rows with null or duplicate ids are preserved. Other columns pass through
    regardless of their names, and empty input produces an empty result.
    """
    size_columns = [
        octet_length(name).alias(f"{name}_bytes") for name in ("line", "text")
    ]
    occurrences = _explode_lines(
        docs, site_column, *([doc_id(), *size_columns] if spare_copies else [])
    )
    line_stats = _count_sites_per_line(occurrences, min_sites, sketch_bits).drop(
        "n_sites", "is_exact"
    )
    key_column = unique_column_name(docs, "row_key")
    removed_column = unique_column_name(docs, "removed_lines")
    boilerplate = skew_safe_left_join(
        occurrences, line_stats, "line_hash", "row_key"
    ).filter("is_boilerplate")
    removals = (
        (_select_removable_occurrences(boilerplate) if spare_copies else boilerplate)
        .groupBy(col("row_key").alias(key_column))
        .agg(collect_set("line_number").alias(removed_column))
    )

    def drop_removed_lines(lines: Column) -> Column:
        return transform(
            array_except(indices(size(lines)), removed_column), lambda i: lines[i]
        )

    is_modified = col(removed_column).isNotNull()
    cleaned_text = array_join(bind_once(split("text", "\n"), drop_removed_lines), "\n")
    joined = docs.join(removals, row_key() == col(key_column), "left")
    cleaned = joined.withColumn(
        "text", when(is_modified, cleaned_text).otherwise(col("text"))
    )
    if min_words:
        cleaned = cleaned.filter(~is_modified | (size(words(col("text"))) >= min_words))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )
    if count_as:
        removed_count = when(is_modified, size(removed_column)).otherwise(0)
        cleaned = cleaned.withColumn(count_as, removed_count.cast("long"))
    return cleaned.drop(*{key_column, removed_column} - {count_as})


def _explode_lines(
    docs: DataFrame, site_column: str, *extra_columns: Column
) -> DataFrame:
    site = col(site_column).cast("string")
    keys = row_key().alias("row_key"), when(site.isNotNull(), xxhash64(site)).alias(
        "site"
    )
    numbered_lines = posexplode(split("text", "\n")).alias("line_number", "line")
    lines = docs.select(*keys, "doc_id", "text").select("*", numbered_lines)
    return checkpointed(
        lines.filter(has_word(col("line"))).select(
            "row_key",
            "site",
            "line_number",
            digest(col("line")).alias("line_hash"),
            *extra_columns,
        )
    )


def _select_removable_occurrences(boilerplate: DataFrame) -> DataFrame:
    """Return boilerplate occurrences, excluding each line's canonical copy in a syndicated article."""
    removed_bytes = F.sum("line_bytes").over(Window.partitionBy("row_key"))
    lines = checkpointed(
        boilerplate.drop("site").distinct().withColumn("loss", removed_bytes)
    )
    sort_key = struct(-col("loss"), col("doc_id").isNull(), "doc_id", "row_key")
    canonical_key = F.min(when(2 * col("loss") > col("text_bytes"), sort_key))[
        "row_key"
    ]
    canonical_docs = lines.groupBy("line_hash").agg(
        canonical_key.alias("keeper"), count("*").alias("n_rows")
    )
    joined = skew_safe_left_join(
        lines, checkpointed(canonical_docs), "line_hash", "row_key"
    )
    return joined.filter("keeper IS DISTINCT FROM row_key")


def _count_sites_per_line(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    if min_sites < 2:
        raise ValueError("boilerplate is on at least two sites")
    error_margin = math.ceil(
        min_sites * _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(1 << sketch_bits)
    )
    approx_sites = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates = checkpointed(
        occurrences.groupBy("line_hash")
        .agg(count("*").alias("n_rows"), approx_sites.alias("n_sites"))
        .filter("n_rows > 1")
        .withColumn("is_exact", F.abs(col("n_sites") - min_sites) <= error_margin)
    )
    exact_counts = (
        skew_safe_left_join(
            occurrences, estimates.drop("n_sites"), "line_hash", "row_key"
        )
        .filter("is_exact")
        .groupBy("line_hash", "is_exact")
        .agg(count("*").alias("n_rows"), count_distinct("site").alias("n_sites"))
    )
    line_stats = estimates.filter("NOT is_exact").unionByName(exact_counts)
    return checkpointed(
        line_stats.withColumn("is_boilerplate", col("n_sites") >= min_sites)
    )
