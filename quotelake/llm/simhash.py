"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

Two documents are connected if their fingerprints are within a small Hamming distance, and each
connected component is a near-duplicate group. The search is exact. It runs on distinct
fingerprints, so exact duplicates add nothing to its cost.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
    to_json,
    transform,
    translate,
    xxhash64,
)

from quotelake.llm.batches import sum_by_range, split_ranges
from quotelake.llm.components import connected_components
from quotelake.llm.expressions import (
    bind_once,
    doc_id,
    indices,
    row_key,
    text_or_empty,
    window,
    words,
)
from quotelake.llm.frames import skew_safe_left_join, unique_column_name
from quotelake.llm.vantage_tree import build_hamming_edges
from quotelake.session import checkpointed

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprint_documents(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `row_key` and the SimHash `fingerprint` for each row, without a shuffle.

    A fingerprint bit is set if it is set in more than half of the text's XXH64 shingle hashes. Only
    A-Z are lowercased. Shingles are space-joined words and are not deduplicated. A text with too
    few words forms a single shingle, and null text or text with no words has fingerprint zero.
    """

    def hash_shingles(tokens: Column) -> Column:
        n_shingles = least(
            size(tokens), greatest(size(tokens) - (shingle_words - 1), lit(1))
        )
        return transform(
            indices(n_shingles),
            lambda i: xxhash64(concat_ws(" ", *window(tokens, i, shingle_words))),
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _majority_bits(batch["hashes"])
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )

    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    hashes = bind_once(words(lowercase_text), hash_shingles)
    hashed_df = docs_df.select(
        doc_id(), row_key().alias("row_key"), hashes.alias("hashes")
    )
    return hashed_df.mapInArrow(
        compute_fingerprints, "doc_id long, row_key binary, fingerprint long"
    )


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (long) and `component_id` (its group's minimum id).

    Null and empty texts have fingerprint zero and are matched like any other; long texts are not
    truncated. Matching uses only the text, so rows with null or duplicate ids are preserved.
    `component_id` is null only if every id in the group is null. Other columns are ignored, and
    empty input returns an empty result.
    """
    members_df = checkpointed(_members(docs_df, shingle_words, max_bits))
    groups_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("n_rows")
    )
    labelled_df = skew_safe_left_join(
        members_df, checkpointed(groups_df), "root", "row_key"
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all its columns.

    The row with the minimum id is kept. Null ids sort last and ties are broken by row hash, so the
    result does not depend on row order.
    """
    key_col = unique_column_name(docs_df, "row_key")
    row_number_col = unique_column_name(docs_df, "nth")
    canonical_key = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))[
        "row_key"
    ]
    canonical_keys_df = (
        _members(docs_df, shingle_words, max_bits)
        .groupBy("root")
        .agg(canonical_key.alias(key_col))
    )
    non_text_cols = [
        f"`{name.replace('`', '``')}`" for name in docs_df.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct(*non_text_cols)))
    )
    return (
        docs_df.withColumn(key_col, row_key())
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(canonical_keys_df.select(key_col), key_col)
        .drop(key_col, row_number_col)
    )


def _members(docs_df: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's id, key, fingerprint and `root` (the minimum fingerprint in its group)."""
    if shingle_words < 1 or not 0 <= max_bits <= 64:
        raise ValueError("a shingle has at least one word, and a fingerprint 64 bits")
    fingerprints_df = checkpointed(fingerprint_documents(docs_df, shingle_words))
    distinct_df = checkpointed(
        fingerprints_df.groupBy("fingerprint").agg(count("*").alias("n_rows"))
    )
    components_df = connected_components(build_hamming_edges(distinct_df, max_bits))
    roots_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates_df = checkpointed(roots_df.filter("n_rows > 1 OR root IS NOT NULL"))
    return skew_safe_left_join(
        fingerprints_df, duplicates_df, "fingerprint", "row_key"
    ).withColumn("root", coalesce("root", "fingerprint"))


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    offsets = hash_lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    # Each uint64 packs eight one-byte counters, so sum at most 255 hashes at once to avoid overflow.
    chunk_offsets, first_chunk_indices = split_ranges(offsets, 255)
    result = np.zeros((len(hash_lists), 8), np.uint8)
    for bit in range(8):
        masked_bits = hashes >> bit
        masked_bits &= _LOWEST_BIT_OF_EACH_BYTE
        counters = (
            np.add.reduceat(masked_bits, chunk_offsets[:-1])
            .view(np.uint8)
            .reshape(-1, 8)
        )
        is_majority = (
            2 * sum_by_range(counters, first_chunk_indices) > np.diff(offsets)[:, None]
        )
        result |= is_majority.astype(np.uint8) << bit
    return pa.array(result.view(np.int64).ravel())
