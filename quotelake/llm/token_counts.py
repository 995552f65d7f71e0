"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table with the token counts of the corpus's most frequent
pre-tokens. Misses fall back to the second tier, a per-worker cache in front of the tokenizer.
Rows are never shuffled by pre-token, so even a word that makes up half the corpus causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotelake.llm.batches import WorkerSingleton, sum_by_range, slice_batches
from quotelake.llm.expressions import doc_id, text_or_empty
from quotelake.llm.pre_tokens import KEY_BYTES, PreTokenIndex, build_index_keys
from quotelake.llm.tokenizing import Encoder, read_tokenizer
from quotelake.llm.vocabularies import ID_BYTES, load_vocabulary

TABLE_ENTRIES = 1 << 16

_SUMMARY_SCHEMA = pa.schema([("pre_token", pa.large_binary()), ("count", pa.int64())])


class TokenCountTable:
    """Token count lookup table for short, distinct pre-tokens, using at most 42 bytes per entry."""

    def __init__(self, pre_tokens: pa.Array, encoder: Encoder):
        self._index = PreTokenIndex(len(pre_tokens))
        self._index.add(build_index_keys(pre_tokens)[0])
        self._lengths = np.append(_lengths(pre_tokens, encoder), -1).astype(np.int16)

    def find(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        return self._lengths[self._index.find(build_index_keys(pre_tokens)[0])].astype(
            np.int64
        )


def build_token_count_table(
    docs: DataFrame, tokenizer_file: str, entries: int = TABLE_ENTRIES
) -> TokenCountTable:
    """Build a lookup table of at most `entries` pre-tokens that are frequent across `docs`.

    Each task keeps a top-k summary of that size, and the summaries are merged by tree aggregation.
    The choice of entries affects only counting speed, never the results.
    """
    definition = read_tokenizer(tokenizer_file)
    splitter = load_vocabulary(definition).splitter

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = _SUMMARY_SCHEMA.empty_table()
        for batch in slice_batches(batches):
            pre_tokens, codes, _ = splitter.split(batch["text"])
            counts = pa.table([pre_tokens, np.bincount(codes)], schema=_SUMMARY_SCHEMA)
            is_indexable = pc.less(pc.binary_length(pre_tokens), KEY_BYTES)
            summary = _merge_top_k([summary, counts.filter(is_indexable)], entries)
        yield pa.record_batch({"summary": [_serialize_summary(summary)]})

    def merge_summaries(left: bytes, right: bytes) -> bytes:
        return _serialize_summary(
            _merge_top_k(
                [_deserialize_summary(left), _deserialize_summary(right)], entries
            )
        )

    summaries_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        summarise_partition, "summary binary"
    )
    merged = summaries_df.rdd.map(lambda row: bytes(row.summary)).treeAggregate(
        _serialize_summary(_SUMMARY_SCHEMA.empty_table()),
        merge_summaries,
        merge_summaries,
        depth=3,
    )
    return TokenCountTable(
        _deserialize_summary(merged)["pre_token"].combine_chunks(),
        Encoder(definition, entries),
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table: TokenCountTable | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` per row, without adding special tokens.

    To scan `docs` only once, pass a `table` built from an earlier corpus with the same tokenizer.

    Null or empty texts have zero bytes and tokens, and long texts are not truncated. `doc_id` is
    passed through, so rows with null or duplicate ids are preserved. Other columns are ignored, and
    an empty input produces an empty result.
    """
    definition = read_tokenizer(tokenizer_file)
    table = table or build_token_count_table(docs, tokenizer_file)
    worker_state = WorkerSingleton(
        docs.sparkSession, lambda: (table, Encoder(definition))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_table, encoder = worker_state.get()
        for batch in slice_batches(batches):
            pre_tokens, codes, offsets = encoder.splitter.split(batch["text"])
            token_counts = lookup_table.find(pre_tokens)
            misses = np.flatnonzero(token_counts < 0)
            token_counts[misses] = _lengths(pre_tokens.take(misses), encoder)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": sum_by_range(token_counts[codes], offsets),
                }
            )

    texts_df = docs.select(doc_id(), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def _lengths(pre_tokens: pa.Array, encoder: Encoder) -> np.ndarray:
    return (
        pc.binary_length(encoder.encode_pre_tokens(pre_tokens)).to_numpy() // ID_BYTES
    )


def _merge_top_k(summaries: list[pa.Table], entries: int) -> pa.Table:
    combined = pa.concat_tables(summaries)
    encoded = combined["pre_token"].combine_chunks().dictionary_encode()
    totals = np.bincount(
        encoded.indices.to_numpy(), combined["count"].to_numpy()
    ).astype(np.int64)
    top_indices = np.argsort(-totals, kind="stable")[:entries]
    return pa.table(
        [encoded.dictionary.take(top_indices), totals[top_indices]],
        schema=_SUMMARY_SCHEMA,
    )


def _serialize_summary(summary: pa.Table) -> bytes:
    columns = [column.combine_chunks() for column in summary.columns]
    return pa.record_batch(columns, schema=_SUMMARY_SCHEMA).serialize().to_pybytes()


def _deserialize_summary(serialized: bytes) -> pa.Table:
    return pa.table(pa.ipc.read_record_batch(pa.py_buffer(serialized), _SUMMARY_SCHEMA))
