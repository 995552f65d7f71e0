"""Tokenization with a pre-token cache, producing the same ids as the underlying library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from quotelake.llm.batches import (
    WorkerSingleton,
    from_buffers,
    interleave_by_mask,
    to_buffers,
)
from quotelake.llm.pre_tokens import PreTokenIndex, build_index_keys
from quotelake.llm.vocabularies import ID_BYTES, ID_TYPE, load_vocabulary

CACHE_ENTRIES = 1 << 21

_CACHED_IDS_PER_ENTRY = 8


def read_tokenizer(tokenizer_file: str) -> str | bytes:
    """Read a SentencePiece `.model` file as bytes, or a JSON tokenizer definition as text.

    A bare file name is resolved against TOKENIZER_DIR.
    """
    directory = os.path.dirname(tokenizer_file) or os.environ.get("TOKENIZER_DIR", "")
    path = Path(directory, os.path.basename(tokenizer_file))
    return (
        path.read_bytes()
        if path.suffix == ".model"
        else path.read_text(encoding="utf-8")
    )


def create_worker_encoders(
    spark: SparkSession, tokenizer_file: str
) -> WorkerSingleton[Encoder]:
    """Create one encoder, with its own cache, per Python worker."""
    definition = read_tokenizer(tokenizer_file)
    return WorkerSingleton(spark, lambda: Encoder(definition))


class Encoder:
    """Encodes text without added special tokens, truncation or padding.

    The cache uses at most 72 bytes per entry and is cleared when full.
    """

    def __init__(self, definition: str | bytes, cache_entries: int = CACHE_ENTRIES):
        self._vocabulary = load_vocabulary(definition)
        self.splitter = self._vocabulary.splitter
        self._capacity = cache_entries
        self._index = PreTokenIndex(cache_entries)
        self._offsets = np.zeros(cache_entries + 1, np.int64)
        self._data = np.zeros(
            cache_entries * _CACHED_IDS_PER_ENTRY * ID_BYTES, np.uint8
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and token ids, appending `end_id` to each text if given.

        The tokens of text `i` are `ids[offsets[i] : offsets[i + 1]]`.
        """
        pre_tokens, codes, code_offsets = self.splitter.split(texts)
        byte_offsets, data = to_buffers(self.encode_pre_tokens(pre_tokens).take(codes))
        offsets = byte_offsets[code_offsets] // ID_BYTES
        ids = data.view(ID_TYPE)
        if end_id is None:
            return offsets, ids
        return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids as a binary value. The pre-tokens must be distinct."""
        keys, is_indexable = build_index_keys(pre_tokens)
        cache_indices = self._index.find(keys)
        hits = np.flatnonzero(cache_indices >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cached_ids = from_buffers(
            self._offsets[: self._index.size + 1], self._data
        ).take(cache_indices[hits])
        new_ids = self._vocabulary.encode(pre_tokens.take(misses))
        self._remember(
            keys[misses[is_indexable[misses]]], new_ids.filter(is_indexable[misses])
        )
        return interleave_by_mask(cache_indices >= 0, cached_ids, new_ids)

    def _remember(self, keys: np.ndarray, ids: pa.Array) -> None:
        offsets, data = to_buffers(ids)
        size = self._index.size
        used_bytes = self._offsets[size]
        if size + len(keys) > self._capacity or used_bytes + len(data) > len(
            self._data
        ):
            self._index = PreTokenIndex(self._capacity)
            return
        self._offsets[size : size + len(offsets)] = used_bytes + offsets
        self._data[used_bytes : used_bytes + len(data)] = data
        self._index.add(keys)
