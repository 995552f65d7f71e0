"""Hashed word and character n-gram features for the quality classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.batches import (
    lengths_to_offsets,
    positions_in_ranges,
    sum_by_range,
    split_words,
    to_buffers,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes word unigrams, word bigrams and character n-grams into `2 ** bits` shared buckets.

    Character n-grams of the given `lengths` are taken from each word, padded with a space on both
    sides. Case and punctuation are preserved because they are strong quality signals. A bigram is
    hashed from the difference of its word hashes, so all doubled words map to the same feature.
    """

    bits: int = 18
    lengths: tuple[int, ...] = (2, 3, 4)

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's features in CSR form: offsets, buckets and relative frequencies."""
        words = _EncodedWords(texts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        keys = [
            text_indices << self.bits | self._bucket(word_hashes)
            for word_hashes in words.in_context()
        ]
        for offsets, hashes in words.character_ngrams(self.lengths):
            counts = np.diff(offsets)[words.ids]
            ngram_indices = np.repeat(offsets[words.ids], counts) + positions_in_ranges(
                counts
            )
            keys.append(
                np.repeat(text_indices, counts) << self.bits
                | self._bucket(hashes)[ngram_indices]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = np.searchsorted(unique_keys, np.arange(len(texts) + 1) << self.bits)
        frequencies = counts / np.repeat(
            sum_by_range(counts, offsets), np.diff(offsets)
        )
        return (
            offsets,
            (unique_keys % (1 << self.bits)).astype(np.int32),
            frequencies.astype(np.float32),
        )

    def means(self, texts: pa.Array, bucket_weights: np.ndarray) -> np.ndarray:
        """Return the mean of `bucket_weights` over each text's features, or zero if it has none."""
        words = _EncodedWords(texts)
        sums, counts = np.zeros((2, len(words.hashes)))
        for offsets, hashes in words.character_ngrams(self.lengths):
            sums += sum_by_range(bucket_weights.take(self._bucket(hashes)), offsets)
            counts += np.diff(offsets)
        sums, counts = sums[words.ids], counts[words.ids]
        for hashes in words.in_context():
            sums += bucket_weights.take(self._bucket(hashes))
            counts += 1
        return sum_by_range(sums, words.offsets) / np.maximum(
            sum_by_range(counts, words.offsets), 1
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bits)).view(np.int64)


class _EncodedWords:
    """Dictionary-encoded words of a batch of texts. `ids` index distinct words, stored once."""

    def __init__(self, texts: pa.Array):
        self.offsets, words = split_words(texts)
        encoded = words.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        padded = pc.binary_join_element_wise("", encoded.dictionary, "", " ")
        utf32_bytes = to_buffers(padded)[1].tobytes().decode().encode("utf-32-le")
        self._characters = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
        self._lengths = pc.utf8_length(padded).to_numpy()
        positions = positions_in_ranges(self._lengths)
        self._room = np.repeat(self._lengths, self._lengths) - positions
        char_hashes = _mix_hash(
            _mix_hash(positions.view(np.uint64) << _CODE_POINT_BITS | self._characters)
        )
        self.hashes = np.add.reduceat(
            char_hashes, lengths_to_offsets(self._lengths)[:-1]
        )

    def in_context(self) -> list[np.ndarray]:
        """Return each word's unigram hash and the hash of its bigram with the previous word."""
        unigram_hashes = self.hashes[self.ids]
        previous_hashes = np.append(np.uint64(0), unigram_hashes)
        previous_hashes[self.offsets] = 0
        return [unigram_hashes, _mix_hash(unigram_hashes - previous_hashes[:-1])]

    def character_ngrams(
        self, lengths: tuple[int, ...]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the offsets and n-gram hashes of the distinct words for each n-gram length."""
        hashes = np.ones_like(self._characters)
        for length in range(1, max(lengths, default=0) + 1):
            last_chars = self._characters[length - 1 :]
            hashes = _mix_hash(hashes[: len(last_chars)] + last_chars)
            if length in lengths:
                counts = np.maximum(self._lengths - length + 1, 0)
                yield lengths_to_offsets(counts), hashes[
                    self._room[: len(last_chars)] >= length
                ]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    return values
