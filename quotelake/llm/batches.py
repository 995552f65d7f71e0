"""Utilities for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_SLICE_BYTES = 1 << 21


class WorkerSingleton(Generic[T]):
    """An object that is lazily initialized once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._broadcast = spark.sparkContext.broadcast(
            {"build": cloudpickle.dumps(build)}
        )

    def get(self) -> T:
        state = self._broadcast.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["build"])()
            del state["build"]
        return state["built"]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most `MAX_SLICE_BYTES` of `column`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // MAX_SLICE_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous range, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_ranges(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its range, given contiguous range lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into words, returning per-text offsets and the flattened word array.

    `texts` must not contain nulls.
    """
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return lengths_to_offsets(is_word)[parts.offsets.to_numpy()], parts.values.filter(
        is_word
    )


def sum_by_range(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` within each range. Empty ranges sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def split_ranges(offsets: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `max_size` elements.

    Returns the chunk offsets and the index of each range's first chunk.
    """
    chunk_counts = -(-np.diff(offsets) // max_size)
    first_chunks = lengths_to_offsets(chunk_counts)
    shifts = np.repeat(offsets[:-1] - first_chunks[:-1] * max_size, chunk_counts)
    return (
        np.append(np.arange(len(shifts)) * max_size + shifts, offsets[-1]),
        first_chunks,
    )


def interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays in order, taking `true_values` where `mask` is true, else `false_values`."""
    indices = np.where(mask, mask.cumsum(), len(true_values) + (~mask).cumsum()) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array as a zero-copy view over `data`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
