"""Detect periodic runs of words, such as text generation loops or repeated slogans.

In a run of period q, each word equals the word q positions later, over a span whose minimum length
depends on q. For each q it is therefore enough to test a grid of positions with that stride, which
over all q gives a harmonic sum of about n log n candidates. Two longest-common-extension queries on
the text's grammar (see `recompression`) extend a candidate to its exact boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotelake.llm.batches import (
    lengths_to_offsets,
    positions_in_ranges,
    slice_batches,
    split_words,
)
from quotelake.llm.expressions import doc_id, text_or_empty
from quotelake.llm.recompression import recompress

_OUTPUT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed_text string"
)
_CANDIDATE_BATCH_SIZE = 1 << 18


def find_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_periods: int = 4
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs` and `collapsed_text` for every row.

    A run is a maximal periodic span of at least `min_words` words and at least `min_periods` times
    its smallest period. Each run has a `start` (zero-based word index), `length` and `period`. Runs
    are sorted by start, then period, and may overlap. `collapsed_text` drops the words after the
    first period of each run and joins the rest with single spaces.

    A null or empty text has no words, no runs and an empty `collapsed_text`. Long texts are
    searched in full, using a few hundred bytes of memory per word. Rows with null or duplicate ids
    are preserved. Other columns are ignored, and empty input produces an empty result. No shuffle
    is required.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            offsets, words = split_words(batch["text"])
            word_ids = words.dictionary_encode().indices.to_numpy()
            start, end, period = _detect_runs(word_ids, offsets, min_words, min_periods)
            run_offsets = np.searchsorted(start, offsets)
            start_in_doc = start - np.repeat(offsets[:-1], np.diff(run_offsets))
            runs = pa.StructArray.from_arrays(
                [start_in_doc, end - start, period], ["start", "length", "period"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "runs": pa.ListArray.from_arrays(run_offsets, runs),
                    "collapsed_text": _remove_word_ranges(
                        words, offsets, start + period, end
                    ),
                }
            )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        process_batches, _OUTPUT_SCHEMA
    )


def _detect_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int, min_periods: int
) -> np.ndarray:
    """Return the sorted runs in concatenated texts as three rows: starts, ends and periods."""
    # All texts can share one grammar because unique sentinels stop extensions at text boundaries.
    sentinel_positions = offsets + np.arange(len(offsets))
    symbols = np.insert(word_ids + len(offsets), offsets, np.arange(len(offsets)))
    forward_grammar = recompress(symbols)
    backward_grammar = forward_grammar.mirrored()

    periods_per_text = np.diff(offsets) // min_periods
    periods = positions_in_ranges(periods_per_text) + 1
    text_starts = np.repeat(sentinel_positions[:-1] + 1, periods_per_text)
    strides = np.maximum(min_words, min_periods * periods) - periods
    grid_offsets = lengths_to_offsets(
        (np.repeat(np.diff(offsets), periods_per_text) - periods) // strides
    )

    run_batches = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, grid_offsets[-1], _CANDIDATE_BATCH_SIZE):
        candidates = np.arange(
            batch_start, min(batch_start + _CANDIDATE_BATCH_SIZE, grid_offsets[-1])
        )
        grid_ids = np.searchsorted(grid_offsets, candidates, "right") - 1
        pos = (
            text_starts[grid_ids]
            + (candidates - grid_offsets[grid_ids] + 1) * strides[grid_ids]
            - 1
        )
        is_match = symbols[pos] == symbols[pos + periods[grid_ids]]
        pos = pos[is_match]
        period = periods[grid_ids[is_match]]
        min_extension = strides[grid_ids[is_match]]
        forward_lce = forward_grammar.extensions(pos, pos + period)
        backward_lce = backward_grammar.extensions(
            len(symbols) - pos, len(symbols) - pos - period
        )
        spans = np.stack([pos - backward_lce, pos + period + forward_lce, period])
        run_batches.append(
            _deduplicate_runs(spans[:, backward_lce + forward_lce >= min_extension])
        )
    runs = _deduplicate_runs(np.hstack(run_batches))
    runs[:2] -= np.searchsorted(sentinel_positions, runs[0])
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per (start, end), since its multiples produce the same span."""
    sorted_runs = runs[:, np.lexsort(runs[::-1])]
    return sorted_runs[:, np.diff(sorted_runs[:2], prepend=-1).any(axis=0)]


def _remove_word_ranges(
    words: pa.Array, offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Rebuild each text from its words, excluding those in any [`start`, `end`) range."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(words) + 1) for bounds in (start, end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    remaining_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    return pc.binary_join(remaining_words, " ")
