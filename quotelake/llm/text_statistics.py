"""Exact word, symbol and repetition counts, computed with built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_union,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from quotelake.llm.expressions import (
    bind_once,
    has_word,
    hash_part,
    indices,
    position_part,
    window,
    sliding_window_hashes,
    words,
)
from quotelake.llm.frames import with_barrier_column

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3


def with_text_statistics(df: DataFrame) -> DataFrame:
    """Add a `words` column and the following counts to `df`, whose `text` must not be null:

    * `n_words` and `word_chars`: the words, and the code points they contain
    * `n_symbols`: characters in `#*$%&|<>`
    * `n_dup_lines`: lines that contain a word and duplicate an earlier line
    * `n_repeat_words`: words covered by three-word windows that occur more than once
    """
    df = with_barrier_column(df, "words", words(col("text")))
    df = with_barrier_column(
        df, "windows", sort_array(sliding_window_hashes(col("words"), _WINDOW_WORDS))
    )
    lines = F.filter(split("text", "\n"), has_word)
    counts = (
        size("words"),
        length(concat_ws("", "words")),
        regexp_count("text", lit(r"[#*$%&|<>]")),
        bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        bind_once(
            _repeated_window_starts(col("words"), col("windows")), _count_covered_words
        ),
    )
    stats_df = df.withColumns(
        {name: count.cast("long") for name, count in zip(STATISTICS, counts)}
    )
    return stats_df.drop("windows")


def _repeated_window_starts(all_words: Column, hashes: Column) -> Column:
    """Return the start positions of repeated windows.

    Candidates are found from the sorted hashes, then compared by text to rule out hash collisions.
    """

    def to_candidate(packed: Column) -> Column:
        position = position_part(packed)
        window_text = concat_ws(" ", *window(all_words, position, _WINDOW_WORDS))
        return struct(window_text.alias("spelling"), position.alias("at"))

    candidates = sort_array(
        transform(_filter_duplicates(hashes, hash_part), to_candidate)
    )
    repeated = bind_once(
        candidates,
        lambda arr: _filter_duplicates(arr, lambda candidate: candidate["spelling"]),
    )
    return sort_array(repeated["at"])


def _filter_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements whose `key` occurs more than once. The array must be sorted by `key`."""
    match_indices = F.filter(
        indices(size(sorted_values) - 1),
        lambda i: key(sorted_values[i]) == key(sorted_values[i + 1]),
    )
    duplicate_indices = bind_once(
        match_indices, lambda arr: array_union(arr, transform(arr, lambda i: i + 1))
    )
    return transform(duplicate_indices, lambda i: sorted_values[i])


def _count_covered_words(starts: Column) -> Column:
    window_size = lit(_WINDOW_WORDS)
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), window_size)
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
