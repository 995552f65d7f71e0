"""Column expressions for text and arrays. Each runs in O(n) or O(n log n) in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    md5,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` and its lambdas use it."""
    return transform(array(value), lambda bound: func(bound))[0]


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def digest(*values: Column) -> Column:
    """Return a 128-bit hash of `values`; a 64-bit hash would collide across billions of rows."""
    return unhex(md5(concat_ws(":", *values)))


def row_key() -> Column:
    """Return a surrogate key that distinguishes documents even if ids are null or duplicated."""
    return digest(coalesce(col("doc_id").cast("string"), lit("")), text_or_empty())


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def indices(count: Column) -> Column:
    """Return the array 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def run_lengths(values: Column) -> Column:
    """Return the length of each run of consecutive equal elements.

    `values` must be a column reference or a value bound with `bind_once`.
    """

    def ends_to_lengths(run_ends: Column) -> Column:
        return transform(
            run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(-1))
        )

    positions = indices(size(values))
    return bind_once(
        F.filter(positions, lambda i: ~values[i].eqNullSafe(get(values, i + 1))),
        ends_to_lengths,
    )


def pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    """Pack a hash's top 33 bits and an array position into a long sorted by hash, then position."""
    return hash_part(hash_value).bitwiseOR(position.cast("long"))


def sliding_window_hashes(values: Column, width: int) -> Column:
    """Hash each sliding window of `width` values and pack the hash with its start position."""
    return transform(
        indices(size(values) - (width - 1)),
        lambda start: pack_hash_and_position(
            xxhash64(*window(values, start, width)), start
        ),
    )


def window(values: Column, start: Column, width: int) -> list[Column]:
    return [get(values, start + i if i else start) for i in range(width)]


def hash_part(packed: Column) -> Column:
    return packed.bitwiseAND(lit(~_POSITION_MASK).cast("long"))


def position_part(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK).cast("int")
