"""Order MinHash: fingerprints sensitive to edits and reordering as well as vocabulary changes.

Implements Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance" (2019). The k-mers of a text are numbered by occurrence so that repeats count. Each
signature entry selects the few smallest k-mers under a random permutation, sorts them by text
position, and hashes that tuple. Two texts match on an entry only if they have the same smallest
k-mers in the same order. The implementation uses only built-in column expressions.

The hash range is split into one bin per entry. Each entry probes its own bin first, then the other
bins in an order seeded by the entry's index. A single sort therefore serves all entries, while the
entries still sample different k-mers even for short texts, where most bins are empty.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotelake.functions.arrays import nested_literal, count_less_than
from quotelake.llm.expressions import (
    bind_once,
    hash_part,
    position_part,
    window,
    sliding_window_hashes,
    pack_hash_and_position,
    words,
)
from quotelake.llm.frames import with_barrier_column, unique_column_name

_HEX_DIGITS_PER_ENTRY = 8
_MAX_WORD_CHARS = 32


def with_fingerprint(
    df: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    k: int = 5,
    tuple_size: int = 2,
    entries: int = 64,
) -> DataFrame:
    """Add column `name` with the signature of the full `text`, as eight hex digits per entry.

    A k-mer is `k` consecutive units. Units are words, except that words longer than 32 characters
    (as in scripts without spaces) are split into characters. The text is padded at both ends, so
    every unit appears in `k` k-mers and even the shortest texts have k-mers. Identical texts get
    the same fingerprint, and null, empty and blank texts all share one. All rows and columns are
    preserved, except that an existing `name` column is replaced. Empty input produces an empty
    result. No shuffle is required.
    """
    if k < 2 or tuple_size < 1 or entries < 1:
        raise ValueError("k must be at least 2, tuple_size and entries at least 1")
    padded_col = unique_column_name(df, f"{name}_words")
    kmers_col = unique_column_name(df, f"{name}_kmers")
    padding = array_repeat(lit(""), k - 1)
    units = bind_once(words(coalesce(text, lit(""))), _split_long_words)
    df = with_barrier_column(df, padded_col, concat(padding, units, padding))
    df = with_barrier_column(
        df, kmers_col, sort_array(sliding_window_hashes(F.col(padded_col), k))
    )
    df = with_barrier_column(df, kmers_col, sort_array(_numbered(F.col(kmers_col))))

    def hash_entry(min_positions: Column) -> Column:
        sorted_positions = sort_array(F.slice(min_positions, 1, tuple_size))
        kmer_hashes = transform(
            sorted_positions, lambda pos: xxhash64(*window(F.col(padded_col), pos, k))
        )
        entry_hash = shiftrightunsigned(
            xxhash64(kmer_hashes), 64 - 4 * _HEX_DIGITS_PER_ENTRY
        )
        return lpad(F.hex(entry_hash), _HEX_DIGITS_PER_ENTRY, "0")

    bin_positions = _min_positions_per_bin(F.col(kmers_col), entries, tuple_size)
    entry_positions = bind_once(
        bin_positions, lambda bins: _min_positions_per_entry(bins, entries, tuple_size)
    )
    signature = lower(array_join(transform(entry_positions, hash_entry), ""))
    return with_barrier_column(df, name, signature).drop(padded_col, kmers_col)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching entries (0 to 1), or null if either fingerprint is null."""
    entries = [
        regexp_extract_all(col, lit(f".{{{_HEX_DIGITS_PER_ENTRY}}}"), 0)
        for col in (left, right)
    ]
    return bind_once(
        zip_with(*entries, lambda x, y: x == y),
        lambda matches: when(
            size(matches) > 0, size(F.filter(matches, lambda x: x)) / size(matches)
        ),
    )


def get_bin_order(entry: int, entries: int) -> list[int]:
    """Return the hash bin indices in the order that `entry` probes them."""
    other_bins = (bin_id for bin_id in range(entries) if bin_id != entry)
    return [
        entry,
        *sorted(
            other_bins,
            key=lambda bin_id: hashlib.sha256(b"%d:%d" % (entry, bin_id)).digest(),
        ),
    ]


def _split_long_words(all_words: Column) -> Column:
    def is_long(word: Column) -> Column:
        return (octet_length(word) > _MAX_WORD_CHARS) & (length(word) > _MAX_WORD_CHARS)

    def split_if_long(word: Column) -> Column:
        return when(is_long(word), split(word, "")).otherwise(array(word))

    units = flatten(transform(all_words, split_if_long))
    return when(exists(all_words, is_long), units).otherwise(all_words)


def _numbered(kmers: Column) -> Column:
    """Rehash each duplicate in the sorted `kmers` with its occurrence number."""

    def rehash_duplicate(kmer: Column, index: Column) -> Column:
        occurrence = index - count_less_than(kmers, hash_part(kmer))
        rehashed = pack_hash_and_position(
            xxhash64(hash_part(kmer), occurrence), position_part(kmer)
        )
        return when(
            hash_part(kmer) == hash_part(get(kmers, index - 1)), rehashed
        ).otherwise(kmer)

    return transform(kmers, rehash_duplicate)


def _min_positions_per_bin(sorted_kmers: Column, n_bins: int, count: int) -> Column:
    """Return the positions of up to `count` smallest k-mers in each hash bin."""

    def get_min_positions(ends: Column, end: Column, bin_id: Column) -> Column:
        start = coalesce(get(ends, bin_id - 1), lit(0))
        min_kmers = F.slice(sorted_kmers, start + 1, least(end - start, lit(count)))
        return transform(min_kmers, position_part)

    bin_edges = nested_literal(
        [(i << 64) // n_bins - (1 << 63) for i in range(1, n_bins)], "array<long>"
    )
    bin_ends = array_append(
        transform(bin_edges, lambda edge: count_less_than(sorted_kmers, edge)),
        size(sorted_kmers),
    )
    return bind_once(
        bin_ends,
        lambda ends: transform(
            ends, lambda end, bin_id: get_min_positions(ends, end, bin_id)
        ),
    )


def _min_positions_per_entry(bin_positions: Column, entries: int, count: int) -> Column:
    """For each entry, gather positions from enough bins, in probe order, to reach `count`."""

    def gather_positions(
        own_positions: Column, order: Column, nonempty_bins: Column
    ) -> Column:
        probed_bins = F.slice(array_intersect(order, nonempty_bins), 1, count)
        probed_positions = flatten(
            transform(probed_bins, lambda bin_id: bin_positions[bin_id])
        )
        return when(size(own_positions) == count, own_positions).otherwise(
            probed_positions
        )

    bin_orders = nested_literal(
        [get_bin_order(i, entries) for i in range(entries)], "array<array<int>>"
    )
    nonempty_bins = F.filter(
        bin_orders[0], lambda bin_id: size(bin_positions[bin_id]) > 0
    )
    return bind_once(
        nonempty_bins,
        lambda bins: zip_with(
            bin_positions,
            bin_orders,
            lambda positions, order: gather_positions(positions, order, bins),
        ),
    )
