"""Longest common extension (LCE) queries on a run-length grammar (Jeż; I, 2017).

Recompression builds the grammar by alternating two steps until one symbol remains. Block
compression replaces each maximal run of a symbol with a nonterminal. Pair compression partitions
the alphabet into left and right symbols and replaces each adjacent left-right pair with a
nonterminal. Nonterminals are assigned by exact content, never by hash.

Both steps depend only on adjacent symbols, so equal substrings are parsed identically except at
their boundaries. An LCE query therefore ascends the grammar while the symbols at both positions
match and descends once they differ, taking one step on each of the O(log n) levels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Level(NamedTuple):
    """One grammar level. Symbol i of the parent level expands to the range `bounds[i:i + 2]`."""

    symbols: np.ndarray
    bounds: np.ndarray
    in_blocks: bool


class Grammar(NamedTuple):
    """A run-length grammar, stored as levels from the input sequence up to the start symbol."""

    levels: list[Level]

    def mirrored(self) -> Grammar:
        """Return the grammar of the reversed sequence, for backward LCE queries."""
        return Grammar(
            [
                Level(symbols[::-1], len(symbols) - bounds[::-1], in_blocks)
                for symbols, bounds, in_blocks in self.levels
            ]
        )

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions."""
        positions, stack = np.stack([left, right]), []
        for symbols, bounds, _ in self.levels:
            parents = np.searchsorted(bounds, positions, "right") - 1
            remaining = bounds[parents + 1] - positions
            is_match = symbols[positions[0]] == symbols[positions[1]]
            is_mid_rule = is_match & (positions != bounds[parents]).any(axis=0)
            should_ascend = is_match & (~is_mid_rule | (remaining[0] == remaining[1]))
            stack.append(
                (positions + is_mid_rule * remaining.min(axis=0), should_ascend)
            )
            positions = (parents + is_mid_rule)[:, should_ascend]

        for (symbols, bounds, in_blocks), (match_ends, should_ascend) in zip(
            self.levels[::-1], stack[::-1]
        ):
            starts = bounds[positions]
            match_length = (
                (bounds[positions + 1] - starts).min(axis=0) if in_blocks else 1
            )
            match_ends[:, should_ascend] = (
                starts + (symbols[starts[0]] == symbols[starts[1]]) * match_length
            )
            positions = match_ends
        return positions[0] - left


def recompress(symbols: np.ndarray) -> Grammar:
    """Build the grammar for a sequence of small non-negative integers.

    The first and last symbols must be sentinels that occur nowhere else in the sequence.
    """
    levels, rng = [], np.random.default_rng(0)
    symbols = symbols.astype(np.int32)
    while len(symbols) > 1:
        if in_blocks := len(levels) % 2 == 0:
            merge_with_previous = symbols[1:] == symbols[:-1]
        else:
            is_left = rng.integers(2, size=symbols.max() + 1, dtype=bool)[symbols]
            merge_with_previous = is_left[:-1] & ~is_left[1:]
        bounds = np.flatnonzero(np.concatenate([[True], ~merge_with_previous, [True]]))
        levels.append(Level(symbols, bounds, in_blocks))
        symbols = _assign_rule_ids(levels[-1])
    return Grammar(levels)


def _assign_rule_ids(level: Level) -> np.ndarray:
    """Return the parent level's symbols by dictionary-encoding the rules of `level`.

    A rule is a symbol with its run length, a pair of symbols, or a single symbol.
    """
    starts = level.bounds[:-1]
    lengths = np.diff(level.bounds)
    low_bits = (
        lengths
        if level.in_blocks
        else (lengths - 1) * (level.symbols[starts + lengths - 1] + 1)
    )
    rule_keys = level.symbols[starts].astype(np.int64) << 32 | low_bits
    return pa.array(rule_keys).dictionary_encode().indices.to_numpy()
