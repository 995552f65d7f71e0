"""Greedy cross-parsing with the suffix automaton of a reference text.

The automaton accepts exactly the substrings of the reference. Following it until a byte has no
transition finds the longest match, which is one phrase; that byte then starts the next phrase.
"""

from __future__ import annotations

import numpy as np

# Never occurs in UTF-8, so it matches nothing and each padding byte counts as its own phrase.
PADDING_BYTE = 0xFF

# Parses of prose from different start offsets almost always synchronise within this many bytes.
_WARMUP_LENGTH = 96


class CrossParser:
    """The automaton as a transition table of at most `2 * len(reference) + 256` rows of 256 ints.

    Failure transitions are built into the table: they lead to one of its first rows, each of which
    represents a new phrase starting with a given byte. Parsing therefore takes one lookup per byte.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference) - {PADDING_BYTE})
        self.size = len(reference)
        width = len(alphabet) + 1
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(1, width)
        states = _build_suffix_automaton(
            self._symbols[np.frombuffer(reference, np.uint8)].tolist()
        )
        table = np.tile(np.arange(width, dtype=np.int32), (width + len(states), 1))
        for state, transitions in enumerate(states):
            for symbol, target in transitions.items():
                table[width + state, symbol] = width + target
        table[:, 0] = 0
        table[1:width] = table[table[width, 1:]]
        # Represent each state by the offset of its row in the flattened table.
        table *= width
        self._table = table.ravel()
        self._first_rows_end = width * width

    def count_phrases(
        self, columns: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the phrases that start in each column of a byte matrix.

        A column flagged in `is_continuation` starts in the previous column's end state. To parse
        all columns in parallel, that state is predicted from a short warm-up, and mispredicted
        columns are parsed again. The counts therefore match a single sequential pass over the text.
        """
        start_states = np.zeros(columns.shape[1], np.int32)
        start_states[1:] = (
            self._walk(start_states[1:], columns[-_WARMUP_LENGTH:, :-1])[0]
            * is_continuation[1:]
        )
        end_states, phrase_counts = self._walk(start_states, columns)
        table = memoryview(self._table)
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                i < len(start_states)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                state, count = int(end_states[i - 1]), 0
                for symbol in self._symbols[columns[:, i]].tolist():
                    state = table[state + symbol]
                    count += state < self._first_rows_end
                start_states[i], end_states[i], phrase_counts[i] = (
                    end_states[i - 1],
                    state,
                    count,
                )
                i += 1
        return phrase_counts

    def _walk(
        self, states: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(states)
        for row in columns:
            states = self._table.take(states + self._symbols.take(row))
            phrase_counts += states < self._first_rows_end
        return states, phrase_counts


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton online (Blumer et al., 1985). State 0 is the initial state."""
    states: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(transitions: dict[int, int], suffix_link: int, length: int) -> int:
        states.append(transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(states) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in states[state]:
            states[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = states[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(states[target]), suffix_links[target], max_lengths[state] + 1
            )
            while state >= 0 and states[state].get(symbol) == target:
                states[state][symbol] = clone
                state = suffix_links[state]
            suffix_links[target] = suffix_links[last] = clone
    return states
