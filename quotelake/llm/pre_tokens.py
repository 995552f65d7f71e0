"""Split text into pre-tokens: spans that a tokenizer encodes independently of their neighbours.

A small set of distinct pre-tokens covers most of a corpus, so their token ids can be cached instead
of recomputed. Texts are split only where the tokenizer's own pattern is guaranteed to split.
Ambiguous boundaries are left for the tokenizer to handle.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotelake.llm.batches import from_buffers, lengths_to_offsets, to_buffers

KEY_BYTES = 24

# With these tokenizer steps, whitespace or punctuation that follows a letter starts a pre-token.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Placeholder for the last UTF-8 byte of a character in U+00C0..U+07FF, which has no whitespace.
_TWO_BYTE_END = 0xFF
_WORD_ENDS = [*range(0x21, 0x7F), _TWO_BYTE_END]
_HASH_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: text `i` is `distinct[codes[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class PreTokenSplitter:
    """Splits texts between adjacent bytes `a` and `b` wherever `cuts[a, b]` is true.

    If `leading_space` is set, a space is prepended to every non-empty text before splitting.
    """

    def __init__(self, cuts: np.ndarray, leading_space: bool = False):
        self._cut_between = cuts.ravel()
        self._leading_space = leading_space

    def split(self, texts: pa.Array) -> PreTokens:
        offsets, data = to_buffers(texts)
        if self._leading_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        byte_pairs = data[:-1].astype(np.uint16)
        byte_pairs[1:][(data[:-2] >= 0xC3) & (data[:-2] < 0xE0)] = _TWO_BYTE_END
        byte_pairs <<= 8
        byte_pairs |= data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cut_between[byte_pairs]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_buffers(boundaries, data).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            boundaries.searchsorted(offsets),
        )


def build_word_splitter(definition: dict) -> PreTokenSplitter:
    """Build a splitter from a tokenizer's JSON definition; unsupported types get no splits."""
    cuts = np.zeros((256, 256), bool)
    if _splits_on_word_boundaries(definition):
        cuts[np.ix_(_WORD_ENDS, list(b" \t\r\n"))] = True
        letters = string.ascii_letters.encode()
        punctuation = string.punctuation.encode()
        cuts[np.ix_(list(letters), list(punctuation))] = True
        for token in definition["added_tokens"]:
            token_bytes = list(token["content"].encode())
            cuts[token_bytes[:-1], token_bytes[1:]] = False
    return PreTokenSplitter(cuts)


def build_space_splitter(split_on_words: bool) -> PreTokenSplitter:
    """Build a splitter that emits space-prefixed words if `split_on_words`, else whole texts."""
    cuts = np.zeros((256, 256), bool)
    cuts[_WORD_ENDS, ord(" ")] = split_on_words
    return PreTokenSplitter(cuts, leading_space=True)


class PreTokenIndex:
    """An open-addressing hash table that maps pre-tokens to indices in insertion order.

    Keys contain the pre-token's raw bytes (see `build_index_keys`), so hash collisions cannot cause
    false hits.
    """

    def __init__(self, capacity: int):
        self._bits = (2 * max(capacity, 1) - 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self._keys = np.zeros((max(capacity, 1), KEY_BYTES // 8), np.uint64)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        result = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            indices = self._slots[slots]
            key_diff = self._keys.take(indices, axis=0) ^ keys.take(pending, axis=0)
            is_collision = (indices >= 0) & (
                key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2] != 0
            )
            result[pending] = indices
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)
        return result

    def add(self, keys: np.ndarray) -> None:
        """Insert `keys`, which must be distinct and not already in the table."""
        indices = np.arange(self.size, self.size + len(keys))
        slots = self._home(keys)
        self._keys[indices] = keys
        self.size += len(keys)
        while len(indices):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = indices[is_free]
            is_collision = self._slots[slots] != indices
            indices = indices[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys @ _HASH_FACTORS
        return ((hashes ^ hashes >> 32) * _HASH_FACTORS[0] >> 64 - self._bits).astype(
            np.int64
        )


def build_index_keys(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return keys (padded bytes plus length) and a mask of pre-tokens short enough to index."""
    offsets, data = to_buffers(pre_tokens)
    lengths = np.minimum(np.diff(offsets), KEY_BYTES)
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, KEY_BYTES)[offsets[:-1]]
    keys *= np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < KEY_BYTES


def is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer passes alphabetic words to its model with bytes unchanged."""
    return (
        _splits_on_word_boundaries(definition)
        and definition["pre_tokenizer"]["type"] == "ByteLevel"
        and not definition["normalizer"]
        and all(
            set(token["content"]) & set(string.punctuation)
            for token in definition["added_tokens"]
        )
    )


def _splits_on_word_boundaries(definition: dict) -> bool:
    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            definition[component].get(steps_key, [definition[component]])
            if definition[component]
            else []
        )

    def is_plain_token(token: dict) -> bool:
        options = ("single_word", "lstrip", "rstrip", "normalized")
        return token["content"].isascii() and not any(
            token[option] for option in options
        )

    split_steps = [
        step
        for step in get_steps("pre_tokenizer", "pretokenizers")
        if step["type"] != "ByteLevel"
        or step["add_prefix_space"]
        or step.get("use_regex", True)
    ]
    step_configs = [
        (step["type"], step.get("add_prefix_space")) for step in split_steps
    ]
    return (
        (split_steps == [_WORD_SPLIT] or step_configs == [("ByteLevel", False)])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(is_plain_token(token) for token in definition["added_tokens"])
    )
