"""An adaptive context-mixing range coder for one block of token ids.

Ids are mapped to their frequency rank within the block, and each is encoded with probability

    w * [id matches the one last seen after the previous two ids]           order 2
    + (1 - w) * (m * frequency of id after the previous id                  order 1
                 + (1 - m) * frequency of id so far)                        order 0

`m` grows with the number of observations in the order-1 context. `w` is the order-2 hit rate in
similar contexts. The model is learned online during coding and starts from scratch in each block.

A block is split into lanes that advance in lockstep. Each lane has its own coder state and all
lanes share one model, so each step is a few vectorized operations. The little-endian layout is:

    header     "QRC1", number of ids, number of distinct ids, bytes per id, CRC-32 of the ids
    alphabet   the distinct ids, most frequent first
    lanes      the number of 32-bit digits in each lane (16 bits), then the digits, lane by lane
    trailer    CRC-32 of all preceding bytes
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

from quotelake.llm.batches import lengths_to_offsets

MAX_ID = (1 << 22) - 1

_MAGIC = b"QRC1"
_HEADER = "<4sIIII"
_TRAILER_BYTES = 4
_IDS_PER_LANE = 512

# Each lane has a 62-bit range. Below 30 bits, it is renormalized by emitting a 32-bit digit.
_DIGIT_BITS, _LEAST_BITS = 32, 30
_FULL_RANGE = 1 << _DIGIT_BITS + _LEAST_BITS
_FREQUENCY_BITS, _WEIGHT_BITS = 24, 12
# Reserve 1/64 of the minimum range (24 bits) for ids that the order-2 model did not predict.
_MAX_WEIGHT = (1 << _WEIGHT_BITS) * 63 // 64

# Frequent ranks are counted individually. Rarer ranks are bucketed into classes by frequency.
_CLASSES, _SINGLE_RANKS = 256, 192
_ORDER1_CONTEXTS, _ORDER1_PRIOR = 512, 32.0
_ORDER2_SLOTS, _ORDER2_FACTOR = 1 << 18, 162_013
# The context for the order-2 weight packs the prediction's hit streak (2 bits), the lane's recent
# hit history (3 bits) and the prediction's order-1 surprisal (3 bits).
_NUM_CONTEXTS = 256


class CorruptBlock(ValueError):
    """Raised when a block's bytes or its decoded ids fail checksum validation."""


class _ProbabilityModel:
    """Adaptive probability model shared by all lanes.

    The encoder and decoder must make the same alternating calls to `predict` and `learn`.
    """

    def __init__(self, n_ranks: int, n_lanes: int):
        n_shared_classes = _CLASSES - _SINGLE_RANKS
        shared_edges = np.geomspace(
            _SINGLE_RANKS, max(n_ranks, _SINGLE_RANKS), n_shared_classes + 1
        )
        edges = np.minimum(
            np.append(np.arange(_SINGLE_RANKS), shared_edges.round()), n_ranks
        )
        self.first_rank = edges[:-1].astype(np.int64)
        self._members = np.diff(edges).astype(np.int64)
        self.class_of = np.repeat(np.arange(_CLASSES), self._members)
        self._spare = (1 << _FREQUENCY_BITS) - n_ranks - 1
        self._counts = np.zeros((min(n_ranks, _ORDER1_CONTEXTS), _CLASSES))
        self._outcomes = np.ones((_NUM_CONTEXTS, 2), np.int64)
        self._followers = np.zeros(_ORDER2_SLOTS, np.int32)
        self._last = self._before_last = self._recent_hits = np.zeros(n_lanes, np.int64)
        self._new_cells: list[np.ndarray] = []
        self._new_outcomes: list[np.ndarray] = []
        self._steps, self._next_mix = 0, 1
        self._mix()

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lane's order-2 prediction, its weight, and the order-1 row offset.

        The offset locates the lane's context in the flattened `starts` and `widths` tables.
        """
        row_offset = np.minimum(self._last, _ORDER1_CONTEXTS - 1) * _CLASSES
        self._slot = (
            self._before_last * _ORDER2_FACTOR + self._last
        ) & _ORDER2_SLOTS - 1
        entry = self._followers.take(self._slot).astype(np.int64)
        predicted_rank, self._streak = entry >> 2, entry & 3
        surprisal = self._surprise.take(row_offset + self.class_of.take(predicted_rank))
        self._situation = self._streak << 6 | self._recent_hits << 3 | surprisal
        return predicted_rank, self._weights.take(self._situation), row_offset

    def learn(self, rank: np.ndarray, hit: np.ndarray, table_idx: np.ndarray) -> None:
        self._followers[self._slot] = rank << 2 | np.minimum(self._streak + 1, 3) * hit
        self._recent_hits = (self._recent_hits << 1 | hit) & 7
        self._before_last, self._last = self._last, rank
        self._new_cells.append(table_idx[~hit])
        self._new_outcomes.append(self._situation << 1 | hit)
        self._steps += 1
        if self._steps == self._next_mix:
            self._next_mix += min(self._steps, 64)
            for table, pending in (self._counts, self._new_cells), (
                self._outcomes,
                self._new_outcomes,
            ):
                table += np.bincount(
                    np.concatenate(pending), minlength=table.size
                ).reshape(table.shape)
                pending.clear()
            self._mix()

    def _mix(self) -> None:
        order0 = self._counts.sum(axis=0) + (self._members > 0)
        mixed = self._counts + order0 * (_ORDER1_PRIOR / order0.sum())
        mixed *= self._spare / (self._counts.sum(axis=1, keepdims=True) + _ORDER1_PRIOR)
        widths = (mixed / np.maximum(self._members, 1)).astype(np.int32) + 1
        class_widths = widths * self._members.astype(np.int32)
        self.widths = widths.ravel()
        self.starts = (
            class_widths.cumsum(axis=1, dtype=np.int32) - class_widths
        ).ravel()
        surprisal_bits = _FREQUENCY_BITS - np.frexp(self.widths.astype(np.float32))[1]
        self._surprise = np.minimum(surprisal_bits, 7).astype(np.int8)
        weights = (self._outcomes[:, 1] << _WEIGHT_BITS) // self._outcomes.sum(axis=1)
        self._weights = weights.clip(1, _MAX_WEIGHT)


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of token ids, each in [0, `MAX_ID`], as a block."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"a block holds one or more ids from 0 to {MAX_ID}")
    ids = np.ascontiguousarray(ids, "<u4")
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_rank = np.zeros(len(counts), np.int32)
    id_to_rank[alphabet] = np.arange(len(alphabet))
    ranks = np.zeros(_lane_shape(len(ids)), np.int32)
    ranks.ravel()[: len(ids)] = id_to_rank[ids]
    lengths, digits = _encode_lanes(ranks, len(alphabet))
    bytes_per_id = 2 if len(counts) <= 1 << 16 else 4
    body = b"".join(
        [
            struct.pack(
                _HEADER, _MAGIC, len(ids), len(alphabet), bytes_per_id, zlib.crc32(ids)
            ),
            alphabet.astype(f"<u{bytes_per_id}"),
            lengths.astype("<u2"),
            digits.astype("<u4"),
        ]
    )
    return body + _crc32_trailer(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian 32-bit ids. Raises `CorruptBlock` if it is corrupted."""
    body = block[:-_TRAILER_BYTES]
    trailer = block[-_TRAILER_BYTES:]
    if not body.startswith(_MAGIC) or trailer != _crc32_trailer(body):
        raise CorruptBlock("the bytes of a token block do not match their checksum")
    _, n_ids, alphabet_size, bytes_per_id, checksum = struct.unpack_from(_HEADER, body)
    payload = memoryview(body)[struct.calcsize(_HEADER) :]
    n_lanes, n_steps = _lane_shape(n_ids)
    alphabet = np.frombuffer(payload, f"<u{bytes_per_id}", alphabet_size)
    lengths = np.frombuffer(payload, "<u2", n_lanes, alphabet.nbytes)
    digits = np.frombuffer(payload, "<u4", offset=alphabet.nbytes + lengths.nbytes)
    ranks = _decode_lanes(lengths, digits.astype(np.int64), n_steps, alphabet_size)
    ids = alphabet.astype("<u4")[ranks.ravel()[:n_ids]]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock("the ids of a token block do not match their checksum")
    return ids


def _crc32_trailer(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane."""
    n_steps = min(_IDS_PER_LANE, 2 * math.isqrt(n_ids))
    return -(-n_ids // n_steps), n_steps


def _encode_lanes(
    ranks: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    n_lanes, n_steps = ranks.shape
    model = _ProbabilityModel(alphabet_size, n_lanes)
    low, range_size = np.zeros(n_lanes, np.int64), np.full(n_lanes, _FULL_RANGE)
    digits = np.zeros((n_steps + 2, n_lanes), np.int64)
    lengths = np.zeros(n_lanes, np.int64)

    def emit_digit(lanes: np.ndarray) -> None:
        value, position = low[lanes], lengths[lanes]
        digits[position, lanes] = value >> _LEAST_BITS
        low[lanes] = (value & (1 << _LEAST_BITS) - 1) << _DIGIT_BITS
        lengths[lanes] = position + 1

    for column in np.ascontiguousarray(ranks.T):
        rank = column.astype(np.int64)
        predicted_rank, weight, row_offset = model.predict()
        hit = rank == predicted_rank
        rank_class = model.class_of.take(rank)
        table_idx = row_offset + rank_class
        width = model.widths.take(table_idx)
        start = model.starts.take(table_idx) + width * (
            rank - model.first_rank.take(rank_class)
        )
        hit_range = (range_size >> _WEIGHT_BITS) * weight
        scale = range_size - hit_range >> _FREQUENCY_BITS
        low += (hit_range + scale * start) * ~hit
        range_size = np.where(hit, hit_range, scale * width)
        renorm_lanes = np.flatnonzero(range_size < 1 << _LEAST_BITS)
        emit_digit(renorm_lanes)
        range_size[renorm_lanes] <<= _DIGIT_BITS
        model.learn(rank, hit, table_idx)
    for _ in range(2):
        emit_digit(np.arange(n_lanes))

    lane_digits = digits[: lengths.max()].T
    stream = lane_digits[np.arange(lane_digits.shape[1]) < lengths[:, None]]
    # Propagate carries into the preceding digit. A carry never crosses a lane boundary.
    while (carries := stream >> _DIGIT_BITS).any():
        stream -= carries << _DIGIT_BITS
        stream[:-1] += carries[1:]
    return lengths, stream


def _decode_lanes(
    lengths: np.ndarray, digits: np.ndarray, n_steps: int, alphabet_size: int
) -> np.ndarray:
    model = _ProbabilityModel(alphabet_size, len(lengths))
    # The 62-bit window ends two bits before a digit boundary, so each refill spans two digits.
    bit_offset = _DIGIT_BITS - _LEAST_BITS
    windows = digits[:-1] << _LEAST_BITS | digits[1:] >> bit_offset
    cursor = lengths_to_offsets(lengths)[:-1]
    code = windows[cursor]
    range_size = np.full(len(lengths), _FULL_RANGE)
    ranks = np.empty((n_steps, len(lengths)), np.int32)
    for step in range(n_steps):
        predicted_rank, weight, table_idx = model.predict()
        hit_range = (range_size >> _WEIGHT_BITS) * weight
        scale = range_size - hit_range >> _FREQUENCY_BITS
        hit = code < hit_range
        target = (np.maximum(code - hit_range, 0) // scale).astype(np.int32)
        stride = _CLASSES
        while stride := stride // 2:
            table_idx += (model.starts[stride:].take(table_idx) <= target) * stride
        width = model.widths.take(table_idx)
        rank_offset, remainder = np.divmod(target - model.starts.take(table_idx), width)
        rank = np.where(
            hit,
            predicted_rank,
            model.first_rank.take(table_idx & _CLASSES - 1) + rank_offset,
        )
        code -= (hit_range + scale * (target - remainder)) * ~hit
        range_size = np.where(hit, hit_range, scale * width)
        renorm_lanes = np.flatnonzero(range_size < 1 << _LEAST_BITS)
        cursor[renorm_lanes] += 1
        next_bits = windows[cursor[renorm_lanes]] & (1 << _DIGIT_BITS) - 1
        code[renorm_lanes] = code[renorm_lanes] << _DIGIT_BITS | next_bits
        range_size[renorm_lanes] <<= _DIGIT_BITS
        model.learn(rank, hit, table_idx)
        ranks[step] = rank
    return ranks.T
