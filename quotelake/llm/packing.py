"""Bounded-space online bin packing of tokenized documents into training sequences.

Each partition streams its documents through a fixed number of open windows, placing each piece in
the best-fitting window. If none has room, the fullest window is emitted to free a slot. Windows
still open at the end are merged across partitions; no other data is shuffled.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)

from quotelake.llm.batches import slice_batches
from quotelake.llm.expressions import doc_id, text_or_empty
from quotelake.llm.tokenizing import create_worker_encoders
from quotelake.llm.vocabularies import ID_BYTES
from quotelake.session import checkpointed

MERGED_PARTITIONS = 64

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary", "is_open boolean"]
)
_PIECE_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _NUMERIC_COLUMNS),
        ("ids", pa.binary()),
        ("is_open", pa.bool_()),
    ]
)
# A sequence id holds the partition id in its high bits and a serial number in this many low bits.
_SERIAL_BITS = 32
_WINDOWS_PER_BATCH = 512

_get_free_space = attrgetter("free")


class DocumentPiece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> DocumentPiece:
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return DocumentPiece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class PackingWindow:
    """A training sequence that is being filled with document pieces."""

    sequence_id: int
    free: int
    pieces: list[DocumentPiece] = field(default_factory=list)

    def fill(self, piece: DocumentPiece) -> DocumentPiece:
        """Append as much of `piece` as fits and return the remainder."""
        n_tokens = min(self.free, piece.length)
        self.pieces.append(piece.part(0, n_tokens))
        self.free -= n_tokens
        return piece.part(n_tokens, piece.length)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    open_windows: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with each token in exactly one.

    The columns are `doc_id`, `start` (in the document), `length`, `doc_tokens`, `sequence_id`,
    `offset` (in the sequence, without gaps) and `ids` (32-bit, little-endian). A document is split
    every `capacity` tokens, and otherwise only to fill a window that would need more than
    `max_padding` padding tokens. At most one sequence per `MERGED_PARTITIONS` partitions exceeds
    that limit. Sequence ids are unique but not consecutive, and the layout depends on the input
    partitioning.

    A null or empty text is encoded as just `end_id`, and a long text spans multiple sequences.
    Every row is packed, including those with null or duplicate ids. Ties go to the least recently
    updated window. Other columns are ignored, and empty input produces no pieces.
    """
    if not (open_windows > 0 and 0 <= max_padding < capacity):
        raise ValueError(
            "packing needs an open window, and a capacity above max_padding"
        )
    encoders = create_worker_encoders(docs.sparkSession, tokenizer_file)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentPiece]:
        for batch in slice_batches(batches):
            offsets, ids = encoders.get().encode(batch["text"], end_id)
            doc_bounds = itertools.pairwise(offsets.tolist())
            for document_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), doc_bounds
            ):
                for start in range(doc_start, doc_end, capacity):
                    piece_ids = ids[start : min(start + capacity, doc_end)].tobytes()
                    yield DocumentPiece(
                        document_id, start - doc_start, doc_end - doc_start, piece_ids
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _SERIAL_BITS
        windows = pack_best_fit(
            iter_pieces(batches), capacity, open_windows, max_padding, first_id
        )
        while window_batch := list(itertools.islice(windows, _WINDOWS_PER_BATCH)):
            yield _windows_to_batch(window_batch, max_padding)

    def merge_group(table: pa.Table) -> pa.Table:
        windows = merge_underfilled_windows(
            _rows_to_windows(table, capacity), max_padding
        )
        return pa.table(_windows_to_batch(windows, max_padding))

    texts_df = docs.select(doc_id(), text_or_empty().alias("text"))
    # Checkpoint so that both branches of the union see the same windows even after executor loss.
    packed_df = checkpointed(texts_df.mapInArrow(pack_partition, _PIECE_SCHEMA))
    group_key = floor(shiftright("sequence_id", _SERIAL_BITS) / MERGED_PARTITIONS)
    open_groups = (
        packed_df.filter("is_open").withColumn("group", group_key).groupBy("group")
    )
    return (
        packed_df.filter("NOT is_open")
        .union(open_groups.applyInArrow(merge_group, _PIECE_SCHEMA))
        .drop("is_open")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `sequence_id`, `n_tokens` and `ids`.

    `ids` is padded to `capacity` unless `n_tokens` is a power of two.

    `pieces` must be the output of `pack_documents`, without duplicates. `doc_id` (null or not) and
    other columns are ignored. No group exceeds one sequence in size, and empty input produces no
    sequences.
    """
    sorted_piece_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_piece_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_ids = rpad(
        "ids", capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences_df.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def pack_best_fit(
    pieces: Iterable[DocumentPiece],
    capacity: int,
    open_windows: int,
    max_padding: int,
    first_id: int = 0,
) -> Iterator[PackingWindow]:
    """Pack pieces of at most `capacity` tokens; yield windows as they close, then any left open."""
    sequence_ids = itertools.count(first_id)
    windows: list[PackingWindow] = []
    for piece in pieces:
        if len(windows) == open_windows and windows[-1].free < piece.length < capacity:
            fullest = windows.pop(0)
            if fullest.free > max_padding:
                piece = fullest.fill(piece)
            yield fullest
        best_index = bisect_left(windows, piece.length, key=_get_free_space)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else PackingWindow(next(sequence_ids), capacity)
        )
        window.fill(piece)
        if window.free:
            insort(windows, window, key=_get_free_space)
        else:
            yield window
    yield from windows


def merge_underfilled_windows(
    windows: Iterable[PackingWindow], max_padding: int
) -> Iterator[PackingWindow]:
    """Fill the fullest windows from the emptiest until at most one exceeds `max_padding`."""
    pending = deque(sorted(windows, key=attrgetter("free", "sequence_id")))
    while pending:
        window = pending.popleft()
        while pending and window.free > max_padding:
            donor = pending[-1]
            piece = donor.pieces.pop()
            donor.free += piece.length
            if (remainder := window.fill(piece)).length:
                donor.fill(remainder)
            elif not donor.pieces:
                pending.pop()
        yield window


def _windows_to_batch(
    windows: Iterable[PackingWindow], max_padding: int
) -> pa.RecordBatch:
    rows = []
    for window in windows:
        offset, is_open = 0, window.free > max_padding
        for piece in window.pieces:
            position = (window.sequence_id, offset)
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    *position,
                    piece.ids,
                    is_open,
                )
            )
            offset += piece.length
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_PIECE_ARROW_SCHEMA
    )


def _rows_to_windows(table: pa.Table, capacity: int) -> Iterable[PackingWindow]:
    windows: dict[int, PackingWindow] = {}
    for row in table.sort_by("offset").to_pylist():
        window = windows.setdefault(
            row["sequence_id"], PackingWindow(row["sequence_id"], capacity)
        )
        window.fill(DocumentPiece(*(row[name] for name in DocumentPiece._fields)))
    return windows.values()
