import itertools
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from quotelake.llm.packing import (
    DocumentPiece,
    assemble_sequences,
    pack_best_fit,
    merge_underfilled_windows,
    pack_documents,
)
from tests.llm import corpus
from tests.llm.corpus import (
    BYTE_BPE,
    documents,
    to_sorted_tuples,
    reference_token_ids,
    generate_text,
)


def make_pieces(lengths):
    return [
        DocumentPiece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def get_window_layout(windows):
    return [
        [(piece.doc_id, piece.length) for piece in window.pieces] for window in windows
    ]


def test_uses_best_fit_window_and_evicts_fullest_when_none_fits():
    windows = pack_best_fit(
        make_pieces([5, 7, 2, 6, 4]), capacity=10, open_windows=2, max_padding=1
    )
    assert get_window_layout(windows) == [[(1, 7), (2, 2)], [(3, 6), (4, 4)], [(0, 5)]]


def test_fills_underfilled_window_before_eviction_and_breaks_ties_by_oldest():
    windows = pack_best_fit(
        make_pieces([6, 6, 7]), capacity=10, open_windows=2, max_padding=1
    )
    assert get_window_layout(windows) == [[(0, 6), (2, 4)], [(1, 6), (2, 3)]]


def test_streams_windows_from_unbounded_input():
    infinite_pieces = itertools.cycle(make_pieces([6]))
    assert (
        len(list(itertools.islice(pack_best_fit(infinite_pieces, 10, 3, 4), 100)))
        == 100
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 6), st.integers(0, 5))
def test_packs_each_token_once_with_at_most_one_underfilled_window(
    lengths, max_open, max_padding
):
    windows = list(
        merge_underfilled_windows(
            pack_best_fit(make_pieces(lengths), 20, max_open, max_padding), max_padding
        )
    )
    pieces = [piece for window in windows for piece in window.pieces]
    positions = sorted(
        (piece.doc_id, piece.start + n) for piece in pieces for n in range(piece.length)
    )
    assert positions == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]
    assert all(piece.length for piece in pieces)
    assert all(
        0 <= 20 - sum(piece.length for piece in window.pieces) == window.free < 20
        for window in windows
    )
    assert sum(window.free > max_padding for window in windows) <= 1


def reference_best_fit(lengths, capacity, max_open, max_padding):
    """Return windows as lists of (doc_id, length). Open windows are ordered by last update."""
    closed_windows, open_windows = [], []

    def free_space(window):
        return capacity - sum(length for _, length in window)

    for doc_id, length in enumerate(lengths):
        if (
            len(open_windows) == max_open
            and max(map(free_space, open_windows)) < length < capacity
        ):
            open_windows.remove(fullest := min(open_windows, key=free_space))
            if (remaining := free_space(fullest)) > max_padding:
                fullest, length = [*fullest, (doc_id, remaining)], length - remaining
            closed_windows.append(fullest)
        if best := min(
            (window for window in open_windows if free_space(window) >= length),
            key=free_space,
            default=[],
        ):
            open_windows.remove(best)
        (open_windows if free_space(best) > length else closed_windows).append(
            [*best, (doc_id, length)]
        )
    return closed_windows + sorted(open_windows, key=free_space)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 6), st.integers(0, 5))
def test_window_layout_matches_reference(lengths, max_open, max_padding):
    windows = pack_best_fit(make_pieces(lengths), 20, max_open, max_padding)
    assert get_window_layout(windows) == reference_best_fit(
        lengths, 20, max_open, max_padding
    )


def test_edge_case_rows_are_packed_losslessly_without_gaps(spark):
    rows = corpus.edge_case_rows() + [
        (100 + n, generate_text(n, 5 + 7 * n)) for n in range(80)
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(docs, BYTE_BPE, end_id=0, capacity=256, open_windows=4)
    pieces = packed_df.sort("sequence_id", "offset").collect()

    tokenized = [(doc_id, [*reference_token_ids(text), 0]) for doc_id, text, *_ in rows]
    assert to_sorted_tuples(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == to_sorted_tuples(
        (doc_id, len(ids), *pair)
        for doc_id, ids in tokenized
        for pair in enumerate(ids)
    )

    sequences = defaultdict(bytes)
    for piece in pieces:
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids),
        )
        sequences[piece.sequence_id] += piece.ids
    sizes = sorted(len(ids) // 4 for ids in sequences.values())
    assert sizes[1] >= 256 - 8 and sizes[-1] == 256
    for row in assemble_sequences(packed_df, pad_id=0, capacity=256).collect():
        assert row.ids[: 4 * row.n_tokens] == sequences.pop(row.sequence_id)
    assert not sequences


def test_layout_is_stable_after_losing_all_shuffle_output(spark):
    docs = documents(spark, [(n, generate_text(n, 5 + n)) for n in range(60)])
    nondeterministic_df = docs.repartition(
        5, expr("java_method('java.lang.System', 'nanoTime')")
    )
    packed_df = pack_documents(
        nondeterministic_df, BYTE_BPE, end_id=0, capacity=128, open_windows=4
    )
    before = to_sorted_tuples(packed_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_sorted_tuples(packed_df.select("*").collect()) == before


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def pack_and_assemble(text):
        pieces_df = pack_documents(
            documents(spark, [(1, text)]), BYTE_BPE, end_id=0, capacity=16
        )
        ids = assemble_sequences(pieces_df, pad_id=9, capacity=16).first().ids
        return np.frombuffer(ids, "<u4").tolist()

    assert (
        pack_and_assemble("one two") == [*reference_token_ids("one two"), 0] + [9] * 13
    )
    assert pack_and_assemble("one two three") == [
        *reference_token_ids("one two three"),
        0,
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), BYTE_BPE, end_id=0).collect() == []
