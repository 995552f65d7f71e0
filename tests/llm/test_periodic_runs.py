import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.periodic_runs import find_periodic_runs
from quotelake.llm.recompression import recompress
from tests.llm import corpus
from tests.llm.corpus import documents, split_words


def reference_periodic_runs(words, min_words=6, min_periods=4):
    """Return the runs and the collapsed text by brute force, comparing the text with its shifts."""
    vocab = {}
    ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    runs = []
    for period in range(1, len(ids) // min_periods + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts, ends = edges[::2], edges[1::2] + period
        long_enough = ends - starts >= max(min_words, min_periods * period)
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            span = words[start:end]
            if all(span[shift:] != span[:-shift] for shift in range(1, period)):
                runs.append((start, end - start, period))
    dropped_positions = {
        start + n for start, length, period in runs for n in range(period, length)
    }
    return sorted(runs), " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )


def collect_periodic_runs(spark, rows, **kwargs):
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    results = find_periodic_runs(docs, **kwargs).collect()
    return [
        (*row[:2], [tuple(run) for run in row.runs], row.collapsed_text)
        for row in results
    ]


def generate_repetitive_texts():
    rng, fibonacci = random.Random(1), ["a", "a b"]
    for _ in range(12):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")

    def generate_nested_repeats(depth):
        if not depth:
            return rng.choices("abc", k=rng.randint(1, 3))
        return generate_nested_repeats(depth - 1) * rng.randint(
            1, 6
        ) + generate_nested_repeats(depth - 1)

    return [
        fibonacci[-1],
        *(" ".join(generate_nested_repeats(n % 4)) for n in range(200)),
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(2, 4), max_size=5), st.integers(1, 6)),
        max_size=5,
    )
)
def test_grammar_returns_longest_common_extension_for_all_position_pairs(repeats):
    symbols = np.array(
        [0, *(symbol for pattern, count in repeats for symbol in pattern * count), 1]
    )
    left, right = np.nonzero(~np.eye(len(symbols), dtype=bool))
    grammar = recompress(symbols)
    for text_grammar, text in (grammar, symbols), (grammar.mirrored(), symbols[::-1]):
        expected = [
            next(n for n in range(len(text)) if text[i + n] != text[j + n])
            for i, j in zip(left, right)
        ]
        assert text_grammar.extensions(left, right).tolist() == expected


def test_grammar_depth_and_size_are_bounded_for_long_sequence():
    symbols = np.concatenate(
        [[0], np.random.default_rng(1).integers(2, 50, 100_000), [1]]
    )
    levels = recompress(symbols).levels
    assert len(levels) < 140 and sum(len(level.symbols) for level in levels) < 10 * len(
        symbols
    )


def test_runs_are_maximal_use_smallest_period_and_may_overlap(spark):
    texts = [
        "x a b a b\na b a b a y",
        "a a a a a",
        "a b a b a b a",
        "b a b a b a b a a a a a a",
    ]
    assert collect_periodic_runs(spark, list(enumerate(texts))) == [
        (0, 11, [(1, 9, 2)], "x a b y"),
        (1, 5, [], texts[1]),
        (2, 7, [], texts[2]),
        (3, 13, [(0, 8, 2), (7, 6, 1)], "b a"),
    ]


def test_runs_do_not_cross_document_boundaries(spark):
    assert (
        collect_periodic_runs(spark, [(1, "a a a a")] * 30)
        == [(1, 4, [], "a a a a")] * 30
    )


@pytest.mark.parametrize("parameters", [{}, {"min_words": 2, "min_periods": 2}])
def test_edge_case_runs_match_reference(spark, parameters):
    rows = corpus.edge_case_rows() + list(enumerate(generate_repetitive_texts()))
    assert collect_periodic_runs(spark, rows, **parameters) == [
        (
            doc_id,
            len(split_words(text)),
            *reference_periodic_runs(split_words(text), **parameters),
        )
        for doc_id, text, *_ in rows
    ]


def test_heavily_repeated_word_is_single_run(spark):
    rows = [(1, "oh " + "la " * 200_000)]
    assert collect_periodic_runs(spark, rows) == [
        (1, 200_001, [(1, 200_000, 1)], "oh la")
    ]


def test_empty_input_has_no_runs_and_plan_has_no_shuffle(spark):
    result_df = find_periodic_runs(documents(spark, []))
    assert result_df.collect() == [] and "Exchange" not in corpus.get_physical_plan(
        result_df
    )
    assert collect_periodic_runs(spark, [(1, None)]) == [(1, 0, [], "")]
