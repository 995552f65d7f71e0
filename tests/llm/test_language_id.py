import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.language_id import identify_languages, build_language_samples
from quotelake.llm.suffix_automaton import CrossParser
from tests.llm import corpus
from tests.llm.corpus import LANGUAGES, documents, generate_text

# The training set is imbalanced: English has far more examples than the other languages.
EXAMPLES = [
    (doc_id, generate_text(doc_id, 60, lang), lang)
    for lang in LANGUAGES
    for doc_id in range(300 if lang == "en" else 25)
]


@pytest.fixture(scope="module")
def known(spark):
    return build_language_samples(documents(spark, EXAMPLES))


def match_phrases_greedily(text, sample):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@settings(max_examples=300, deadline=None)
@given(
    st.text("abé", max_size=40),
    st.text("abcé", min_size=7, max_size=80),
    st.integers(1, 7),
)
def test_phrase_count_matches_greedy_parse_for_any_chunk_size(sample, text, chunk_size):
    text_bytes = text.encode()[: len(text.encode()) // chunk_size * chunk_size]
    columns = np.frombuffer(text_bytes, np.uint8).reshape(-1, chunk_size).T
    phrase_counts = CrossParser(sample.encode()).count_phrases(
        columns, np.arange(columns.shape[1]) > 0
    )
    assert phrase_counts.sum() == match_phrases_greedily(text_bytes, sample.encode())


def test_long_text_costs_match_brute_force_parse(spark):
    def normalize(text):
        return f" {text.replace('.', '').lower()} "

    samples = {
        lang: normalize(generate_text("known", 600, lang)) for lang in LANGUAGES
    } | {"xx": "a" * 301}
    texts = [
        generate_text("known", 600),
        "a" * 5000,
        *(generate_text("new", 900, lang) for lang in LANGUAGES),
    ]
    actual = identify_languages(
        documents(spark, list(enumerate(texts))), samples
    ).collect()
    for text, row in zip(
        (normalize(raw_text).encode() for raw_text in texts), actual, strict=True
    ):
        (best_cost, lang), (second_cost, _), *_ = sorted(
            (
                match_phrases_greedily(text, sample.encode())
                * np.log2(len(sample.encode()) + 256)
                / len(text),
                lang,
            )
            for lang, sample in samples.items()
        )
        assert row[1:] == (
            lang,
            pytest.approx(1 - best_cost / second_cost),
            pytest.approx(best_cost),
        )


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, known):
    expected = list(LANGUAGES) * 25
    rows = [
        (n, generate_text(f"unseen {n}", 15, lang).upper(), "en")
        for n, lang in enumerate(expected)
    ]
    actual = identify_languages(documents(spark, rows), known).sort("doc_id").collect()
    assert [row.lang_pred for row in actual] == expected
    assert all(0 < row.score < 1 for row in actual)


def test_single_example_is_sampled_beyond_its_prefix(spark):
    text = generate_text("only", 1000)
    assert len(
        build_language_samples(documents(spark, [(1, text)]))["en"]
    ) > 0.85 * len(text)


def test_prediction_uses_full_text(spark, known):
    text = generate_text("start", 2000) + " " + generate_text("rest", 9000, "fr")
    assert (
        identify_languages(documents(spark, [(1, text)]), known).first().lang_pred
        == "fr"
    )


def test_samples_are_bounded_and_ignore_order_ids_duplicates_and_invalid_rows(
    spark, known
):
    invalid_rows = [(1, None, "xx"), (2, "123 ...", "en"), (3, generate_text(3), None)]
    duplicated_rows = [(None, text, lang) for _, text, lang in reversed(EXAMPLES * 2)]
    assert (
        build_language_samples(documents(spark, duplicated_rows + invalid_rows[1:]))
        == known
    )
    capped_samples = build_language_samples(
        documents(spark, EXAMPLES + invalid_rows), sample_chars=2000
    )
    assert (
        set(capped_samples) == set(LANGUAGES)
        and sum(map(len, capped_samples.values())) <= 2000
    )


def test_only_texts_without_letters_are_undetermined(spark, known):
    rows = corpus.edge_case_rows()
    result_df = identify_languages(
        corpus.with_conflicting_columns(documents(spark, rows)), known
    )
    for (doc_id, text, *_), row in zip(rows, result_df.collect(), strict=True):
        has_letter = any(char.isalpha() for char in text or "")
        assert row.doc_id == doc_id and row.lang_pred in (
            LANGUAGES if has_letter else ["und"]
        )
        assert 0 <= row.score <= has_letter


@pytest.mark.parametrize(
    "texts, expected",
    [
        ({"b": "same", "a": "same"}, ("a", 0)),
        ({"a": "alone"}, ("a", 1)),
        ({}, ("und", 0)),
    ],
)
def test_handles_ties_and_fewer_than_two_languages(spark, texts, expected):
    row = identify_languages(documents(spark, [(1, "some text")]), texts).first()
    assert (row.lang_pred, row.score) == expected


def test_empty_input_returns_no_samples_or_predictions(spark, known):
    assert build_language_samples(documents(spark, [])) == {}
    assert identify_languages(documents(spark, []), known).collect() == []
