import math
import random
import unicodedata
from collections import Counter

import pytest

from quotelake.llm.quality import (
    MAX_LANGUAGES,
    assess_quality,
    filter_by_quality,
    build_language_references,
)
from tests.llm import corpus
from tests.llm.corpus import LANGUAGES, documents, generate_text, split_words

CLEAN_ROWS = [
    (n, generate_text(n, 50 + 10 * n, lang), lang)
    for lang in LANGUAGES
    for n in range(30)
]
# Deliberately corrupted texts that still pass every base rule.
LOW_QUALITY_TEXTS = {
    "shouting": generate_text(1, 200).upper().replace(" ", "!! "),
    "symbols": generate_text(2, 200).replace(" ", "### "),
    "table": generate_text(3, 200).replace(" ", " | "),
    "figures": " ".join(str(number * 7919) for number in range(200)),
    "keywords": " ".join(
        word for word in generate_text(4, 600).split() if len(word) > 4
    ),
}


@pytest.fixture(scope="module")
def references(spark):
    unusable_rows = [(None, None, None), (1, "", "en"), (2, "too few words", "xx")]
    low_quality_rows = list(enumerate(LOW_QUALITY_TEXTS.values()))
    return build_language_references(
        documents(spark, CLEAN_ROWS + low_quality_rows + unusable_rows), common_words=10
    )


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        repeated_words,
        len(words) < 50 or 100 * repeated_words > 50 * len(words),
    )


def distance(counts, shares):
    observed = [count / sum(counts) for count in counts]
    pairs = [*zip(observed, shares, strict=True), *zip(shares, observed)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def test_counts_match_brute_force(spark, references):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab# \n\t", k=rng.randrange(300))) for _ in range(150)
    ]
    unique = [f"w{number}" for number in range(50)]
    boundary_cases = [
        unique[:49],
        unique,
        unique[:15] + unique[:45],
        unique[:15] + unique[:44],
    ]
    rows = corpus.edge_case_rows() + list(
        enumerate([*random_texts, *map(" ".join, boundary_cases)])
    )
    result = assess_quality(
        corpus.with_conflicting_columns(documents(spark, rows)), references
    )
    actual = result.collect()
    assert [row[:7] for row in actual] == [
        (row[0], *reference_counts(row[1])) for row in rows
    ]
    assert [row.base_failed for row in actual[-4:]] == [True, False, False, True]
    assert all(row.kept is False for row in actual if row.base_failed)
    assert not corpus.uses_python_udf(
        result
    ) and "Exchange" not in corpus.get_physical_plan(result)


def character_class(char):
    category = unicodedata.category(char)
    conditions = [
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
        char in "\t\n\x0b\x0c\r" or category[0] == "Z",
        category in ("Lu", "Lt"),
        category[0] == "N",
        char in ".,;:'\"()、。，" or category in ("Pd", "Pi", "Pf"),
    ]
    return [*conditions, True].index(True)


def verdict(text, lang, references):
    """Return `kept`, both distances and the reference language for a text of 80 words or more."""
    char_counts = Counter(map(character_class, text))
    words = split_words(text)

    def score_reference(reference):
        common_counts = [words.count(word) for word in reference.common]
        histograms = [char_counts[n] for n in range(6)], [
            *common_counts,
            len(words) - sum(common_counts),
        ]
        distances = list(map(distance, histograms, (reference.chars, reference.words)))
        noise = [
            (len(histogram) - 1) / (4 * math.log(2) * len(words))
            for histogram in histograms
        ]
        thresholds = math.sqrt(0.15**2 + noise[0]), math.sqrt(0.2**2 + noise[1])
        return (
            max(distances[0] / thresholds[0], distances[1] / thresholds[1]),
            *distances,
            reference.lang,
        )

    distance_ratio, *best = min(
        map(
            score_reference,
            [ref for ref in references if ref.lang == lang] or references,
        )
    )
    return distance_ratio <= 1 and not reference_counts(text)[-1], *best


def test_verdicts_and_distances_match_brute_force(spark, references):
    clean = generate_text("mixed", 150, "fr") + "\n12 € (É)"
    texts = [
        f"{clean} {junk[:size]}"
        for junk in LOW_QUALITY_TEXTS.values()
        for size in (0, 200, 600, 2000)
    ]
    rows = [(1, text, lang) for text in texts for lang in ("fr", "en", "fr-CA", None)]
    actual = assess_quality(documents(spark, rows), references).collect()
    for (_, text, lang), row in zip(rows, actual, strict=True):
        assert row[-4:] == pytest.approx(verdict(text, lang, references))
    assert 20 < sum(row.kept for row in actual) < 60


def test_references_contain_common_words_of_languages_with_enough_text(references):
    assert [(ref.lang, ref.common[0]) for ref in references] == [
        ("de", "der"),
        ("en", "the"),
        ("es", "el"),
        ("fr", "de"),
    ]


def test_near_duplicate_spam_does_not_skew_language_reference(spark):
    # Synthetic near-duplicate spam.
    spam = [
        (n, f"Offer {n}. " + "BUY cheap pills $$$ now " * 80, "de") for n in range(2000)
    ]
    references = build_language_references(
        documents(spark, CLEAN_ROWS * 8 + spam), common_words=16
    )
    filtered_df = filter_by_quality(documents(spark, CLEAN_ROWS + spam[:1]), references)
    assert [row[:3] for row in filtered_df.collect()] == CLEAN_ROWS


def test_filter_drops_low_quality_rows_and_preserves_columns(spark, references):
    unlabelled = (None, generate_text("a", 300, "de"), None)
    regional = (7, generate_text("b", 300, "de"), "de-AT")
    good = [*CLEAN_ROWS, CLEAN_ROWS[0], unlabelled, regional]
    bad = [
        (8, None),
        *(
            (9, text, lang)
            for text in LOW_QUALITY_TEXTS.values()
            for lang in ("en", "en-US", None)
        ),
    ]
    filtered_df = filter_by_quality(
        corpus.with_conflicting_columns(documents(spark, good + bad)), references
    )
    expected_df = corpus.with_conflicting_columns(documents(spark, good))
    assert (filtered_df.columns, filtered_df.collect()) == (
        expected_df.columns,
        expected_df.collect(),
    )


def test_polluted_reference_does_not_affect_other_languages(spark, references):
    junk = [(n, generate_text(n, 200).replace(" ", "### "), "xx") for n in range(6)]
    polluted = build_language_references(
        documents(spark, CLEAN_ROWS + junk), common_words=10
    )
    assert len(polluted) == len(references) + 1
    docs = documents(spark, [*CLEAN_ROWS, *enumerate(LOW_QUALITY_TEXTS.values())])
    assert [
        row[:3] for row in filter_by_quality(docs, polluted).collect()
    ] == CLEAN_ROWS


def test_rejects_too_many_languages(spark):
    rows = [
        (1, f"word{number}", f"lang {number}") for number in range(MAX_LANGUAGES + 1)
    ]
    with pytest.raises(ValueError, match="languages"):
        build_language_references(documents(spark, rows), min_words=1)


def test_word_distance_is_skipped_for_short_texts_but_not_unknown_languages(
    spark, references
):
    keywords = LOW_QUALITY_TEXTS["keywords"].split()
    rows = [
        (1, " ".join(keywords[:79])),
        (2, " ".join(keywords), "xx"),
        (3, "Too short."),
    ]
    actual = assess_quality(documents(spark, rows), references).collect()
    assert [
        (row.kept, row.char_distance is None, row.word_distance is None)
        for row in actual
    ] == [
        (True, False, True),
        (False, False, False),
        (False, True, True),
    ]


def test_empty_input_yields_no_references_and_falls_back_to_base_rules(spark):
    assert build_language_references(documents(spark, [])) == []
    assert assess_quality(documents(spark, []), []).collect() == []
    docs = documents(spark, [(1, LOW_QUALITY_TEXTS["table"], None), (2, "short", None)])
    assert [row.kept for row in assess_quality(docs, []).collect()] == [True, False]
