import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm.quality_classifier import (
    QualityModel,
    TrainingConfig,
    sgd_step,
    fit_quality_model,
    score_quality,
)
from quotelake.llm.subwords import SubwordFeaturizer
from tests.llm import corpus
from tests.llm.corpus import LANGUAGES, documents, generate_text, split_words

TRAINING_CONFIG = TrainingConfig(SubwordFeaturizer(bits=16), shard_examples=300)
# Deliberate corruptions used to generate negative examples.
TEXT_CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(10)),
    lambda words: " ".join(str(len(word) * 7919 + i) for i, word in enumerate(words)),
]


def examples(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        text = generate_text(
            f"{seed}{i}", rng.randint(30, 150), rng.choice(list(LANGUAGES))
        )
        yield (text, 1) if i % 3 else (rng.choice(TEXT_CORRUPTIONS)(text.split()), 0)


def fit_model(spark, rows, config=TRAINING_CONFIG):
    return fit_quality_model(
        spark.createDataFrame(rows, "text string, label int"), config
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, list(examples("seen", 800)))


def extract_features(text):
    words = split_words(text)
    bigrams = [
        "twice" if prev == word else (prev, word)
        for prev, word in zip([None, *words], words)
    ]
    padded = [f" {word} " for word in words]
    ngrams = [
        word[i : i + n]
        for word in padded
        for n in (2, 3, 4)
        for i in range(len(word) - n + 1)
    ]
    return Counter([*((word,) for word in words), *bigrams, *ngrams])


def predict_probabilities(model, buckets, frequencies):
    logits = model.output @ (frequencies @ model.embeddings[buckets]) + model.bias
    return np.exp(logits) / np.exp(logits).sum()


def test_bags_contain_relative_frequency_of_each_distinct_feature():
    texts = [
        *corpus.EDGE_CASE_TEXTS[1:],
        "no no no yes yes no",
        generate_text(1, 40, "fr"),
    ]
    offsets, _, frequencies = SubwordFeaturizer(bits=30).bags(pa.array(texts))
    for text, text_frequencies in zip(
        texts, np.split(frequencies, offsets[1:-1]), strict=True
    ):
        counts = extract_features(text)
        expected = sorted(count / counts.total() for count in counts.values())
        assert sorted(text_frequencies) == pytest.approx(expected)


def test_sgd_step_matches_numerical_cross_entropy_gradient():
    before = QualityModel(
        SubwordFeaturizer(bits=2), np.random.default_rng(1).normal(size=(7, 3))
    )
    buckets = np.array([0, 3])
    frequencies = np.array([0.25, 0.75])
    gradient = np.zeros_like(before.weights)
    for index in np.ndindex(gradient.shape):
        perturbed = replace(before, weights=before.weights.copy())
        perturbed.weights[index] += 1e-7
        p_perturbed, p_before = (
            predict_probabilities(m, buckets, frequencies)[1]
            for m in (perturbed, before)
        )
        gradient[index] = -np.log(p_perturbed / p_before) / 1e-7
    gradient[:4] /= frequencies @ frequencies
    after = replace(before, weights=before.weights.copy())
    sgd_step(after, buckets, frequencies, 1, rate=0.1)
    assert after.weights == pytest.approx(before.weights - 0.1 * gradient, abs=1e-6)


def test_predicts_labels_of_unseen_texts_regardless_of_other_columns(spark, model):
    unseen = list(examples("unseen", 300))
    docs = documents(spark, [(1, text, None, None) for text, _ in unseen])
    assert [row.predicted for row in score_quality(docs, model).collect()] == [
        example[1] for example in unseen
    ]


def test_edge_case_scores_match_softmax_of_mean_embedding(spark, model):
    rows = corpus.edge_case_rows()
    result = score_quality(
        corpus.with_conflicting_columns(documents(spark, rows)), model
    )
    for (doc_id, text, *_), row in zip(rows, result.collect(), strict=True):
        _, *bag = model.subwords.bags(pa.array([text or ""]))
        assert row.score == pytest.approx(
            predict_probabilities(model, *bag)[1], abs=1e-4
        )
        assert (row.doc_id, row.predicted) == (doc_id, row.score >= 0.7)
    assert "Exchange" not in corpus.get_physical_plan(result)


def test_scoring_does_not_truncate_long_texts(spark, model):
    text = (
        generate_text("start", 2000)
        + " "
        + TEXT_CORRUPTIONS[0](generate_text("rest", 20_000).split())
    )
    assert score_quality(documents(spark, [(1, text)]), model).first().predicted == 0


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    rows = [
        *reversed(list(examples("seen", 800)) * 2),
        ("no label", None),
        ("odd label", 7),
    ]
    assert fit_model(spark, rows).weights == pytest.approx(model.weights, abs=1e-6)


def test_blank_texts_train_biases_and_empty_input_leaves_model_untrained(spark):
    docs = documents(spark, [(1, None), (2, "text")])
    single_pass_config = replace(TRAINING_CONFIG, passes=1)
    bias_only_model = fit_model(spark, [(None, 0), (" ", 0)], single_pass_config)
    assert all(
        row.score < 0.1 for row in score_quality(docs, bias_only_model).collect()
    )
    untrained_model = fit_model(spark, [])
    assert score_quality(docs, untrained_model).collect() == [(1, 0.5, 0), (2, 0.5, 0)]
    assert score_quality(documents(spark, []), untrained_model).collect() == []
