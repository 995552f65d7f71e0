from collections import Counter

import numpy as np
import pytest

from quotelake.llm.domains import fit_classifier, predict_memberships
from quotelake.llm.mixing import apply_mixture, fit_mixture
from tests.llm import corpus
from tests.llm.corpus import (
    BYTE_BPE,
    LANGUAGES,
    documents,
    reference_token_ids,
    generate_text,
)

WEIGHTS = {"en": 2, "de": 1, "fr": 1}
ROWS = [
    *((n, generate_text(n, 60)) for n in range(300)),
    *((300 + n, generate_text(n, 60, "de")) for n in range(60)),
    *((400 + n, generate_text(n, 60, "fr")) for n in range(20)),
    *(
        (500 + n, f"{generate_text(n, 2 * n + 2)} {generate_text(n, 80 - 2 * n, 'fr')}")
        for n in range(39)
    ),
]


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        (generate_text(f"example {n}", 200, lang), lang)
        for lang in LANGUAGES
        for n in range(20)
    ]
    invalid_rows = [(None, "no text"), (generate_text(0), None)]
    labelled_df = spark.createDataFrame(
        examples + invalid_rows, "text string, domain string"
    )
    return fit_classifier(labelled_df, BYTE_BPE)


def tokens_by_domain(rates, multiplier_col):
    totals = Counter()
    for row in rates:
        for domain, share in row.membership.items():
            totals[domain] += row[multiplier_col] * row.n_tokens * share
    return totals


def test_mixed_text_membership_is_proportional_to_token_share(spark, classifier):
    english = generate_text("new", 300)
    french = generate_text("new", 900, "fr")
    row = predict_memberships(
        documents(spark, [(1, f"{english} {french}", "de")]), classifier
    ).first()
    english_share = len(reference_token_ids(english)) / row.n_tokens
    assert dict(zip(classifier.domains, row.membership)) == pytest.approx(
        {"de": 0, "en": english_share, "es": 0, "fr": 1 - english_share}, abs=0.02
    )


@pytest.mark.parametrize("max_rate, share", [(1.0, 0.4), (4.0, 1.0)])
def test_expected_and_sampled_tokens_match_weights(spark, classifier, max_rate, share):
    mixture = fit_mixture(
        documents(spark, ROWS), classifier, WEIGHTS, None, max_rate, share
    )
    rates = mixture.rates.collect()
    budget = sum(mixture.target_tokens.values())
    targets = {domain: budget * WEIGHTS.get(domain, 0) / 4 for domain in LANGUAGES}
    assert mixture.converged and all(0 <= row.rate <= max_rate for row in rates)
    assert budget == pytest.approx(share * sum(row.n_tokens for row in rates))
    assert not mixture.shortfall_tokens
    assert tokens_by_domain(rates, "rate") == pytest.approx(targets, abs=budget / 1000)
    assert tokens_by_domain(rates, "rate") == pytest.approx(mixture.expected_tokens)
    assert tokens_by_domain(rates, "copies") == pytest.approx(targets, abs=budget / 12)


def test_capped_rates_shift_sampling_to_mixed_documents(spark, classifier):
    mixture = fit_mixture(
        documents(spark, ROWS), classifier, {"en": 1, "fr": 1}, 15_000, 1.0
    )
    rates = {row.doc_id: row.rate for row in mixture.rates.collect()}
    assert mixture.converged
    assert (
        0 == pytest.approx(rates[300], abs=0.01) and rates[0] < rates[530] < rates[510]
    )
    assert rates[400] == 1


def test_scarce_domain_is_capped_at_max_rate_and_totals_match_dense_solver(
    spark, classifier
):
    mixture = fit_mixture(documents(spark, ROWS), classifier, WEIGHTS, max_rate=1.5)
    rates = mixture.rates.collect()
    targets = mixture.target_tokens
    budget = sum(row.n_tokens for row in rates)
    french_target = targets["fr"]
    tokens = np.array(
        [[row.n_tokens * row.membership[domain] for domain in targets] for row in rates]
    )
    assert french_target == pytest.approx(
        1.5 * tokens[:, list(targets).index("fr")].sum(), rel=0.01
    )
    assert mixture.shortfall_tokens == pytest.approx({"fr": budget / 4 - french_target})
    assert sum(targets.values()) == pytest.approx(budget) and mixture.converged

    solution = np.zeros(len(rates))
    residual = np.array(list(targets.values()))
    for i in list(range(len(rates))) * 100:
        new_rate = np.clip(
            solution[i] + tokens[i] @ residual / (tokens[i] @ tokens[i]), 0, 1.5
        )
        residual, solution[i] = (
            residual - (new_rate - solution[i]) * tokens[i],
            new_rate,
        )
    totals = list(mixture.expected_tokens.values())
    assert totals == pytest.approx(solution @ tokens, abs=budget / 500)


@pytest.mark.parametrize("max_rate", [1.0, 4.0])
def test_single_rare_domain_document_has_negligible_effect(spark, classifier, max_rate):
    def get_copy_counts(rows):
        weights = dict.fromkeys(LANGUAGES, 1)
        mixture = fit_mixture(
            documents(spark, rows), classifier, weights, max_rate=max_rate
        )
        assert set(mixture.shortfall_tokens) == {"de", "es", "fr"}
        return [row.copies for row in mixture.rates.collect()]

    assert get_copy_counts(ROWS[:300]).count(1) >= 297
    assert (
        get_copy_counts([*ROWS[:300], (999, generate_text(0, 60, "es"))]).count(1)
        >= 292
    )


def test_infeasible_budget_is_reported_as_not_converged(spark, classifier):
    mixture = fit_mixture(
        documents(spark, ROWS), classifier, WEIGHTS, token_budget=10**7
    )
    assert not mixture.converged
    assert {row.rate for row in mixture.rates.collect()} == {4.0}


def test_edge_case_rows_are_resampled_at_their_rates(spark, classifier):
    rows = corpus.edge_case_rows() + ROWS[280:]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    mixture = fit_mixture(docs, classifier, WEIGHTS | {"unknown": 5})
    rates = mixture.rates.collect()
    assert [(row.doc_id, row.n_tokens) for row in rates] == [
        (doc_id, len(reference_token_ids(text))) for doc_id, text, *_ in rows
    ]
    assert all(
        abs(row.copies - row.rate) < 1 and (row.n_tokens or not row.rate)
        for row in rates
    )

    mixed_df = apply_mixture(docs, mixture)
    expected = [
        row[:2] for row, rate_row in zip(rows, rates) for _ in range(rate_row.copies)
    ]
    assert Counter(row[:2] for row in mixed_df.collect()) == Counter(expected)
    assert mixed_df.columns == docs.columns


def test_keeps_every_document_when_no_rebalancing_is_possible(spark, classifier):
    untrained = fit_classifier(
        spark.createDataFrame([], "text string, domain string"), BYTE_BPE
    )
    for model, weights in (
        (untrained, WEIGHTS),
        (classifier, {"xx": 1}),
        (classifier, WEIGHTS),
    ):
        mixture = fit_mixture(documents(spark, ROWS[:9]), model, weights, max_rate=1.0)
        assert [row.copies for row in mixture.rates.collect()] == [1] * 9


def test_empty_input_returns_no_rates(spark, classifier):
    mixture = fit_mixture(documents(spark, []), classifier, WEIGHTS)
    assert (
        mixture.rates.collect()
        == apply_mixture(documents(spark, []), mixture).collect()
        == []
    )
