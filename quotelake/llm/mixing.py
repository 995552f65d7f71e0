"""Resample a corpus to match target domain weights, given soft domain memberships.

Document i has n_i tokens and a membership vector p_i (see `domains`). Sampled at rate r_i, it adds
r_i n_i p_i to the expected per-domain token counts. The rates are fitted by projected gradient
descent on the squared error between these totals and the targets, subject to 0 <= r_i <=
`max_rate`.

The residual is whitened with the Gram matrix, the sum of n_i p_i p_i', and rates are weighted by
token count. A step size of 1 is then always stable, and exact when no bound is active. Each step is
one aggregation that returns a value per domain; the rates are never collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
    zip_with,
)

from quotelake.functions.arrays import nested_literal
from quotelake.llm.domains import DomainClassifier, predict_memberships
from quotelake.llm.expressions import row_key
from quotelake.llm.frames import unique_column_name
from quotelake.session import checkpointed

# Minimum membership at which a scarce domain can push a document to the maximum rate. Below this,
# its influence scales down linearly, so a text is not upsampled for a few words from that domain.
_FULL_INFLUENCE_SHARE = 0.25
# Regularizes the whitening so it does not amplify domains that barely occur in the corpus.
_RIDGE_PENALTY = 1e-3
_STEPS_PER_CHECKPOINT = 8

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain.

    `rates` has `doc_id`, `row_key`, `n_tokens`, `membership` (a map from domain to share), `rate`
    and `copies`, the rate after unbiased stochastic rounding based on a hash of the document.
    `shortfall_tokens` holds the token deficit of each domain that is too scarce for its weight.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    shortfall_tokens: dict[str, float]
    converged: bool


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 4.0,
    budget_share: float = 1.0,
    tolerance: float = 1e-3,
    max_steps: int = 64,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate per row so that each domain gets its weighted share of `token_budget`.

    The budget defaults to `budget_share` times the corpus token count. A domain that is too scarce
    for its weight is capped at what it can supply, and the shortfall is redistributed to the other
    weighted domains, so adding a document never shifts the targets by more than its own copies.
    Domains without a weight have a target of zero. Weights for domains unknown to the classifier
    are ignored; if no weights remain, the rates stay uniform.

    Gradient descent stops when every total is within `tolerance` times the budget of its target.
    `converged` is false if it stops earlier, because the totals stall or `max_steps` is reached, or
    if the weighted domains together cannot fill the budget.

    Null and empty texts have no tokens and a rate of zero; long texts are classified without
    truncation. Identical texts get the same rate. Rows with null or duplicate ids are preserved,
    and rows with the same id and text get the same `copies`. Other columns are ignored, and empty
    input produces no rates.
    """
    if min(*weights.values(), token_budget or 0, budget_share) < 0 or max_rate <= 0:
        raise ValueError(
            "weights and budgets must not be negative, and max_rate be positive"
        )
    domains = classifier.domains
    df = checkpointed(predict_memberships(docs, classifier))
    gram, adjustable_tokens = _compute_moments(df, len(domains))
    supply = gram.sum(axis=1)
    shares = np.array([weights.get(domain, 0.0) for domain in domains], float)
    shares = shares / shares.sum() if shares.any() else supply / max(supply.sum(), 1)
    if token_budget is None:
        token_budget = budget_share * supply.sum()
    uniform_rate = min(token_budget / supply.sum() if supply.any() else 1.0, max_rate)
    requested = shares * token_budget
    targets = _cap_and_redistribute(
        requested, uniform_rate * supply + (max_rate - uniform_rate) * adjustable_tokens
    )

    df = df.withColumn(
        "rate", when(col("n_tokens") > 0, float(uniform_rate)).otherwise(0.0)
    )
    whitening = np.linalg.inv(
        gram + np.eye(len(domains)) * _RIDGE_PENALTY * (supply.sum() + 1)
    )
    totals, abs_tolerance, steps = supply * uniform_rate, tolerance * token_budget, []
    for _ in range(max_steps):
        if np.allclose(totals, targets, rtol=0, atol=abs_tolerance):
            break
        if len(steps) == _STEPS_PER_CHECKPOINT:
            df = checkpointed(_apply_gradient_steps(df, steps, max_rate))
            steps = []
        steps.append((whitening @ (targets - totals)).tolist())
        prev_totals, totals = totals, _expected_tokens(
            _apply_gradient_steps(df, steps, max_rate), len(domains)
        )
        if np.allclose(totals, prev_totals, rtol=0, atol=abs_tolerance / 100):
            break

    rounding_noise = shiftrightunsigned(xxhash64("row_key", lit(seed)), 11) / float(
        1 << 53
    )
    rates_df = _apply_gradient_steps(df, steps, max_rate).withColumns(
        {
            "membership": map_from_arrays(
                nested_literal(domains, "array<string>"), "membership"
            ),
            "copies": floor(col("rate") + rounding_noise),
        }
    )
    target_tokens, expected_tokens = (
        dict(zip(domains, counts.tolist())) for counts in (targets, totals)
    )
    shortfall_tokens = {
        domain: gap
        for domain, gap in zip(domains, (requested - targets).tolist())
        if gap > abs_tolerance
    }
    residuals = np.append(totals - targets, token_budget - targets.sum())
    if not (converged := bool(np.abs(residuals).max() <= abs_tolerance)):
        logger.warning(
            "the rates give the tokens %s of a budget of %d",
            expected_tokens,
            token_budget,
        )
    return Mixture(
        rates_df, target_tokens, expected_tokens, shortfall_tokens, converged
    )


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row `copies` times. `docs` must be the data that the mixture was fitted on.

    Null and empty texts are dropped, and long texts are not truncated. Rows with null or duplicate
    ids are sampled like any other, and each duplicate row gets its own copies. Other columns pass
    through unchanged regardless of their names, and empty input produces an empty result.
    """
    key_col = unique_column_name(docs, "row_key")
    copies_col = unique_column_name(docs, "copies")
    sampled_df = (
        mixture.rates.filter("copies > 0").select("row_key", "copies").distinct()
    )
    return (
        docs.join(
            checkpointed(sampled_df).toDF(key_col, copies_col),
            row_key() == col(key_col),
        )
        .withColumn(copies_col, explode(sequence(lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def _cap_and_redistribute(requested: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Clip each domain's `requested` tokens to its cap and redistribute the excess pro rata."""
    targets = np.zeros_like(requested)
    below_cap = requested > 0
    for _ in requested:
        if below_cap.any():
            remaining = requested.sum() - targets[~below_cap].sum()
            targets[below_cap] = np.minimum(
                requested * remaining / requested[below_cap].sum(), caps
            )[below_cap]
            below_cap &= targets < caps
    return targets


def _apply_gradient_steps(
    df: DataFrame, steps: list[list[float]], max_rate: float
) -> DataFrame:
    """Apply `steps` to every rate in order, clipping to [0, `max_rate`] after each step."""

    def apply_step(rate: Column, step: Column) -> Column:
        terms = zip_with("membership", step, lambda share, delta: share * delta)
        updated_rate = aggregate(terms, rate, lambda acc, term: acc + term)
        return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))

    return df.withColumn(
        "rate",
        aggregate(
            nested_literal(steps, "array<array<double>>"), col("rate"), apply_step
        ),
    )


def _expected_tokens(df: DataFrame, n_domains: int) -> np.ndarray:
    weighted_df = df.select(
        (col("rate") * col("n_tokens")).alias("tokens"), "membership"
    )
    domain_sums = [
        F.sum(col("tokens") * col("membership")[i]) for i in range(n_domains)
    ]
    return np.array(weighted_df.agg(*domain_sums).first())


def _compute_moments(df: DataFrame, n_domains: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix and each domain's tokens weighted by its influence on their rates."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = batch["n_tokens"].to_numpy()
            shares = batch["membership"].flatten().to_numpy().reshape(-1, n_domains)
            adjustable_tokens = token_counts @ (
                shares * np.minimum(shares / _FULL_INFLUENCE_SHARE, 1)
            )
            sums = np.append(shares.T * token_counts @ shares, adjustable_tokens)
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    moments = np.zeros((n_domains + 1, n_domains))
    if n_domains:
        input_df = df.select("n_tokens", "membership")
        partial_sums_df = input_df.mapInArrow(
            compute_partial_sums, "cell long, value double"
        )
        for cell, value in partial_sums_df.groupBy("cell").sum("value").collect():
            moments.flat[cell] = value
    return moments[:-1], moments[-1]
