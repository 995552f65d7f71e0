"""A naive Bayes classifier over token ids that assigns soft domain memberships to documents.

Naive Bayes is overconfident on whole documents, even those split evenly between two domains. Short
passages are therefore classified separately, and a document's membership is the token-weighted mean
of their posteriors: the expected fraction of its tokens that belongs to each domain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotelake.llm.batches import sum_by_range, slice_batches, split_ranges
from quotelake.llm.expressions import doc_id, row_key, text_or_empty
from quotelake.llm.tokenizing import create_worker_encoders
from quotelake.session import checkpointed

MAX_DOMAINS = 64

_PASSAGE_TOKENS = 16
# Interpolation weight of the pooled, all-domain distribution in each domain's token probabilities.
_SMOOTHING = 0.1


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """A fitted domain classifier.

    `log_odds` has one row per domain and one column per token id. Out-of-range ids map to the last
    column.
    """

    tokenizer_file: str
    domains: list[str]
    log_odds: np.ndarray


def fit_classifier(labelled_docs: DataFrame, tokenizer_file: str) -> DomainClassifier:
    """Fit a classifier on all rows of `text` and `domain`, with at most `MAX_DOMAINS` domains.

    Rows with a null domain or no tokens are skipped. Long texts are not truncated, and duplicate
    rows are each counted. Other columns are ignored, and empty input produces a classifier with no
    domains.
    """
    encoders = create_worker_encoders(labelled_docs.sparkSession, tokenizer_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            offsets, token_ids = encoders.get().encode(batch["text"])
            labels = batch["domain"].dictionary_encode()
            domain_indices = np.repeat(
                labels.indices.to_numpy().astype(np.int64), np.diff(offsets)
            )
            packed_keys, counts = np.unique(
                domain_indices << 32 | token_ids, return_counts=True
            )
            domain = labels.dictionary.take(packed_keys >> 32)
            yield pa.record_batch(
                {"domain": domain, "id": packed_keys & 0xFFFFFFFF, "n": counts}
            )

    examples = labelled_docs.select(
        col("domain").cast("string"), text_or_empty().alias("text")
    ).dropna()
    partial_counts = examples.mapInArrow(count_tokens, "domain string, id long, n long")
    token_counts = checkpointed(
        partial_counts.groupBy("domain", "id").agg(F.sum("n").alias("n"))
    )
    domains = sorted(
        row.domain
        for row in token_counts.select("domain").distinct().take(MAX_DOMAINS + 1)
    )
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"a classifier tells at most {MAX_DOMAINS} domains apart")
    if not domains:
        return DomainClassifier(tokenizer_file, [], np.zeros((0, 1), np.float32))

    table = token_counts.toArrow()
    token_ids = table["id"].to_numpy()
    probs = np.zeros((len(domains), token_ids.max() + 2))
    probs[pc.index_in(table["domain"], pa.array(domains)).to_numpy(), token_ids] = (
        table["n"].to_numpy()
    )
    probs /= probs.sum(axis=1, keepdims=True)
    pooled_probs = probs.mean(axis=0)
    odds = np.divide(
        probs, pooled_probs, out=np.ones_like(probs), where=pooled_probs > 0
    )
    log_odds = np.log((1 - _SMOOTHING) * odds + _SMOOTHING)
    return DomainClassifier(tokenizer_file, domains, log_odds.astype(np.float32))


def predict_memberships(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_tokens` and the predicted `membership` for each document.

    `membership` holds one share per domain, in the order of `classifier.domains`. The shares sum to
    1, or are all 0 for a text with no tokens.
    """
    encoders = create_worker_encoders(docs.sparkSession, classifier.tokenizer_file)
    log_odds = docs.sparkSession.sparkContext.broadcast(classifier.log_odds)

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            offsets, token_ids = encoders.get().encode(batch["text"])
            shares = _expected_domain_shares(offsets, token_ids, log_odds.value)
            list_offsets = np.arange(len(batch) + 1, dtype=np.int32) * shares.shape[1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_tokens": np.diff(offsets),
                    "membership": pa.ListArray.from_arrays(
                        list_offsets, shares.ravel()
                    ),
                }
            )

    texts = docs.select(
        doc_id(), row_key().alias("row_key"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        classify_batches,
        "doc_id long, row_key binary, n_tokens long, membership array<double>",
    )


def _expected_domain_shares(
    offsets: np.ndarray, token_ids: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    passage_offsets, first_passages = split_ranges(offsets, _PASSAGE_TOKENS)
    scores = np.empty((len(passage_offsets) - 1, len(log_odds)))
    for domain_index, row in enumerate(log_odds):
        scores[:, domain_index] = np.add.reduceat(
            row.take(token_ids, mode="clip"), passage_offsets[:-1]
        )
    odds = np.exp(scores)
    expected_tokens = (
        odds / odds.sum(axis=1, keepdims=True) * np.diff(passage_offsets)[:, None]
    )
    return (
        sum_by_range(expected_tokens, first_passages)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
