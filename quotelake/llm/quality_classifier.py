"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Each `subwords` hash bucket has an embedding. A document is represented by the mean of its feature
embeddings, and a softmax layer maps that mean to probabilities for labels 0 and 1.

Training runs stochastic gradient descent (SGD) on the executors. In each epoch, every shard trains
a local copy of the model one example at a time, and Spark averages the weight deltas block by block
(McDonald, Hall and Mann, 2010). Only the fixed-size model is collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quotelake.llm.batches import slice_batches, to_buffers
from quotelake.llm.expressions import doc_id, text_or_empty
from quotelake.llm.subwords import SubwordFeaturizer
from quotelake.session import checkpoint_with_metrics, new_scratch_path

_NUM_LABELS = 2
_NUM_BLOCKS = 16
_EXAMPLE_SCHEMA = "shard long, label int, buckets array<int>, shares array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and SGD hyperparameters.

    Each shard holds about `shard_examples` examples and runs at least that many steps per epoch, so
    small datasets are not undertrained. The learning rate decays linearly to zero.
    """

    subwords: SubwordFeaturizer = SubwordFeaturizer()
    dimensions: int = 8
    passes: int = 4
    shard_examples: int = 2000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The featurizer and parameters of a quality classifier.

    `weights` has one row per bucket, one per label, and a final row that starts with the biases.
    """

    subwords: SubwordFeaturizer
    weights: np.ndarray

    @property
    def embeddings(self) -> np.ndarray:
        return self.weights[: -_NUM_LABELS - 1]

    @property
    def output(self) -> np.ndarray:
        return self.weights[-_NUM_LABELS - 1 : -1]

    @property
    def bias(self) -> np.ndarray:
        return self.weights[-1, :_NUM_LABELS]


def fit_quality_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the full `text` of each row whose `label` is 0 or 1, ignoring all other rows.

    Null or empty text only updates the biases. Rows are deduplicated on text and label, so a text
    with both labels contributes one example for each. Other columns and row order do not affect the
    result. Empty input returns a model that scores every document 0.5.
    """
    if config.dimensions < _NUM_LABELS or config.shard_examples < 1:
        raise ValueError("a model has at least two dimensions, and a shard one example")
    spark = labelled_df.sparkSession
    n_weight_rows = (1 << config.subwords.bits) + _NUM_LABELS + 1
    model = QualityModel(
        config.subwords, np.zeros((n_weight_rows, config.dimensions), np.float32)
    )
    rng = np.random.default_rng(config.seed)
    model.output[:] = rng.normal(0, config.dimensions**-0.5, model.output.shape)

    valid_df = labelled_df.filter(col("label").isin(0, 1))
    texts_df = valid_df.select(
        col("label").cast("int"), text_or_empty().alias("text")
    ).distinct()
    texts_df, (n_examples,) = checkpoint_with_metrics(texts_df, F.count("*"))
    if not n_examples:
        return model
    path = new_scratch_path(spark)
    n_shards = math.ceil(n_examples / config.shard_examples)
    _build_sharded_examples(texts_df, n_shards, config.subwords).write.parquet(
        path, compression="zstd"
    )
    for epoch in range(config.passes):
        model = _train_epoch(
            model, spark.read.schema(_EXAMPLE_SCHEMA).parquet(path), config, epoch
        )
    return model


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return `doc_id`, `score` (probability of label 1) and `predicted` (1 if score >= threshold).

    The score depends only on the full, untruncated text, so identical texts get identical scores.
    Null or empty text maps to the zero vector and is scored by the biases alone. Rows with null or
    duplicate ids are preserved. Other columns are ignored, and empty input returns an empty result.
    Does not shuffle.
    """
    # The output layer is linear, so it can be applied to the embeddings before averaging.
    log_odds = model.embeddings @ (model.output[1] - model.output[0])
    broadcast_log_odds = docs_df.sparkSession.sparkContext.broadcast(log_odds)
    featurizer = model.subwords
    intercept = float(model.bias[1] - model.bias[0])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            margins = (
                featurizer.means(batch["text"], broadcast_log_odds.value) + intercept
            )
            scores = np.exp(-np.logaddexp(0, -margins))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts_df = docs_df.select(doc_id(), text_or_empty().alias("text"))
    scored_df = texts_df.mapInArrow(score_batches, "doc_id long, score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sgd_step(
    model: QualityModel,
    buckets: np.ndarray,
    feature_weights: np.ndarray,
    label: int,
    rate: float,
) -> None:
    """Update `model` in place with one SGD step on a single example's cross-entropy loss.

    The embedding update is scaled so that the mean embedding moves by the same amount regardless
    of text length.
    """
    embeddings = model.embeddings.take(buckets, axis=0)
    mean_embedding = feature_weights @ embeddings
    logits = model.output @ mean_embedding + model.bias
    logit_grads = np.exp(logits - np.logaddexp.reduce(logits))
    logit_grads[label] -= 1
    embedding_update = np.outer(
        feature_weights / (feature_weights @ feature_weights),
        rate * logit_grads @ model.output,
    )
    model.embeddings[buckets] = embeddings - embedding_update
    model.output[:] -= rate * np.outer(logit_grads, mean_embedding)
    model.bias[:] -= rate * logit_grads


def _build_sharded_examples(
    texts_df: DataFrame, n_shards: int, featurizer: SubwordFeaturizer
) -> DataFrame:
    """Featurize the examples and partition them by shard so that no epoch has to shuffle them."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            offsets, *feature_arrays = featurizer.bags(batch["text"])
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in feature_arrays
            ]
            column_names = ["shard", "label", "buckets", "shares"]
            yield pa.record_batch(
                [batch["shard"], batch["label"], *list_arrays], column_names
            )

    example_hash = xxhash64("label", "text")
    return (
        texts_df.withColumn("shard", pmod(example_hash, lit(n_shards)))
        .repartitionById(n_shards, col("shard").cast("int"))
        .sortWithinPartitions(example_hash)
        .mapInArrow(featurize, _EXAMPLE_SCHEMA)
    )


def _train_epoch(
    model: QualityModel, examples_df: DataFrame, config: TrainingConfig, epoch: int
) -> QualityModel:
    """Train each shard for one epoch and average the models. Task retries are deterministic."""
    broadcast_weights = examples_df.sparkSession.sparkContext.broadcast(model.weights)
    rate_bounds = [
        config.learning_rate * (1 - i / config.passes) for i in (epoch, epoch + 1)
    ]

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for shard, label, *features in zip(*batch.columns):
                yield shard.as_py(), *(
                    feature.values.to_numpy() for feature in features
                ), label.as_py()

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (*examples,) in itertools.groupby(iter_examples(batches), itemgetter(0)):
            local_model = QualityModel(config.subwords, broadcast_weights.value.copy())
            order = np.random.default_rng([config.seed, epoch]).permutation(
                len(examples)
            )
            order = np.resize(order, max(config.shard_examples, len(examples)))
            for idx, rate in zip(
                order, np.linspace(*rate_bounds, len(order), endpoint=False).tolist()
            ):
                sgd_step(local_model, *examples[idx][1:], rate)
            delta = (local_model.weights - broadcast_weights.value).astype(np.float16)
            blocks = [block.tobytes() for block in np.array_split(delta, _NUM_BLOCKS)]
            yield pa.record_batch({"block": np.arange(_NUM_BLOCKS), "change": blocks})

    def average_deltas(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total, count = 0.0, 0
        for batch in batches:
            deltas = (
                to_buffers(batch["change"])[1].view(np.float16).reshape(len(batch), -1)
            )
            total = total + deltas.sum(axis=0, dtype=np.float64)
            count = count + len(batch)
        mean = (total / count).astype(np.float32)
        yield pa.record_batch({"block": [key[0].as_py()], "change": [mean.tobytes()]})

    schema = "block long, change binary"
    mean_deltas_df = (
        examples_df.mapInArrow(train_shards, schema)
        .groupBy("block")
        .applyInArrow(average_deltas, schema)
    )
    delta_bytes = to_buffers(
        mean_deltas_df.toArrow().sort_by("block")["change"].combine_chunks()
    )[1]
    broadcast_weights.unpersist()
    weights = model.weights + delta_bytes.view(np.float32).reshape(model.weights.shape)
    return replace(model, weights=weights)
