"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses per-feature learning rates and produces
sparse weights, so the model is small and scoring is a single sparse dot product. Features include
both words and word shapes, which generalise to unseen words.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tenantlens.llm.support import arrays
from tenantlens.llm.support.arrays import Texts
from tenantlens.llm.support.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    map_groups,
)
from tenantlens.llm.support.learning import sample_labelled_docs, logistic

_SLICE_BYTES = 2**18

# Maps each byte to its character class for word-shape features. Punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_examples: Maximum number of labelled documents to train on.
        shard_examples: Examples per task. Each task trains a model, and their weights are averaged.
        hash_bits: N-grams are hashed to this many bits, which bounds the size of the model.
        alpha, beta: The per-feature learning rate is alpha / (beta + norm of past gradients).
    """

    max_examples: int = 40_000
    shard_examples: int = 4_000
    max_ngram: int = 2
    hash_bits: int = 20
    epochs: int = 5
    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.01


class QualityModel(NamedTuple):
    """A sparse model of ``features`` with non-zero ``weights``; ``2**hash_bits`` is the intercept."""

    features: np.ndarray
    weights: np.ndarray
    max_ngram: int
    hash_bits: int


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on a sample from ``sample_labelled_docs``. With no examples, every text scores 0.5."""
    examples_df = sample_labelled_docs(
        docs, labels, label_col, training.max_examples, id_col, text_col
    )
    n_examples = max(examples_df.count(), 1)
    n_shards = -(-n_examples // training.shard_examples)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        vectors = []
        for texts in _slice_texts(shard["text"]):
            text_indices, features, values = _extract_features(
                texts, training.max_ngram, training.hash_bits
            )
            split_points = np.flatnonzero(arrays.is_run_start(text_indices))[1:]
            features = features.astype(np.int32)
            values = values.astype(np.float32)
            vectors += zip(
                np.split(features, split_points), np.split(values, split_points)
            )
        weights = fit_ftrl(vectors, shard["label"].to_numpy(), training)
        nonzero = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero, "weight": weights[nonzero] * len(shard) / n_examples}
        )

    sharded_df = examples_df.withColumn("shard", pmod(F.hash("id"), lit(n_shards)))
    shard_weights_df = map_groups(
        sharded_df, "shard", fit_shard, "feature long, weight double"
    )
    model = (
        shard_weights_df.groupBy("feature")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
        .toArrow()
    )
    features = model["feature"].to_numpy()
    weights = model["weight"].to_numpy()
    return QualityModel(features, weights, training.max_ngram, training.hash_bits)


def score_quality(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each input row's id and ``score``, the probability that its full text has label 1.

    Scores depend only on the text; a text that is null or has no words is scored by the intercept
    alone. Ids must be integers. Null and duplicate ids are passed through, other columns are
    ignored, and empty input produces empty output. No shuffle is required.
    """

    def score_batches(batches: Batches) -> Batches:
        weights = np.zeros(2**model.hash_bits + 1)
        weights[model.features] = model.weights
        for batch in batches:
            margins = [np.empty(0)]
            for texts in _slice_texts(batch["text"]):
                text_indices, features, values = _extract_features(
                    texts, model.max_ngram, model.hash_bits
                )
                margins.append(np.bincount(text_indices, weights[features] * values))
            yield pa.record_batch(
                {"id": batch["id"], "score": logistic(np.concatenate(margins))}
            )

    scored_df = map_batches(
        select_id_and_text(docs, id_col, text_col),
        score_batches,
        "id long, score double",
    )
    return scored_df.withColumnRenamed("id", id_col)


def fit_ftrl(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Fit FTRL-Proximal weights to sparse vectors, each a pair of distinct features and values."""
    z_accum, grad_sq_accum = np.zeros((2, 2**training.hash_bits + 1))

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -training.l1, training.l1)
        return -soft_thresholded / (
            (training.beta + grad_norm) / training.alpha + training.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(training.epochs):
        for i in rng.permutation(len(vectors)):
            features, values = vectors[i]
            z, grad_sq = z_accum[features], grad_sq_accum[features]
            grad_norm = np.sqrt(grad_sq)
            weights = compute_weights(z, grad_norm)
            gradient = (logistic((weights * values).sum()) - labels[i]) * values
            grad_sq_accum[features] = grad_sq = grad_sq + gradient**2
            z_accum[features] = (
                z + gradient - (np.sqrt(grad_sq) - grad_norm) / training.alpha * weights
            )
    return compute_weights(z_accum, np.sqrt(grad_sq_accum))


def _slice_texts(column: pa.Array | pa.ChunkedArray) -> list[Texts]:
    lengths = np.diff(Texts.of(column).offsets)
    return [
        Texts.of(column[row_slice])
        for row_slice in arrays.slice_by_size(lengths, _SLICE_BYTES)
    ]


def _extract_features(
    texts: Texts, max_ngram: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature index and value of each non-zero entry, sorted by text.

    Each value is the square root of the n-gram's relative frequency in its text, which normalises
    the vectors' L2 length.
    """
    data = texts.data
    starts, lengths = texts.runs(~arrays.is_space(data))
    word_text_indices = texts.owners(starts)
    word_hashes = arrays.span_hashes(data, starts, lengths)
    shapes = (
        arrays.is_run_start(word_hashes) | arrays.is_run_start(word_text_indices)
    ).astype(np.uint64)
    for positions in (starts, starts + lengths // 2, starts + lengths - 1):
        shapes = shapes << 8 | _BYTE_CLASSES[data[positions]]

    intercept = 2**hash_bits
    text_indices = [np.arange(texts.n_texts)]
    features = [np.full(texts.n_texts, intercept, np.uint64)]
    for tokens in (word_hashes, arrays.mixed(shapes)):
        for n in range(1, max_ngram + 1):
            ngrams, ngram_text_indices = arrays.ngram_hashes(
                tokens, word_text_indices, n
            )
            features.append(ngrams >> np.uint64(64 - hash_bits))
            text_indices.append(ngram_text_indices)
    text_indices, features, counts = arrays.count_pairs(
        np.concatenate(text_indices), np.concatenate(features)
    )
    values = np.sqrt(counts / np.bincount(text_indices, counts)[text_indices])
    values[features == intercept] = 1.0
    return text_indices, features, values
