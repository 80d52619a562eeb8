"""Shared classifier utilities: bounded training samples and logistic calibration."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tenantlens.llm.support.frames import select_id_and_text, materialize


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bytes: int | None = None,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents as ``id``, ``text`` and ``label`` (0 or 1).

    The ids with the smallest hashes are selected, so the sample is pseudo-random but deterministic.
    Null labels and labels with no matching document are ignored. Rows are deduplicated by id,
    keeping the maximum label and the first text in sort order. If ``max_bytes`` is set, the sample
    is truncated before the first text that would take it over the limit.
    """
    label = (col(label_col).cast("int") == 1).cast("int")
    valid_labels_df = labels.select(
        col(id_col).cast("long").alias("id"), label.alias("label")
    ).dropna()
    texts_df = select_id_and_text(docs, id_col, text_col)
    valid_labels_df = valid_labels_df.groupBy("id").agg(F.max("label").alias("label"))
    matched_df = valid_labels_df.join(texts_df.select("id").distinct(), "id")
    sampled_labels_df = matched_df.orderBy(xxhash64("id"), "id").limit(max_examples)
    examples_df = texts_df.join(broadcast(sampled_labels_df), "id")
    sample_df = materialize(
        examples_df.groupBy("id", "label").agg(F.min("text").alias("text"))
    )
    if max_bytes is None:
        return sample_df
    sizes = sample_df.select(
        xxhash64("id").alias("draw"), octet_length("text").alias("size")
    )
    sizes = sizes.toArrow().sort_by("draw")
    excess_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"], dtype=np.int64) > max_bytes
    ]
    return (
        sample_df.filter(xxhash64("id") < int(excess_hashes[0]))
        if len(excess_hashes)
        else sample_df
    )


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Compute the negative log-likelihood of the labels."""
    return float((np.logaddexp(0, log_odds) - labels * log_odds).sum())


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, prior_intercept: float = 0.0
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out scores to log-odds of label 1 (Platt, 1999).

    A weak L2 penalty towards slope 1 and the prior keeps the fit finite on small or separable data.
    """
    features = np.column_stack([scores, np.ones(len(scores))])
    prior = np.array([1.0, prior_intercept])
    l2_penalty = 0.1

    def loss(coef: np.ndarray) -> float:
        return (
            log_loss(features @ coef, labels)
            + l2_penalty / 2 * ((coef - prior) ** 2).sum()
        )

    coef = prior
    for _ in range(50):
        probs = logistic(features @ coef)
        gradient = features.T @ (probs - labels) + l2_penalty * (coef - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        coef = min((coef - step / 2**halvings for halvings in range(8)), key=loss)
        if np.abs(step).max() < 1e-8:
            break
    return float(coef[0]), float(coef[1])
