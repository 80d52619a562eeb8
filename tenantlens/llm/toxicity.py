"""Toxicity classification with k-nearest neighbours (kNN) and exact TF-IDF cosine similarity.

A ``BlockMaxIndex`` over all words of the labelled examples finds each text's nearest neighbours.
Their votes are weighted by similarity, and the neighbours are returned as evidence. Votes are
calibrated into probabilities by cross-validation.

When only a few words make a long text toxic, plain TF-IDF mostly retrieves examples on the same
topic. To counter this, the IDF of discriminative terms can be boosted by an emphasis factor. The
same cross-validation selects the factor, and applies no boost unless it improves predictions.
"""

from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from tenantlens.llm.block_max import BlockMaxIndex, SparseRows
from tenantlens.llm.support import arrays
from tenantlens.llm.support.frames import Batches, select_id_and_text, map_batches
from tenantlens.llm.support.learning import (
    sample_labelled_docs,
    log_loss,
    logistic,
    fit_platt_scaling,
)
from tenantlens.llm.term_weights import (
    DiscriminativeTerms,
    compute_idf,
    count_terms,
    unit_vectors,
    build_vocabulary,
    flag_near_duplicates,
)

_FOLDS = 5
# Candidate pseudo-count totals for the prior, split between the labels by class frequency.
_PRIOR_VOTES = (0.1, 0.3, 1.0, 3.0, 10.0)
# Assume a text is clean unless the training examples indicate otherwise.
_PRIOR_LOG_ODDS = -2.0
_SCORE_SCHEMA = "id long, score double, evidence array<struct<id: long, label: int, cosine: double>>"


@dataclass(frozen=True)
class KnnConfig:
    """Settings for sampling training examples and for kNN voting.

    Attributes:
        max_examples, max_example_bytes: Limits on the count and text size of indexed examples.
        emphases: Candidate boost factors. A term's weight is its IDF times ``base + emphasis
            * strength``; the base is 1 for a word and 0 for a stem. ``(0,)`` is plain TF-IDF.
        min_g_statistic, min_lift: Thresholds for discriminative terms; see ``build_vocabulary``.
        voters: Number of nearest neighbours that vote.
        witnesses: Number of neighbours returned as evidence. Also caps how many voters can be
            near-duplicates of earlier examples, so one heavily duplicated text cannot dominate.
    """

    max_examples: int = 20_000
    max_example_bytes: int = 128 * 2**20
    emphases: tuple[float, ...] = (0.0, 2.0)
    min_g_statistic: float = 10.0
    min_lift: float = 3.0
    voters: int = 30
    witnesses: int = 3


class Calibration(NamedTuple):
    """Linear map from the log ratio of toxic to clean votes, smoothed by ``prior``, to log-odds."""

    prior: tuple[float, float] = (0.5, 0.5)
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        clean, toxic = (votes + self.prior).T
        return self.slope * np.log(toxic / clean) + self.intercept


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN model: example term counts in ``ids`` order, term weights and calibration.

    ``losses`` maps each candidate emphasis to its mean cross-validated log loss.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    telling: DiscriminativeTerms
    counts: SparseRows
    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    is_copy: np.ndarray
    settings: KnnConfig
    emphasis: float = 0.0
    calibration: Calibration = Calibration()
    losses: dict[float, float] = field(default_factory=dict)

    def weights(self, excluded_fold: int = _FOLDS) -> np.ndarray:
        """Return the weight of each vocabulary term, followed by the out-of-vocabulary weight."""
        factors = np.append(1.0 - self.vocabulary % 2, 1)
        factors[self.telling.terms] += (
            self.emphasis * self.telling.strengths[:, excluded_fold]
        )
        return self.idf * factors

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the toxicity score and evidence for each text."""
        weights, indexes = self._searchable
        vectors = unit_vectors(count_terms(texts, self.vocabulary), weights)
        query_ids, rows, cosines = self._voters(indexes, vectors)
        votes = _sum_weighted_votes(query_ids, self.labels[rows], cosines, len(texts))
        is_evidence = _rank_within_groups(query_ids) < self.settings.witnesses
        neighbours = pa.StructArray.from_arrays(
            [
                self.ids[rows[is_evidence]],
                self.labels[rows[is_evidence]],
                cosines[is_evidence],
            ],
            ["id", "label", "cosine"],
        )
        evidence = arrays.to_list_array(
            neighbours, query_ids[is_evidence].searchsorted(np.arange(len(texts) + 1))
        )
        return logistic(self.calibration.log_odds(votes)), evidence

    def held_out_votes(self, fold: int) -> np.ndarray:
        """Return out-of-fold votes for the examples in ``fold``, using only the other folds."""
        weights = self.weights(fold)
        held_out = unit_vectors(
            self.counts.take(np.flatnonzero(self.folds == fold)), weights
        )
        query_ids, rows, cosines = self._voters(
            self._indexes(weights, self.folds != fold), held_out
        )
        return _sum_weighted_votes(
            query_ids, self.labels[rows], cosines, held_out.n_rows
        )

    @cached_property
    def _searchable(self) -> tuple[np.ndarray, list[BlockMaxIndex]]:
        """Build the weights and indexes once per worker; counts are much cheaper to broadcast."""
        weights = self.weights()
        return weights, self._indexes(weights, True)

    def _indexes(
        self, weights: np.ndarray, include: np.ndarray | bool
    ) -> list[BlockMaxIndex]:
        masks = (~self.is_copy, self.is_copy)
        vectorize = partial(unit_vectors, weights=weights)
        arrays.release_memory()
        return [
            BlockMaxIndex(self.counts, np.flatnonzero(include & mask), vectorize)
            for mask in masks
        ]

    def _voters(
        self, indexes: list[BlockMaxIndex], vectors: SparseRows
    ) -> list[np.ndarray]:
        """Return query indices, example rows and cosines, ordered nearest first for each query."""
        arrays.release_memory()
        k_values = self.settings.voters, self.settings.witnesses
        candidates = (index.nearest(vectors, k) for index, k in zip(indexes, k_values))
        query_ids, rows, cosines = map(np.concatenate, zip(*candidates))
        order = np.lexsort((rows, -cosines, query_ids))
        top_k = order[_rank_within_groups(query_ids[order]) < self.settings.voters]
        return [query_ids[top_k], rows[top_k], cosines[top_k]]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: KnnConfig = KnnConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on the full output of ``sample_labelled_docs``, computing IDF over all of ``docs``.

    Without examples the model gives every text the same low score. Ids must be integers.
    """
    spark = docs.sparkSession
    sample = sample_labelled_docs(
        docs,
        labels,
        label_col,
        settings.max_examples,
        id_col,
        text_col,
        settings.max_example_bytes,
    )
    examples = flag_near_duplicates(sample).withColumn(
        "fold", pmod(F.hash("id"), lit(_FOLDS))
    )
    vocabulary, discriminative_terms = build_vocabulary(
        examples, _FOLDS, settings.min_g_statistic, settings.min_lift
    )
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    idf = compute_idf(select_id_and_text(docs, id_col, text_col), broadcast_vocabulary)
    vectorized = _vectorize_examples(examples, broadcast_vocabulary)
    broadcast_vocabulary.unpersist()
    return _cross_validate(
        spark,
        ToxicityModel(vocabulary, idf, discriminative_terms, *vectorized, settings),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, toxicity ``score`` and ``evidence`` for each input row.

    The score is the probability of label 1. The evidence lists the ``id``, ``label`` and ``cosine``
    of the nearest examples, with ties broken by ascending id. Both depend only on the text, which
    is never truncated. A text that is null, empty or shares no word with any example gets no
    evidence and the score of a neutral vote. Null and duplicate ids are passed through, other
    columns are ignored, and empty input gives an empty result. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores, evidence = broadcast_model.value.judge(batch["text"])
            yield pa.record_batch(
                {"id": batch["id"], "score": scores, "evidence": evidence}
            )

    scored = map_batches(
        select_id_and_text(docs, id_col, text_col), score_batches, _SCORE_SCHEMA
    )
    return scored.withColumnRenamed("id", id_col)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.judge(texts.fill_null(""))[0])

    return docs.filter(score(col(text_col)) < threshold)


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    return np.arange(len(group_ids)) - group_ids.searchsorted(group_ids)


def _sum_weighted_votes(
    query_ids: np.ndarray, labels: np.ndarray, cosines: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum the clean and toxic votes for each text, weighted by squared cosine similarity."""
    return (
        np.bincount(2 * query_ids + labels, cosines**2, 2 * n_texts)
        .reshape(-1, 2)
        .astype(float)
    )


def _fit_calibration(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[float, Calibration]:
    """Return the lowest mean log loss on held-out votes and the calibration that achieves it."""
    toxic_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    candidates = []
    for pseudo_count in _PRIOR_VOTES:
        prior = (pseudo_count * (1 - toxic_rate), pseudo_count * toxic_rate)
        params = fit_platt_scaling(
            Calibration(prior).log_odds(votes), labels, _PRIOR_LOG_ODDS
        )
        fitted = Calibration(prior, *params)
        candidates.append(
            (log_loss(fitted.log_odds(votes), labels) / max(len(labels), 1), fitted)
        )
    return min(candidates)


def _vectorize_examples(examples: DataFrame, vocabulary: Broadcast) -> tuple:
    """Return term counts, ids, labels, folds and near-duplicate flags, sorted by id."""
    metadata_cols = ["id", "label", "fold", "is_copy"]

    def vectorize_batches(batches: Batches) -> Batches:
        for batch in batches:
            offsets, terms, counts = count_terms(batch["text"], vocabulary.value)
            with_terms = batch.select(metadata_cols).append_column(
                "terms", arrays.pack_binary(terms, offsets)
            )
            yield with_terms.append_column(
                "counts", arrays.pack_binary(counts, offsets)
            )

    schema = (
        "id long, label int, fold int, is_copy boolean, terms binary, counts binary"
    )
    table = map_batches(examples, vectorize_batches, schema).toArrow().sort_by("id")
    terms, offsets = arrays.unpack_binary(table["terms"], np.int32)
    counts, _ = arrays.unpack_binary(table["counts"], np.int32)
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return SparseRows(offsets, terms, counts), *(
        table[name].to_numpy() for name in metadata_cols
    )


def _cross_validate(spark: SparkSession, model: ToxicityModel) -> ToxicityModel:
    """Return the calibrated model with the best emphasis, running one task per (emphasis, fold)."""
    emphases = model.settings.emphases
    broadcast_model = spark.sparkContext.broadcast(model)

    def run_trials(batches: Batches) -> Batches:
        for trial in (
            trial_id for batch in batches for trial_id in batch["id"].to_pylist()
        ):
            emphasis_idx, fold = divmod(trial, _FOLDS)
            votes = replace(
                broadcast_model.value, emphasis=emphases[emphasis_idx]
            ).held_out_votes(fold)
            yield pa.record_batch(
                {"tried": [emphasis_idx], "fold": [fold], "votes": [votes.ravel()]}
            )

    n_trials = len(emphases) * _FOLDS
    trials = spark.range(n_trials, numPartitions=n_trials)
    results = map_batches(
        trials, run_trials, "tried long, fold long, votes array<double>"
    ).collect()
    broadcast_model.unpersist()
    votes = np.zeros((len(emphases), len(model.ids), 2))
    for emphasis_idx, fold, fold_votes in results:
        votes[emphasis_idx, model.folds == fold] = np.reshape(fold_votes, (-1, 2))

    fits = {
        emphasis: _fit_calibration(cv_votes, model.labels)
        for emphasis, cv_votes in zip(emphases, votes)
    }
    losses = {emphasis: loss for emphasis, (loss, _) in fits.items()}
    best = min(emphases, key=losses.get)
    return replace(model, emphasis=best, calibration=fits[best][1], losses=losses)
