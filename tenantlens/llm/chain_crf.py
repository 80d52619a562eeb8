"""Linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of the feature weights of items labelled 1, plus a weight
for each transition between consecutive labels. Each transition type has its own weights.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenantlens.llm.support import arrays

_LEARNING_RATE = 0.4


class ChainCrf(NamedTuple):
    """CRF with feature ``weights`` and transition weights ``steps[type][previous_label][label]``."""

    weights: Mapping[str, float]
    steps: list[list[list[float]]]

    def viterbi(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[int]:
        """Decode the most likely labels from each item's features and incoming transition type."""
        best_scores, backpointers = (0.0, 0.0), []
        for item_features, transition_type in zip(features, transition_types):
            transition = (
                self.steps[transition_type]
                if backpointers
                else ((0.0, 0.0), (0.0, 0.0))
            )
            scores_to_0 = (
                best_scores[0] + transition[0][0],
                best_scores[1] + transition[1][0],
            )
            scores_to_1 = (
                best_scores[0] + transition[0][1],
                best_scores[1] + transition[1][1],
            )
            backpointers.append(
                (scores_to_0[1] > scores_to_0[0], scores_to_1[1] > scores_to_1[0])
            )
            best_scores = max(scores_to_0), max(scores_to_1) + sum(
                self.weights.get(name, 0.0) for name in item_features
            )
        label = best_scores[1] > best_scores[0]
        labels = []
        for prev_labels in reversed(backpointers):
            labels.append(int(label))
            label = prev_labels[label]
        return labels[::-1]


def train_chain_crf(
    sequences: pa.Table,
    n_transition_types: int,
    l2: float = 1e-6,
    dropout: float = 0.1,
    epochs: int = 20,
    batch_size: int = 200,
) -> ChainCrf:
    """Fit a CRF by maximum likelihood on the list columns ``features``, ``kinds`` and ``labels``.

    Weights are initialised to zero and trained with mini-batch AdaGrad, using L2 regularisation of
    strength ``l2`` per item. Each update masks a ``dropout`` fraction of the features so that one
    feature cannot absorb another's weight. With no training data, the model always predicts 0.
    """
    items = pc.list_flatten(sequences["features"])
    if not len(items):
        return ChainCrf({}, np.zeros((n_transition_types, 2, 2)).tolist())
    encoded = pc.list_flatten(items).combine_chunks().dictionary_encode()
    vocab = encoded.dictionary.to_pylist()
    feature_ids = encoded.indices.to_numpy()
    transition_types, labels = (
        pc.list_flatten(sequences[name]).to_numpy() for name in ("kinds", "labels")
    )
    lengths, feature_counts = (
        pc.list_value_length(column).to_numpy()
        for column in (sequences["labels"], items)
    )
    item_offsets = arrays.lengths_to_offsets(lengths)
    feature_offsets = arrays.lengths_to_offsets(feature_counts)

    parameters, rng = np.zeros(
        len(vocab) + 4 * n_transition_types
    ), np.random.default_rng(0)
    weights = parameters[: len(vocab)]
    transitions = parameters[len(vocab) :].reshape(n_transition_types, 2, 2)

    def compute_gradient(start: int, end: int) -> np.ndarray:
        batch = slice(item_offsets[start], item_offsets[end])
        batch_features = feature_ids[
            feature_offsets[batch.start] : feature_offsets[batch.stop]
        ]
        dropout_mask = (rng.random(len(batch_features)) >= dropout) / (1 - dropout)
        item_indices = np.repeat(
            np.arange(batch.stop - batch.start), feature_counts[batch]
        )
        scores = np.bincount(
            item_indices,
            weights[batch_features] * dropout_mask,
            batch.stop - batch.start,
        )
        marginals, pair_residuals = compute_marginals(
            scores, transitions[transition_types[batch]], lengths[start:end]
        )
        non_initial = np.setdiff1d(
            np.arange(len(scores)), item_offsets[start:end] - batch.start
        )
        pair_residuals[
            non_initial, labels[batch][non_initial - 1], labels[batch][non_initial]
        ] -= 1
        feature_grad = np.bincount(
            batch_features,
            (marginals - labels[batch])[item_indices] * dropout_mask,
            len(vocab),
        )
        transition_grad = [
            pair_residuals[transition_types[batch] == type_id].sum(axis=0)
            for type_id in range(n_transition_types)
        ]
        return np.append(feature_grad, transition_grad) / len(scores) + l2 * parameters

    squared_grad_sum = np.full(len(parameters), 1e-7)
    for _ in range(epochs):
        for start in range(0, len(sequences), batch_size):
            grad = compute_gradient(start, min(start + batch_size, len(sequences)))
            squared_grad_sum += grad**2
            parameters -= _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return ChainCrf(dict(zip(vocab, weights.tolist())), transitions.tolist())


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward, vectorised across concatenated sequences of the given lengths.

    Takes each item's emission score for label 1 and its incoming transition weights. Returns each
    item's marginal probability of label 1 and the 2x2 pairwise marginals of its incoming
    transition, which are zero for the first item of a sequence.
    """
    emissions = np.column_stack([np.zeros(len(scores)), scores])
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    indices_by_timestep = [starts[lengths > t] + t for t in range(1, lengths.max())]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in indices_by_timestep:
        forward[idx] += np.logaddexp.reduce(
            forward[idx - 1, :, None] + transitions[idx], axis=1
        )
    for idx in reversed(indices_by_timestep):
        suffix_scores = (emissions[idx] + backward[idx])[:, None, :]
        backward[idx - 1] = np.logaddexp.reduce(
            transitions[idx] + suffix_scores, axis=2
        )

    log_partition = np.logaddexp.reduce(forward + backward, axis=1)
    suffix_scores = (emissions + backward - log_partition[:, None])[:, None, :]
    pair_log_probs = (
        np.roll(forward, 1, axis=0)[:, :, None] + transitions + suffix_scores
    )
    pair_log_probs[starts[lengths > 0]] = -np.inf
    return np.exp(forward[:, 1] + backward[:, 1] - log_partition), np.exp(
        pair_log_probs
    )
