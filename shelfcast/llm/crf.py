"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of the feature weights at every position labelled true, plus a transition
weight for each pair of adjacent labels. The transition weight depends on the *relation* between the two positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from shelfcast.llm.text import ragged_range

_ZERO_TRANSITIONS = ((0.0, 0.0), (0.0, 0.0))


class Chain(NamedTuple):
    """An input sequence: each position's features and relation to the previous position. The start state is false."""

    features: Sequence[Sequence[str]]
    relations: Sequence[str]


@dataclass(frozen=True)
class ChainModel:
    """Feature weights and a ``[previous label][label]`` transition matrix per relation. Unknown names have weight 0."""

    weights: Mapping[str, float]
    transitions: Mapping[str, Sequence[Sequence[float]]]

    def decode(self, sequence: Chain) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to false."""
        score_false = 0.0
        score_true = -np.inf
        backpointers = []
        for features, relation in zip(*sequence):
            from_false, from_true = self.transitions.get(relation, _ZERO_TRANSITIONS)
            to_false = (score_false + from_false[0], score_true + from_true[0])
            to_true = (score_false + from_false[1], score_true + from_true[1])
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            score_false = max(to_false)
            score_true = max(to_true) + sum(
                map(self.weights.get, features, repeat(0.0))
            )
        label, labels = score_true > score_false, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def compute_pairwise_marginals(
    scores: np.ndarray, timesteps: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the marginal probability of each ``[position, previous label, label]`` using forward-backward.

    Sequences are concatenated and processed as a batch: ``timesteps[t]`` indexes the ``t``-th position of each one.
    """
    log_alpha, log_beta = np.zeros((2, len(scores), 2))
    log_alpha[timesteps[0], 1] = -np.inf
    for indices in timesteps[1:]:
        log_alpha[indices] = np.logaddexp.reduce(
            log_alpha[indices - 1, :, None] + scores[indices - 1], axis=1
        )
    for indices in timesteps[:0:-1]:
        log_beta[indices - 1] = np.logaddexp.reduce(
            scores[indices] + log_beta[indices, None, :], axis=2
        )
    log_joint = log_alpha[:, :, None] + scores + log_beta[:, None, :]
    unnormalised = np.exp(log_joint - log_joint.max(axis=(1, 2), keepdims=True))
    return unnormalised / unnormalised.sum(axis=(1, 2), keepdims=True)


def _build_vocabulary(names: Sequence[str]) -> tuple[list[str], np.ndarray]:
    name_to_id = {name: index for index, name in enumerate(sorted(set(names)))}
    return list(name_to_id), np.fromiter(map(name_to_id.get, names), np.int64)


def fit_chain_model(
    examples: Sequence[tuple[Chain, Sequence[bool]]],
    l2_penalty: float = 1.0,
    n_steps: int = 120,
    lr: float = 0.5,
) -> ChainModel:
    """Fit the CRF by maximising the L2-regularised conditional likelihood of the labels with full-batch Adam."""
    features = [names for sequence, _ in examples for names in sequence.features]
    if not features:
        return ChainModel({}, {})
    feature_names, feature_ids = _build_vocabulary(list(chain.from_iterable(features)))
    relation_names, relation_ids = _build_vocabulary(
        [name for sequence, _ in examples for name in sequence.relations]
    )
    position_ids = np.repeat(np.arange(len(features)), list(map(len, features)))
    offsets = ragged_range(0, np.array([len(labels) for _, labels in examples]))
    timesteps = [
        np.flatnonzero(offsets == offset) for offset in range(offsets.max() + 1)
    ]

    labels = np.array([label for _, labels in examples for label in labels], int)
    observed = np.zeros((len(labels), 2, 2))
    observed[
        np.arange(len(labels)), np.where(offsets > 0, np.roll(labels, 1), 0), labels
    ] = 1
    transition_ids = (4 * relation_ids[:, None] + np.arange(4)).ravel()

    parameters, momentum, variance = np.zeros(
        (3, len(feature_names) + 4 * len(relation_names))
    )
    weights = parameters[: len(feature_names)]
    transitions = parameters[len(feature_names) :].reshape(-1, 2, 2)
    for step in range(1, n_steps + 1):
        scores = transitions[relation_ids]
        scores[:, :, 1] += np.bincount(position_ids, weights[feature_ids], len(labels))[
            :, None
        ]
        residuals = observed - compute_pairwise_marginals(scores, timesteps)
        weight_grad = np.bincount(
            feature_ids, residuals[:, :, 1].sum(axis=1)[position_ids]
        )
        grad = (
            np.concatenate(
                [weight_grad, np.bincount(transition_ids, residuals.ravel())]
            )
            - l2_penalty * parameters
        )
        momentum = 0.8 * momentum + 0.2 * grad
        variance = 0.9 * variance + 0.1 * grad**2
        parameters += (
            lr * (1 - step / (n_steps + 1)) * momentum / (np.sqrt(variance) + 1e-8)
        )
    return ChainModel(
        dict(zip(feature_names, weights.tolist())),
        dict(zip(relation_names, transitions.tolist())),
    )
