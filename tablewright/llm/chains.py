"""A binary linear-chain conditional random field (CRF), vectorized over concatenated sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import explode_indices
from tablewright.llm.optimize import minimize, sigmoid


class Posterior(NamedTuple):
    """Per-element marginal probabilities of state 1, expected transition counts, and the log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


class LinearChainCRF(NamedTuple):
    """A CRF with emission score ``features @ weights`` for state 1 and score ``transitions[i, j]`` from i to j."""

    weights: np.ndarray
    transitions: np.ndarray

    def posterior(self, features: np.ndarray, lengths: np.ndarray) -> Posterior:
        """Run the forward-backward algorithm on concatenated sequences of the given ``lengths``."""
        sequence_ids, positions = explode_indices(lengths)
        logits = np.einsum("ij,j->i", features, self.weights)
        emissions = sigmoid(np.stack([-logits, logits]))
        potentials = np.exp(self.transitions)
        forward = _forward_probabilities(emissions, potentials, positions)
        backward = _forward_probabilities(
            emissions[:, ::-1],
            potentials.T,
            (lengths[sequence_ids] - 1 - positions)[::-1],
        )[:, ::-1]

        previous = np.roll(forward, 1, axis=1) * (positions > 0)
        predicted = (
            previous[0] * potentials[0, :, None]
            + previous[1] * potentials[1, :, None]
            + (positions == 0)
        )
        backward = backward / (predicted * backward).sum(axis=0)
        log_partition = (
            np.log((predicted * emissions).sum(axis=0)).sum()
            + np.logaddexp(0, logits).sum()
        )
        return Posterior(
            np.minimum(predicted[1] * backward[1], 1),
            potentials * (previous @ backward.T),
            log_partition,
        )


def _forward_probabilities(
    emissions: np.ndarray, potentials: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the state probabilities at each element, conditioned on its sequence up to that position.

    These are prefix products of 2 x 2 matrices. A scan that doubles its stride needs 20 vectorized passes for a
    sequence of a million elements, instead of a million Python iterations.
    """
    products = np.where(positions > 0, potentials[:, :, None], 1.0) * emissions
    stride = 1
    while stride <= positions.max(initial=0):
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        np.divide(
            combined,
            combined.sum(axis=(0, 1)),
            out=right,
            where=positions[stride:] >= stride,
        )
        stride *= 2
    return products[0] / products[0].sum(axis=0)


def fit_crf(
    features: np.ndarray, states: np.ndarray, lengths: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximizing the log-likelihood of ``states`` with an L2 term of ``penalty * ||params||^2 / 2``."""
    non_initial = np.flatnonzero(explode_indices(lengths)[1])
    observed = np.concatenate(
        [
            states @ features,
            np.bincount(2 * states[non_initial - 1] + states[non_initial], minlength=4),
        ]
    )

    def build_crf(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = build_crf(parameters).posterior(features, lengths)
        expected = np.concatenate(
            [posterior.marginals @ features, posterior.transitions.ravel()]
        )
        loss = (
            posterior.log_partition
            - observed @ parameters
            + penalty * (parameters @ parameters) / 2
        )
        return loss, expected - observed + penalty * parameters

    return build_crf(
        minimize(loss_and_gradient, np.zeros(len(observed)), tolerance=1e-5)
    )
