"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001), vectorized across chains."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from heftbook.llm.arrays import counts_to_offsets, counts_to_group_ids, concat_ranges

POSITIONS_PER_LANE = 128
_EPSILON = 1e-12


class Chains(NamedTuple):
    """Concatenated chains of the given `lengths`, where `items` holds the item ID at each position.

    Features are stored once per distinct item: item `feature_items[k]` has feature `features[k]`.
    """

    lengths: np.ndarray
    items: np.ndarray
    feature_items: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission scores `weights[label, feature]` and transition scores `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Chains, np.ndarray]],
        n_labels: int,
        n_features: int,
        steps: int = 80,
    ) -> Self:
        """Fit to (chains, labels) batches by maximum likelihood, using AdaGrad with one batch per step."""
        model = cls(
            np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
        )
        parameters = (model.weights, model.transitions)
        squared_grad_sums = [np.ones_like(param) for param in parameters]
        # An emission score sums dozens of weights, so weights use a lower learning rate than transitions.
        learning_rates = (0.05, 0.5)
        for step in range(steps):
            gradients = model.gradients(*batches[step % len(batches)])
            for param, gradient, squared_grad_sum, lr in zip(
                parameters, gradients, squared_grad_sums, learning_rates
            ):
                squared_grad_sum += gradient**2
                param += lr * gradient / np.sqrt(squared_grad_sum)
        return model

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of each label at each position, conditioned on the entire chain."""
        return self._forward_backward(chains)[0]

    def gradients(
        self, chains: Chains, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for weights and transitions: observed minus expected counts."""
        marginals, forward, backward = self._forward_backward(chains)
        n_labels, n_features = self.weights.shape
        observed = np.eye(n_labels)[labels]
        n_items = chains.feature_items.max() + 1
        item_grads = [
            np.bincount(chains.items, residuals, n_items)
            for residuals in (observed - marginals).T
        ]
        weight_grads = [
            np.bincount(chains.features, residuals[chains.feature_items], n_features)
            for residuals in item_grads
        ]

        exp_transitions = np.exp(self.transitions)
        left = concat_ranges(counts_to_offsets(chains.lengths)[:-1], chains.lengths - 1)
        normalizers = ((forward[left] @ exp_transitions) * backward[left + 1]).sum(
            axis=1, keepdims=True
        )
        expected = exp_transitions * (
            forward[left].T @ (backward[left + 1] / normalizers)
        )
        return (
            np.array(weight_grads, np.float32),
            observed[left].T @ observed[left + 1] - expected,
        )

    def _forward_backward(
        self, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return marginals and scaled forward and backward scores. Both scores include the position's own potential."""
        scores = np.array(
            [
                np.bincount(chains.feature_items, row.take(chains.features))
                for row in self.weights
            ]
        )
        potentials = (
            np.exp(scores - scores.max(axis=0)).T.copy().take(chains.items, axis=0)
        )
        exp_transitions = np.exp(self.transitions)
        forward = potentials * _forward_messages(
            potentials, exp_transitions, chains.lengths
        )
        backward = _forward_messages(
            potentials[::-1].copy(), exp_transitions.T, chains.lengths[::-1]
        )[::-1]
        return _normalize_rows(forward * backward), forward, potentials * backward


def _forward_messages(
    potentials: np.ndarray, exp_transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the scaled total score of all paths from the start of the chain to each position and label.

    Long chains are processed in vectorized segments (lanes), each initialized with a uniform message.
    Each lane continues into the next and corrects its messages until they converge, which is fast because the
    initial message's influence decays geometrically. The result matches a sequential pass in far fewer steps.
    """
    offsets = counts_to_offsets(lengths)
    n_lanes = -(-(lengths - 1) // POSITIONS_PER_LANE)
    chain_ids = counts_to_group_ids(n_lanes)
    positions = offsets[chain_ids] + POSITIONS_PER_LANE * concat_ranges(0, n_lanes)
    last_positions = offsets[chain_ids + 1] - 1
    messages = np.ones_like(potentials)
    ones = np.ones(len(exp_transitions))
    lane_messages = messages[positions]
    while len(positions):
        lane_messages = _normalize_rows(
            (potentials.take(positions, axis=0) * lane_messages) @ exp_transitions
        )
        positions = positions + 1
        delta = abs(lane_messages - messages.take(positions, axis=0)) @ ones
        messages[positions] = lane_messages
        active = np.flatnonzero((delta > _EPSILON) & (positions < last_positions))
        positions = positions[active]
        last_positions = last_positions[active]
        lane_messages = lane_messages.take(active, axis=0)
    return messages


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))
