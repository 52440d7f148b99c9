"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Every token has a label, where 0 is the background label. Chain edges connect adjacent tokens, and skip edges connect
similar tokens at any distance. All edges of a type share one table of potentials. Skip edges introduce cycles, so
marginals are computed by loopy belief propagation in both training and inference.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sliceworks.llm.batches import lengths_to_offsets

# A fixed iteration count keeps a document's result independent of the other documents in its batch.
_MESSAGE_PASSING_ITERATIONS = 10
_DAMPING = 0.25
_EPOCHS = 40
_LEARNING_RATE = 0.5
_FEATURE_VARIANCE = 1.0
_EDGE_VARIANCE = 0.1
_LOG_ZERO = -200.0


class TokenGraph(NamedTuple):
    """A graph with a row of feature indices and a label for each token, and a pair of token indices for each edge."""

    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skips: np.ndarray

    @classmethod
    def union(cls, graphs: Sequence[TokenGraph]) -> TokenGraph:
        """Return the disjoint union of the graphs, so that they can be processed as one vectorized batch."""
        offsets = lengths_to_offsets([len(graph.labels) for graph in graphs])
        reindexed = (
            graph._replace(chain=graph.chain + offset, skips=graph.skips + offset)
            for graph, offset in zip(graphs, offsets)
        )
        return cls(*map(np.concatenate, zip(*reindexed)))


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with log potentials for feature-label pairs and for the label pairs on chain edges and skip edges."""

    feature_weights: np.ndarray
    chain_weights: np.ndarray
    skip_weights: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return each token's marginal label probabilities, conditioned on the nonzero labels in ``graph``."""
        scores = self._scores(graph)
        observed = np.flatnonzero(graph.labels)
        scores[observed] = _LOG_ZERO
        scores[observed, graph.labels[observed]] = 0
        return self._propagate(graph, scores, observed)[0]

    def fit(self, graph: TokenGraph) -> SkipChainCRF:
        """Fit a new CRF to the labels of ``graph`` with AdaGrad, using a Gaussian prior centered on these weights."""
        priors = (self.feature_weights, self.chain_weights, self.skip_weights)
        variances = (_FEATURE_VARIANCE, _EDGE_VARIANCE, _EDGE_VARIANCE)
        weights = [prior.copy() for prior in priors]
        accumulators = [np.ones_like(prior) for prior in priors]
        for _ in range(_EPOCHS):
            gradients = SkipChainCRF(*weights).gradients(graph)
            for weight, prior, variance, gradient, accumulator in zip(
                weights, priors, variances, gradients, accumulators
            ):
                gradient -= (weight - prior) / variance
                accumulator += gradient**2
                weight += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return SkipChainCRF(*weights)

    def gradients(self, graph: TokenGraph) -> list[np.ndarray]:
        """Return the log-likelihood gradient of each weight table: empirical counts minus expected counts."""
        one_hot = np.eye(len(self.chain_weights))[graph.labels]
        beliefs, cavity_beliefs = self._propagate(
            graph, self._scores(graph), np.empty(0, int)
        )
        residuals = np.repeat(one_hot - beliefs, graph.features.shape[1], axis=0)
        gradients = [
            _scatter_add_rows(
                residuals, graph.features.ravel(), len(self.feature_weights)
            )
        ]
        for (edges, potential), (left, right) in zip(
            self._edge_types(graph), cavity_beliefs
        ):
            normalizer = ((left @ potential) * right).sum(axis=1, keepdims=True)
            gradients.append(
                one_hot[edges[:, 0]].T @ one_hot[edges[:, 1]]
                - potential * ((left / normalizer).T @ right)
            )
        return gradients

    def _scores(self, graph: TokenGraph) -> np.ndarray:
        return sum(self.feature_weights[column] for column in graph.features.T)

    def _edge_types(self, graph: TokenGraph) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (graph.chain, np.exp(self.chain_weights)),
            (graph.skips, np.exp(self.skip_weights)),
        ]

    def _propagate(
        self, graph: TokenGraph, scores: np.ndarray, observed: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run synchronous sum-product message passing. ``observed`` tokens send messages but ignore incoming ones.

        Returns the token beliefs and, for each edge type, the cavity beliefs: the beliefs at both endpoints of
        every edge, excluding that edge's own message.
        """
        edge_types = self._edge_types(graph)
        # For each edge type, the log messages into the left and right endpoints of its edges.
        messages = [
            np.zeros((2, len(edges), len(potential))) for edges, potential in edge_types
        ]
        for _ in range(_MESSAGE_PASSING_ITERATIONS + 1):
            incoming = sum(
                _scatter_add_rows(
                    np.concatenate(edge_messages), edges.T.ravel(), len(scores)
                )
                for (edges, _), edge_messages in zip(edge_types, messages)
            )
            incoming[observed] = 0
            log_beliefs = scores + incoming
            cavity_beliefs = [
                _softmax(log_beliefs[edges.T] - edge_messages)
                for (edges, _), edge_messages in zip(edge_types, messages)
            ]
            for (_, potential), (left, right), edge_messages in zip(
                edge_types, cavity_beliefs, messages
            ):
                edge_messages *= _DAMPING
                edge_messages += (1 - _DAMPING) * np.log(
                    [right @ potential.T, left @ potential]
                )
        return _softmax(log_beliefs), cavity_beliefs


def _scatter_add_rows(rows: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(indices, column, size) for column in rows.T]
    ).astype(np.float64)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)
