"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy import logaddexp


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores ``features @ weights`` per label 1 and ``transitions[a, b]`` per a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels by Viterbi decoding. Ties resolve to 0."""
        scores = (features * self.weights).sum(axis=1).tolist()
        (t00, t01), (t10, t11) = self.transitions.tolist()
        labels = [False] * len(scores)
        for start, end in pairwise(np.unique(offsets).tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                into_0 = (best_0 + t00, best_1 + t10)
                into_1 = (best_0 + t01, best_1 + t11)
                backpointers.append((into_0[1] > into_0[0], into_1[1] > into_1[0]))
                best_0, best_1 = max(into_0), max(into_1) + score
            labels[end - 1] = best_1 > best_0
            for position in range(end - 1, start, -1):
                labels[position - 1] = backpointers.pop()[labels[position]]
        return np.array(labels, bool)

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of label 1 per position and expected transition counts.

        ``features`` has shape (positions, sequences, features). Runs the forward-backward
        algorithm on the log odds of label 1.
        """
        scores = features @ self.weights
        (t00, t01), (t10, t11) = self.transitions
        forward, backward = scores.copy(), scores.copy()
        for position in range(1, len(scores)):
            alpha = forward[position - 1]
            beta = backward[-position]
            forward[position] += logaddexp(t01, alpha + t11) - logaddexp(
                t00, alpha + t10
            )
            backward[-position - 1] += logaddexp(t10, beta + t11) - logaddexp(
                t00, beta + t01
            )
        alphas = forward[:-1].ravel()
        betas = backward[1:].ravel()
        pair_scores = np.stack([np.zeros_like(betas), betas, alphas, alphas + betas])
        pair_scores += self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        marginals = 0.5 + 0.5 * np.tanh((forward + backward - scores) / 2)
        return marginals, (pair_scores / pair_scores.sum(axis=0)).sum(axis=1).reshape(
            2, 2
        )


def fit_chain(
    features: np.ndarray,
    labels: np.ndarray,
    seq_len: int = 32,
    l2_penalty: float = 1.0,
    n_steps: int = 300,
) -> ChainModel:
    """Fit a CRF by L2-regularized maximum likelihood on one sequence split into equal chunks.

    Uses the Adam optimizer on standardized features. The first feature must be the intercept
    (constant 1). Empty input yields all-zero weights, so every position decodes as label 0.
    """
    n_features = features.shape[1]
    if not len(labels):
        return ChainModel(np.zeros(n_features), np.zeros((2, 2)))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.1)
    mean[0], std[0] = 0, 1
    positions = np.resize(
        np.arange(len(labels)), (-(-len(labels) // seq_len), seq_len)
    ).T
    inputs = ((features - mean) / std)[positions]
    targets = labels[positions].astype(int)
    observed_counts = np.bincount((2 * targets[:-1] + targets[1:]).ravel(), minlength=4)
    params, momentum, variance = np.zeros((3, n_features + 4))
    for step in range(1, n_steps + 1):
        model = ChainModel(params[:n_features], params[n_features:].reshape(2, 2))
        marginals, expected_counts = model.expectations(inputs)
        weight_grad = np.tensordot(targets - marginals, inputs)
        grad = (
            np.concatenate([weight_grad, observed_counts - expected_counts.ravel()])
            - l2_penalty * params
        )
        momentum = 0.9 * momentum + 0.1 * grad
        variance = 0.99 * variance + 0.01 * grad**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        params = params + 0.2 * (1 - step / n_steps) * direction
    weights = params[:n_features] / std
    weights[0] -= weights @ mean
    return ChainModel(weights, params[n_features:].reshape(2, 2))
