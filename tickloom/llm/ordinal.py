"""Ordinal regression on sparse features with a cumulative-link model (McCullagh, 1980).

An example's score is the sum of its feature weights, and increasing thresholds map scores to grades:
``P(grade > g) = sigmoid(score - thresholds[g])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FeatureSets:
    """Sparse feature indices in CSR layout: example ``i`` has ``features[bounds[i]:bounds[i + 1]]``."""

    features: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of features in each example."""
        return np.diff(self.bounds)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the ``weights`` of each example's features."""
        sums = np.zeros(len(self.sizes))
        has_features = self.sizes > 0
        sums[has_features] = np.add.reduceat(
            weights[self.features], self.bounds[:-1][has_features], dtype=float
        )
        return sums


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Safe for infinite inputs."""
    return np.exp(-np.logaddexp(0, -values))


def compute_g_statistics(
    examples: FeatureSets, grades: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute the G statistic of each feature's grade distribution against the distribution over all features."""
    occurrence_grades = np.repeat(grades, examples.sizes)
    feature_counts = np.bincount(examples.features, minlength=n_features)
    statistic = np.zeros(n_features)
    for grade in np.unique(grades):
        observed = np.bincount(
            examples.features[occurrence_grades == grade], minlength=n_features
        )
        nonzero = observed > 0
        expected = feature_counts[nonzero] * observed.sum() / len(examples.features)
        statistic[nonzero] += (
            2 * observed[nonzero] * np.log(observed[nonzero] / expected)
        )
    return statistic


def fit_cumulative_link(
    examples: FeatureSets,
    grades: np.ndarray,
    n_grades: int,
    n_features: int,
    penalty: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with the L2 term ``penalty * ||params||**2 / 2``."""

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Thresholds after the first are parameterised as log gaps, so they are always increasing.
        gaps = np.append(params[n_features], np.exp(params[n_features + 1 :]))
        return params[:n_features], np.cumsum(gaps)

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = examples.scores(weights)
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into three terms for numerical stability.
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_lower = sigmoid(lower) + (1 / gap_factor - 1)
        grad_upper = -sigmoid(-upper) - (1 / gap_factor - 1)
        grad_weights = np.bincount(
            examples.features,
            np.repeat(-grad_lower - grad_upper, examples.sizes),
            n_features,
        )
        grad_cutpoints = np.bincount(grades, grad_lower, n_grades + 1) + np.bincount(
            grades + 1, grad_upper, n_grades + 1
        )
        grad_gaps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return (
            loss + penalty * params @ params / 2,
            np.append(grad_weights, grad_gaps) + penalty * params,
        )

    return unpack(
        _minimise(loss_and_grad, np.zeros(n_features + n_grades - 1), max_steps)
    )


def _minimise(
    loss_and_grad: Callable, params: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (grad, grad * (1 + np.linalg.norm(grad)))
        )
        if not grad_diff.any():
            break
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        with np.errstate(all="ignore"):
            while (
                not (trial := loss_and_grad(params + direction))[0]
                <= loss + 1e-4 * grad @ direction
            ):
                direction /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - grad
        params, (loss, grad) = params + direction, trial
        if improvement <= _TOLERANCE * loss:
            break
        if direction @ grad_diff > 0:
            history.append((direction, grad_diff))
    return params
