"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix of bounded size.

``P(grade > k) = sigmoid(score - thresholds[k])``, where the score is a linear combination of the features
shared by all thresholds. Weights are non-negative and L1-regularised, which keeps them sparse.
"""

from dataclasses import dataclass

import numpy as np

# Regularisation strength, relative to one example's log-likelihood. Applied as an L1 penalty despite the name.
L2_PENALTY = 0.2

# Initialise the first threshold so that the model starts by predicting the lowest grade with high probability.
FIRST_THRESHOLD = 4.0
MIN_GAP = 1e-3

# Adam hyperparameters. The learning rate decays linearly to zero.
ITERATIONS = 600
INITIAL_LEARNING_RATE = 0.3
GRADIENT_DECAY = 0.9
SQUARED_GRADIENT_DECAY = 0.99
EPSILON = 1e-12


@dataclass(frozen=True)
class SparseExamples:
    """A feature matrix in COO format, ``X[rows[i], columns[i]] = values[i]``, with one grade per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    grades: np.ndarray


def fit_ordinal(
    examples: SparseExamples, num_features: int, max_grade: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ``max_grade`` ascending thresholds that maximise the penalised likelihood."""
    # Parameterise thresholds as the first value plus gaps, so that lower bounds enforce their ordering.
    params = np.concatenate(
        [np.zeros(num_features), [FIRST_THRESHOLD], np.ones(max_grade - 1)]
    )
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(max_grade - 1, MIN_GAP)]
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, ITERATIONS + 1):
        gradient = _gradient(
            examples, params[:num_features], np.cumsum(params[num_features:])
        )
        first_moment += (1 - GRADIENT_DECAY) * (gradient - first_moment)
        second_moment += (1 - SQUARED_GRADIENT_DECAY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - GRADIENT_DECAY**step)
            / np.sqrt(second_moment / (1 - SQUARED_GRADIENT_DECAY**step) + EPSILON)
        )
        params = np.maximum(
            params - INITIAL_LEARNING_RATE * (1 - step / ITERATIONS) * direction,
            lower_bounds,
        )
    return params[:num_features], np.cumsum(params[num_features:])


def _gradient(
    examples: SparseExamples, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the penalised loss with respect to the weights, first threshold and gaps.

    A grade between the bounds ``a < b`` has probability
    ``sigmoid(b - score) * sigmoid(score - a) * (1 - exp(a - b))``, whose log has numerically stable derivatives.
    """
    grades = examples.grades
    scores = np.bincount(
        examples.rows, weights[examples.columns] * examples.values, len(grades)
    )
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_above = _sigmoid(scores - bounds[grades + 1])
    p_below = _sigmoid(bounds[grades] - scores)
    gap_term = (1 / np.expm1(np.diff(bounds)))[grades]

    weight_grad = np.bincount(
        examples.columns,
        (p_above - p_below)[examples.rows] * examples.values,
        len(weights),
    )
    bound_grad = np.bincount(grades, p_below + gap_term, len(bounds)) - np.bincount(
        grades + 1, p_above + gap_term, len(bounds)
    )
    return np.concatenate(
        [weight_grad + L2_PENALTY, np.cumsum(bound_grad[-2:0:-1])[::-1]]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
