"""Logistic regression on grouped observations that have been pre-aggregated in Spark."""

import numpy as np

MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    positive_rates: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit weights that predict each group's positive rate from its row of `features`.

    `counts` holds the number of observations per group. An L2 penalty of strength `pull` shrinks
    the weights towards `prior`, so the result equals `prior` when there are no observations.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - positive_rates * logits)
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - positive_rates)) + pull * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
