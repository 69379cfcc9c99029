"""In-memory logistic regression and calibration for training sets of bounded size."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import tanh


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def probability(logit: Column) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * logit)


@dataclass(frozen=True)
class LinearModel:
    """Linear model that maps each row of a feature matrix to log-odds."""

    weights: np.ndarray
    intercept: float = 0.0

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Avoid a matrix product so that floating-point rounding does not depend on batching.
        return (features * self.weights).sum(axis=1) + self.intercept


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: LinearModel,
    ridge: float,
) -> LinearModel:
    """Fit a logistic regression using the damped Newton method.

    The log loss is weighted by ``counts`` and L2-regularized towards ``prior``. Returns ``prior``
    if there are no training rows.
    """
    design = np.ones((len(features), features.shape[1] + 1))
    design[:, :-1] = features
    prior_coefs = np.append(prior.weights, prior.intercept)

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + 0.5 * ridge * np.square(coefs - prior_coefs).sum()

    coefs = prior_coefs
    for _ in range(50):
        predicted = sigmoid(design @ coefs)
        gradient = design.T @ (counts * (predicted - targets)) + ridge * (
            coefs - prior_coefs
        )
        scaled = design * np.sqrt(counts * predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + ridge * np.eye(len(coefs)), gradient)
        if gradient @ step < 1e-6 * (1 + counts.sum()):
            break
        current_loss = loss(coefs)
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step
    return LinearModel(coefs[:-1], float(coefs[-1]))


def calibrate(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> LinearModel:
    """Fit Platt scaling to map one or more columns of held-out scores to label log-odds.

    Targets are smoothed by class size to avoid overconfidence on small, separable samples. If there
    are no examples, the returned model averages the scores.
    """
    positives = counts[labels].sum()
    negatives = counts[~labels].sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    mean_model = LinearModel(np.full(scores.shape[1], 1 / scores.shape[1]))
    return fit_logistic(scores, targets, counts, mean_model, ridge=0.05)
