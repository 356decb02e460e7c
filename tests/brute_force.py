"""Brute-force reference implementations of the statistics, written directly from their definitions."""

from fractions import Fraction

import numpy as np


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= score].mean() for score in scores[labels == 1]] or [0.0]
        )
    )


def roc_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean(
            [
                (negatives < score).mean() + (negatives == score).mean() / 2
                for score in positives
            ]
        )
    )


def recall_threshold(labels, scores, target_recall=Fraction(85, 100)) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    candidates = sorted({*scores.tolist(), *(step / 100 for step in range(1, 100))})
    feasible = []
    for threshold in candidates:
        alerts = scores >= threshold
        true_positives = int(labels[alerts].sum())
        if Fraction(true_positives, max(int(labels.sum()), 1)) >= target_recall:
            feasible.append(
                (Fraction(true_positives, max(int(alerts.sum()), 1)), threshold)
            )
    return max(feasible)[1] if feasible else candidates[0]


def isotonic_map(labels, scores):
    """Fit an isotonic regression with the max-min formula and return the calibration function."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_positives, cum_counts = (
        np.r_[0, np.bincount(knot_indices, weights).cumsum()]
        for weights in (labels, None)
    )
    levels = np.zeros(len(knots))
    for start in range(len(knots)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        levels[start:] = np.maximum(
            levels[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return lambda values: np.interp(values, knots, levels)


def sigmoid_map(labels, scores):
    """Fit an L2-regularised logistic regression by full-batch damped Newton steps and return the calibration function."""
    design, coefs = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)
    for _ in range(300):
        fitted = 1 / (1 + np.exp(-design @ coefs))
        hessian = (design.T * (fitted * (1 - fitted))) @ design + np.diag([1.0, 0.0])
        coefs -= 0.5 * np.linalg.solve(
            hessian, design.T @ (fitted - np.asarray(labels)) + [coefs[0], 0.0]
        )
    return lambda values: 1 / (1 + np.exp(-(coefs[0] * np.asarray(values) + coefs[1])))
