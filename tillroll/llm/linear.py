"""Logistic regression on sparse rows, fitted on the driver over a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_logistic(
    starts: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray, size: int,
    weight: np.ndarray | None = None, penalty: float = 1e-4, rounds: int = 120, rate: float = 0.3,
    sparse: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Weights and intercept by Adam on the whole sample.

    Row i has ``values`` at ``columns`` from starts[i] to starts[i + 1]; ``target`` may hold
    probabilities.  ``sparse`` pulls every weight to zero by that much per step, so that columns
    which tell little drop out.  The result depends on the input alone.
    """
    owner = np.repeat(np.arange(len(target)), np.diff(starts))
    weight = np.ones(len(target)) if weight is None else weight
    weight = weight / max(weight.sum(), 1e-12)
    w, b = np.zeros(size + 1), 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        score = np.bincount(owner, w[columns] * values, len(target)) + b
        error = (sigmoid(score) - target) * weight
        grad = np.bincount(columns, error[owner] * values, size + 1) + penalty * w
        grad[size] = error.sum()
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8) * (1 - step / (rounds + 1))
        w -= move
        b = w[size]
        if sparse:
            w = np.sign(w) * np.maximum(np.abs(w) - sparse * rate, 0)
            w[size] = b
    return w[:size], float(b)


def calibrate(score: np.ndarray, target: np.ndarray, weight: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities (Platt's method).

    Targets are drawn in slightly, so that classes which the scores part completely still give
    finite answers; the slope is never negative.
    """
    weight = np.ones(len(target)) if weight is None else weight
    ones, zeros = target.sum(), len(target) - target.sum()
    aim = np.where(target > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    scale = max(float(np.std(score)), 1e-9)
    x, a, b = score / scale, 1.0, 0.0
    for _ in range(100):
        p = sigmoid(a * x + b)
        error, spread = (p - aim) * weight, p * (1 - p) * weight
        hessian = np.array([[(spread * x * x).sum() + 1e-6, (spread * x).sum()], [(spread * x).sum(), spread.sum() + 1e-6]])
        step = np.linalg.solve(hessian, [(error * x).sum() + 1e-6 * a, error.sum()])
        a, b = a - float(np.clip(step[0], -2, 2)), b - float(np.clip(step[1], -2, 2))
        if np.abs(step).max() < 1e-6:
            break
    return max(a, 0.0) / scale, b


def area_under_curve(score: np.ndarray, target: np.ndarray) -> float:
    """The chance that a positive row scores above a negative one, ties counting half."""
    order = np.argsort(score, kind="stable")
    _, inverse, counts = np.unique(score[order], return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - (counts - 1) / 2)[inverse]
    ones = target[order] > 0
    n, m = ones.sum(), (~ones).sum()
    return float((rank[ones].sum() - n * (n + 1) / 2) / (n * m)) if n and m else float("nan")
