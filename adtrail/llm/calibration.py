"""From a model's raw values to chances."""

from __future__ import annotations

import math

import numpy as np


def calibrate(values: np.ndarray, labels: np.ndarray, sizes: dict[int, int]) -> tuple[float, float]:
    """Scale and offset that turn values into log odds, for classes as frequent as ``sizes``.

    A logistic curve is fitted to slightly softened labels, which keeps it finite where the
    values tell the classes apart without fault. With one class only, or none, every value
    gets the base rate.
    """
    y = np.asarray(labels, float)
    if len(y) == 0 or y.min() == y.max():
        rate = (sizes.get(1, 0) + 1) / (sizes.get(0, 0) + sizes.get(1, 0) + 2)
        return 0.0, math.log(rate / (1 - rate))
    ones = y.sum()
    zeros = len(y) - ones
    weights = np.where(y == 1, sizes[1] / ones, sizes[0] / zeros)
    weights /= weights.sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    centre, spread = values.mean(), values.std() or 1.0
    x = np.stack([(values - centre) / spread, np.ones(len(y))])

    def loss(beta: np.ndarray) -> float:
        logits = beta @ x
        return float(weights @ (np.logaddexp(0, logits) - target * logits))

    beta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -500, 500)))
        step = np.linalg.solve((x * (weights * p * (1 - p))) @ x.T + 1e-9 * np.eye(2), x @ (weights * (p - target)))
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta - step
        if np.abs(step).max() < 1e-8:
            break
    scale = beta[0] / spread
    return float(scale), float(beta[1] - scale * centre)
