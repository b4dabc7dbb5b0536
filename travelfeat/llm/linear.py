"""Logistic regression on hashed features, learnt example by example."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def ftrl_weights(examples: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, size: int,
                 epochs: int = 3, rate: float = 0.3, smoothing: float = 1.0, l1: float = 0.5,
                 l2: float = 1.0, seed: int = 3) -> np.ndarray:
    """Weights by follow-the-regularised-leader updates.

    ``examples`` are pairs (distinct feature numbers below ``size``, values),
    ``targets`` the probability of class 1 for each, 0 to 1. Feature 0 may
    serve as the constant. Each weight has its own step size, and weights
    that the data don't move past ``l1`` stay exactly 0.
    """
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0,
                        -(z[at] - np.sign(z[at]) * l1) / ((smoothing + np.sqrt(n[at])) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, values = examples[i]
            w = weights(at)
            g = (sigmoid(w @ values) - targets[i]) * values
            n_new = n[at] + g * g
            z[at] += g - (np.sqrt(n_new) - np.sqrt(n[at])) / rate * w
            n[at] = n_new
    return weights(np.arange(size)).astype(np.float32)
