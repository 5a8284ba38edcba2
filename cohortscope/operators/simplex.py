"""Least squares with weights that are nonnegative and sum to 1."""

from __future__ import annotations

import numpy as np


def mixing_weights(target: np.ndarray, parts: np.ndarray, ridge: float) -> np.ndarray:
    """The weights w >= 0 with sum 1 that minimise |target - parts @ w|^2 + ridge * |w|^2, for ridge > 0.

    An active-set search: it solves for the parts in use without regard to signs, walks towards that solution until
    a weight would turn negative, drops it, and takes in the part that would lower the cost most. The cost falls
    with every part taken in, so the search ends at the only minimum.
    """
    n = parts.shape[1]
    gram, pull = parts.T @ parts + ridge * np.eye(n), parts.T @ target
    used = np.zeros(n, bool)
    used[np.argmin(np.diag(gram) - 2 * pull)] = True
    weights = used.astype(float)
    while True:
        while True:
            own, size = np.flatnonzero(used), used.sum()
            system = np.block([[gram[np.ix_(own, own)], np.ones((size, 1))], [np.ones((1, size)), np.zeros((1, 1))]])
            wanted = np.zeros(n)
            *wanted[own], level = np.linalg.solve(system, np.append(pull[own], 1.0))
            falling = used & (wanted <= 0)
            if not falling.any():
                break
            share = np.where(falling, weights / np.where(falling, weights - wanted, 1), np.inf)
            weights += share.min() * (wanted - weights)
            used[np.argmin(share)] = False
            weights[~used] = 0
        weights = wanted
        gain = np.where(used, -np.inf, pull - gram @ weights - level)
        if gain.max() <= 1e-10 * np.abs(pull).max():
            return weights
        used[np.argmax(gain)] = True
