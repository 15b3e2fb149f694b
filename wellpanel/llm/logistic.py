"""Weights that mix predictions in the logistic domain, fitted to counted predictions."""

from __future__ import annotations

import numpy as np

#: Mixed logits stay within this.
LIMIT = 12


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def fitted_weights(inputs: np.ndarray, zeros: np.ndarray, ones: np.ndarray, start: np.ndarray, steps: int = 25) -> np.ndarray:
    """The weights under which bits are likeliest, given how many zeros and ones came with each row
    of inputs; where these say little, the weights stay near start."""
    weights, both = start.astype(np.float64), zeros + ones
    for _ in range(steps):
        p = squash(np.clip(inputs @ weights, -LIMIT, LIMIT))
        slope = inputs.T @ (ones - both * p) - 10 * (weights - start)
        curve = (inputs.T * (both * p * (1 - p))) @ inputs + 10 * np.eye(len(start))
        step = np.linalg.solve(curve, slope)
        weights += step / max(1, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-4:
            break
    return weights
