"""Bounded sampling and gradient descent utilities for fitting small models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def sample_by_hash(df: DataFrame, hash_col: Column, expected_rows: int) -> DataFrame:
    """Sample about ``expected_rows`` rows with the smallest values of the 64-bit ``hash_col``.

    Smaller inputs are returned in full. Filtering on a threshold avoids a sort and limit, which
    would collect that many rows from every partition in one place.
    """
    fraction = expected_rows / max(df.count(), 1)
    return df.filter(hash_col <= lit((2 * fraction - 1) * 2**63))


def minimize(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Optimise ``parameters`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, grad_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp of each row."""
    row_max = logits.max(axis=1)
    return row_max + np.log(np.exp(logits - row_max[:, None]).sum(axis=1))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    return np.exp(logits - log_sum_exp(logits)[:, None])
