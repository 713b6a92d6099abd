"""Training utilities for the small NumPy models: size-bounded sampling, an activation and an optimiser."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

Arrays = Mapping[str, np.ndarray]


def collect_within_bytes(
    candidates: DataFrame, text_col: str, max_bytes: int
) -> pa.Table:
    """Collect the candidates with the lowest ``draw`` values, up to ``max_bytes`` of text in total.

    The caller must materialise ``candidates`` and bound its row count. ``draw`` values must be distinct.
    """
    eligible = candidates.filter(octet_length(text_col) <= max_bytes)
    sizes = (
        eligible.select("draw", octet_length(text_col).alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    draws = (
        sizes["draw"]
        .filter(np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes)
        .to_pylist()
    )
    return (
        eligible.filter(col("draw") <= max(draws, default=None))
        .toArrow()
        .sort_by("draw")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given weight arrays in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: Arrays) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(
        self, gradients: Arrays, learning_rate: float, l1: Arrays | None = None
    ) -> None:
        """Apply one update. Per-array ``l1`` penalties use soft thresholding, which yields exact zeros."""
        self._steps += 1
        for name, gradient in gradients.items():
            weights = self._weights[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (
                gradient * gradient - second_moment
            )
            step_size = learning_rate / (
                np.sqrt(second_moment / (1 - self.SQUARE_DECAY**self._steps)) + 1e-12
            )
            weights -= step_size * first_moment / (1 - self.MEAN_DECAY**self._steps)
            if l1 and name in l1:
                step_size *= l1[name]
                weights -= np.clip(weights, -step_size, step_size)
