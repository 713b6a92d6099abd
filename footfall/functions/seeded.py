"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` depends on the partitioning and can change when a task is retried. These functions
hash the key instead, then transform one or two uniform values into the target distribution.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

# Limit precision so that scaling a sample to a range cannot round up to the exclusive upper bound.
_BITS = 48


@dataclass(frozen=True)
class SeededRandom:
    """Deterministic random generator for rows identified by ``key``. Samples with different names are independent."""

    key: Column
    seed: int

    def bits(self, name: str) -> Column:
        """Sample uniformly from all 64-bit integers."""
        return xxhash64(lit(f"{self.seed}:{name}"), self.key)

    def unit(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (shiftrightunsigned(self.bits(name), 64 - _BITS) + 0.5) * 2.0**-_BITS

    def uniform(self, name: str, low: float, high: float) -> Column:
        """Sample uniformly from ``[low, high)``."""
        return low + self.unit(name) * (high - low)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``[low, high)``."""
        return low + floor(self.unit(name) * (high - low))

    def bernoulli(self, name: str, probability: Column | float) -> Column:
        """Return 1 with the given probability, otherwise 0. The probability may vary by row."""
        return (self.unit(name) < probability).cast("int")

    def exponential(self, name: str, mean: float) -> Column:
        return -mean * log(self.unit(name))

    def normal(self, name: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(self.exponential(f"{name}/radius", 2.0))
        return mean + stddev * radius * cos(math.tau * self.unit(f"{name}/angle"))

    def choice(
        self, name: str, values: Sequence, weights: Sequence[float] | None = None
    ) -> Column:
        """Sample one of ``values`` in proportion to ``weights``, or uniformly if no weights are given."""
        weights = [1.0] * len(values) if weights is None else weights
        if len(weights) != len(values) or sum(weights) <= 0 or min(weights) < 0:
            raise ValueError(
                "give each value a weight of 0 or more, and at least one above 0"
            )
        *thresholds, total_weight = accumulate(weights)
        sample = self.unit(name) * total_weight
        index = sum(
            ((sample >= threshold).cast("int") for threshold in thresholds), lit(0)
        )
        return lit(list(values))[index]

    def poisson(self, name: str, mean: float) -> Column:
        """Sample from a Poisson distribution. Uses an inverse CDF lookup, so intended for means up to about 100."""
        counts = range(math.ceil(mean + 8 * math.sqrt(mean) + 10))
        weights = [
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts
        ]
        return self.choice(name, counts, weights)
