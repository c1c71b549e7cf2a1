"""Deterministic random numbers derived from a seed, a namespace and a row key.

``rand()`` depends on partitioning, so a retried task can produce different values. These
expressions hash the key instead, so results are stable across reruns, row order and executor loss.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = 13  # 52 bits, the width of a double's mantissa


class KeyedRandom:
    """Generates one random value per key. Use :meth:`of` to derive independent generators."""

    def __init__(self, namespace: str, *keys: Column | str, seed: int = 0):
        self._text = F.concat_ws(":", F.lit(f"{seed}:{namespace}"), *keys)

    def of(self, salt: Column | str | int) -> KeyedRandom:
        """Derive an independent generator for the same key, salted by a name, number or column."""
        derived = copy.copy(self)
        derived._text = F.concat_ws(":", self._text, F.lit(salt))
        return derived

    def unit(self) -> Column:
        """Sample uniformly from [0, 1)."""
        hash_prefix = F.substring(F.md5(self._text), 1, HEX_DIGITS)
        return F.conv(hash_prefix, 16, 10).cast("long") / float(16**HEX_DIGITS)

    def uniform(self, low: Column | float, high: Column | float) -> Column:
        """Sample uniformly from [low, high), or return exactly ``low`` if the bounds are equal."""
        return self.unit() * (high - low) + low

    def integer(self, high: Column | int) -> Column:
        """Sample a bigint uniformly from [0, high)."""
        return F.floor(self.unit() * high)

    def chance(self, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.unit() < probability if probability < 1 else F.lit(True)

    def normal(self) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        return F.sqrt(-2 * F.log(1 - self.unit())) * self._cosine()

    def beta(self, alpha: float) -> Column:
        """Sample Beta(alpha, alpha) using the polar method (Devroye, 1996). Alpha 1 is uniform."""
        if alpha <= 0:
            raise ValueError(f"alpha must be positive, got {alpha}")
        if alpha == 1:
            return self.unit()
        radius = F.sqrt(F.pow(1 - self.unit(), -1 / alpha) - 1)
        return (1 + F.sin(F.atan(radius * self._cosine()))) / 2

    def several(self, count: int, sample_fn: Callable[[KeyedRandom], Column]) -> Column:
        """Return an array of ``count`` independent samples."""
        indices = F.sequence(F.lit(0), F.lit(count - 1))
        return F.transform(indices, lambda index: sample_fn(self.of(index)))

    def _cosine(self) -> Column:
        return F.cos(self.of("turn").unit() * math.tau)


def uniform_random_sql(*key_exprs: str) -> str:
    """Return DuckDB SQL matching :meth:`KeyedRandom.unit` with seed 0. ``key_exprs`` are SQL."""
    hash_prefix = f"left(md5(concat_ws(':', 0, {', '.join(key_exprs)})), {HEX_DIGITS})"
    return f"(('0x' || {hash_prefix})::BIGINT / {16**HEX_DIGITS}::DOUBLE)"
