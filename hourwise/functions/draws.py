"""Seeded pseudo-random draws from a hash of row keys.

Unlike ``rand()``, a hash draw depends only on the seed and the key, so a
recomputed partition (for example after losing an executor) draws the same
values, and results do not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform(seed: int, *keys) -> Column:
    """A draw in [0, 1) from ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))


def normal(seed: int, *keys) -> Column:
    """A standard normal draw (Box-Muller on two hash draws)."""
    u1 = uniform(seed, F.lit("n1"), *keys)
    u2 = uniform(seed, F.lit("n2"), *keys)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
