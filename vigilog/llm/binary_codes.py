"""One-bit codes of rotated vectors, with unbiased estimates of inner products and bounds on their error.

A unit vector is rotated at random into ``bits`` dimensions and keeps the signs only. One stored factor, the inner
product of the rotated vector with its signs, makes the estimate ``<signs, rotated query> / factor`` unbiased and
says how far off it may be: the error has a standard deviation of about
``sqrt((1 - factor**2) / (factor**2 * (bits - 1)))``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 512


def usable(vector: Column) -> Column:
    """True for a vector without null, infinite or NaN components that isn't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Codes:
    """The codes of unit vectors (rows)."""

    def __init__(self, units: np.ndarray, bits: int = BITS, seed: int = 5):
        self.bits = max(bits, -(-units.shape[1] // 8) * 8)
        normal = np.random.default_rng(seed).standard_normal((self.bits, units.shape[1]))
        self.rotation = np.linalg.qr(normal)[0].T / np.sqrt(self.bits)
        rotated = units @ self.rotation
        self.packed = np.packbits(rotated > 0, axis=1)
        self.factors = np.abs(rotated).sum(axis=1)
        self.deviation = np.sqrt(np.maximum(1 - self.factors ** 2, 0) / (self.bits - 1)) / self.factors

    def estimate(self, queries: np.ndarray) -> np.ndarray:
        """Estimated cosines of unit queries (rows) with all coded vectors (columns)."""
        signs = np.unpackbits(self.packed, axis=1).astype(np.float32) * 2 - 1
        return ((queries @ self.rotation).astype(np.float32) @ signs.T) / self.factors.astype(np.float32)
