"""Vectors as whole numbers, so that scores, distances and means are exact and don't depend on the order of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components stay below this, which keeps sums of products of up to 2**14 of them within 64 bits.
LIMIT = 1 << 24


def usable(vector: Column, scale: int) -> Column:
    """Whether a vector is there and all its components are; one that is not finite, or out of range once scaled, isn't."""
    within = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LIMIT) & ~F.isnan(x))
    return F.coalesce(within, F.lit(False))


def scaled(vectors: pa.ListArray, scale: int, size: int) -> np.ndarray:
    """floor(scale * component) of usable vectors, as one row each; shorter ones are filled up with zeros."""
    length = np.diff(vectors.offsets.to_numpy())
    whole = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
    rows = np.zeros((len(vectors), size), dtype=np.int64)
    rows[np.arange(size) < length[:, None]] = whole
    return rows
