"""Embeddings as whole numbers, so that scores and distances are exact and the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest component (before scaling) whose products and squares still fit 64 bits.
LARGEST = 1 << 15


def is_usable(vector: str) -> Column:
    """Whether a vector is there and has only finite components, none beyond ``LARGEST``."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return F.coalesce(fits, F.lit(False))


def to_integers(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of every component as int64, one row per vector; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
