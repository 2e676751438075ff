"""Shared parts of the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is not null, not all zero, and only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sample(vectors: DataFrame, size: int, id: str = "vec_id") -> np.ndarray:
    """Up to ``size`` unit vectors, chosen by a hash of their ids; those of
    the most common length, should lengths differ."""
    rows = vectors.orderBy(F.xxhash64(id), id).select("embedding").limit(size).toArrow()["embedding"].to_pylist()
    lengths = [len(r) for r in rows]
    if not lengths:
        return np.zeros((0, 0))
    length = max(sorted(set(lengths)), key=lengths.count)
    found = np.array([r for r in rows if len(r) == length], np.float64).reshape(-1, length)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def units(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    found /= np.abs(found).max(axis=1, keepdims=True)  # keeps squares within range
    return found / np.linalg.norm(found, axis=1, keepdims=True)
