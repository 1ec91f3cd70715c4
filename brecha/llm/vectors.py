"""Embedding vectors as whole numbers, for exact scores and sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 26  # larger numbers count as this; up to 1,024 products of two then fit in 64 bits


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor NaN nor infinities."""
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c)
    return vector.isNotNull() & F.forall(vector, finite)


def widest(vectors: DataFrame, column: str) -> int:
    """Entries of the longest vector in ``column``, one at least."""
    return max(1, vectors.agg(F.max(F.size(column))).first()[0] or 0)


def scaled(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * entry) for each entry, one row a vector; short vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    held = np.arange(width) < pc.list_value_length(vectors).to_numpy(zero_copy_only=False)[:, None]
    out[held] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(scale * out), -LIMIT, LIMIT).astype(np.int32)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(rows)], pa.binary())


def unpacked(values: pa.Array, width: int) -> np.ndarray:
    """The matrix of 32-bit rows that ``packed`` wrote."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype=np.int32).reshape(len(values), width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``."""
    most = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if most < 2**53:  # floating point is exact up to here, and much faster
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T
