"""Whitening of embeddings by shifted Cholesky QR.

The centred rows Y are made orthogonal in a few passes. Each pass sums the Gram matrix of Y R^-1 over
all rows and multiplies the Cholesky factor of that matrix onto R. Then Y = QR with orthonormal Q, so
the small factor R has the singular values and right singular vectors of Y, without the squared
condition number of the covariance. A shift on the diagonal keeps the first factor from failing.
Only matrices as wide as a vector reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brecha.llm.common import written
from brecha.llm.vectors import packed, scaled, unpacked, usable, widest

PASSES = 3
FLAT = 1e-12  # share of the greatest variance below which a direction counts as constant


@dataclass
class Whitening:
    """Components (one row each, by falling variance) of the distinct vectors, and how well they whiten them."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        # One division of whole numbers, which loses less than subtracting a rounded mean.
        return (self.n * x.astype(np.int64) - self.sums) / self.n

    def varies(self) -> np.ndarray:
        return self.variances > FLAT * self.variances.max(initial=0)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Values along the components, with variance one; NaN along constant directions."""
        return self.centred(x) @ self.components.T / np.sqrt(np.where(self.varies(), self.variances, np.nan))


def summed(rows: DataFrame, width: int, matrix_of, whole: bool = False) -> np.ndarray:
    """Sum over all ``x`` of ``matrix_of(x)``, flat; each task adds up its own rows first."""
    kind = "long" if whole else "double"

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = matrix_of(unpacked(batch.column("x"), width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = rows.select("x").mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())], dtype=np.int64 if whole else float)


def triangular_factor(rows: DataFrame, width: int, model: Whitening) -> np.ndarray:
    """Upper triangular R with R'R = Y'Y for the centred rows Y."""
    r = np.eye(width)
    for number in range(PASSES):
        def gram(x, r=r):
            q = np.linalg.solve(r.T, model.centred(x).T)
            return q @ q.T

        g = summed(rows, width, gram).reshape(width, width)
        size = np.trace(g)
        if not size:  # all rows are equal
            return np.zeros((width, width))
        # Above the rounding errors of the sums, so that the first factor exists.
        shift = 11 * np.finfo(float).eps * width * (model.n + width) * size if number == 0 else 0.0
        try:
            lower = np.linalg.cholesky(g + shift * np.eye(width))
        except np.linalg.LinAlgError:  # some directions are constant
            lower = np.linalg.cholesky(g + 1e-14 * size * np.eye(width))
        r = lower.T @ r
    return r


def fit(rows: DataFrame, width: int, components: int) -> Whitening:
    """Components of the distinct ``x`` (whole numbers, packed), in which every vector counts once."""
    distinct = written(rows.select("x").distinct(), "whitening")
    n = distinct.count()
    if not n:
        return Whitening(0, np.zeros(width), np.zeros((0, width)), np.zeros(0), 0.0)
    model = Whitening(n, summed(distinct, width, lambda x: x.sum(axis=0, dtype=np.int64), whole=True), np.eye(width), np.ones(width), 0.0)
    _, singular, directions = np.linalg.svd(triangular_factor(distinct, width, model))
    variances = singular**2 / n
    model = Whitening(n, model.sums, directions[:components], variances[:components], variances.sum())
    if model.varies().any():
        def covariance(x):
            white = model.whiten(x)[:, model.varies()]
            return white.T @ white

        found = summed(distinct, width, covariance).reshape(-1, model.varies().sum()) / n
        model.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return model


def whitened(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened coordinates of each row of ``vectors`` (vec_id, embedding) along the first components.

    Vectors are taken as x = floor(``scale`` * entry); those that are null or hold nulls, NaN or infinities
    are left out, and short ones are filled up with zeros. The covariance is over the distinct x: ``n``
    of them with sums S. One row per row and component: vec_id, component (from 1, by falling
    variance), n, ``deviation`` (sum of (n * x - S)^2, null beyond 64 bits), ``whitened`` (variance one),
    ``explained`` (share of the whole variance) and ``identity_error`` (greatest entry of the whitened
    covariance minus the identity, over all rows). Along a constant direction ``whitened`` is null.
    """
    used = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    width = widest(used, "vector")

    def quantise(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed(scaled(batch.column("vector"), width, scale))], ["vec_id", "x"])

    rows = used.mapInArrow(quantise, "vec_id long, x binary")
    model = fit(rows, width, components)
    k = len(model.components)

    def project(batches):
        for batch in batches:
            x = unpacked(batch.column("x"), width)
            white = model.whiten(x)
            off = model.n * x.astype(np.int64) - model.sums
            if width * float(np.abs(off).max(initial=0)) ** 2 < 2**63:
                deviation = (off * off).sum(axis=1).tolist()
            else:
                exact = [sum(v * v for v in row) for row in off.tolist()]
                deviation = [v if v < 2**63 else None for v in exact]
            n, shares = len(x) * k, model.variances / (model.total or 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                 pa.array(np.full(n, model.n)), pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                 pa.array(white.ravel(), from_pandas=True), pa.array(np.tile(shares, len(x))), pa.array([model.identity_error] * n, pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
