"""Whitening of embeddings: centred, turned to their principal axes and scaled to unit variance.

Entries are first put on a fixed grid of whole numbers.  Sums and products of whole numbers do
not depend on the order in which tasks add them, so the covariance is exact and the same for
every partitioning.  Only a number per dimension, or per pair of dimensions, reaches the driver.

The axes are eigenvectors found in single precision and then corrected in higher precision by
the iterations of Ogita and Aishima, which need matrix products only.  Where eigenvalues lie too
close together for that correction, the few axes concerned are found anew by a small eigenproblem
inside the space that they span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID, SHIFT = 64, 1_000_000
COMPONENTS = 32
_LARGEST = float(1 << 53)
# Eigenvalues closer than this share of the largest always form a cluster: quotients by their gap would be noise.
CLOSE = 1e-8


def finite_vectors(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix) of the vectors of each length that hold finite numbers only.

    Null and empty vectors are left out, and with ``size`` also those of another length.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    edges = column.offsets.to_numpy()
    lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(edges), 0)
    for length in ([size] if size else np.unique(lengths[lengths > 0])):
        rows = np.flatnonzero(lengths == length)
        matrix = values[edges[rows][:, None] + np.arange(length)]
        finite = np.isfinite(matrix).all(axis=1)
        yield rows[finite], matrix[finite]


def on_grid(matrix: np.ndarray) -> np.ndarray:
    """Entries as whole numbers: 64 steps to the unit, shifted.  Entries beyond 2**47 are cut to it."""
    return np.clip(np.floor(GRID * matrix), -_LARGEST, _LARGEST).astype(np.int64) + SHIFT


def _summed(vectors: DataFrame, part: Callable[[pa.Array], dict[int, np.ndarray]], kind: str) -> dict[int, np.ndarray]:
    """Element-wise sums over the cluster of the arrays that ``part`` makes of each batch, by their key."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, array in part(batch.column(0)).items():
                total[key] = total[key] + array if key in total else array
        for key, array in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(array), key)), pa.array(np.arange(len(array))),
                                              pa.array(array)], ["key", "cell", "value"])

    value = F.col("value") if kind == "double" else F.col("value").cast("decimal(38,0)")
    table = (vectors.mapInArrow(partial, f"key long, cell long, value {kind}")
             .groupBy("key", "cell").agg(F.sum(value).alias("value")).toPandas().sort_values(["key", "cell"]))
    return {int(key): cells["value"].to_numpy() for key, cells in table.groupby("key")}


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: ``rows`` fitted vectors and, on the grid, their sums and axes."""
    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def offsets(self, matrix: np.ndarray) -> np.ndarray:
        """rows * x - sums, exactly, as long as it fits 64 bits."""
        return self.rows * on_grid(matrix) - self.sums

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """One whitened row per vector, a column for each axis."""
        return self.offsets(matrix) / self.rows @ self.axes / np.sqrt(self.variances)


def _correct(a: np.ndarray, x: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Eigenvalues, falling, the axes ``x`` corrected to first order, the error that they had, and the largest change.

    ``skew`` is how far the axes are from unit length and right angles, ``turned`` is the matrix
    as seen along them.  Axes whose eigenvalues differ by less than the error only get straightened.
    """
    skew, turned = np.eye(len(a), dtype=a.dtype) - x.T @ x, x.T @ (a @ x)
    turned = (turned + turned.T) / 2  # unequal rounding of the halves would be divided by the gaps
    values = np.diag(turned) / (1 - np.diag(skew))
    error = 2 * float(np.linalg.norm((turned - np.diag(values)).astype(float)) + norm * np.linalg.norm(skew.astype(float)))
    error = max(error, norm * CLOSE)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > error
    change = np.where(apart, (turned + values * skew) / np.where(apart, gaps, 1), skew / 2)
    order = np.argsort(-values, kind="stable")
    return values[order], (x + x @ change)[:, order], error, float(np.abs(change).max())


def refined_axes(matrix: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix, from rough eigenvectors.

    Each round squares the error, until rounding stops it; one in extended precision is the last.
    Axes whose eigenvalues are closer than the error form a cluster.  They span the right space
    but are turned inside it, which a small eigenproblem of their own puts right.
    """
    norm = np.abs(matrix).sum(axis=1).max()
    if not norm:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    before, last = np.inf, False
    while not last:
        a = matrix.astype(np.float64)
        values, axes, error, change = _correct(a, axes.astype(a.dtype), norm)
        last, before = change < 1e-8 or not change < before / 2, change
        if last:
            a = matrix.astype(np.longdouble)
            values, axes, error, _ = _correct(a, axes.astype(a.dtype), norm)
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > error) + 1):
            if len(cluster) > 1:
                inside = axes[:, cluster]
                small = inside.T @ (a @ inside - values[cluster].mean() * inside)
                axes[:, cluster] = inside @ np.linalg.eigh((small + small.T).astype(float) / 2)[1][:, ::-1]
    values = np.einsum("ij,ij->j", axes, a @ axes).astype(float)
    axes = axes.astype(float)
    order = np.argsort(-values, kind="stable")
    axes = axes[:, order]
    return values[order], axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))] < 0, -1, 1)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the mean and the leading axes of all vectors of finite numbers, repeated ones included.

    Vectors whose length is not the most frequent one are left out (of equally frequent lengths
    the greater counts), like null, empty and non-finite ones.  Axes without variance are not
    among the components, so equal vectors give none.  Without any vector the result is None.
    """
    column = vectors.select(vector_col)
    sums = _summed(column, lambda c: {m.shape[1]: np.append(on_grid(m).sum(axis=0), len(m))
                                      for _, m in finite_vectors(c) if len(m)}, "long")
    if not sums:
        return None
    size = max(sums, key=lambda s: (sums[s][-1], s))
    *total, rows = map(int, sums[size])
    middle = [round(t / rows) for t in total]
    centre = np.array(middle, dtype=np.int64)

    def products(c: pa.Array) -> dict[int, np.ndarray]:
        centred = [(on_grid(m) - centre).astype(float) for _, m in finite_vectors(c, size)]
        return {0: sum(m.T @ m for m in centred).ravel()}

    # Centring on the whole number next to the mean keeps products whole; the rest, below one half, comes off here.
    rest = np.array([t - rows * m for t, m in zip(total, middle)], dtype=object)
    squares = np.array([int(v) for v in _summed(column, products, "double")[0]], dtype=object).reshape(size, size)
    covariance = ((rows * squares - np.outer(rest, rest)) / (rows * rows)).astype(float)
    rough = np.linalg.eigh((covariance / max(np.abs(covariance).max(), 1e-300)).astype(np.float32))[1]
    variances, axes = refined_axes(covariance, rough)
    kept = np.flatnonzero(variances > variances.max() * size * 1e-15)[:components]
    return Whitening(rows, np.array(total, dtype=np.int64), axes[:, kept], variances[kept], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    def products(c: pa.Array) -> dict[int, np.ndarray]:
        return {0: sum(w.T @ w for w in (model.apply(m) for _, m in finite_vectors(c, len(model.sums)))).ravel()}

    k = len(model.variances)
    covariance = _summed(vectors.select(vector_col), products, "double")[0].reshape(k, k) / model.rows if k else np.eye(0)
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, model: Whitening | None, vector_col: str = "embedding") -> DataFrame:
    """Append ``whitened`` (array of double), null where the vector cannot be whitened; every row is kept."""
    @F.pandas_udf("array<double>")
    def whitened(column):
        import pandas as pd
        out = pd.Series([None] * len(column), dtype=object)
        for rows, matrix in finite_vectors(pa.array(column, pa.list_(pa.float64())), len(model.sums)):
            for row, vector in zip(rows, model.apply(matrix)):
                out.iat[row] = vector
        return out

    return vectors.withColumn("whitened", F.lit(None).cast("array<double>") if model is None else whitened(vector_col))


def whitening_report(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, for every vector of finite numbers.

    ``deviation`` is the exact squared distance from the mean, times the square of the number of
    vectors, and null where that is beyond a 64-bit integer.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    vectors = vectors.select("vec_id", "embedding")
    model = fit_whitening(vectors, components=components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    k, error = len(model.variances), identity_error(vectors, model)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in finite_vectors(batch.column(1), len(model.sums)):
                offsets = model.offsets(matrix)
                squared = (offsets * offsets).sum(axis=1)
                too_large = (offsets.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(rows, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * k, model.rows)), pa.array(np.repeat(squared, k), mask=np.repeat(too_large, k)),
                    pa.array(model.apply(matrix).ravel()), pa.array(np.tile(model.variances / model.total_variance, len(rows))),
                    pa.array(np.full(len(rows) * k, error))], [f.split()[0] for f in schema.split(", ")])

    return vectors.mapInArrow(report, schema)
