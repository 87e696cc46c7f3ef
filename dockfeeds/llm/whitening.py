"""Whiten embedding vectors: turn their leading principal directions into uncorrelated unit-variance ones.

The covariance is summed on the executors. Only that square matrix, whose size depends on the vectors'
length and not on their number, comes to Spark's driver, which finds the leading eigenvalues and their
directions. The executors then project every vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import in_small_batches, stored
from .vectors import is_usable, matrix

EPS = float(np.finfo(float).eps)


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, and the reflections.

    Householder's method: reflection ``k`` clears column ``k`` below the off-diagonal. Applying the
    reflections in reverse order turns an eigenvector of the result into one of ``symmetric``.
    """
    a = np.array(symmetric, float)
    reflections = []
    for k in range(len(a) - 2):
        column = a[k + 1 :, k].copy()
        length = math.copysign(np.linalg.norm(column), column[0])
        column[0] += length
        if norm := np.linalg.norm(column):
            column /= norm
        rest = a[k + 1 :, k + 1 :]
        image = rest @ column
        image -= (column @ image) * column
        rest -= 2 * (np.outer(column, image) + np.outer(image, column))
        a[k + 1, k] = -length
        reflections.append(column)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point, from its Sturm sequence."""
    smallest = np.finfo(float).tiny * max(1.0, float(np.max(off**2, initial=0.0)))
    pivot = diagonal[0] - points
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        pivot = d - points - e * e / pivot
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, by halving intervals that hold them."""
    n = len(diagonal)
    around = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    low = np.full(count, float(np.min(diagonal - around)))
    high = np.full(count, float(np.max(diagonal + around)))
    reach = max(abs(low[0]), abs(high[0]))
    high += EPS * reach
    rank = n - 1 - np.arange(count)
    while np.max(high - low, initial=0.0) > EPS * reach:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        above = count_below(diagonal, off, middle) > rank
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """``x`` with (T - shift) x = right, by elimination with row exchanges; pivots are at least ``least``."""
    n = len(diagonal)
    main, upper, upper2 = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n
    x = right.tolist()
    for i in range(n - 1):
        below, after = float(off[i]), upper[i + 1]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], upper[i], upper2[i], main[i + 1], upper[i + 1] = (
                below, main[i + 1], after, upper[i] - factor * main[i + 1], -factor * after,
            )
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            if abs(main[i]) < least:
                main[i] = least
            factor = below / main[i]
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    if abs(main[-1]) < least:
        main[-1] = least
    for i in reversed(range(n)):
        later = upper[i] * x[i + 1] if i + 1 < n else 0.0
        x[i] = (x[i] - later - (upper2[i] * x[i + 2] if i + 2 < n else 0.0)) / main[i]
    return np.array(x)


def directions(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray, steps: int = 5) -> np.ndarray:
    """A unit eigenvector for each of the falling ``values``, by inverse iteration.

    Close values have nearly the same solutions, so each vector of such a cluster is kept at right
    angles to those before it.
    """
    scale = float(np.max(np.abs(diagonal), initial=0.0) + 2 * np.max(np.abs(off), initial=0.0)) or 1.0
    start = np.random.default_rng(0)
    found = np.zeros((len(values), len(diagonal)))
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * scale:
            first = i
        # Equal values get slightly different shifts, or all would start from the same solution.
        shift = value - (i - first) * EPS * scale
        x = start.standard_normal(len(diagonal))
        for _ in range(steps):
            x = _solve(diagonal, off, shift, x / np.linalg.norm(x), EPS * scale)
            x /= np.max(np.abs(x))
            for _ in range(2):
                x -= found[first:i].T @ (found[first:i] @ x)
        found[i] = x / np.linalg.norm(x)
    return found


def leading_components(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors."""
    diagonal, off, reflections = tridiagonal(symmetric)
    values = leading_values(diagonal, off, min(count, len(diagonal)))
    vectors = directions(diagonal, off, values)
    for k in reversed(range(len(reflections))):
        part = vectors[:, k + 1 :]
        part -= 2 * np.outer(part @ reflections[k], reflections[k])
    return values, vectors


@dataclass(frozen=True)
class Center:
    """Number and sums, entry by entry, of a table of vectors; sums of whole numbers are exact."""

    n: int
    sums: tuple

    def subtracted(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean. Whole numbers are subtracted before the division, so far-off means cost nothing."""
        if rows.dtype.kind in "iu":
            return (self.n * rows.astype(np.int64) - np.array(self.sums, np.int64)) / self.n
        return rows - np.array(self.sums, float) / self.n


def center(vectors: DataFrame, vector_col: str) -> Center:
    """The ``Center`` of a column of equally long vectors without nulls; raises ValueError if lengths differ."""
    sums = (
        vectors.select(F.posexplode(vector_col).alias("i", "x"))
        .groupBy("i").agg(F.count("*").alias("n"), F.sum("x").alias("sum")).orderBy("i").collect()
    )
    if len({r.n for r in sums}) > 1:
        raise ValueError(f"the vectors in {vector_col} differ in length")
    return Center(sums[0].n if sums else 0, tuple(r["sum"] for r in sums))


def covariance(vectors: DataFrame, vector_col: str, middle: Center) -> np.ndarray:
    """Covariance matrix with divisor ``n``; each task sums the products of its own centred vectors."""
    size = len(middle.sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = middle.subtracted(matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": np.arange(size * size), "x": total.ravel()})

    parts = in_small_batches(vectors.select(vector_col)).mapInArrow(products, "i long, x double")
    sums = parts.groupBy("i").agg(F.sum("x").alias("x")).collect()
    out = np.zeros(size * size)
    for r in sums:
        out[r.i] = r.x
    out = out.reshape(size, size) / max(middle.n, 1)
    return (out + out.T) / 2


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: the centre, the variances along the leading directions, and those directions."""

    center: Center
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, vector: Column) -> Column:
        """The whitened coordinates of a vector, one for each component; null for a null vector."""
        middle, projection = self.center, (self.components / np.sqrt(self.variances)[:, None]).T

        @F.pandas_udf("array<double>")
        def project(rows: pd.Series) -> pd.Series:
            out = pd.Series([None] * len(rows), dtype=object)
            there = np.flatnonzero(rows.notna())
            if len(there):
                done = middle.subtracted(np.stack(rows.iloc[there].to_list())) @ projection
                for at, row in zip(there, done):
                    out.iat[at] = row
            return out

        return project(vector)


def fit_whitening(df: DataFrame, vector_col: str, n_components: int = 16) -> Whitening:
    """Fit a whitening on the distinct usable vectors of ``df``.

    Null vectors and those that are empty or hold null or non-finite entries take no part, and
    copies count once. Vectors must have one length. Directions without variance can't be whitened,
    so there may be fewer components than asked for, and none for an empty table or a single vector.
    ``identity_error`` is how far the covariance of the whitened fit vectors is from the identity
    matrix at most.
    """
    fit = stored(df.select(F.col(vector_col).alias("v")).where(is_usable(F.col("v"))).distinct(), "distinct-vectors")
    middle = center(fit, "v")
    if not middle.n:
        return Whitening(middle, np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    spread = covariance(fit, "v", middle)
    total = float(np.trace(spread))
    variances, components = leading_components(spread, n_components)
    kept = variances > len(spread) * EPS * total
    fitted = Whitening(middle, variances[kept], components[kept], total, 0.0)
    if not kept.any():
        return fitted
    whitened = in_small_batches(fit).select(fitted.apply(F.col("v")).alias("w"))
    error = np.abs(covariance(whitened, "w", center(whitened, "w")) - np.eye(int(kept.sum())))
    return Whitening(middle, fitted.variances, fitted.components, total, float(error.max()))
