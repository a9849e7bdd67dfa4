"""Whitening of embeddings: leading components of their covariance, scaled to unit variance.

Spark computes the mean, then sums the products of the centred vectors; only these sums, as
many as the dimensions squared, reach the driver. There the covariance is brought to
tridiagonal form by Householder reflections. Sturm counts bisect its largest eigenvalues, and
inverse iteration gives their vectors, kept at right angles within clusters of close values.
The components are broadcast, and every vector is projected on them where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = np.finfo(float).eps
#: Eigenvalues closer than this share of the largest get their vectors orthogonalised against each other.
CLUSTER_GAP = 1e-3
#: Rows multiplied at a time within a task.
PART_ROWS = 1_024


@dataclass
class Whitening:
    """``totals`` are the sums per dimension over ``rows`` vectors, exact for whole numbers.

    ``components`` holds one unit vector a row, by falling ``variances``; ``trace`` is the
    variance over all dimensions.
    """

    rows: int
    totals: list
    components: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.rows for total in self.totals])


def usable_vectors(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and has neither null nor non-finite entries."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", components: int = 32) -> Whitening:
    """The leading ``components`` of all usable vectors (``usable_vectors``), each counted as a row.

    Shorter vectors count as filled up with zeros. Components without variance are left out:
    an empty table, a single vector or equal vectors give none.
    """
    vectors = usable_vectors(vectors.select(F.col(vector_column).alias("vector")), "vector")
    rows = vectors.count()
    sums = vectors.select(F.posexplode("vector").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("total"))
    totals = [r.total for r in sorted(sums.collect())]
    if not totals:
        return Whitening(rows, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    matrix = covariance(vectors, "vector", np.array([total / rows for total in totals]), rows)
    variances, axes = leading_eigenpairs(matrix, min(components, len(matrix)))
    real = variances > len(matrix) * EPSILON * np.abs(matrix).max()
    return Whitening(rows, totals, axes[real], variances[real], float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, vector_column: str = "embedding", whitened_column: str = "whitened") -> DataFrame:
    """Usable rows with the new column ``whitened_column``: a double for each component.

    Other columns stay as they are; a column that already has the new name is replaced.
    """
    kept = usable_vectors(vectors, vector_column).drop(whitened_column)
    shared = kept.sparkSession.sparkContext.broadcast((model.mean, model.components.T / np.sqrt(model.variances)))

    @F.pandas_udf("array<double>")
    def project(series: pd.Series) -> pd.Series:
        mean, axes = shared.value
        return pd.Series([row for part in _parts(series, len(mean)) for row in (part - mean) @ axes], dtype=object)

    return kept.withColumn(whitened_column, project(F.col(vector_column).cast("array<double>")))


def identity_error(whitened: DataFrame, model: Whitening, whitened_column: str = "whitened") -> float:
    """Largest difference between the covariance of the whitened fit rows and the identity; 0 without components."""
    size = len(model.variances)
    if not size:
        return 0.0
    return float(np.abs(covariance(whitened, whitened_column, np.zeros(size), model.rows) - np.eye(size)).max())


def covariance(vectors: DataFrame, vector_column: str, mean: np.ndarray, rows: int) -> np.ndarray:
    """Covariance of ``rows`` vectors, divided by their number and centred before multiplying.

    A rounding error of ``mean`` is taken out at the end. Each task sends one row of sums for
    each dimension.
    """
    size = len(mean)

    def products(frames):
        total, rest = np.zeros((size, size)), np.zeros(size)
        for frame in frames:
            for part in _parts(frame["vector"], size):
                part = part - mean
                total += part.T @ part
                rest += part.sum(axis=0)
        i, j = np.triu_indices(size)
        yield pd.DataFrame({"i": np.concatenate([i, np.full(size, -1)]), "j": np.concatenate([j, np.arange(size)]), "value": np.concatenate([total[i, j], rest])})

    parts = vectors.select(F.col(vector_column).cast("array<double>").alias("vector")).mapInPandas(products, "i int, j int, value double")
    matrix, rest = np.zeros((size, size)), np.zeros(size)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        if i < 0:
            rest[j] = value / rows
        else:
            matrix[i, j] = matrix[j, i] = value / rows
    return matrix - np.outer(rest, rest)


def _parts(vectors: pd.Series, size: int):
    """The vectors as matrices of a limited number of rows, short ones filled up with zeros."""
    for at in range(0, len(vectors), PART_ROWS):
        part = vectors.iloc[at:at + PART_ROWS]
        yield np.stack([v if len(v) == size else np.pad(v, (0, size - len(v))) for v in part]).astype(float)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and a unit vector for each."""
    diagonal, beside, mirrors = _tridiagonal(matrix)
    values = _largest_eigenvalues(diagonal, beside, count)
    vectors = _eigenvectors(diagonal, beside, values)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ mirrors[k], mirrors[k])
    return values, vectors


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, the one beside it, and the Householder reflections that lead there."""
    a, mirrors = matrix.astype(float), []
    for k in range(len(a) - 2):
        column = a[k + 1:, k].copy()
        length = np.copysign(np.linalg.norm(column), -column[0])
        column[0] -= length
        norm = np.linalg.norm(column)
        mirror = column / norm if norm else column
        rest = a[k + 1:, k + 1:]
        moved = rest @ mirror
        moved -= mirror * (mirror @ moved)
        rest -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
        a[k + 1, k] = length
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def _largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """By bisection: the signs of the Sturm sequence at x tell how many eigenvalues lie below x."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    scale = np.abs(diagonal).max() + reach.max()
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to and including the one looked for
    while (high - low).max() > 2 * EPSILON * scale:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        ratio = diagonal[0] - middle
        below = (ratio < 0).astype(int)
        for d, e in zip(diagonal[1:], beside):
            ratio = d - middle - e * e / np.where(ratio == 0, EPSILON * scale, ratio)
            below += ratio < 0
        high, low = np.where(below >= wanted, middle, high), np.where(below >= wanted, low, middle)
    return (low + high) / 2


def _eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """By inverse iteration, orthogonal to the vectors of close eigenvalues found before."""
    scale = np.abs(diagonal).max() + np.abs(np.append(beside, 0)).max() or 1.0
    starts, found, cluster = np.random.default_rng(0), np.zeros((len(values), len(diagonal))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * scale:
            cluster = k
        vector = starts.uniform(0.5, 1, len(diagonal))
        for _ in range(4):
            vector = _solved(diagonal - value, beside, vector / np.linalg.norm(vector), EPSILON * scale)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= found[cluster:k].T @ (found[cluster:k] @ vector)
        found[k] = vector / np.linalg.norm(vector)
    return found


def _solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solution of a symmetric tridiagonal system by elimination with row exchanges.

    Pivots below ``least`` count as ``least``, so that a singular system has a large solution.
    """
    n = len(diagonal)
    pivot, second, third, x = diagonal.tolist(), [*beside.tolist(), 0.0], [0.0] * n, right.tolist()
    for i, low in enumerate(beside.tolist()):
        if abs(low) > abs(pivot[i]):
            factor = pivot[i] / low
            pivot[i], second[i], third[i], pivot[i + 1], second[i + 1] = low, pivot[i + 1], second[i + 1], second[i] - factor * pivot[i + 1], -factor * second[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            pivot[i] = pivot[i] if abs(pivot[i]) > least else least
            factor = low / pivot[i]
            pivot[i + 1] -= factor * second[i]
            x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        known = (second[i] * x[i + 1] if i + 1 < n else 0.0) + (third[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (pivot[i] if abs(pivot[i]) > least else least)
    return np.array(x)
