"""Models of small grids, fitted inside tasks: many at once, each on the rows of one group.

Rows here are cells of a fixed grid (strata of a population, boards by sex), so a group's
rows are few however many records were counted into them. For tables without such a bound
there is ``operators.glm``, whose fits are Spark aggregations.

Some data have no finite maximum-likelihood estimate: if a coefficient could grow forever
and fit some cells ever better, the cells are separated. ``separated_rows`` finds them
exactly. They end up fitted perfectly, so the limits of deviance and likelihood are those
of a fit to the other rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


@dataclass
class RowFit:
    """Fitted means of all rows, and whether the fit came within tolerance of its optimum."""

    mean: np.ndarray
    converged: bool


def fit_rows(x: np.ndarray, y: np.ndarray, size: np.ndarray, family: str, max_iter: int = 100) -> RowFit:
    """Iteratively reweighted least squares; columns of ``x`` may depend on each other.

    ``size`` is the exposure of a Poisson row (its offset is the logarithm) or the number of
    trials of a binomial one.
    """
    share = (y + 0.1) / size if family == "poisson" else (y + 0.5) / (size + 1)
    link = np.log(share) if family == "poisson" else np.log(share / (1 - share))
    last = np.inf
    for _ in range(max_iter):
        weight = size * (share if family == "poisson" else share * (1 - share))
        root = np.sqrt(weight)
        beta = np.linalg.lstsq(x * root[:, None], root * (link + (y - size * share) / weight), rcond=None)[0]
        link = x @ beta
        share = np.exp(link) if family == "poisson" else 1 / (1 + np.exp(-link))
        now = deviance(y, size * share, size, family)
        if abs(now - last) < 1e-12 * (abs(now) + 0.1):
            return RowFit(size * share, True)
        last = now
    return RowFit(size * share, False)


def deviance(y: np.ndarray, mean: np.ndarray, size: np.ndarray, family: str) -> float:
    part = lambda seen, expected: np.where(seen > 0, seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1)), 0)
    rest = part(size - y, size - mean) if family == "binomial" else mean - y
    return float(2 * np.sum(part(y, mean) + rest))


def log_likelihood(y: np.ndarray, mean: np.ndarray, size: np.ndarray, family: str) -> float:
    """With all constants: factorials or binomial coefficients."""
    log_factorial = lambda counts: sum(math.lgamma(c + 1) for c in counts)
    power = lambda seen, share: float(np.sum(np.where(seen > 0, seen * np.log(np.where(seen > 0, share, 1)), 0)))
    if family == "poisson":
        return power(y, mean) - float(mean.sum()) - log_factorial(y)
    return log_factorial(size) - log_factorial(y) - log_factorial(size - y) + power(y, mean / size) + power(size - y, 1 - mean / size)


def separated_rows(x: np.ndarray, y: np.ndarray, size: np.ndarray, family: str) -> np.ndarray:
    """Marks the rows that a growing coefficient fits ever better while it harms none.

    Such a direction d has x d = 0 on rows with an inner response, and points outwards (or
    stays) on rows whose response lies at the edge: no events, or, for trials, only events.
    By Stiemke's lemma there is none exactly if some strictly positive weights of the edge
    rows cancel out. The weights that come closest to that leave a rest, which is a direction.
    The search goes on without the rows found, until no more are.
    """
    outward = np.where(y == 0, -1, 0) + (np.where(y == size, 1, 0) if family == "binomial" else 0)
    found = np.zeros(len(y), dtype=bool)
    while True:
        inner = x[(outward == 0)]
        _, values, axes = np.linalg.svd(inner, full_matrices=True) if len(inner) else (0, np.zeros(0), np.eye(x.shape[1]))
        free = axes[int((values > TOLERANCE * max(values, default=0)).sum()):]
        edge = np.flatnonzero((outward != 0) & ~found)
        if not len(free) or not len(edge):
            return found
        rows = np.unique(np.round((outward[edge, None] * x[edge]) @ free.T, 12), axis=0)
        rest = rows.sum(axis=0) + rows.T @ _least_weights(rows.T, -rows.sum(axis=0))
        more = edge[(outward[edge, None] * x[edge]) @ free.T @ rest > TOLERANCE * max(1.0, np.abs(rows).max())] if np.abs(rest).max() > TOLERANCE * len(rows) else []
        if not len(more):
            return found
        found[more] = True


def _least_weights(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Non-negative w with the smallest ``|a w - b|``, by an active set that gains a column at a time."""
    w, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(10 * (len(b) + len(w))):
        slope = a.T @ (b - a @ w)
        slope[used] = -np.inf
        if slope.max(initial=-np.inf) <= TOLERANCE * max(1.0, np.abs(b).max()):
            break
        used[slope.argmax()] = True
        while True:
            best = np.zeros(len(w))
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (best <= 0)
            if not low.any():
                w = best
                break
            step = (w[low] / np.maximum(w[low] - best[low], np.finfo(float).tiny)).min()
            w += step * (best - w)
            used &= w > TOLERANCE
            w[~used] = 0
    return w


QUALITY = ("nobs long, null_deviance double, df_null long, deviance double, df_residual long, log_lik double,"
           " aic double, bic double, separated boolean, converged boolean")


def fit_quality(cells: DataFrame, by: Sequence[str], family_column: str = "family") -> DataFrame:
    """Fit and summarise one model for each value of ``by``.

    ``cells`` has one row per cell of the grid: ``y``, ``size``, ``x`` (a number), ``level`` (a
    factor) and the family, 'poisson' or 'binomial'. The design is an intercept, ``x`` and the
    levels. Deviances under 0.000001 are given as 0.
    """
    names = [part.split()[0] for part in QUALITY.split(",")]

    def summary(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        y, size, family = frame["y"].to_numpy(float), frame["size"].to_numpy(float), frame[family_column].iloc[0]
        x = np.column_stack([np.ones(len(frame)), frame["x"].to_numpy(float), pd.get_dummies(frame["level"], drop_first=True).to_numpy(float)])
        away = separated_rows(x, y, size, family)
        mean, converged = np.where(y == 0, 0.0, size), True
        if not away.all():
            fit = fit_rows(x[~away], y[~away], size[~away], family)
            mean[~away], converged = fit.mean, fit.converged
        alone = size * y.sum() / size.sum()
        nobs, rank, log_lik = len(frame), int(np.linalg.matrix_rank(x)), log_likelihood(y, mean, size, family)
        round_off = lambda value: value if value >= 1e-6 else 0.0
        values = (nobs, round_off(deviance(y, alone, size, family)), nobs - 1, round_off(deviance(y, mean, size, family)), nobs - rank,
                  log_lik, 2 * rank - 2 * log_lik, rank * math.log(nobs) - 2 * log_lik, bool(away.any()), converged)
        return pd.DataFrame([(*key, *values)], columns=[*by, *names])

    keys = ", ".join(f"{name} {cells.schema[name].dataType.simpleString()}" for name in by)
    return cells.groupBy(*by).applyInPandas(summary, f"{keys}, {QUALITY}")
