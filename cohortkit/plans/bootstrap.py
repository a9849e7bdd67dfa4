"""Bootstrap limits of the incidence rate ratios, without writing a single resampled person.

A resample draws as many persons as there are, with replacement. How often the cases of each
population stratum are drawn is then multinomial, so the counts can be drawn at once for all
strata, which are few. Every task draws and fits a batch of resamples together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.glm import INTERCEPT
from cohortkit.plans.cohort_models import Z95, fit_rate_model

RESAMPLES = 1000
#: Resamples that a task draws and fits together.
BATCH = 50
NEGLIGIBLE = 1e-9


def bootstrap_rate_ratios(rates: DataFrame, n_persons: int, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Rate ratios of the rate model with model-based limits and 95% percentile limits.

    ``rates`` holds the rows of ``incidence_rates``, ``n_persons`` the number of persons that
    they were counted among. ``n_resamples`` tells how many resamples can estimate a term: one
    without any case in a board can't compare that board. The same seed and rows give the
    same result.
    """
    spark = rates.sparkSession
    rates = rates.persist()
    try:
        coefficients = fit_rate_model(rates).coefficients(spark)
        drawn = resampled_coefficients(rates, n_persons, resamples, seed).persist()
        limits = drawn.groupBy("term").agg(F.percentile(F.exp("estimate"), [0.025, 0.975]).alias("limits"), F.count(F.lit(1)).alias("n_resamples"))
        half = F.lit(Z95) * F.col("std_error")
        table = coefficients.where(F.col("term") != INTERCEPT).join(limits, "term", "left").select(
            "term", F.exp("estimate").alias("est"), F.exp(F.col("estimate") - half).alias("model_lci"), F.exp(F.col("estimate") + half).alias("model_uci"),
            F.get("limits", 0).alias("lci"), F.get("limits", 1).alias("uci"), F.coalesce("n_resamples", F.lit(0)).alias("n_resamples"))
        rows = table.collect()  # one row per term
    finally:
        rates.unpersist()
    drawn.unpersist()
    return spark.createDataFrame(rows, table.schema)


def resampled_coefficients(rates: DataFrame, n_persons: int, resamples: int, seed: int) -> DataFrame:
    """``resample, term, estimate`` of the rate model in every resample that can estimate the term."""
    spark = rates.sparkSession
    cells = F.array_sort(F.collect_list(F.struct("hb", "year", "age", "sex", "n", "events")))
    batches = spark.range(0, -(-resamples // BATCH), 1, -(-resamples // BATCH)).select("id", rates.agg(cells).scalar().alias("cell"))
    columns = [F.col("cell")[name].alias(name) for name in ("hb", "year", "n", "events")]

    def fitted(frames):
        for frame in frames:
            for batch, hb, year, n, events in frame.itertuples(index=False):
                numbers = np.arange(batch * BATCH, min((batch + 1) * BATCH, resamples))
                yield _fit_batch(numbers, np.asarray(hb), np.asarray(year, float), np.asarray(n, float), np.asarray(events, float), n_persons, seed)

    return batches.select("id", *columns).where(F.size("hb") > 0).mapInPandas(fitted, "resample long, term string, estimate double")


def _fit_batch(numbers, hb, year, n, events, n_persons: int, seed: int) -> pd.DataFrame:
    chances = np.append(events, max(n_persons - events.sum(), 0)) / max(n_persons, events.sum())
    drawn = np.array([np.random.default_rng([seed, number]).multinomial(n_persons, chances)[:-1] for number in numbers], dtype=float)
    levels = sorted(set(hb))
    # strata that are alike in the model count together; the mean year only moves the intercept
    patterns, of = np.unique(np.column_stack([year, [levels.index(b) for b in hb]]), axis=0, return_inverse=True)
    together = np.eye(len(patterns))[of.ravel()]
    y, exposure = drawn @ together, ((drawn > 0) * n) @ together
    x = np.column_stack([np.ones(len(patterns)), (patterns[:, 0] - year.mean()) / 10, patterns[:, 1:2] == np.arange(1, len(levels))]).astype(float)
    beta, known = _fit_together(x, y, exposure)
    terms = np.array(["I(year/10)", *[f"hb{level}" for level in levels[1:]]])
    resample, term = np.nonzero(known[:, 1:])
    return pd.DataFrame({"resample": numbers[resample], "term": terms[term], "estimate": beta[resample, term + 1]})


def _fit_together(x: np.ndarray, y: np.ndarray, exposure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Poisson fits of many responses (rows of ``y``) to one design, and which coefficients each determines.

    Patterns without exposure take no part in a fit.
    """
    there = exposure > 0
    products = x[:, :, None] * x[:, None, :]
    values, axes = np.linalg.eigh(np.einsum("rp,pij->rij", there, products))
    free = values <= NEGLIGIBLE * np.maximum(values[:, -1:], 1)
    known = np.einsum("rik,rk->ri", axes**2, free) < NEGLIGIBLE
    size = np.where(there, exposure, 1)
    link = np.log((y + 0.1) / size)
    beta = np.zeros((len(y), x.shape[1]))
    for _ in range(50):
        mean = np.where(there, size * np.exp(link), 0)
        aim = mean * link + np.where(there, y - mean, 0)
        new = np.einsum("rij,rj->ri", np.linalg.pinv(np.einsum("rp,pij->rij", mean, products), rcond=NEGLIGIBLE, hermitian=True), aim @ x)
        done = np.abs(new - beta).max(initial=0) < 1e-10
        beta, link = new, new @ x.T
        if done:
            break
    return beta, known
