"""Bootstrap limits against resamples of single persons, and the quality of known models."""

import math

import numpy as np
import pytest

from cohortkit import jobs
from cohortkit.operators import grid_fits
from cohortkit.plans import bootstrap

RATES = "hb string, age int, sex string, year int, n double, events long"


def test_limits_agree_with_resamples_of_persons(spark):
    """400 persons of whom 60 are cases; each plain resample draws persons and refits by itself."""
    draw = np.random.default_rng(6)
    strata = [(hb, int(age), "Male", int(year), float(draw.integers(500, 900)), int(draw.integers(1, 5)))
              for hb in ("A", "B", "C") for age in (1, 2) for year in (1998, 2004, 2010, 2015)]
    found = {r.term: r for r in bootstrap.bootstrap_rate_ratios(spark.createDataFrame(strata, RATES), 400, 2000, 1).collect()}
    case_of = np.repeat(np.arange(len(strata)), [s[5] for s in strata])
    plain = []
    for _ in range(1500):
        persons = draw.integers(0, 400, 400)
        k = np.bincount(case_of[persons[persons < len(case_of)]], minlength=len(strata)).astype(float)
        there = k > 0
        x = np.array([[1, s[3] / 10, s[0] == "B", s[0] == "C"] for s in strata], dtype=float)[there]
        y, size = k[there], np.array([s[4] for s in strata])[there]
        link = np.log(grid_fits.fit_rows(x, y, size, "poisson").mean / size)
        plain.append(np.linalg.lstsq(x, link, rcond=None)[0][1:])
    plain = np.array(plain)
    for k, term in enumerate(["I(year/10)", "hbB", "hbC"]):
        low, high = np.percentile(plain[:, k], [2.5, 97.5])
        spread = plain[:, k].std()
        assert abs(math.log(found[term].lci) - low) < 0.25 * spread and abs(math.log(found[term].uci) - high) < 0.25 * spread
        assert found[term].model_lci < found[term].est < found[term].model_uci and found[term].n_resamples == 2000


def test_terms_that_resamples_cannot_estimate(spark):
    rates = spark.createDataFrame([("A", 1, "Male", 2000, 10.0, 40), ("A", 1, "Male", 2010, 10.0, 40), ("B", 1, "Male", 2000, 10.0, 1)], RATES)
    drawn = bootstrap.resampled_coefficients(rates, 100, 400, 3).groupBy("term").count().collect()
    counts = {r.term: r["count"] for r in drawn}
    assert counts["I(year/10)"] == 400 and abs(counts["hbB"] / 400 - (1 - 0.99**100)) < 0.1
    first, second = (bootstrap.bootstrap_rate_ratios(part, 100, 60, 3).collect() for part in (rates, rates.repartition(3)))
    assert sorted(first) == sorted(second)


def test_sparse_sweep_is_flagged_and_full_fits_match(spark, sf001):
    found = {(r.model, r.code_dropped): r for r in jobs.model_quality(spark, sf001).collect()}
    assert {model for model, _ in found} == {"rates", "fatality"} and len(found) == 18
    assert all(r.converged for r in found.values())
    assert any(r.separated for (model, _), r in found.items() if model == "fatality")
    rows = jobs.incidence_rates(spark, sf001).toPandas()
    boards = sorted(set(rows.hb))
    x = np.column_stack([np.ones(len(rows)), rows.year / 10, *[(rows.hb == b).astype(float) for b in boards[1:]]])
    y, n = rows.events.to_numpy(float), rows.n.to_numpy()
    beta = np.linalg.lstsq(x, np.log(y / n), rcond=None)[0]
    for _ in range(100):  # Newton steps on the score
        mean = n * np.exp(x @ beta)
        beta += np.linalg.lstsq(x.T @ (mean[:, None] * x), x.T @ (y - mean), rcond=None)[0]
    want = 2 * np.sum(y * np.log(y / mean) - (y - mean))
    r = found["rates", "none"]
    assert r.deviance == pytest.approx(want, rel=1e-6, abs=1e-6) and r.nobs == len(rows) and r.df_residual == len(rows) - np.linalg.matrix_rank(x)
    assert r.log_lik == pytest.approx(np.sum(y * np.log(mean) - mean - [math.lgamma(v + 1) for v in y]), rel=1e-6)
