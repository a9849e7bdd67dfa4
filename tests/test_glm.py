"""Model fits against closed forms and against each other."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.functions.distributions import normal_two_sided_p, student_t_two_sided_p
from cohortkit.operators import glm
from cohortkit.operators.glm import GlmSpec, fit_glm

ROWS = [(0, 2.0, 100.0), (0, 8.0, 300.0), (1, 9.0, 200.0), (1, 11.0, 200.0)]


def coefs(fit, spark):
    return {r.term: r for r in fit.coefficients(spark).collect()}


def test_poisson_with_offset_closed_form(spark):
    df = spark.createDataFrame(ROWS, "x int, y double, n double")
    c = coefs(fit_glm(df, GlmSpec("y", "poisson", [("x", F.col("x"))], offset=F.log("n"))), spark)
    assert c["x"].estimate == pytest.approx(math.log(2), abs=1e-9)
    assert c["x"].std_error == pytest.approx(math.sqrt(1 / 10 + 1 / 20), abs=1e-9)
    assert c["(Intercept)"].estimate == pytest.approx(-3.688879, abs=1e-6)
    assert c["x"].p_value == pytest.approx(0.073502, abs=1e-6)


def test_binomial_closed_form(spark):
    df = spark.createDataFrame(ROWS, "x int, y double, n double")
    c = coefs(fit_glm(df, GlmSpec("y", "binomial", [("x", F.col("x"))], trials="n")), spark)
    assert c["x"].estimate == pytest.approx(math.log((20 / 380) / (10 / 390)), abs=1e-9)
    assert c["x"].std_error == pytest.approx(math.sqrt(1 / 10 + 1 / 390 + 1 / 20 + 1 / 380), abs=1e-9)


def test_gaussian_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=50)
    y = 2 + 3 * x + rng.normal(size=50)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    c = coefs(fit_glm(df, GlmSpec("y", "gaussian", [("x", F.col("x"))])), spark)
    X = np.column_stack([np.ones(50), x])
    beta, res, *_ = np.linalg.lstsq(X, y, rcond=None)
    sigma2 = res[0] / 48
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(X.T @ X)))
    assert c["x"].estimate == pytest.approx(beta[1], abs=1e-9)
    assert c["x"].std_error == pytest.approx(se[1], abs=1e-9)
    assert c["x"].p_value == pytest.approx(student_t_two_sided_p(beta[1] / se[1], 48), abs=1e-12)


def test_factor_model_closed_form_and_baseline(spark):
    # one factor: each level's coefficient is the log ratio of level means, SE sqrt(1/T_l + 1/T_b)
    rows = [("b", 10.0), ("b", 20.0), ("a", 5.0), ("a", 15.0), ("c", 40.0)]
    df = spark.createDataFrame(rows, "f string, y double")
    c = coefs(fit_glm(df, GlmSpec("y", "poisson", factors=["f"])), spark)
    assert set(c) == {"(Intercept)", "fb", "fc"}
    assert c["fb"].estimate == pytest.approx(math.log(30 / 20), abs=1e-9)
    assert c["fc"].estimate == pytest.approx(math.log(40 / 10), abs=1e-9)
    assert c["fc"].std_error == pytest.approx(math.sqrt(1 / 40 + 1 / 20), abs=1e-9)


def test_grouped_fit_equals_separate_fits(spark):
    rows = [(g, x, float(y), 100.0) for g in ("g1", "g2") for x, y in
            ((0, 3 if g == "g1" else 5), (0, 7), (1, 12 if g == "g1" else 4), (1, 9))]
    df = spark.createDataFrame(rows, "g string, x int, y double, n double")
    spec = GlmSpec("y", "poisson", [("x", F.col("x"))], offset=F.log("n"))
    grouped = {(r.g, r.term): r.estimate for r in fit_glm(df, spec, group=["g"]).coefficients(spark).collect()}
    for g in ("g1", "g2"):
        single = coefs(fit_glm(df.filter(F.col("g") == g), spec), spark)
        for term, r in single.items():
            assert grouped[(g, term)] == pytest.approx(r.estimate, abs=1e-9)


def test_score_equation_at_convergence(spark):
    rng = np.random.default_rng(7)
    rows = [(float(x), float(rng.poisson(np.exp(0.5 + 0.3 * x)))) for x in rng.uniform(0, 5, 200)]
    df = spark.createDataFrame(rows, "x double, y double")
    fit = fit_glm(df, GlmSpec("y", "poisson", [("x", F.col("x"))]))
    b = fit.only().beta
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    mu = np.exp(b[0] + b[1] * x)
    assert abs(np.sum(y - mu)) < 1e-6 and abs(np.sum(x * (y - mu))) < 1e-6


def test_distribution_tails():
    assert normal_two_sided_p(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert student_t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, abs=1e-7)


def test_null_group_is_fitted_alike_above_the_literal_bound(spark, monkeypatch):
    rows = [(g, x, float(3 + 2 * i + (x == "b"))) for i, g in enumerate(["p", "q", None]) for x in "ab" for _ in range(2)]
    df = spark.createDataFrame(rows, "g string, x string, y double")
    spec = glm.GlmSpec("y", "poisson", factors=["x"])
    few = glm.fit_glm(df, spec, group=["g"]).fits
    monkeypatch.setattr(glm, "LITERAL_GROUPS", 0)
    many = glm.fit_glm(df, spec, group=["g"]).fits
    assert set(few) == set(many) == {("p",), ("q",), (None,)}
    for key, fit in many.items():
        assert fit.converged and np.allclose(fit.beta, few[key].beta, equal_nan=True) and np.allclose(fit.cov, few[key].cov, equal_nan=True)
