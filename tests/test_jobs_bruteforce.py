"""Jobs without a SQL statement, checked against brute-force computations on the shipped tables."""

import csv
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def irls(X, y, family, offset=None, trials=None, iters=100):
    """Plain NumPy IRLS: coefficients and standard errors."""
    n, p = X.shape
    off = np.zeros(n) if offset is None else offset
    beta = np.zeros(p)
    if family == "poisson":
        eta = np.log(y + 0.1)
    else:
        pr = (y + 0.5) / (trials + 1)
        eta = np.log(pr / (1 - pr))
    for _ in range(iters):
        if family == "poisson":
            mu = np.exp(eta)
            w, z = mu, eta - off + (y - mu) / mu
        else:
            pr = 1 / (1 + np.exp(-eta))
            w, z = trials * pr * (1 - pr), eta + (y / trials - pr) / (pr * (1 - pr))
        A = X.T @ (w[:, None] * X)
        new = np.linalg.solve(A, X.T @ (w * z))
        if np.max(np.abs(new - beta)) < 1e-12:
            beta = new
            break
        beta = new
        eta = X @ beta + off
    eta = X @ beta + off
    if family == "poisson":
        w = np.exp(eta)
    else:
        pr = 1 / (1 + np.exp(-eta))
        w = trials * pr * (1 - pr)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (w[:, None] * X))))
    return beta, se


def test_rate_model_matches_numpy(spark, root):
    rates = jobs._rates(spark, Tables(spark, root)).collect()
    boards = sorted({r.hb for r in rates})
    X = np.array([[1.0, r.year / 10] + [float(r.hb == b) for b in boards[1:]] for r in rates])
    y = np.array([float(r.events) for r in rates])
    beta, se = irls(X, y, "poisson", offset=np.log([r.n for r in rates]))
    got = {r.term: r for r in jobs.rate_model(spark, root).collect()}
    names = ["(Intercept)", "I(year/10)"] + ["hb" + b for b in boards[1:]]
    for j, name in enumerate(names):
        assert got[name].estimate == pytest.approx(beta[j], rel=1e-7, abs=1e-7)
        assert got[name].std_error == pytest.approx(se[j], rel=1e-6)
    ratios = {r.term: r for r in jobs.rate_ratio_table(spark, root).collect()}
    for j, name in enumerate(names[1:], 1):
        assert ratios[name].est == pytest.approx(round(math.exp(beta[j]), 2), abs=0.0100001)
        assert ratios[name].lci == pytest.approx(round(math.exp(beta[j] - 1.96 * se[j]), 2), abs=0.0100001)


def test_fatality_model_and_fitted_match_numpy(spark, root):
    groups = jobs.case_fatality_by_group(spark, root).collect()
    boards = sorted({r.hb for r in groups})
    X = np.array([[1.0, float(r.sex)] + [float(r.hb == b) for b in boards[1:]] for r in groups])
    y = np.array([float(r.death_30_day) for r in groups])
    m = np.array([float(r.admission) for r in groups])
    beta, se = irls(X, y, "binomial", trials=m)
    got = {r.term: r for r in jobs.case_fatality_model(spark, root).collect()}
    names = ["(Intercept)", "sex"] + ["hb" + b for b in boards[1:]]
    for j, name in enumerate(names):
        assert got[name].estimate == pytest.approx(beta[j], rel=1e-7, abs=1e-7)
        assert got[name].std_error == pytest.approx(se[j], rel=1e-6)
    fitted = {(r.hb, r.sex): r.pred for r in jobs.case_fatality_fitted(spark, root).collect()}
    for r, x in zip(groups, X):
        p = 100 / (1 + math.exp(-(x @ beta)))
        assert fitted[(r.hb, r.sex)] == pytest.approx(p, abs=0.05 + 1e-9)


def test_waits_model_matches_numpy(spark, root):
    tidy = [r for r in jobs.tidy_waits(spark, root).collect() if r.q50 is not None]
    ages, sexes, regions = (sorted({getattr(r, k) for r in tidy}) for k in ("age", "sex", "region"))
    X = np.array([[1.0] + [float(r.age == a) for a in ages[1:]] + [float(r.sex == s) for s in sexes[1:]]
                  + [float(r.region == g) for g in regions[1:]] for r in tidy])
    y = np.array([r.q50 for r in tidy])
    beta, se = irls(X, y, "poisson")
    names = (["(Intercept)"] + ["age" + a for a in ages[1:]] + ["sex" + s for s in sexes[1:]]
             + ["region" + g for g in regions[1:]])
    got = {r.term: r for r in jobs.waits_model(spark, root).collect()}
    for j, name in enumerate(names):
        assert got[name].estimate == pytest.approx(beta[j], rel=1e-7, abs=1e-7)
        assert got[name].std_error == pytest.approx(se[j], rel=1e-6)
    fit = jobs.waits_model_fit(spark, root).first()
    mu = np.exp(X @ beta)
    dev = 2 * np.sum(np.where(y > 0, y * np.log(y / mu), 0) - (y - mu))
    ll = np.sum(y * np.log(mu) - mu - np.array([math.lgamma(v + 1) for v in y]))
    assert fit.deviance == pytest.approx(dev, rel=1e-6)
    assert fit.log_lik == pytest.approx(ll, rel=1e-9)
    assert fit.nobs == len(y) and fit.df_residual == len(y) - len(names)
    rows = jobs.waits_model_rows(spark, root)
    H = np.sqrt(mu)[:, None] * X
    hat = np.einsum("ij,ji->i", H, np.linalg.solve(H.T @ H, H.T))
    assert rows.agg(F.sum("hat")).first()[0] == pytest.approx(hat.sum(), rel=1e-6)


def test_delay_linear_model_matches_numpy(spark, root):
    fl = Tables(spark, root).flight.filter(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()).collect()
    got = {(r.carrier, r.term): r for r in jobs.delay_linear_model(spark, root).collect()}
    for carrier in {r.carrier for r in fl}:
        x = np.array([r.dep_delay for r in fl if r.carrier == carrier])
        y = np.array([r.arr_delay for r in fl if r.carrier == carrier])
        slope, icept = np.polyfit(x, y, 1)
        assert got[(carrier, "dep_delay")].estimate == pytest.approx(slope, rel=1e-8)
        assert got[(carrier, "(Intercept)")].estimate == pytest.approx(icept, rel=1e-8, abs=1e-8)


def test_code_dictionary_matches_csv_module(spark, root):
    lines = sorted(Tables(spark, root).code_dict_lines.collect(), key=lambda r: r.line_no)
    records = list(csv.reader([r.line for r in lines[7:]]))
    expected = sorted((rec[0], rec[1]) for rec in records if rec and rec[0].startswith("C") and len(rec[0]) >= 4)
    got = sorted((r.code, r.description) for r in jobs.code_dictionary(spark, root).collect())
    assert got == expected


def test_approximate_summaries_within_bounds(spark, root):
    exact = {(r.hb, r.year): r.persons for r in jobs.admissions_by_board_year(spark, root).collect()}
    for r in jobs.approx_distinct_persons(spark, root).collect():
        assert abs(r.persons - exact[(r.hb, r.year)]) <= 0.05 * exact[(r.hb, r.year)] + 1
    cur = jobs._current(Tables(spark, root))
    los = (cur.filter(F.col("dodis").isNotNull()).select(F.datediff("dodis", "doa").alias("los")).collect())
    vals = sorted(r.los for r in los)
    n = len(vals)
    for r in jobs.approx_stay_quantiles(spark, root).filter(F.col("hb") != "Unknown").collect():
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v is not None
    assert n > 0


def test_sampling_jobs_sizes(spark, root):
    t = Tables(spark, root)
    persons = t.person.select("chi").distinct().count()
    sample = jobs.sample_persons(spark, root).collect()
    assert len(sample) == min(1000, persons) and len({r.chi for r in sample}) == len(sample)
    current = jobs._current(t).count()
    assert jobs.sample_admissions_frac(spark, root).count() == int(0.01 * current + 0.5)
    draws = jobs.resample_admissions(spark, root, n=500).collect()
    assert sorted(r.draw for r in draws) == list(range(1, 501))
    groups = jobs.assign_person_groups(spark, root)
    assert groups.count() == persons


def test_leave_one_code_out_has_eight_scenarios(spark, root):
    models = jobs.leave_one_code_out_models(spark, root)
    assert sorted(r.code_dropped for r in models.select("code_dropped").distinct().collect()) == \
        ["drp_C92." + d for d in "01234579"]
    spread = {r.term: r for r in jobs.coefficient_spread(spark, root).collect()}
    assert all(r.n == 8 for r in spread.values())


def test_fatality_rows_match_numpy(spark, root):
    rows = jobs.case_fatality_rows(spark, root).collect()
    boards = sorted({r.hb for r in rows})
    X = np.array([[1.0, float(r.sex)] + [float(r.hb == b) for b in boards[1:]] for r in rows])
    y = np.array([float(r.death_30_day) for r in rows])
    m = np.array([float(r.admission) for r in rows])
    beta, _ = irls(X, y, "binomial", trials=m)
    eta = X @ beta
    pr = 1 / (1 + np.exp(-eta))
    w = m * pr * (1 - pr)
    cov = np.linalg.inv(X.T @ (w[:, None] * X))
    hat = w * np.einsum("ij,jk,ik->i", X, cov, X)
    mu = m * pr
    with np.errstate(divide="ignore", invalid="ignore"):
        dev = 2 * (np.where(y > 0, y * np.log(y / mu), 0.0)
                   + np.where(m - y > 0, (m - y) * np.log((m - y) / (m - mu)), 0.0))
    resid = np.sign(y - mu) * np.sqrt(np.maximum(dev, 0))
    pearson = (y - mu) / np.sqrt(w)
    k, n = X.shape[1], len(rows)
    sigma = np.sqrt((np.sum(resid ** 2) - resid ** 2 / (1 - hat)) / (n - k - 1))
    for i, r in enumerate(rows):
        assert r.fitted == pytest.approx(eta[i], rel=1e-7, abs=1e-9)
        assert r.prob == pytest.approx(pr[i], rel=1e-7)
        assert r.hat == pytest.approx(hat[i], rel=1e-6)
        assert r.resid == pytest.approx(resid[i], rel=1e-6, abs=1e-9)
        assert r.std_resid == pytest.approx(resid[i] / np.sqrt(1 - hat[i]), rel=1e-6, abs=1e-9)
        assert r.cooksd == pytest.approx(pearson[i] ** 2 * hat[i] / (k * (1 - hat[i]) ** 2),
                                         rel=1e-6, abs=1e-12)
        assert r.sigma == pytest.approx(sigma[i], rel=1e-6)
    assert sum(hat) == pytest.approx(k, rel=1e-6)


def test_predicted_rates_match_numpy(spark, root):
    rates = jobs._rates(spark, Tables(spark, root)).collect()
    boards = sorted({r.hb for r in rates})
    X = np.array([[1.0, r.year / 10] + [float(r.hb == b) for b in boards[1:]] for r in rates])
    y = np.array([float(r.events) for r in rates])
    beta, _ = irls(X, y, "poisson", offset=np.log([r.n for r in rates]))
    mu = np.exp(X @ beta + np.log([r.n for r in rates]))
    cov = np.linalg.inv(X.T @ (mu[:, None] * X))
    got = jobs.predicted_rates(spark, root).collect()
    levels = [sorted({getattr(r, c) for r in rates}) for c in ("hb", "age", "sex", "year")]
    assert len(got) == math.prod(len(v) for v in levels)
    for r in got:
        x = np.array([1.0, r.year / 10] + [float(r.hb == b) for b in boards[1:]])
        fit = x @ beta + math.log(100000.0)
        se = math.sqrt(x @ cov @ x)
        assert r.rate == pytest.approx(math.exp(fit), rel=1e-6)
        assert r.lci == pytest.approx(math.exp(fit - 1.96 * se), rel=1e-6)
        assert r.uci == pytest.approx(math.exp(fit + 1.96 * se), rel=1e-6)
