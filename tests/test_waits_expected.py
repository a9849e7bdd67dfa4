"""Expected waits against separate fits of each year, on cells made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import grid_fits
from cohortkit.plans import waits

TIDY = "site string, year int, age string, sex string, region string, q50 double, q25 double, q75 double"


def plain(rows):
    """Fit of one year's rows by itself: mean, leverage, standard error and number of coefficients."""
    columns = [np.ones(len(rows))]
    for k in (2, 3, 4):
        columns += [np.array([r[k] == level for r in rows], dtype=float) for level in sorted({r[k] for r in rows})]
    x, y = np.column_stack(columns), np.array([r[5] for r in rows])
    mean = grid_fits.fit_rows(x, y, np.ones(len(rows)), "poisson").mean
    cov = np.linalg.pinv(x.T @ (mean[:, None] * x))
    se = np.sqrt(np.einsum("ri,ij,rj->r", x, cov, x))
    return mean, mean * se**2, se, np.linalg.matrix_rank(x)


def test_expected_waits_equal_separate_fits(spark):
    draw = np.random.default_rng(7)
    rows = [(f"s{site}", year, age, sex, region, None if draw.random() < 0.1 else float(draw.integers(0, 90)), None, None)
            for site in range(4) for year in (2000, 2001) for age in ("20", "30") for sex in "fm" for region in ("Fife", "Lothian")]
    # in 2001 Tayside occurs once, in a new age band: neither can be told from the other
    rows += [("s1", 2001, "40", "f", "Tayside", 50.0, None, None), ("s1", 2001, "40", "f", "Fife", None, None, None), ("s1", 2001, "20", "f", "Tayside", None, None, None),
             ("s1", 2000, "40", "f", "Fife", None, None, None), ("s9", 2002, "20", "f", "Fife", None, None, None)]
    found = {tuple(r)[:5]: r for r in waits.waits_expected_by_year(spark.createDataFrame(rows, TIDY)).collect()}
    assert len(found) == len(rows)
    for year in (2000, 2001):
        used = [r for r in rows if r[1] == year and r[5] is not None]
        mean, hat, se, k = plain(used)
        got = [found[r[:5]] for r in used]
        assert [r.expected for r in got] == pytest.approx(list(mean), rel=1e-6) and [r.se_fit for r in got] == pytest.approx(list(se), rel=1e-6)
        assert [r.hat for r in got] == pytest.approx(list(hat), rel=1e-6)
        assert sum(r.expected for r in got) == pytest.approx(sum(r[5] for r in used))
        for r, h in zip(got, hat):
            if h > 1 - 1e-9:
                assert r.std_resid is None and r.cooksd is None
            else:
                assert r.std_resid == pytest.approx(r.resid / np.sqrt(1 - h)) and r.cooksd == pytest.approx((r.q50 - r.expected)**2 / r.expected * h / (k * (1 - h)**2))
    assert found["s1", 2001, "40", "f", "Tayside"].hat == pytest.approx(1)
    for key in (("s1", 2001, "40", "f", "Fife"), ("s1", 2001, "20", "f", "Tayside"), ("s1", 2000, "40", "f", "Fife"), ("s9", 2002, "20", "f", "Fife")):
        assert found[key].expected is None and found[key].se_fit is None
    missing = [r for r in found.values() if r.q50 is None and r.site != "s9" and r.age != "40" and r.region != "Tayside"]
    assert missing and all(r.expected > 0 and r.resid is r.hat is r.std_resid is r.cooksd is None for r in missing)


def test_all_cells_of_the_table(spark, sf001):
    from cohortkit import jobs
    rows = jobs.waits_expected_by_year(spark, sf001)
    assert rows.count() == jobs.tidy_waits(spark, sf001).count()
    sums = rows.where("resid is not null").groupBy("year").agg(F.sum("expected").alias("a"), F.sum("q50").alias("b")).collect()
    assert all(r.a == pytest.approx(r.b, rel=1e-6) for r in sums)
