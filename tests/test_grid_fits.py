"""Fits of small grids: separation against a search over directions, limits against long fits."""

import itertools

import numpy as np
import pytest

from cohortkit.operators import grid_fits


def separable(x, y, size, family):
    """Whether some direction on a fine grid separates, for designs with small whole numbers."""
    for d in itertools.product(range(-3, 4), repeat=x.shape[1]):
        move = x @ np.array(d)
        zero, full = y == 0, (y == size) & (family == "binomial")
        if (move[~zero & ~full] == 0).all() and (move[zero] <= 0).all() and (move[full] >= 0).all() and move.any():
            return True
    return False


@pytest.mark.parametrize("family", ["poisson", "binomial"])
def test_separation_and_limits(family):
    draw, seen = np.random.default_rng(5), {True: 0, False: 0}
    for _ in range(150):
        rows = int(draw.integers(3, 12))
        x = np.column_stack([np.ones(rows), draw.integers(0, 2, rows), draw.integers(0, 2, rows)]).astype(float)
        size = draw.integers(1, 5, rows).astype(float)
        y = np.minimum(draw.integers(0, 3, rows), size).astype(float) * draw.integers(0, 2, rows)
        away = grid_fits.separated_rows(x, y, size, family)
        assert away.any() == separable(x, y, size, family)
        seen[bool(away.any())] += 1
        if away.all():
            continue
        fit = grid_fits.fit_rows(x[~away], y[~away], size[~away], family)
        assert fit.converged
        # without separation the score is zero: observed and fitted totals agree for every term
        assert np.allclose(x[~away].T @ (y[~away] - fit.mean), 0, atol=1e-5)
        with np.errstate(all="ignore"):
            long = grid_fits.fit_rows(x, y, size, family, max_iter=25)
            limit = grid_fits.deviance(y[~away], fit.mean, size[~away], family)
            assert np.isnan(long.mean).any() or abs(grid_fits.deviance(y, long.mean, size, family) - limit) < 1e-3
    assert min(seen.values()) > 20


def test_quality_of_a_known_fit(spark):
    # two levels, one number: the saturated binomial fit, and a separated group
    rows = [("a", 1.0, 4.0, 0.0, "u", "binomial"), ("a", 2.0, 4.0, 1.0, "u", "binomial"), ("a", 3.0, 6.0, 0.0, "v", "binomial"),
            ("b", 0.0, 4.0, 0.0, "u", "binomial"), ("b", 0.0, 5.0, 0.0, "v", "binomial"), ("b", 2.0, 5.0, 1.0, "u", "binomial"), ("c", 2.0, 9.0, 1.0, "u", "poisson")]
    cells = spark.createDataFrame(rows, "name string, y double, size double, x double, level string, family string")
    found = {r.name: r for r in grid_fits.fit_quality(cells, ["name"]).collect()}
    a = found["a"]
    assert (a.nobs, a.df_null, a.df_residual, a.deviance, a.separated, a.converged) == (3, 2, 0, 0.0, False, True)
    likelihood = np.log(4 * 0.25 * 0.75**3) + np.log(6 * 0.5**4) + np.log(20 * 0.5**6)
    assert a.log_lik == pytest.approx(likelihood) and a.aic == pytest.approx(6 - 2 * likelihood) and a.bic == pytest.approx(3 * np.log(3) - 2 * likelihood)
    assert found["b"].separated and found["b"].converged and found["b"].deviance == 0
    assert found["b"].log_lik == pytest.approx(np.log(10 * 0.4**2 * 0.6**3))
    assert (found["c"].nobs, found["c"].df_residual, found["c"].separated) == (1, 0, False)
