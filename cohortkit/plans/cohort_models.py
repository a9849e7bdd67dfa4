"""Models on the cohort tables: the incidence rate model, its rate-ratio report and
predictions, one-board-against-the-rest comparisons and the case-fatality model.

Inputs are the aggregated tables of ``plans.cohort`` (strata rows, board-and-sex
groups), whose size is bounded by the population grid rather than by the number
of records, and fitting is ``operators.glm``. Scenario keys of a sensitivity sweep
become the fit's group columns, so all scenarios are fitted together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import format_p_value, inverse_logit
from cohortkit.operators.glm import INTERCEPT, GlmFit, GlmSpec, fit_glm
from cohortkit.operators.grid_fits import fit_quality
from cohortkit.operators.quantiles import box_stats

Z95 = 1.96
REST_LABEL = "Rest of Scotland"


def rate_model_spec() -> GlmSpec:
    """events ~ I(year/10) + hb + offset(log(n)), Poisson with log link."""
    return GlmSpec("events", "poisson", numeric=[("I(year/10)", F.col("year") / 10.0)],
                   factors=["hb"], offset=F.log(F.col("n")))


def fit_rate_model(rates: DataFrame, keys: Sequence[str] = ()) -> GlmFit:
    """Fit the rate model to incidence-rate rows (one fit per scenario key)."""
    return fit_glm(rates, rate_model_spec(), group=keys)


def rate_ratio_table(coefs: DataFrame, keys: Sequence[str] = (), ci: str = "log") -> DataFrame:
    """Rate ratios with 95% limits (2 places) and formatted p-values, intercept left out.

    Limits are ``exp(estimate -/+ 1.96 se)`` on the log scale; ``ci="double_exp"``
    reproduces the original report, which exponentiated an already exponentiated
    estimate.
    """
    est = F.col("estimate")
    se = F.col("std_error")
    if ci == "double_exp":
        centre = F.exp(est)
    else:
        centre = est
    return (coefs.filter(F.col("term") != INTERCEPT)
            .select(*keys, "term",
                    F.bround(F.exp(est), 2).alias("est"),
                    F.bround(F.exp(centre - Z95 * se), 2).alias("lci"),
                    F.bround(F.exp(centre + Z95 * se), 2).alias("uci"),
                    format_p_value("p_value").alias("p_value")))


def complete_grid(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every combination of the distinct values of ``columns`` present in ``rows`` (a
    missing value counts as a value).

    One aggregation collects each column's distinct values (partial sets are merged
    map-side), then the level lists are exploded one after another. The output is
    the product of the level counts, bounded here by the strata of the population grid.
    """
    levels = rows.agg(*[F.array_sort(F.collect_set(F.struct(F.col(c).alias("v")))).alias(c)
                        for c in columns])
    grid = levels
    for c in columns:
        grid = grid.withColumn(c, F.explode(c)).withColumn(c, F.col(c).getField("v"))
    return grid.select(*columns)


def predicted_rates(rates: DataFrame, fit: GlmFit, per: float = 100000.0) -> DataFrame:
    """Modelled rate per ``per`` with 95% limits on the full observed strata grid."""
    grid = complete_grid(rates, ["hb", "age", "sex", "year"])
    fitted = fit.linear_predictor() + F.lit(math.log(per))
    se = fit.linear_predictor_se()
    g = grid.withColumn("_fit", fitted).withColumn("_se", se)
    return g.select("hb", "age", "sex", "year", F.lit(per).alias("n"),
                    F.exp("_fit").alias("rate"),
                    F.exp(F.col("_fit") - Z95 * F.col("_se")).alias("lci"),
                    F.exp(F.col("_fit") + Z95 * F.col("_se")).alias("uci"))


def pool_boards(rates: DataFrame, board: str = "Lothian", exclude: str | None = None,
                rest_label: str = REST_LABEL, keys: Sequence[str] = (), rate: str = "recompute") -> DataFrame:
    """Rates rows with every board but ``board`` pooled as ``rest_label`` (``exclude`` dropped).

    ``n`` and ``events`` are summed per stratum. ``rate="sum"`` sums the rates too,
    as the original analysis did; by default the rate is recomputed.
    """
    r = rates
    if exclude is not None:
        r = r.filter(F.col("hb") != exclude)
    r = r.withColumn("hb", F.when(F.col("hb") == board, F.lit(board)).otherwise(F.lit(rest_label)))
    g = r.groupBy(*keys, "hb", "age", "sex", "year").agg(
        F.sum("n").alias("n"), F.sum("events").alias("events"), F.sum("rate").alias("_rate_sum"))
    if rate == "sum":
        return g.withColumnRenamed("_rate_sum", "rate")
    return g.drop("_rate_sum").withColumn("rate", F.lit(100000.0) * F.col("events") / F.col("n"))


def fatality_model_spec() -> GlmSpec:
    """cbind(death_30_day, admission - death_30_day) ~ hb + sex, binomial with logit link."""
    return GlmSpec("death_30_day", "binomial", numeric=[("sex", F.col("sex"))], factors=["hb"],
                   trials="admission")


def fit_fatality_model(groups: DataFrame, keys: Sequence[str] = ()) -> GlmFit:
    """Fit the case-fatality model to board-and-sex groups (one fit per scenario key)."""
    return fit_glm(groups, fatality_model_spec(), group=keys)


def case_fatality_fitted(groups: DataFrame, fit: GlmFit) -> DataFrame:
    """Each group's observed fatality beside the model's, as a percentage to 1 place."""
    return groups.withColumn("pred", F.bround(F.lit(100.0) * inverse_logit(fit.linear_predictor()), 1))


def case_fatality_rows(groups: DataFrame, fit: GlmFit) -> DataFrame:
    """Row diagnostics of the fatality model, one row per board-and-sex group.

    ``fitted`` is the linear predictor (log-odds) and ``se_fit`` its standard error;
    ``prob`` the fitted probability; ``resid`` the deviance residual; ``hat`` the
    leverage ``w x'Vx`` with ``w = m p (1 - p)``; ``std_resid`` the deviance residual
    over ``sqrt(1 - hat)``; ``cooksd`` Cook's distance from the Pearson residual; and
    ``sigma`` the residual scale with the group left out. The dispersion is 1.
    The totals over all groups enter as scalar subqueries.
    """
    k = float(fit.n_parameters())
    y, m = F.col("death_30_day").cast("double"), F.col("admission").cast("double")
    r = (groups.withColumn("fitted", fit.linear_predictor())
         .withColumn("se_fit", fit.linear_predictor_se())
         .withColumn("prob", inverse_logit("fitted")))
    mu = m * F.col("prob")
    unit_dev = 2 * (F.when(y > 0, y * F.log(y / mu)).otherwise(0.0)
                    + F.when(m - y > 0, (m - y) * F.log((m - y) / (m - mu))).otherwise(0.0))
    w = m * F.col("prob") * (1 - F.col("prob"))
    r = (r.withColumn("resid", F.signum(y - mu) * F.sqrt(F.greatest(unit_dev, F.lit(0.0))))
         .withColumn("hat", w * F.col("se_fit") * F.col("se_fit"))
         .withColumn("_pearson", (y - mu) / F.sqrt(w)))
    totals = r.agg(F.sum(F.col("resid") * F.col("resid")).alias("_ss"),
                   F.count(F.lit(1)).alias("_n"))
    ss, n = totals.select("_ss").scalar(), totals.select("_n").scalar()
    loo = (ss - F.col("resid") ** 2 / (1 - F.col("hat"))) / (n - F.lit(k) - 1)
    return r.select(
        "hb", "sex", "death_30_day", "admission", "fitted", "se_fit", "prob", "resid", "hat",
        (F.col("resid") / F.sqrt(1 - F.col("hat"))).alias("std_resid"),
        (F.col("_pearson") ** 2 * F.col("hat") / (F.lit(k) * (1 - F.col("hat")) ** 2)).alias("cooksd"),
        F.sqrt(loo).alias("sigma"))


def model_quality(rates: DataFrame, groups: DataFrame, key: str = "scenario", name: str = "code_dropped") -> DataFrame:
    """Deviance, likelihood, convergence and separation of the rate and the fatality model.

    One row per model and case definition (``key``), for rate strata and fatality groups
    that were made for several definitions. Both tables are bounded by the population
    grid, so each fit takes place in one task.
    """
    of_rates = rates.select(F.lit("rates").alias("model"), F.lit("poisson").alias("family"), key, F.col("events").cast("double").alias("y"),
                            F.col("n").alias("size"), (F.col("year") / 10.0).alias("x"), F.col("hb").alias("level"))
    of_groups = groups.select(F.lit("fatality").alias("model"), F.lit("binomial").alias("family"), key, F.col("death_30_day").cast("double").alias("y"),
                              F.col("admission").cast("double").alias("size"), F.col("sex").cast("double").alias("x"), F.col("hb").alias("level"))
    return fit_quality(of_rates.unionByName(of_groups).withColumnRenamed(key, name), ["model", name])


def coefficient_spread(coefs: DataFrame, by: Sequence[str] = ("term",)) -> DataFrame:
    """Box statistics of each term's estimate across scenarios."""
    return box_stats(coefs, list(by), "estimate")


def scenario_coefficients(spark: SparkSession, fit: GlmFit, key: str = "scenario",
                          name: str = "code_dropped") -> DataFrame:
    """Coefficient table of a scenario-keyed fit, with the key renamed."""
    return fit.coefficients(spark).withColumnRenamed(key, name)
