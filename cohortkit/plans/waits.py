"""Waiting-time extracts: a folder of small wide CSV files, each one site and year.

The files are held as text lines ``(file, line_no, line)``. Each file's header is
split once and joined to its body lines by file name, so columns are aligned by
header name, never by position (files may swap regions or add one). Every cell
``median (lower quartile to upper quartile)`` becomes three numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import parse_number, strip_ws, whole_number_text
from cohortkit.operators.glm import INTERCEPT, GlmFit, GlmSpec, fit_glm
from cohortkit.operators.joins import bounded_broadcast, stored_with_count
from cohortkit.sources.text_csv import split_fields, unquote

TIDY_KEYS = ["site", "year", "age", "sex", "region"]
REGIONS = ["Fife", "Lothian", "Tayside"]


def file_site(file: str | F.Column = "file") -> F.Column:
    """The folder part of a file name (text before the last '/')."""
    c = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def file_year(file: str | F.Column = "file") -> F.Column:
    """The four digits after 'yr' in a file name."""
    c = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(c, r"yr([0-9]{4})", 1).try_cast("int")


def headers(lines: DataFrame) -> DataFrame:
    """``file, names``: each file's header fields, trimmed."""
    return (lines.filter(F.col("line_no") == 1)
            .select("file", F.transform(split_fields("line"), lambda f: strip_ws(unquote(f))).alias("names")))


def tidy_waits(lines: DataFrame) -> DataFrame:
    """One row per body line and region column: site, year, age, sex, region, q50, q25, q75."""
    body = (lines.filter((F.col("line_no") > 1) & (strip_ws("line") != ""))
            .select("file", "line_no", F.transform(split_fields("line"), unquote).alias("fields")))
    # one header row per file: stored, counted and broadcast under the row bound, so
    # body lines are tidied where they are read and a large file is never one task
    heads, n_files = stored_with_count(headers(lines))
    j = body.join(bounded_broadcast(heads, n_files), "file")
    cells = F.transform(
        F.slice("names", 2, F.greatest(F.size("names") - 1, F.lit(0))),
        lambda n, i: F.struct(n.alias("region"), F.try_element_at(F.col("fields"), (i + 2).cast("int")).alias("cell")))
    long = j.select("file", F.col("fields")[0].alias("age_sex"), F.explode(cells).alias("_c"))
    age_sex = strip_ws("age_sex")
    pieces = F.split(F.col("_c.cell"), r"\(|to")
    return long.select(
        file_site().alias("site"), file_year().alias("year"),
        F.split(age_sex, "_", 2)[0].alias("age"),
        F.try_element_at(F.split(age_sex, "_", 2), F.lit(2)).alias("sex"),
        F.col("_c.region").alias("region"),
        parse_number(F.try_element_at(pieces, F.lit(1))).alias("q50"),
        parse_number(F.try_element_at(pieces, F.lit(2))).alias("q25"),
        parse_number(F.try_element_at(pieces, F.lit(3))).alias("q75"))


def wait_file_profile(lines: DataFrame) -> DataFrame:
    """Per file: body line count, header field count, trimmed header and the first body line."""
    g = lines.groupBy("file").agg(
        F.count(F.when(F.col("line_no") > 1, 1)).alias("n_rows"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
        F.max(F.when(F.col("line_no") == 2, F.col("line"))).alias("first_row"))
    fields = split_fields("_header")
    return g.select("file", "n_rows", F.size(fields).cast("int").alias("n_cols"),
                    F.array_join(F.transform(fields, strip_ws), ",").alias("header"), "first_row")


def sum_by_region_sex(tidy: DataFrame) -> DataFrame:
    """Plain sums of the three quantiles by region and sex (not quantiles of pooled waits)."""
    return tidy.groupBy("region", "sex").agg(*[F.sum(q).alias(q) for q in ("q50", "q25", "q75")])


def median_by_year(tidy: DataFrame) -> DataFrame:
    """Exact interpolated median of each quantile by year, region and sex."""
    return tidy.groupBy("year", "region", "sex").agg(*[F.median(q).alias(q) for q in ("q50", "q25", "q75")])


# ---------------------------------------------------------------- models

def waits_model_spec() -> GlmSpec:
    """q50 ~ age + sex + region, Poisson with log link."""
    return GlmSpec("q50", "poisson", factors=["age", "sex", "region"])


def model_rows(tidy: DataFrame) -> DataFrame:
    """Rows the waits model uses: all model columns known."""
    return tidy.dropna(subset=["q50", "age", "sex", "region"])


def fit_waits_model(tidy: DataFrame, by: Sequence[str] = ()) -> GlmFit:
    return fit_glm(model_rows(tidy), waits_model_spec(), group=by)


@F.pandas_udf(T.DoubleType())
def _log_factorial(y: pd.Series) -> pd.Series:
    return y.map(lambda v: math.lgamma(v + 1.0) if v == v else float("nan"))


def waits_model_fit(spark, tidy: DataFrame, fit: GlmFit) -> DataFrame:
    """Deviances, log-likelihood, AIC, BIC and observation counts of the pooled fit.

    Computed from the original rows in one aggregation; log(y!) is evaluated once
    per distinct response value.
    """
    rows = model_rows(tidy)
    k = fit.n_parameters()
    mu = F.exp(fit.linear_predictor())
    y = F.col("q50")
    d = rows.select(y.alias("y"), mu.alias("mu"))

    def dev(obs, m):
        return 2 * (F.when(obs > 0, obs * F.log(obs / m)).otherwise(0.0) - (obs - m))

    stats = d.agg(F.count(F.lit(1)).alias("nobs"), F.sum(dev(F.col("y"), F.col("mu"))).alias("deviance"),
                  F.sum(F.col("y") * F.log("mu") - F.col("mu")).alias("_ll_part"),
                  F.avg("y").alias("_ybar"))
    null_dev = d.agg(F.sum(dev(F.col("y"), stats.select("_ybar").scalar())).alias("null_deviance"))
    lfact = (d.groupBy("y").agg(F.count(F.lit(1)).alias("_c"))
             .agg(F.sum(F.col("_c") * _log_factorial(F.col("y"))).alias("_lfact")))
    out = stats.select("*", null_dev.scalar().alias("null_deviance"), lfact.scalar().alias("_lfact"))
    ll = F.col("_ll_part") - F.col("_lfact")
    return out.select(
        "null_deviance", (F.col("nobs") - 1).alias("df_null"), ll.alias("log_lik"),
        (2 * k - 2 * ll).alias("aic"), (k * F.log(F.col("nobs").cast("double")) - 2 * ll).alias("bic"),
        "deviance", (F.col("nobs") - k).alias("df_residual"), "nobs")


def waits_model_rows(tidy: DataFrame, fit: GlmFit) -> DataFrame:
    """Per-row fit, its standard error, deviance residual, leverage, standardised
    residual and Cook's distance (dispersion 1)."""
    k = fit.n_parameters()
    rows = model_rows(tidy)
    r = (rows.withColumn("fitted", fit.linear_predictor())
         .withColumn("se_fit", fit.linear_predictor_se())
         .withColumn("_mu", F.exp("fitted")))
    y, mu = F.col("q50"), F.col("_mu")
    unit_dev = 2 * (F.when(y > 0, y * F.log(y / mu)).otherwise(0.0) - (y - mu))
    r = (r.withColumn("resid", F.signum(y - mu) * F.sqrt(F.greatest(unit_dev, F.lit(0.0))))
         .withColumn("hat", mu * F.col("se_fit") * F.col("se_fit"))
         .withColumn("_pearson", (y - mu) / F.sqrt(mu)))
    r = (r.withColumn("std_resid", F.col("resid") / F.sqrt(1 - F.col("hat")))
         .withColumn("cooksd", F.col("_pearson") ** 2 * F.col("hat")
                     / (F.lit(float(k)) * (1 - F.col("hat")) ** 2)))
    return r.select(*TIDY_KEYS, "q50", "fitted", "se_fit", "resid", "hat", "std_resid", "cooksd")


def waits_model_by_year(spark, tidy: DataFrame) -> DataFrame:
    """One waits model per year (levels and baselines derived within the year); non-intercept terms."""
    fit = fit_waits_model(tidy, by=["year"])
    return fit.coefficients(spark).filter(F.col("term") != INTERCEPT)


def waits_expected_by_year(tidy: DataFrame) -> DataFrame:
    """Every cell with the wait that its own year's model expects, and diagnostics of unusual ones.

    Cells without a median get an expected wait too; ``expected`` and ``se_fit`` (on the log
    scale) are null where the year's rows don't determine them. The diagnostics ``resid``
    (deviance residual), ``hat`` (leverage), ``std_resid`` and ``cooksd`` belong to rows that were
    fitted; the last two are null where the leverage is 1, as such a row is always met.
    """
    fit = fit_waits_model(tidy, by=["year"])
    r = fit.score(tidy).withColumn("expected", F.exp("fitted"))
    y, mu, k = F.col("q50"), F.col("expected"), F.col("n_parameters")
    unit_dev = 2 * (F.when(y > 0, y * F.log(y / mu)).otherwise(0.0) - (y - mu))
    used = y.isNotNull() & mu.isNotNull()
    r = (r.withColumn("resid", F.when(used, F.signum(y - mu) * F.sqrt(F.greatest(unit_dev, F.lit(0.0)))))
         .withColumn("hat", F.when(used, F.least(mu * F.col("se_fit") ** 2, F.lit(1.0)))))
    free = F.when(F.col("hat") < 1 - 1e-9, 1 - F.col("hat"))
    return r.select(*TIDY_KEYS, "q50", "expected", "se_fit", "resid", "hat", (F.col("resid") / F.sqrt(free)).alias("std_resid"),
                    ((y - mu) ** 2 / mu * F.col("hat") / (k * free ** 2)).alias("cooksd"))


# ---------------------------------------------------------------- publishing

def packed_cell(q50: str = "q50", q25: str = "q25", q75: str = "q75") -> F.Column:
    """'q50 (q25 to q75)' with whole numbers printed without decimals; 'NA' when any is missing."""
    parts = [F.col(q50), F.col(q25), F.col(q75)]
    text = F.concat(whole_number_text(parts[0]), F.lit(" ("), whole_number_text(parts[1]),
                    F.lit(" to "), whole_number_text(parts[2]), F.lit(")"))
    return F.when(parts[0].isNull() | parts[1].isNull() | parts[2].isNull(), F.lit("NA")).otherwise(text)


def publish_wide(tidy: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Back to one wide row per site, year and age_sex with a packed cell per region: by
    default the usual regions, then any other that the data hold."""
    if regions is None:
        found = [r.region for r in tidy.select("region").where("region is not null").distinct().collect()]
        regions = REGIONS + sorted(set(found) - set(REGIONS))
    t = tidy.withColumn("age_sex", F.concat_ws("_", "age", "sex")).withColumn("_cell", packed_cell())
    g = t.groupBy("site", "year", "age_sex").agg(
        *[F.max(F.when(F.col("region") == r, F.col("_cell"))).alias(r) for r in regions])
    return g.select("site", "year", "age_sex", *[F.coalesce(F.col(r), F.lit("NA")).alias(r) for r in regions])
