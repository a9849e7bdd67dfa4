"""Generalised linear models fitted as Spark jobs: Poisson (log), binomial (logit) and
Gaussian (identity), once or for many groups at the same time.

How a fit runs:

1. The design is built from column expressions: an intercept, numeric terms and
   indicator columns for factor levels (the alphabetically first level present in a
   group is its baseline, as in R).
2. Rows are collapsed to one row per group and covariate pattern (sum of
   responses and exposures or trials). For these families that keeps the
   likelihood's dependence on the coefficients exactly, so estimates and standard
   errors are unchanged, while the data iterated over shrinks to the number of
   patterns.
3. Iteratively reweighted least squares: each iteration is one aggregation that
   returns, per group, the p x p matrix X'WX, the vector X'Wz and the deviance.
   Only these model-sized sums reach the driver, which solves the small systems and
   sends the new coefficients back as a broadcast table of one row per group.
   Iteration stops per group when the relative change of deviance is below 1e-10.

Standard errors come from the inverse Fisher information at the final coefficients
(times the dispersion for Gaussian models). Row-level quantities (linear predictor,
its standard error, leverage, residuals) are then plain column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.distributions import normal_two_sided_p, student_t_two_sided_p
from cohortkit.operators.joins import bounded_broadcast

INTERCEPT = "(Intercept)"
# Up to this many groups, coefficients travel inside the plan as literals.
LITERAL_GROUPS = 2000
# A term counts as a combination of earlier ones if less than this share of it is its own.
_OWN_SHARE = 1e-11
_NO_GAP = 1e-8


@dataclass
class GlmSpec:
    """A model: response, family, terms and optional offset or trials.

    ``numeric`` is a list of ``(term name, column expression)``; ``factors`` a list of
    factor column names whose non-baseline levels become indicator terms named
    ``factor + level``. ``levels`` may fix a factor's levels (first is the baseline).
    """

    response: str
    family: str = "poisson"
    numeric: Sequence[tuple[str, Column]] = ()
    factors: Sequence[str] = ()
    offset: Column | None = None
    trials: str | None = None
    levels: Mapping[str, Sequence[str]] | None = None
    intercept: bool = True


@dataclass
class GroupFit:
    """The fit of one group: coefficients over the model's terms (NaN when not estimable)."""

    key: tuple
    beta: np.ndarray
    cov: np.ndarray
    active: np.ndarray
    converged: bool
    iterations: int
    nobs: int
    dispersion: float
    df_residual: int
    #: x'Gx is 0 for those rows x of the design whose linear predictor the fitted rows determine.
    gap: np.ndarray | None = None


@dataclass
class GlmFit:
    spec: GlmSpec
    group: list[str]
    terms: list[str]
    term_exprs: list[Column]
    fits: dict = field(default_factory=dict)

    # ------------------------------------------------------------ tables
    def coefficients(self, spark: SparkSession, include_intercept: bool = True) -> DataFrame:
        """``group..., term, estimate, std_error, statistic, p_value`` (R's tidy table)."""
        rows = []
        for key, g in self.fits.items():
            for j, term in enumerate(self.terms):
                if not g.active[j] or (not include_intercept and term == INTERCEPT):
                    continue
                est = float(g.beta[j])
                se = float(math.sqrt(g.cov[j, j])) if g.cov[j, j] >= 0 else float("nan")
                stat = est / se if se > 0 else float("nan")
                if self.spec.family == "gaussian":
                    p = student_t_two_sided_p(stat, g.df_residual)
                else:
                    p = normal_two_sided_p(stat)
                rows.append((*key, term, est, se, stat, p))
        schema = T.StructType([*[T.StructField(c, t) for c, t in self._group_types()],
                               T.StructField("term", T.StringType()),
                               T.StructField("estimate", T.DoubleType()),
                               T.StructField("std_error", T.DoubleType()),
                               T.StructField("statistic", T.DoubleType()),
                               T.StructField("p_value", T.DoubleType())])
        return spark.createDataFrame(rows, schema)

    def _group_types(self):
        return [(c, t) for c, t in zip(self.group, self._types)]

    _types: list = field(default_factory=list)

    # ------------------------------------------------------------ single-model expressions
    def only(self) -> GroupFit:
        if len(self.fits) != 1:
            raise ValueError("expression helpers need a fit of exactly one group")
        return next(iter(self.fits.values()))

    def linear_predictor(self) -> Column:
        """x'b as a column expression (no offset)."""
        g = self.only()
        terms = [F.lit(float(g.beta[j])) * e for j, e in enumerate(self.term_exprs) if g.active[j]]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    def linear_predictor_se(self) -> Column:
        """sqrt(x' V x): standard error of the linear predictor."""
        g = self.only()
        idx = [j for j in range(len(self.terms)) if g.active[j]]
        parts = []
        for a in idx:
            for b in idx:
                v = float(g.cov[a, b])
                if v != 0.0:
                    parts.append(F.lit(v) * self.term_exprs[a] * self.term_exprs[b])
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return F.sqrt(total)

    def n_parameters(self) -> int:
        return int(self.only().active.sum())

    # ------------------------------------------------------------ any number of groups
    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with the linear predictor ``fitted``, its standard error ``se_fit`` and the number
        of coefficients ``n_parameters`` of its group's fit.

        Coefficients and covariances come from a joined table of one row per group. All
        three are null without a fit; the first two also where the fitted rows don't
        determine them: for a missing or new factor level, or one that occurred only
        together with another.
        """
        spark, size = df.sparkSession, len(self.terms)
        rows = [(*key, np.nan_to_num(g.beta).tolist(), np.nan_to_num(g.cov).ravel().tolist(), g.gap.ravel().tolist(), int(g.active.sum()))
                for key, g in self.fits.items() if g.gap is not None]
        kind = T.ArrayType(T.DoubleType())
        schema = T.StructType([*[T.StructField(f"_of_{c}", t) for c, t in self._group_types()], T.StructField("_beta", kind),
                               T.StructField("_cov", kind), T.StructField("_gap", kind), T.StructField("n_parameters", T.IntegerType())])
        same = F.lit(True)
        for c in self.group:
            same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
        out = df.join(bounded_broadcast(spark.createDataFrame(rows, schema), len(rows)), same, "left").withColumn("_x", F.array(*self.term_exprs))

        def quadratic(matrix: str) -> Column:
            cells = [F.get(matrix, a * size + b) * F.get("_x", a) * F.get("_x", b) for a in range(size) for b in range(size)]
            return reduce(Column.__add__, cells)

        known = quadratic("_gap") < _NO_GAP
        for f in self.spec.factors:
            known = known & F.col(f).isNotNull()
        predictor = reduce(Column.__add__, [F.get("_beta", a) * F.get("_x", a) for a in range(size)])
        return (out.withColumn("fitted", F.when(known, predictor)).withColumn("se_fit", F.when(known, F.sqrt(quadratic("_cov"))))
                .drop("_x", "_beta", "_cov", "_gap", *[f"_of_{c}" for c in self.group]))


# ---------------------------------------------------------------- fitting

def _design(df: DataFrame, spec: GlmSpec, group: Sequence[str]):
    """Levels per group, the global term list and the term expressions."""
    levels_by_group: dict[tuple, dict[str, list]] = {}
    for f in spec.factors:
        if spec.levels and f in spec.levels:
            continue
        for r in df.select(*group, f).distinct().collect():
            key = tuple(r[c] for c in group)
            levels_by_group.setdefault(key, {}).setdefault(f, []).append(r[f])
    terms, exprs = [], []
    if spec.intercept:
        terms.append(INTERCEPT)
        exprs.append(F.lit(1.0))
    for name, e in spec.numeric:
        terms.append(name)
        exprs.append(e.cast("double"))
    all_levels: dict[str, list] = {}
    for f in spec.factors:
        if spec.levels and f in spec.levels:
            all_levels[f] = list(spec.levels[f])
        else:
            all_levels[f] = sorted({lv for g in levels_by_group.values() for lv in g.get(f, [])})
        for lv in all_levels[f]:
            terms.append(f"{f}{lv}")
            exprs.append(F.when(F.col(f) == F.lit(lv), 1.0).otherwise(0.0))
    return levels_by_group, terms, exprs, all_levels


def _active_mask(spec: GlmSpec, terms: list[str], n_numeric: int, all_levels, group_levels) -> np.ndarray:
    mask = []
    if spec.intercept:
        mask.append(True)
    mask += [True] * n_numeric
    for f in spec.factors:
        if spec.levels and f in spec.levels:
            present = list(spec.levels[f])
        else:
            present = sorted(group_levels.get(f, []))
        base = present[0] if present else None
        for lv in all_levels[f]:
            mask.append(lv in present and lv != base)
    return np.array(mask, dtype=bool)


def fit_glm(df: DataFrame, spec: GlmSpec, group: Sequence[str] = (), max_iter: int = 50,
            tol: float = 1e-10) -> GlmFit:
    """Fit ``spec`` to ``df``, separately for each value of the ``group`` columns."""
    spark = df.sparkSession
    group = list(group)
    fam = spec.family
    used = [spec.response, *spec.factors] + ([spec.trials] if spec.trials else [])
    base = df
    if spec.offset is not None:
        base = base.withColumn("_off", spec.offset.cast("double"))
    for i, (_, e) in enumerate(spec.numeric):
        base = base.withColumn(f"_num{i}", e.cast("double"))
    check = [*used, *[f"_num{i}" for i in range(len(spec.numeric))]] + (["_off"] if spec.offset is not None else [])
    base = base.dropna(subset=check)
    numeric = [(name, F.col(f"_num{i}")) for i, (name, _) in enumerate(spec.numeric)]
    spec_n = GlmSpec(spec.response, fam, numeric, spec.factors, spec.offset, spec.trials,
                     spec.levels, spec.intercept)

    # collapse rows to covariate patterns per group
    pattern = [*group, *spec.factors, *[f"_num{i}" for i in range(len(numeric))]]
    y = F.col(spec.response).cast("double")
    if fam == "poisson":
        expo = F.exp(F.col("_off")) if spec.offset is not None else F.lit(1.0)
        aggs = [F.sum(y).alias("_y"), F.sum(expo).alias("_m")]
    elif fam == "binomial":
        aggs = [F.sum(y).alias("_y"), F.sum(F.col(spec.trials).cast("double")).alias("_m")]
    else:
        aggs = [F.sum(y).alias("_y"), F.sum(y * y).alias("_yy"), F.count(F.lit(1)).cast("double").alias("_m")]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    collapsed = base.groupBy(*pattern).agg(*aggs).cache()
    levels_by_group, terms, exprs, all_levels = _design(collapsed, spec_n, group)
    p = len(terms)
    x_cols = [e.alias(f"_x{j}") for j, e in enumerate(exprs)]
    gkey = [F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                    for c in group]).alias("_gkey")] if group else []
    cells = collapsed.select(*group, *gkey, "_y", "_m", *(["_yy"] if fam == "gaussian" else []),
                             "_rows", *x_cols)
    # the same terms written over the caller's columns, for scoring other tables
    score_exprs = list(exprs)
    first_numeric = 1 if spec.intercept else 0
    for i, (_, e) in enumerate(spec.numeric):
        score_exprs[first_numeric + i] = e.cast("double")

    # the types of the group columns, for result tables
    types = [(c, base.schema[c].dataType) for c in group]

    fits: dict = {}
    gkeys: dict = {}
    state: dict = {}  # key -> (beta, dev_old, converged, iterations)
    group_types = [t for _, t in types]
    beta_schema = T.StructType([T.StructField("_gkey", T.StringType()),
                                *[T.StructField(f"_b{j}", T.DoubleType()) for j in range(p)]])
    try:
        for it in range(max_iter + 1):
            if it == 0:
                data = cells
                if fam == "poisson":
                    eta = "ln(_y + 0.1)"
                elif fam == "binomial":
                    eta = "ln(((_y + 0.5) / (_m + 1.0)) / (1.0 - (_y + 0.5) / (_m + 1.0)))"
                else:
                    eta = "_y / _m"
            else:
                # coefficients go back as literals (one map entry per group) while the
                # number of groups is modest, else as a broadcast table joined on the group
                if not group:
                    beta = next(iter(state.values()))[0]
                    data = cells
                    terms_sql = [f"_x{j} * {_num(beta[j])}" for j in range(p)]
                elif len(state) <= LITERAL_GROUPS:
                    entries = []
                    for k, st in state.items():
                        entries += [F.lit(gkeys[k]), F.array(*[F.lit(float(b)) for b in st[0]])]
                    data = cells.withColumn("_b", F.element_at(F.create_map(*entries), F.col("_gkey")))
                    terms_sql = [f"_x{j} * _b[{j}]" for j in range(p)]
                else:
                    # the text key, unlike the group columns, is never null
                    rows = [(gkeys[k], *[float(b) for b in st[0]]) for k, st in state.items()]
                    betas = spark.createDataFrame(rows, beta_schema)
                    data = cells.join(bounded_broadcast(betas, len(rows)), "_gkey")
                    terms_sql = [f"_x{j} * _b{j}" for j in range(p)]
                eta = " + ".join(terms_sql) + (" + ln(_m)" if fam == "poisson" else "")
            data = data.withColumn("_eta", F.expr(eta))
            if fam == "poisson":
                data = data.withColumn("_mu", F.expr("exp(_eta)"))
                w, z = "_mu", "_eta - ln(_m) + (_y - _mu) / _mu"
                dev = "2 * ((CASE WHEN _y > 0 THEN _y * ln(_y / _mu) ELSE 0.0 END) - (_y - _mu))"
            elif fam == "binomial":
                data = data.withColumn("_pr", F.expr("1.0 / (1.0 + exp(-_eta))"))
                w, z = "_m * _pr * (1 - _pr)", "_eta + (_y / _m - _pr) / (_pr * (1 - _pr))"
                dev = ("2 * ((CASE WHEN _y > 0 THEN _y * ln(_y / (_m * _pr)) ELSE 0.0 END)"
                       " + (CASE WHEN _m - _y > 0 THEN (_m - _y) * ln((_m - _y) / (_m - _m * _pr)) ELSE 0.0 END))")
            else:
                w, z, dev = "_m", "_y / _m", "0.0"
            data = data.selectExpr("*", f"{w} AS _w", f"{z} AS _z", f"{dev} AS _dev")
            sums = []
            for a in range(p):
                for b in range(a, p):
                    sums.append(f"sum(_w * _x{a} * _x{b}) AS _a{a}_{b}")
                sums.append(f"sum(_w * _x{a} * _z) AS _c{a}")
            sums += ["sum(_dev) AS _dev", "sum(_rows) AS _rows"]
            if fam == "gaussian":
                sums += ["sum(_yy) AS _yy", "sum(_y) AS _ysum"]
            if group:
                sums.append("first(_gkey) AS _gkey")
            exprs_agg = [F.expr(s) for s in sums]
            agg = (data.groupBy(*group).agg(*exprs_agg) if group else data.agg(*exprs_agg)).collect()
            any_open = False
            for r in agg:
                key = tuple(r[c] for c in group)
                if group:
                    gkeys[key] = r["_gkey"]
                A = np.zeros((p, p))
                for a in range(p):
                    for b in range(a, p):
                        A[a, b] = A[b, a] = r[f"_a{a}_{b}"] or 0.0
                c = np.array([r[f"_c{a}"] or 0.0 for a in range(p)])
                active = _active_mask(spec_n, terms, len(numeric), all_levels,
                                      levels_by_group.get(key, {}))
                active = _independent(A, active & (np.diag(A) > 0))
                prev = state.get(key)
                dev_now = float(r["_dev"])
                if prev is not None and prev[2]:
                    continue
                idx = np.where(active)[0]
                sub = A[np.ix_(idx, idx)]
                beta = np.zeros(p)
                try:
                    beta[idx] = np.linalg.solve(sub, c[idx])
                except np.linalg.LinAlgError:
                    beta[idx] = np.linalg.lstsq(sub, c[idx], rcond=None)[0]
                converged = (prev is not None and it >= 2
                             and abs(dev_now - prev[1]) / (abs(dev_now) + 0.1) < tol)
                if fam == "gaussian":
                    converged = True
                if converged:
                    use_beta = beta if fam == "gaussian" else prev[0]
                    try:
                        inv = np.linalg.inv(sub)
                    except np.linalg.LinAlgError:
                        inv = np.linalg.pinv(sub)
                    cov = np.full((p, p), np.nan)
                    nobs = int(r["_rows"])
                    k = len(idx)
                    disp = 1.0
                    if fam == "gaussian":
                        bb = use_beta[idx]
                        rss = float(r["_yy"]) - 2 * float(bb @ c[idx]) + float(bb @ sub @ bb)
                        disp = rss / (nobs - k) if nobs > k else float("nan")
                    cov[np.ix_(idx, idx)] = inv * disp
                    full = np.full(p, np.nan)
                    full[idx] = use_beta[idx]
                    fits[key] = GroupFit(key, full, cov, active, True, it, nobs, disp, nobs - k, _gap(A, active))
                    state[key] = (use_beta, dev_now, True, it, active)
                else:
                    state[key] = (beta, dev_now, False, it, active)
                    any_open = True
            if not any_open:
                break
        # groups that never converged: report the last iterate, flagged
        for key, s in state.items():
            if key not in fits:
                fits[key] = _unconverged(terms, key, s)
    finally:
        collapsed.unpersist()
    out = GlmFit(spec_n, group, terms, score_exprs, fits, _types=group_types)
    return out


def _independent(a: np.ndarray, active: np.ndarray) -> np.ndarray:
    """``active`` without the terms that are combinations of earlier ones, given all their products."""
    kept: list[int] = []
    for j in np.where(active)[0]:
        own = a[j, j] - (a[j, kept] @ np.linalg.solve(a[np.ix_(kept, kept)], a[kept, j]) if kept else 0.0)
        if own > _OWN_SHARE * a[j, j]:
            kept.append(int(j))
    return np.isin(np.arange(len(a)), kept)


def _gap(a: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Matrix G with x'Gx = 0 for rows x in which every inactive term is the same combination of
    the active ones as in the fitted rows."""
    idx, rest = np.where(active)[0], np.where(~active)[0]
    gaps = np.eye(len(a))[rest]
    gaps[:, idx] -= np.linalg.solve(a[np.ix_(idx, idx)], a[np.ix_(idx, rest)]).T
    return gaps.T @ gaps


def _num(v: float) -> str:
    """A double as an exact SQL literal."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _unconverged(terms, key, s) -> GroupFit:
    """A group that hit the iteration limit: last coefficients, no standard errors."""
    p = len(terms)
    beta = np.where(s[4], np.array(s[0], dtype=float), np.nan)
    return GroupFit(key, beta, np.full((p, p), np.nan), s[4], False, s[3], 0, 1.0, 0)
