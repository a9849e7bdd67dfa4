"""Exact order statistics per group: quantiles, box statistics, trimmed means, summaries.

All of them start from a frequency table: one row per (group, distinct value) with
its count, built by an aggregation that combines map-side before the shuffle. The
order statistics then need only a running count over a group's distinct values,
so a group that holds a third of all rows costs no more than its number of
distinct values. Quantiles interpolate linearly between order statistics at
position ``1 + p (n - 1)`` (R's default, and Spark's ``percentile``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_frequencies(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys..., value, _c`` (count), ``_start``/``_end`` (1-based rank range) and ``_n``."""
    freq = (df.filter(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys).orderBy(value)
    running = F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_c").over(Window.partitionBy(*keys))
    return (freq.withColumn("_end", running).withColumn("_start", F.col("_end") - F.col("_c") + 1)
            .withColumn("_n", total))


def _quantile_aggs(value: str, probs: Mapping[str, float]) -> list:
    aggs = []
    for name, p in probs.items():
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        at_lo = F.max(F.when((F.col("_start") <= lo) & (lo <= F.col("_end")), F.col(value)))
        at_hi = F.max(F.when((F.col("_start") <= hi) & (hi <= F.col("_end")), F.col(value)))
        frac = F.max(h - lo)
        aggs.append((at_lo.cast("double") + frac * (at_hi.cast("double") - at_lo.cast("double")))
                    .alias(name))
    return aggs


def quantiles_from_frequencies(freq: DataFrame, keys: Sequence[str], value: str,
                               probs: Mapping[str, float]) -> DataFrame:
    """Quantiles per group from a ``value_frequencies`` table."""
    return freq.groupBy(*keys).agg(*_quantile_aggs(value, probs))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group: one column per ``probs`` entry."""
    return quantiles_from_frequencies(value_frequencies(df, keys, value), keys, value, probs)


def box_stats(df: DataFrame, keys: Sequence[str], value: str, coef: float = 1.5) -> DataFrame:
    """Box-plot statistics per group: n, quartiles, whisker ends within ``coef`` IQR, outliers."""
    freq = value_frequencies(df, keys, value)
    q = quantiles_from_frequencies(freq, keys, value, {"lower": 0.25, "middle": 0.5, "upper": 0.75})
    iqr = F.col("upper") - F.col("lower")
    lo_fence, hi_fence = F.col("lower") - coef * iqr, F.col("upper") + coef * iqr
    v = F.col(value).cast("double")
    inside = (v >= lo_fence) & (v <= hi_fence)
    j = freq.join(q, list(keys))
    return (j.groupBy(*keys, "lower", "middle", "upper")
            .agg(F.sum("_c").alias("n"), F.min(F.when(inside, v)).alias("ymin"),
                 F.max(F.when(inside, v)).alias("ymax"),
                 F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).alias("n_outliers"))
            .select(*keys, "n", "lower", "middle", "upper", "ymin", "ymax", "n_outliers"))


def trimmed_mean(df: DataFrame, keys: Sequence[str], value: str, trim: float = 0.1) -> DataFrame:
    """Mean without the lowest and highest ``floor(n * trim)`` values per group; the median
    when ``trim >= 0.5``. Returns ``keys..., n, trimmed_mean``."""
    freq = value_frequencies(df, keys, value)
    if trim >= 0.5:
        q = quantiles_from_frequencies(freq, keys, value, {"trimmed_mean": 0.5})
        return _with_empty_groups(df, q, keys, value)
    g = F.floor(F.col("_n") * F.lit(float(trim)))
    first, last = g + 1, F.col("_n") - g
    kept = F.greatest(F.lit(0), F.least(F.col("_end"), last) - F.greatest(F.col("_start"), first) + 1)
    means = freq.groupBy(*keys).agg((F.sum(kept * F.col(value)) / F.sum(kept)).alias("trimmed_mean"))
    return _with_empty_groups(df, means, keys, value)


def _with_empty_groups(df: DataFrame, means: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``means`` with every group of ``df`` and its number of values, groups without any included."""
    counts = df.groupBy(*keys).agg(F.count(value).alias("n")).alias("c")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    return counts.join(means.alias("m"), same, "left").select(*[f"c.{k}" for k in keys], "n", "trimmed_mean")


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: min, quartiles, mean, max over non-null values and the null count."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("_kv")).select("_kv.column", "_kv.value")
    q = exact_quantiles(long, ["column"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    s = long.groupBy("column").agg(F.min("value").alias("min"), F.avg("value").alias("mean"),
                                   F.max("value").alias("max"),
                                   F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"))
    return (s.join(q, "column", "left")
            .select("column", "min", "q1", "median", "mean", "q3", "max", "n_null"))
