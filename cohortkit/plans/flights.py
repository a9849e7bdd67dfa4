"""Flight-delay summaries: grouped means with a filter, robust means, box statistics,
rescaling, centring, column summaries and a least-squares line per carrier.

Whole-table statistics (bounds for rescaling) are a one-row aggregate broadcast
back; per-carrier means are an aggregate joined back (by broadcast under a row bound)
rather than a window, so a carrier holding a third of the flights is combined
map-side instead of landing in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.glm import GlmSpec, fit_glm
from cohortkit.operators.joins import bounded_broadcast, stored_with_count
from cohortkit.operators.quantiles import box_stats, column_summary, trimmed_mean

DELAYS = ["dep_delay", "arr_delay"]
NUMERIC_COLUMNS = ["year", "month", "day", "flight", "dep_delay", "arr_delay"]


def delayed_days(flight: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Days whose mean arrival delay exceeds ``threshold`` minutes."""
    g = flight.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("arr_delay").alias("mean_arr_delay"),
        F.avg("dep_delay").alias("mean_dep_delay"))
    return g.filter(F.col("mean_arr_delay") > threshold)


def delay_trimmed_mean(flight: DataFrame, trim: float = 0.1) -> DataFrame:
    """Departure delay per carrier without the lowest and highest ``trim`` share."""
    if not 0 <= trim <= 0.5:
        raise ValueError("trim must lie in [0, 0.5]")
    return trimmed_mean(flight, ["carrier"], "dep_delay", trim)


def delay_box_stats(flight: DataFrame) -> DataFrame:
    """Box statistics of arrival delay per carrier and origin."""
    return box_stats(flight, ["carrier", "origin"], "arr_delay")


def rescale01(df: DataFrame, columns, keep=()) -> DataFrame:
    """Min-max scale ``columns`` to [0, 1] over the whole table; null when max equals min.

    The bounds are scalar subqueries over one aggregation (Spark merges them into a
    single job) and enter the projection as values: no join with the table.
    """
    bounds = df.agg(*[F.min(c).alias(f"_lo_{c}") for c in columns],
                    *[F.max(c).alias(f"_hi_{c}") for c in columns])
    out = []
    for c in columns:
        lo, hi = bounds.select(f"_lo_{c}").scalar(), bounds.select(f"_hi_{c}").scalar()
        out.append(F.when(hi != lo, (F.col(c) - lo) / (hi - lo)).alias(c))
    return df.select(*keep, *out)


def delay_rescaled(flight: DataFrame) -> DataFrame:
    return rescale01(flight, DELAYS, keep=["flight_key"])


def center_by_group(df: DataFrame, by, columns, keep=()) -> DataFrame:
    """Subtract each group's mean (of non-null values) from ``columns``.

    The means table has one row per group; it is stored and counted, and broadcast
    when under the row bound, so the rows are centred in their scan tasks and a hot
    group never meets a shuffle.
    """
    means, n_groups = stored_with_count(
        df.groupBy(*by).agg(*[F.avg(c).alias(f"_m_{c}") for c in columns]))
    j = df.join(bounded_broadcast(means, n_groups), list(by))
    return j.select(*keep, *[(F.col(c) - F.col(f"_m_{c}")).alias(c) for c in columns])


def delay_centered(flight: DataFrame) -> DataFrame:
    return center_by_group(flight, ["carrier"], DELAYS, keep=["flight_key", "carrier"])


def flight_column_summary(flight: DataFrame) -> DataFrame:
    return column_summary(flight, NUMERIC_COLUMNS)


def delay_linear_model(spark: SparkSession, flight: DataFrame) -> DataFrame:
    """arr_delay = intercept + slope * dep_delay by least squares, per carrier."""
    rows = flight.filter(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    spec = GlmSpec("arr_delay", "gaussian", numeric=[("dep_delay", F.col("dep_delay"))])
    return fit_glm(rows, spec, group=["carrier"]).coefficients(spark)
