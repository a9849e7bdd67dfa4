"""Survival after the index admission, for persons who are followed for different times."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import stored_with_count
from cohortkit.plans.cohort import earliest_deaths, for_persons, person_attributes

FOLLOW_UP_END = dt.date(2016, 1, 1)


def follow_up(index_adm: DataFrame, death: DataFrame, end: dt.date = FOLLOW_UP_END,
              keys: Sequence[str] = ()) -> DataFrame:
    """Index admissions with ``day``, how long the person was followed, and ``died``.

    Follow-up starts at discharge and ends with the earliest death from any cause, or at
    ``end`` for those alive then; a negative time counts as 0. Admissions without a
    discharge date are left out. The deaths are cut to the persons admitted first.
    """
    idx, n_idx = stored_with_count(index_adm.where("dodis is not null").select(*keys, "chi", "dodis"))
    d = idx.join(earliest_deaths(for_persons(death, idx, n_idx)), "chi", "left")
    died = F.coalesce(F.col("dod") <= F.lit(end), F.lit(False))
    last = F.when(died, F.col("dod")).otherwise(F.lit(end))
    return d.select(*keys, "chi", F.greatest(F.datediff(last, "dodis"), F.lit(0)).alias("day"), died.alias("died"))


def survival_curve(times: DataFrame, by: Sequence[str] = ("hb",)) -> DataFrame:
    """Product-limit estimate of survival: one row per ``by`` group and day with a death.

    ``times`` has the columns ``day`` and ``died``. Persons are counted per group and day
    first, so the running sums go over days, of which a group has a few thousand at most,
    and never over its persons. Someone last seen on a day is still at risk on it.
    """
    days = times.groupBy(*by, "day").agg(F.count(F.lit(1)).alias("_seen"), F.count_if("died").alias("n_deaths"))
    later = Window.partitionBy(*by).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = days.withColumn("n_risk", F.sum("_seen").over(later)).where("n_deaths > 0")
    alive = F.col("n_risk") - F.col("n_deaths")
    # the logarithm of 0 is null, so a day on which all remaining persons die is set apart
    product = F.exp(F.sum(F.coalesce(F.ln(alive / F.col("n_risk")), F.lit(0.0))).over(earlier))
    survival = F.when(F.min(alive).over(earlier) == 0, 0.0).otherwise(F.least(product, F.lit(1.0)))
    return rows.select(*by, "day", "n_risk", "n_deaths", survival.alias("survival"))


def survival_after_admission(index_adm: DataFrame, death: DataFrame, person: DataFrame,
                             end: dt.date = FOLLOW_UP_END) -> DataFrame:
    """Survival after the index admission by health board, of persons with one known board."""
    times, n = stored_with_count(follow_up(index_adm, death, end))
    return survival_curve(times.join(person_attributes(for_persons(person, times, n), ("hb",)), "chi"))
