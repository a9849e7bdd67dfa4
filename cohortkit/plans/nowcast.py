"""How many admissions of recent months have yet to be reported.

Earlier months show by how much the known count grows from one month of delay to the next
(the chain-ladder method). A month's known count is raised by the growth still ahead of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def nowcast_admissions(admission: DataFrame, as_of: dt.date) -> DataFrame:
    """Episodes per month of admission before ``as_of``, the first day of a month.

    An episode counts once, by its first load. Returns ``month``, its ``age`` in months, the
    ``known`` episodes (loaded before ``as_of``, midnight UTC), how many are ``expected`` in the
    end, and the ``final`` number of all loads. Episodes are counted by month and delay in one
    aggregation; everything after works on a table of months.
    """
    if as_of.day != 1:
        raise ValueError(f"as_of is not the first day of a month: {as_of}")
    today = F.lit(as_of)
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded") / 86_400).cast("int"))
    episodes = (admission.groupBy("adm_code_id").agg(F.min("loaded_at").alias("loaded"), F.min_by("doa", "loaded_at").alias("doa"))
                .where(F.col("doa") < today)
                .select(F.trunc("doa", "month").alias("month"), (loaded < today).alias("is_known"),
                        F.greatest(F.lit(0), _month(loaded) - _month(F.col("doa"))).alias("delay")))
    delays = episodes.groupBy("month", "delay").agg(F.count_if("is_known").alias("known"), F.count("*").alias("final"))
    months = (delays.groupBy("month").agg(F.sum("known").alias("known"), F.sum("final").alias("final"))
              .withColumn("age", _month(today) - _month(F.col("month")) - 1))

    by_delay = Window.partitionBy("month").orderBy("delay")
    known = (months.select("month", "age", F.explode(F.sequence(F.lit(0), "age")).alias("delay"))
             .join(delays.select("month", "delay", "known"), ["month", "delay"], "left")
             .withColumn("known", F.coalesce(F.sum("known").over(by_delay), F.lit(0))))
    growth = (known.withColumn("next", F.lead("known").over(by_delay)).where("delay < age").groupBy("delay")
              .agg(F.coalesce(F.try_divide(F.sum("next"), F.sum("known")), F.lit(1.0)).alias("growth")))
    ahead = growth.select(F.col("delay").alias("age"), F.exp(F.sum(F.ln("growth")).over(Window.orderBy(F.desc("delay")))).alias("factor"))
    return months.join(ahead, "age", "left").select(
        "month", "age", "known", (F.col("known") * F.coalesce("factor", F.lit(1.0))).alias("expected"), "final")
