"""Tidying wide teaching extracts: station weather readings and notification counts.

Both are reshapes with column expressions: ``unpivot`` (wide to long, keeping or
dropping missing cells) and a conditional aggregation for long to wide, which needs
no extra job to discover the pivot values when they are known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import parse_number, strip_ws

WEATHER_ELEMENTS = ["tmax", "tmin", "prcp"]
DAY_COLUMNS = [f"d{i}" for i in range(1, 8)]


def gather(df: DataFrame, ids: Sequence[str], columns: Sequence[str], key: str, value: str,
           drop_missing: bool = False) -> DataFrame:
    """Wide to long: one row per id row and column; ``drop_missing`` drops null values."""
    long = df.unpivot(list(ids), list(columns), key, value)
    return long.filter(F.col(value).isNotNull()) if drop_missing else long


def spread(df: DataFrame, ids: Sequence[str], key: str, value: str, levels: Sequence[str]) -> DataFrame:
    """Long to wide with one column per level; two values for one cell raise an error."""
    aggs = []
    for lv in levels:
        hit = F.col(key) == F.lit(lv)
        n = F.count(F.when(hit & F.col(value).isNotNull(), 1))
        v = F.max(F.when(hit, F.col(value)))
        aggs.append(F.when(n > 1, F.raise_error(F.lit(f"duplicate cell for {key}={lv}")))
                    .otherwise(v).alias(lv))
    return df.groupBy(*ids).agg(*aggs)


def tidy_weather(weather: DataFrame, elements: Sequence[str] = WEATHER_ELEMENTS) -> DataFrame:
    """Days from columns to rows, elements from rows to columns; values as numbers."""
    w = weather.withColumn("element", F.lower(strip_ws("element")))
    long = gather(w, ["id", "year", "month", "element"], DAY_COLUMNS, "_day", "_text", drop_missing=True)
    long = (long.withColumn("day", F.substring("_day", 2, 2).cast("int"))
            .withColumn("value", parse_number("_text")).filter(F.col("value").isNotNull()))
    wide = spread(long, ["id", "year", "month", "day"], "element", "value", elements)
    return wide.select("id", "year", "month", "day", *elements)


def tidy_packed_headers(counts: DataFrame, ids: Sequence[str] = ("area", "year")) -> DataFrame:
    """Count columns named sex letter + age band to long rows ``sex, age, n``; nulls dropped."""
    cols = [c for c in counts.columns if c not in ids]
    long = gather(counts, ids, cols, "_col", "n", drop_missing=True)
    return long.select(*ids, F.substring("_col", 1, 1).alias("sex"),
                       F.expr("substring(_col, 2)").alias("age"), F.col("n").cast("long").alias("n"))
