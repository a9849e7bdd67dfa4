"""Row-selection operators: latest version per key, first row per group.

Both are expressed as ``row_number() == 1`` over a window partitioned by the key.
Spark plans that as a ``WindowGroupLimit`` below the exchange, so each map task
already keeps only its local winner per key: a hot key costs one row per task in
the shuffle, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each ``by`` group under ``order`` (ascending, nulls last).

    ``order`` should make the choice unique (add a tie-breaker); string entries sort
    ascending with nulls last, Column entries are used as given.
    """
    w = Window.partitionBy(*by).orderBy(*_order(order))
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def latest_per_key(df: DataFrame, key: Sequence[str] | str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows tied on (key, version) must be copies of each other; which copy is kept
    does not matter then.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return first_per_group(df, keys, [F.col(version).desc_nulls_last()])
