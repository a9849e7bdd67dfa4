"""Consecutive numbering 1..n of a whole table in a given order, without a global window.

A window with no partition runs in a single task. Instead, rows are
range-partitioned on the order key and sorted within each partition; a row's
number is its position inside its partition plus the count of all rows in earlier
partitions. Those per-partition counts are one small aggregate (one row per
partition), joined back by broadcast. The number depends only on the total
order, never on how the ranges were cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _sort_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def global_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... over the whole table in ``order`` (make ``order`` unique)."""
    cols = _sort_cols(order)
    n_parts = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = (df.repartitionByRange(int(n_parts), *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    checkpoint_dir(df.sparkSession)
    # cached first, so writing the checkpoint does not sort the rows a second time
    cached = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = cached.checkpoint(eager=True)
    cached.unpersist()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_local", "_offset"))


def conditional_row_number(df: DataFrame, cond: Column, order: Sequence[str | Column],
                           name: str = "row_no") -> DataFrame:
    """Number the rows meeting ``cond`` 1..k in ``order``; other rows get null."""
    hit = df.filter(cond)
    miss = df.filter(~cond | cond.isNull()).withColumn(name, F.lit(None).cast("long"))
    return global_row_number(hit, order, name).unionByName(miss)
