"""Writers for result tables: Parquet tables keyed or partitioned, and CSV folders.

Writing a result and reading it back is also how a job cuts a long lineage on a
cluster: later steps start from the stored files, not from a replay of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, key: Sequence[str] | None = None,
                  partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path``.

    ``key`` clusters rows by key (hash-partitioned and sorted within files), so
    readers that filter or join on the key touch few row groups. ``partition_by``
    writes one folder per value, which readers prune by.
    """
    w = df
    if key:
        w = w.repartition(*key).sortWithinPartitions(*key)
    writer = w.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
              null_value: str = "NA", mode: str = "errorifexists") -> str:
    """Write CSV files with a header; ``partition_by`` gives one folder per value."""
    writer = df.write.mode(mode).option("header", True).option("nullValue", null_value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path
