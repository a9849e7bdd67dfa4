"""Tables that only grow: plain Parquet folders, whose current rows are chosen when reading.

A batch is appended as it is. The newest version of each key counts, so batches may arrive in
any order, and one that is written again after a stop adds copies that change nothing.
Results that are replaced as a whole are kept per batch, and the last batch counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortkit.operators.rows import latest_per_key


def _there(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def append_rows(df: DataFrame, path: str) -> None:
    """Add the rows of a batch."""
    df.write.mode("append").parquet(path)


def appended_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows appended so far; none before the first batch."""
    return spark.read.schema(schema).parquet(path) if _there(spark, path) else spark.createDataFrame([], schema)


def append_new_versions(df: DataFrame, path: str, key: str, version: str) -> None:
    """Add the rows whose ``key`` and ``version`` the table doesn't hold yet, each once."""
    new = df.dropDuplicates([key, version])
    if _there(df.sparkSession, path):
        new = new.join(appended_rows(df.sparkSession, path, df.schema).select(key, version), [key, version], "left_anti")
    append_rows(new, path)


def current_rows(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str] | str, version: str) -> DataFrame:
    """The newest version of each key. Rows tied there must be copies."""
    return latest_per_key(appended_rows(spark, path, schema), key, version)


def write_result(df: DataFrame, path: str, batch: int) -> None:
    """Store a result as it stands after ``batch``, in a folder of its own."""
    df.write.parquet(f"{path}/{batch:012d}-{uuid.uuid4().hex[:8]}")


def last_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The result after the last batch whose write was completed; no rows before the first one."""
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    done = files.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(files) or []
    folders = sorted(file.getPath().getParent().toString() for file in done)
    return spark.read.schema(schema).parquet(folders[-1]) if folders else spark.createDataFrame([], schema)
