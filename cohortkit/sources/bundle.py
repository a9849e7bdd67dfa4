"""A bundle of named tables that is replaced as a whole.

Each save writes every member under a new version folder, and only then writes a
small pointer record naming that version. Readers resolve the newest pointer, so
they see either the old bundle or the new one, never a mix; a save stopped half
way leaves an unreferenced version folder and the previous bundle in place.

Layout under ``path``::

    v=<version>/<name>/       Parquet rows of member ``name``
    pointers/v=<version>/     one JSON record: version, member names and row counts
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortkit.session import new_run_id

_POINTER = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def save_bundle(spark: SparkSession, path: str, tables: Mapping[str, DataFrame]) -> tuple[str, DataFrame]:
    """Write all ``tables`` as a new version of the bundle; returns (version, member counts)."""
    path = path.rstrip("/")
    version = new_run_id()
    counts = []
    for name, df in tables.items():
        target = f"{path}/v={version}/{name}"
        df.write.parquet(target)
        counts.append((version, name, spark.read.parquet(target).count()))
    pointer = spark.createDataFrame(counts, _POINTER)
    pointer.coalesce(1).write.json(f"{path}/pointers/v={version}")
    return version, spark.createDataFrame(counts, _POINTER).select("table_name", "n_rows")


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version of the bundle at ``path`` (None when there is none)."""
    try:
        rows = spark.read.schema(_POINTER).json(f"{path.rstrip('/')}/pointers").select("version") \
            .distinct().collect()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
    versions = sorted(r.version for r in rows if r.version)
    return versions[-1] if versions else None


def load_bundle(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The member tables of the newest committed version."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed bundle under {path}")
    names = [r.table_name for r in spark.read.schema(_POINTER)
             .json(f"{path.rstrip('/')}/pointers/v={version}").collect()]
    return {n: spark.read.parquet(f"{path.rstrip('/')}/v={version}/{n}") for n in names}
