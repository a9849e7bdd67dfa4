"""Intermediate tables of the corpus operators, stored where all executors can read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.joins import bounded_broadcast
from cohortkit.session import run_folder


#: Spark's setting to delete the shuffle files of a query when it ends, not at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting for the size of a batch of rows on its way to a Python worker. Executor and worker
#: hold several copies of a batch, and 10,000 long texts, Spark's usual batch, are tens of megabytes.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WRITE_SETTINGS = {SHUFFLE_CLEANUP: "true", BATCH_BYTES: str(4 * 2**20)}
#: Paths of the tables stored within each open ``scratch`` block, the innermost last.
_open_blocks: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    The written table cuts the lineage: a lost executor costs its running tasks, never
    the stages before the write. Its shuffle files go as soon as it is written, and Python
    workers get their rows in small batches.
    """
    path = run_folder(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in WRITE_SETTINGS}
    for name, value in WRITE_SETTINGS.items():
        conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._stored_path = path
    if _open_blocks:
        _open_blocks[-1].append(path)
    return table


def numbered(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with a ``column`` that tells its rows apart and stays the same whenever it is read.

    Rows read straight from Parquet files go by their file and place there. Any others are
    numbered and stored under ``name``, since they may come in another order next time.
    """
    row = lambda file, place: F.struct(file.cast("long").alias("file"), place.cast("long").alias("place")).alias(column)
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project" and plan.deterministic():
        plan = plan.children().head()
    if plan.nodeName() == "LogicalRelation":
        try:
            return df.select("*", row(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")))
        except AnalysisException:  # files of another kind have no row numbers
            pass
    return stored(df.select("*", row(F.lit(0), F.monotonically_increasing_id())), name)


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` made in this process, once nothing reads it any more.

    Other tables, such as an input, are left alone.
    """
    if path := getattr(table, "_stored_path", None):
        _delete(table.sparkSession, path)
        for block in _open_blocks:
            if path in block:
                block.remove(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Deletes the tables that are stored within the block when it ends.

    The block gets a function that keeps a stored table, so results must be stored, too. An
    outer block takes kept tables over. After an error all tables stay, for a look at them.
    """
    made: list[str] = []
    kept: set[str] = set()
    _open_blocks.append(made)

    def keep(table: DataFrame) -> DataFrame:
        kept.add(table._stored_path)
        return table

    try:
        yield keep
        for path in made:
            if path not in kept:
                _delete(spark, path)
    finally:
        _open_blocks.pop()
        if _open_blocks:
            _open_blocks[-1].extend(path for path in made if path in kept)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def counted(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored and counted, for a join with texts: up to the session's bound of rows it is
    sent to all executors, so that the texts are not shuffled; beyond it the join shuffles."""
    df = stored(df, name)
    return bounded_broadcast(df, df.count())


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")
