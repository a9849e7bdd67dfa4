"""Joins against a derived key set whose size is only known at run time.

A case definition selects a cohort-sized set of ids out of a large code table. When
that set is small, broadcasting it cuts the large table inside its scan tasks, before
any shuffle. Adaptive execution alone switches to a broadcast only after both sides
of the join have been shuffled, which at scale means moving the whole large table to
keep a small part of it. So the key set is stored once (a checkpoint under the
session's checkpoint folder, which also cuts its lineage; cached when the session
names no such folder), its row count is checked
against a fixed bound, and it is broadcast only under that bound; above it the join
stays a shuffle join, planned as usual.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import has_checkpoint_dir

# Key sets up to this many rows are broadcast: a few tens of bytes per row, so the
# hashed copy each executor holds stays near 100 MB at the bound. A session can set
# its own bound with the setting named by BROADCAST_ROWS_CONF.
BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_CONF = "cohortkit.broadcast.rows"


def stored_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` written once to the checkpoint folder, and its row count.

    Without a configured checkpoint folder the rows are cached instead (memory, then
    local disk); a lost executor's part is then recomputed from the lineage.
    """
    if not has_checkpoint_dir(df.sparkSession):
        stored = df.persist(StorageLevel.MEMORY_AND_DISK)
        return stored, stored.count()
    # writing a checkpoint is a second job over the rows; caching them first keeps
    # that job from computing the whole plan again
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored, stored.count()


def broadcast_rows(spark) -> int:
    """The session's broadcast bound in rows (``cohortkit.broadcast.rows``, else the default)."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(BROADCAST_ROWS)))


def bounded_broadcast(df: DataFrame, rows: int, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its known row count is at most ``max_rows``
    (default: the session's bound)."""
    if max_rows is None:
        max_rows = broadcast_rows(df.sparkSession)
    return F.broadcast(df) if rows <= max_rows else df
