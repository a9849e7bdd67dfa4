"""Session-level helpers: where durable intermediate and output data may live.

On a cluster, lineage is cut and results are stored under the shared folder named
by ``spark.checkpoint.dir``. The library reads that setting and never invents a
machine-local folder; callers (tests, notebooks) set it when it is unset.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "cohortkit.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) before running cohortkit jobs"
        )
    return path.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether this session names a shared checkpoint folder."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``cohortkit.output.dir`` or ``<checkpoint dir>/cohortkit``."""
    path = spark.conf.get(OUTPUT_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/cohortkit"


def new_run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the output root."""
    return f"{output_root(spark)}/{name}/{new_run_id()}"


def large_data_settings(shuffle_partitions: int = 20000) -> dict[str, str]:
    """SQL settings for runs over very large tables (set them before the first job).

    Adaptive execution re-plans each stage on the sizes it measured: it merges small
    shuffle partitions up to the advisory size, splits skewed join partitions, and
    turns a join into a broadcast only when the measured side is under the threshold.
    ``shuffle_partitions`` is an upper bound that adaptive execution coalesces down;
    size it near total shuffle bytes / 256 MB of the largest stage.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each SQL setting on the session (they apply to jobs started afterwards)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
