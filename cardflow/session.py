"""Where jobs keep their output and checkpoints.

Jobs that write (stores, published reports, exports, stream checkpoints) put
their folders under the cluster's shared checkpoint folder, read from the
session. On a local session without one, a fresh local folder is made and set
as the checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


# Session settings the jobs are designed for on a large cluster. Adaptive
# execution sizes shuffle partitions from the data (start high, let it
# coalesce), splits skewed partitions, and the advisory size keeps shuffle
# blocks and scan splits comfortably inside executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings that the session has not set itself."""
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in RECOMMENDED_CONF.items():
        if key not in explicit:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one up locally if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardflow-"))
    return sc.getCheckpointDir().rstrip("/")


def run_id() -> str:
    """A name for one run's output folder; names sort in the order runs started."""
    ns = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(ns // 1_000_000_000))
    return f"run={stamp}.{ns % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several consumers: it is computed
    once, survives the loss of executors, and cuts the lineage behind it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
