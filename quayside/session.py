"""Session helpers: UTC settings and the shared folder jobs write their state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is read from the session (the SparkContext checkpoint folder, or the
    spark.checkpoint.dir setting). Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a machine-local folder would lose state with the
    executor, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="quayside-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job.

    Runs never share a folder, so a fresh start cannot overwrite what an earlier run wrote;
    the folder is left in place because results are returned as lazy reads of it.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Make the session render and parse times in UTC, as the record time text expects."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Settings for large clusters, to be passed to the session builder by the deployment.
# Adaptive execution sizes shuffle partitions at run time and splits skewed ones; the
# advisory size keeps each shuffle partition well inside an executor's memory. Streams that
# deduplicate or join keep their state on local disk, backed up by the checkpoint.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
