"""Where a job keeps its files.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``; that is also where ``DataFrame.checkpoint`` writes.
Only a session without that setting (a local or test session) gets a folder
of its own, created here.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only if none is set."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="churnwise-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark).rstrip('/')}/churnwise/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


# Defaults for a large cluster run; each applies only where the submitted
# configuration does not set the key. Shuffle partitions start high and AQE
# coalesces them to ~256 MB; skewed join partitions are split; joins are
# broadcast only below the measured threshold.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def cluster_session(app_name: str = "churnwise") -> SparkSession:
    """A session with :data:`CLUSTER_DEFAULTS` filled in where unset."""
    from pyspark import SparkConf

    submitted = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in CLUSTER_DEFAULTS.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()
