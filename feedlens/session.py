"""Session helpers shared by all jobs.

All event-time semantics of the library are UTC (days, Monday weeks,
``yyyy-MM`` months), so jobs pin the session time zone.  Folders for
checkpoints, stream state and intermediate tables are taken from the
cluster's ``spark.checkpoint.dir`` setting, which must point at shared
storage.  Only a session on a single machine may leave it unset; it gets a
temporary folder there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Text that travels to a Python worker at once.  Long documents would otherwise
#: make batches of any size, which idle workers never quite give back.
BATCH_BYTES = 1 << 20


def ensure_utc(spark: SparkSession) -> None:
    """Make date bucketing and timestamp parsing happen in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def small_batches(spark: SparkSession) -> None:
    """Bound the batches that jobs hand to Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir when it
    was set programmatically).  When neither is set, a single-machine session
    (``local[...]`` master, where driver and executors share one disk) gets a
    fresh folder of its own; on a cluster the call raises instead, because a
    machine-local folder is not visible to the other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(HDFS/S3/NFS) visible to the driver and all executors"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in shared storage for this call's plans.

    Unlike a cached plan, the result is never reused by a later call over the
    same path, which may hold newer files by then.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
