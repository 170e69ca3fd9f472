"""Session settings the jobs rely on.

All instants are computed and bucketed in UTC, so every job pins the
session time zone.  Adaptive execution stays on so that Spark can coalesce
small shuffles, broadcast the small sides of joins only after measuring
them, and split skewed join partitions (one catch-all story can hold a
large share of all subtasks).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators assume; returns the same session."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming state write under it.  It is
    read from the session (``spark.checkpoint.dir``, or a folder already set
    on the context).  Only when neither is set does the job fall back to a
    folder inside the session's warehouse directory, the storage the session
    already uses for its tables; a job never invents a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
