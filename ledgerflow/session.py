"""Session settings the library relies on, and where jobs keep their output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Invoice times without an offset are UTC by definition, and every day
    boundary (balance day, freshness, lookback) is a UTC day.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables, checkpoints and job state.

    A cluster names it in ``spark.checkpoint.dir``.  When that is unset, a session
    that runs in one process gets a fresh local folder; on a cluster, where each
    machine would write to its own disk, it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root and not sc._jsc.sc().isLocal():
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        if not root:
            root = tempfile.mkdtemp(prefix="ledgerflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialize ``df`` in the session's checkpoint folder and cut its lineage.

    Used where a job reads and rewrites the same table, and between rounds
    of iterative jobs, so a lost executor recomputes from the materialized
    rows instead of from the start.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
