"""Where jobs keep files that must outlive a task: the cluster's shared folder.

Jobs that write tables, staging files or streaming checkpoints put them under
the session's checkpoint directory (``spark.checkpoint.dir``), which a cluster
points at shared storage.  When none is configured, they use a folder of the
catalog's warehouse, which all executors must reach anyway.  Every run works in its own new subfolder, so runs never clash and
nothing has to be deleted first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, or a folder of the warehouse if none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (remote clients) must name the folder.
        if not configured:
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(configured or f"{warehouse}/_cellweave")
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared directory for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def run_suffix() -> str:
    """A short unique suffix for catalog names made by one run."""
    return uuid.uuid4().hex[:10]
