"""Session and checkpoint-folder helpers.

Jobs that must cut lineage (global numbering, iterative graph walks) checkpoint into the
folder the cluster names in ``spark.checkpoint.dir``.  When that setting is absent the
helper creates a private folder only for a local-mode session; on a cluster it refuses,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "linemill",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linemill-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder path under the checkpoint folder for tables a job writes."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
