"""Session helpers: a configured local session and the shared work folder.

Jobs that write (snapshots, staging tables, stream checkpoints) put their files
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be
shared storage every executor can reach. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def local_session(app: str = "aptfeed", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.legacy.javaCharsets", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` if set, else the context's checkpoint folder.

    A local-mode session with neither gets a fresh temporary folder, which is
    also registered as its checkpoint folder. A cluster session without one is
    an error: a machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="aptfeed-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work folder for one run's output."""
    return os.path.join(shared_dir(spark), "aptfeed-runs", f"{label}-{uuid.uuid4().hex}")
