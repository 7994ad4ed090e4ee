"""Session settings and the shared scratch location used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for timestamp_ntz columns, ANSI
# arithmetic (money overflow raises instead of wrapping) and adaptive execution.
# The wide cleaning projections generate large methods; past HotSpot's 8000-byte
# JIT limit they would run interpreted, so such subtrees leave whole-stage codegen.
# A record that repeats a field name keeps its last value, as JSON readers do.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply JOB_SETTINGS to the session (idempotent)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext or `spark.checkpoint.dir`. Only a local session, as in
    tests, may leave both unset and gets a fresh local folder; on a cluster each executor
    would write to its own disk, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="fundwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder inside the shared checkpoint location."""
    return f"{checkpoint_dir(spark)}/fundwise-{name}-{uuid.uuid4().hex[:12]}"
