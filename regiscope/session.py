"""Session helpers: where jobs write their outputs and checkpoints.

On a cluster, outputs and checkpoints must go to a folder every executor can
reach. Jobs take it from ``regiscope.work.dir`` or, failing that, from the
session's checkpoint folder (``spark.checkpoint.dir``). Only a local session
may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_CONF = "regiscope.work.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="regiscope-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path for one job's outputs (not created here)."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/work"
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run jobs with one session setting changed, then put it back as it was."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def local_session(app_name: str = "regiscope", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.python.filterPushdown.enabled", "true")
        .getOrCreate()
    )
