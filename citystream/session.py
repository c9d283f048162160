"""Spark session settings the jobs rely on.

All jobs work in UTC: windows are aligned to the UTC epoch and dates are
UTC dates, so the session time zone is pinned.  Adaptive query execution
stays on so shuffle partition counts and skewed joins are re-planned at
run time from the real data sizes.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "citystream", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the master and checkpoint folder come from the launcher;
    a local session with no checkpoint folder gets a fresh one of its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if master and master.startswith("local"):
        ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only when none is set.

    Clusters name a shared folder in ``spark.checkpoint.dir``; that setting is
    always honoured.  Only a session without it (a local run or a test) gets a
    new folder of its own.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="citystream-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when it has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    return None


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder jobs stage data in.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without one gets a private folder, since its executors share the
    machine's disk.
    """
    base = checkpoint_dir(spark)
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark)
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder for job state")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint folder for one run of one job.

    Streaming jobs keep their offsets, state and sink files here, so a rerun
    of the same job never sees files of an earlier run.
    """
    base = shared_checkpoint_dir(spark)
    import uuid
    return os.path.join(base, "citystream", job, uuid.uuid4().hex)
