"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "orderlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    - AQE on, with partition coalescing and skew-join splitting, so one hot
      customer or product cannot pin a stage on a single task.
    - Session time zone UTC, so dates cut from load timestamps are stable.
    - Spark UI off: batch jobs need no web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs write tables, manifests and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark
    runs in local mode (a single machine, so a local folder is shared by every
    task), a fresh folder is created and registered as the checkpoint folder.
    On a cluster an unset value is an error, because a machine-local folder
    would not be visible to the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="orderlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
    )


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared root.

    Every run writes into a fresh folder, so a run never overwrites or deletes
    what an earlier run left behind.
    """
    return f"{storage_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for a job whose state must survive restarts
    (incremental merges, manifests and stream checkpoints)."""
    return f"{storage_root(spark)}/{job}"
