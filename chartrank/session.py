"""Session settings and the shared working folder.

Jobs that must leave files behind (catalog partitions, the search index,
quarantined lines, stream checkpoints) write them under a working folder.
On a cluster that folder is the shared ``spark.checkpoint.dir`` the cluster
names, or ``spark.chartrank.workDir`` when set. Only a local-mode session
without either gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.chartrank.workDir"


def build_session(master: str | None = None, app_name: str = "chartrank", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The folder under which jobs keep their tables and checkpoints."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or spark.chartrank.workDir) to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="chartrank-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the working folder, e.g. ``job_dir(spark, "catalog")``."""
    return "/".join([work_dir(spark), *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder for one run of a job."""
    return job_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
