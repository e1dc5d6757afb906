"""Session helpers: recommended settings and the shared working folder.

Library code never picks a machine-local folder. Work that must be written
(checkpoints, warehouse runs, stream progress) goes under the shared folder the
cluster names in ``spark.checkpoint.dir``, or under ``starforge.warehouse.dir``
when a deployment sets it explicitly.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry; tests and the bench use the same ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "starforge",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a fresh scratch folder, since there every task
    runs on this machine.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        scratch = os.path.join(tempfile.mkdtemp(prefix="starforge-local-"), "checkpoints")
        spark.conf.set("spark.checkpoint.dir", scratch)
        spark.sparkContext.setCheckpointDir(scratch)
        return scratch
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store "
        "or a mount every executor sees) before running starforge jobs")


def shared_root(spark: SparkSession) -> str:
    """Root folder for warehouse runs, stream progress and published data."""
    explicit = spark.conf.get("starforge.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark) + "/starforge"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"

