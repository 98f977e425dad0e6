"""Session settings and the shared work folder.

Jobs that write tables (features, scores, models, stream checkpoints) put them
under one work folder. On a cluster that folder is the shared location named
by ``spark.checkpoint.dir``; the jobs read it from the session and never pick a
machine-local path themselves. Only a local-mode session without that setting
gets a fresh temporary folder, which keeps tests self-contained.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC session zone (timestamps are zone-less
# anyway), ANSI arithmetic, adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "clickguard", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs assume (safe on an existing session)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (conf) or the context's checkpoint
    directory. A local-mode session without one gets a fresh temporary folder;
    a cluster session without one is an error, because a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or _conf_or_none(spark, CHECKPOINT_CONF)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="clickguard-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def _conf_or_none(spark: SparkSession, key: str) -> str | None:
    try:
        return spark.conf.get(key, None)
    except Exception:
        return None


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the shared root.

    With ``fresh`` every call gets its own sub-folder, so reruns never clash
    and nothing has to be deleted.
    """
    base = f"{checkpoint_root(spark)}/clickguard/{name}"
    path = f"{base}/{uuid.uuid4().hex[:12]}" if fresh else base
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
