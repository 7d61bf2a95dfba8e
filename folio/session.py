"""Session settings and the shared work folder the jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall-clock timestamps, adaptive execution with
# skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "folio", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings above; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Every job that saves intermediate data writes below it, so that a lost
    executor or a restarted driver finds the data again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lasting_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """A folder under the checkpoint root that is the same in every call while the files of ``source`` are unchanged."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = [source]
    if fs.exists(path):
        state += [fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()]
    return f"{checkpoint_root(spark)}/folio/{purpose}/{hashlib.sha256(repr(state).encode()).hexdigest()[:24]}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name under the checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/folio/{purpose}/{uuid.uuid4().hex}"
