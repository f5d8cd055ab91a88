"""Session settings the operators rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC; every time in the store is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep a written table between stages put it
    here, never on a machine-local path. The setting belongs to whoever
    starts the session; this function only reads it, except in a local-mode
    session without one, where a new folder on the one machine is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; start the session with a shared "
                "checkpoint folder"
            )
        # A single-machine session: its local disk is the only storage it shares.
        path = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one run of a job under the shared dir."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
