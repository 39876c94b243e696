"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "staysense", **conf: str) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
    When it is unset in a local-mode session, a fresh folder under the system temp
    directory is made and registered with the context.
    """
    return shared_dir(spark, required=True)


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``).

    A local-mode session without one gets a private folder; a cluster session
    without one is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and required:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables or checkpoint "
                "need a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staysense-ckpt-"))
        path = sc.getCheckpointDir()
    return path


def run_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` inside the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_dir(spark), "staysense", job, f"{stamp}-{uuid.uuid4().hex[:8]}")
