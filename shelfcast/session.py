"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "shelfcast.output.dir"


def build_session(master: str | None = None, app_name: str = "shelfcast",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings every job here assumes.

    Dates and timestamps are handled in UTC, adaptive query execution is on (runtime
    broadcast of small join sides, partition coalescing, skew-join splitting) and the
    web UI is off.  On a cluster pass ``master=None`` and let the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder that jobs write their tables under.

    ``shelfcast.output.dir`` wins; otherwise the session's warehouse folder, which on a
    cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``), set on the context.

    Only when the session names none does this fall back to a folder under
    :func:`output_root`.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def source_tag(*parts: str) -> str:
    """Short stable tag for a set of inputs, so outputs of different inputs never mix."""
    digest = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p
                                   for p in parts).encode()).hexdigest()
    return digest[:12]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's tables over one set of inputs."""
    tag = source_tag(*inputs) if inputs else "default"
    return f"{output_root(spark)}/{job}/{tag}"
