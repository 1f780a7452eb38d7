"""Session helpers: UTC time handling and the shared working folder.

All event times in this library are instants; hours and days are UTC. Report
formatting and access-log parsing render or read wall-clock text, so the
session time zone is pinned to UTC before those steps run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent) and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    On a cluster every executor must see this path, so the deployment has to
    name it; only a single-machine ``local`` master falls back to a folder in
    the system temp directory, named after the application.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = os.path.join(tempfile.gettempdir(), f"eventlens-{spark.sparkContext.applicationId}")
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a folder that every executor "
            "can reach (for example on HDFS or object storage)"
        )
    return path.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """The rows, computed once and read back from the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def default_output_dir(spark: SparkSession, job: str, input_dir: str, *settings) -> str:
    """Stable output folder of a job for an input and its settings, below the shared folder.

    Stable, so that a rerun lands next to (and supersedes) the earlier run and
    a restarted stream finds its checkpoint; versioned, so that a new release
    starts fresh checkpoints.
    """
    from eventlens import __version__

    tag = uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(input_dir) + repr(settings) * bool(settings)).hex[:12]
    return os.path.join(shared_dir(spark), "eventlens", __version__, "jobs", job, tag)

