"""Session helpers: the settings every job expects, and the shared folder.

Jobs never invent storage locations on their own.  Intermediate tables and
stream checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``; it must be a shared file system (HDFS, S3, ...),
never a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the plans are designed around.  AQE coalesces the small shuffles of
#: aggregated marts and splits skewed partitions; the session zone pins every
#: timestamp to UTC like the feed's own file times.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "eventsignals", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    The setting is read from the session and applied to the context, so
    ``DataFrame.checkpoint`` writes there too.  Only a ``local`` master, whose
    local disk is the only disk, gets a fresh temporary folder when nothing
    is configured; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and sc.master.startswith("local"):
            found = tempfile.mkdtemp(prefix="eventsignals-")
        if not found:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an HDFS or object-store path) before running jobs")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/eventsignals/{purpose}/{uuid.uuid4().hex}"
