"""Run-wide settings: the reporting clock, session defaults and shared folders."""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import SparkSession

# The run clock used by the report queries when no as_of is given. Cleansing
# rules that depend on "now" (future birth dates, load stamps, recency) read this
# one value so that a run is reproducible.
AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Session settings the jobs are written for: adaptive execution re-plans joins at
# run time (broadcasting a side that turns out small, splitting skewed partitions
# of a hot customer or product), ANSI arithmetic makes integer overflow and
# impossible dates fail the job, and times are read without a zone. Case mapping
# uses the JVM's rules rather than ICU's: the match keys and code lists are
# ASCII, where both agree, and the JVM path is much cheaper per row.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "salesmart",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's session defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions.

    Clusters name a shared folder in ``spark.checkpoint.dir``; that folder is
    used as is. A local session without one gets a fresh private folder, since
    a machine-local folder is only safe when every executor is on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-ckpt-"))
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of stored tables: the session's ``spark.sql.warehouse.dir``."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/") if root != "/" else root
