"""Session defaults for the lakehouse jobs.

Every job works on wall-clock trip times, so the session time zone is pinned to
UTC: date parts, the surrogate key text and durations must not depend on the
machine the job runs on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Parquet timestamps are written as
# TIMESTAMP_MICROS (not the legacy INT96) so other engines read them as is.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

LAKE_ROOT_KEY = "spark.stratalake.lake.root"


def pin_utc(spark: SparkSession) -> SparkSession:
    """Apply the session defaults to a session created elsewhere."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "stratalake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the lakehouse defaults.

    On a cluster leave ``master`` unset so spark-submit decides; the web UI is
    off because batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return pin_utc(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir``); when it is unset, as in
    local tests, a fresh folder is made and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        configured = tempfile.mkdtemp(prefix="stratalake-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def lake_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Where a job keeps its layered tables for one set of input tables.

    The base comes from ``spark.stratalake.lake.root`` or, when unset, from the
    session's warehouse folder (the shared table location on a cluster).  Each
    job and input gets its own subfolder so runs over different inputs never
    mix their layers.
    """
    base = spark.conf.get(LAKE_ROOT_KEY, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stratalake"
    tag = _source_tag(source_dir)
    return f"{base.rstrip('/')}/{job}/{tag}"


def _source_tag(source_dir: str) -> str:
    clean = source_dir.rstrip("/")
    name = os.path.basename(clean) or "source"
    digest = uuid.uuid5(uuid.NAMESPACE_URL, clean).hex[:10]
    return f"{name}-{digest}"
