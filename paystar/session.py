"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and coalesces
# small shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "paystar", **conf) -> SparkSession:
    """A session with the settings above; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and written work tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a private temporary folder, set as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "the warehouse jobs write their tables under it"
        )
    local = tempfile.mkdtemp(prefix="paystar-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the shared folder (created by the first write)."""
    return os.path.join(shared_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")
