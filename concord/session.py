"""Spark session settings and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
It is taken from the session: ``spark.checkpoint.dir`` when the cluster names
one, else a folder under ``spark.sql.warehouse.dir``.  Only when neither
checkpoint setting is present does this module set the checkpoint folder
itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for batch reconciliation work.  AQE re-plans joins and shuffle
# partition counts from runtime sizes (aiming at the advisory size per
# partition) and splits skewed join partitions; times are handled in UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "concord", conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible working folder named by the session (see module docstring)."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = _join(spark.conf.get("spark.sql.warehouse.dir"), "_concord")
    spark.sparkContext.setCheckpointDir(_join(base, "checkpoints"))
    return base


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared working folder."""
    return _join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
