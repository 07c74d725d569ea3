"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings every job sets before planning. All timestamps are UTC
# instants, so date_trunc / date_format must work in UTC whatever the
# cluster default is. Adaptive execution re-plans joins and splits skewed
# partitions (one sensor can hold a large share of all readings).
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A shuffled side is hashed instead of sorted once all its parts are seen to be this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RUNTIME_SETTINGS to the session and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    When a local session names none, a fresh folder under the system temp
    directory is made and registered as the checkpoint dir. On a cluster that
    folder would differ between machines, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="casatel-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
