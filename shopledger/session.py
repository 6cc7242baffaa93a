"""Session settings and shared storage locations.

Jobs never pick a machine-local folder on their own: anything they write
outside an explicit output argument goes below the shared folder that the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that the jobs are tuned for. AQE re-plans joins from runtime sizes,
# splits skewed shuffle partitions (hot products) and merges tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (all are runtime-settable)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that cut lineage or stage "
            "outputs need a shared folder visible to every executor"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(location)
    return location.rstrip("/")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/shopledger-{name}-{uuid.uuid4().hex[:12]}"
