"""Session settings every job relies on, and where jobs may write."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs depend on for correct results:
# * UTC session time zone: dates, nights and periods are UTC calendar days.
# * duplicate JSON keys keep the last value instead of nulling the whole payload.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; call before building any DataFrame."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) when the cluster
    names one. A session on one machine may leave it unset; then a folder under the SQL
    warehouse is registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = posixpath.join(warehouse.rstrip("/"), "_vitalflow_checkpoints")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared scratch folder for one run of a writing job."""
    return posixpath.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` and read them back, so that what follows doesn't compute them again.

    Unlike cached rows, which keep as many partitions as the shuffle that made them, they are then
    read in as many tasks as their size needs.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def kept(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, ``written`` to a fresh folder under the shared scratch folder."""
    return written(rows, run_dir(rows.sparkSession, purpose))
