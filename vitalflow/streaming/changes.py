"""Folding what past micro-batches left behind into one table.

A stream leaves a folder of changed rows per micro-batch, so reading the latest state slows down
as the stream ages. Folding writes a new table with the latest row per key; a log beside it names the
current table and the folders that it covers. Those may be deleted by whoever owns them; until
then they are skipped, so it doesn't matter when.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow.operators.merges import keep_latest
from vitalflow.sources import payloads as pl
from vitalflow.sources.store import read_or_empty
from vitalflow.sources.tables import SAMPLE_SCHEMA
from vitalflow.streaming.payloads import batch_tag, landing_stream, start

KEYS = ["subject_id", "metric", "start_ts"]
SCHEMA = ", ".join(f"{name} {SAMPLE_SCHEMA[name].dataType.simpleString()}" for name in pl.SAMPLE_OUT)
LOG = "log"
LOG_SCHEMA = "version long, path string, folder string"


def start_sample_changes_stream(
    spark: SparkSession, landing: str, changes: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Write each micro-batch's payload samples to a folder ``epoch=<name>`` of its own in ``changes``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        folder = posixpath.join(changes, f"epoch={batch_tag(spark, checkpoint, epoch_id)}")
        pl.payload_samples(pl.parse_payloads(batch)).write.mode("overwrite").parquet(folder)

    return start(landing_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(write), checkpoint, available_now)


def _log(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, posixpath.join(table, LOG), LOG_SCHEMA)


def folded_folders(spark: SparkSession, table: str) -> DataFrame:
    """The change folders that the current table covers: ``folder``. They are no longer needed."""
    return _log(spark, table).select("folder").dropna().distinct()


def _current(spark: SparkSession, table: str) -> tuple[int, DataFrame]:
    """Number and rows of the table that the log names last."""
    newest = _log(spark, table).agg(F.max(F.struct("version", "path")).alias("newest")).first()["newest"]
    if newest is None:
        return 0, spark.createDataFrame([], SCHEMA)
    return newest["version"], spark.read.schema(SCHEMA).parquet(posixpath.join(table, newest["path"]))


def _pending(spark: SparkSession, changes: str, table: str) -> tuple[list[str], DataFrame]:
    """Change folders that no table covers yet, and their rows; only those folders are read."""
    rows = read_or_empty(spark, changes, f"{SCHEMA}, epoch string")
    new = rows.select("epoch").distinct().join(folded_folders(spark, table), F.col("epoch") == F.col("folder"), "left_anti")
    names = sorted(row["epoch"] for row in new.collect())  # one per micro-batch since the last fold
    return names, rows.where(F.col("epoch").isin(names)).drop("epoch")


def latest_samples(spark: SparkSession, changes: str, table: str) -> DataFrame:
    """The latest row per subject, metric and start: the folded table with what came after it."""
    _, held = _current(spark, table)
    _, new = _pending(spark, changes, table)
    return keep_latest(held.unionByName(new), KEYS, pl.SAMPLE_OUT)


def fold_changes(spark: SparkSession, changes: str, table: str) -> DataFrame:
    """Fold all new change folders into the table at ``table``; return its rows.

    The latest arrival of each subject, metric and start stays, so it doesn't matter which
    folders are folded together or in what order, nor whether one is delivered twice. Without new
    folders nothing is written. The log names a table only once it is complete: an
    interrupted run leaves the old one in place, and the next run folds the same folders.
    """
    version, held = _current(spark, table)
    names, new = _pending(spark, changes, table)
    if not names:
        return held
    path = f"rows-{uuid.uuid4().hex[:12]}"
    merged = keep_latest(held.unionByName(new), KEYS, pl.SAMPLE_OUT)
    merged.sortWithinPartitions(*KEYS).write.parquet(posixpath.join(table, path))
    entries = spark.createDataFrame([(version + 1, path, name) for name in names], LOG_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(posixpath.join(table, LOG))
    return _current(spark, table)[1]
