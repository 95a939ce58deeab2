"""What importing each export would read, remove and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.operators.sleep import clean_sleep
from vitalflow.sources import exports as ex
from vitalflow.sources import store
from vitalflow.sources.tables import SLEEP_COLUMNS, read_table

TOTAL = "total"
COUNTS = ["rows_read", "rows_removed", "rows_written"]


def counts_per_export(records: DataFrame, workouts: DataFrame, export_files: DataFrame) -> DataFrame:
    """Rows read, removed and written per export and metric, each export taken by itself.

    Workouts have a row of their own, and every export one with the metric ``total``, which
    adds up all metrics but not the workouts, and counts the ``metrics``. An export that was cut off is
    read but writes nothing. Only sleep loses rows, by cleaning.
    """
    files = ex.export_completeness(export_files)
    samples = ex.typed_samples(records)
    # Each export is a subject of its own here, so that cleaning keeps a person's exports apart.
    sleep = (
        samples.where(F.col("metric") == catalog.SLEEP)
        .join(files.where("complete").select("export_id"), "export_id", "left_semi")
        .withColumns(
            {
                "subject_id": F.col("export_id").cast("string"),
                "seq_batch": F.lit(0).cast("long"),
                "seq_entry": F.lit(0).cast("long"),
                "seq_pos": F.col("pos"),
            }
        )
    )
    cleaned = clean_sleep(sleep.select(*SLEEP_COLUMNS)).groupBy(F.col("subject_id").cast("long").alias("export_id")).agg(
        F.count("*").alias("cleaned")
    )
    read = (
        samples.select("export_id", "metric")
        .unionByName(workouts.select("export_id", F.lit(store.WORKOUTS).alias("metric")))
        .groupBy("export_id", "metric")
        .agg(F.count("*").alias("rows_read"))
    )
    left = F.when(F.col("metric") == catalog.SLEEP, F.coalesce("cleaned", F.lit(0))).otherwise(F.col("rows_read"))
    counts = (
        read.join(files, "export_id")
        .join(cleaned, "export_id", "left")
        .withColumn("rows_written", F.when(F.col("complete"), left).otherwise(0))
        .withColumn("rows_removed", F.when(F.col("complete"), F.col("rows_read") - F.col("rows_written")).otherwise(0))
        .select("export_id", "subject_id", "metric", "complete", *COUNTS, F.lit(None).cast("long").alias("metrics"))
    )
    sums = counts.where(F.col("metric") != store.WORKOUTS).groupBy("export_id").agg(
        *(F.sum(c).alias(c) for c in COUNTS), F.count("*").alias("metrics")
    )
    totals = files.join(sums, "export_id", "left").fillna(0, [*COUNTS, "metrics"]).withColumn("metric", F.lit(TOTAL))
    return counts.unionByName(totals)


def import_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the import of every export reads, removes and writes."""
    return counts_per_export(*(read_table(spark, root, name) for name in ("health_records", "workout_elements", "export_files")))
