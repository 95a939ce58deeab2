"""Store upkeep: rewriting each subject's sleep slice in its cleaned form."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.operators.sleep import clean_sleep
from vitalflow.plans.importer import stored_tables
from vitalflow.session import run_dir
from vitalflow.sources import store
from vitalflow.sources.tables import SAMPLE_COLUMNS, SLEEP_COLUMNS

# Table of a store that reports what sleep cleaning removed.
CLEANING = "sleep_cleaning"


def clean_sleep_in_store(
    spark: SparkSession,
    store_root: str,
    subjects: DataFrame | None = None,
    current: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Clean the stored sleep of the given subjects (all when None) and write it back.

    Only sleep partitions that cleaning changes are rewritten, so cleaning again writes none. Returns, per
    subject, the sleep rows before and after and how many cleaning removed. ``current`` is as
    in ``import_into_store``: samples that lie elsewhere, of which the store gets the cleaned sleep.
    """
    held = current[store.SAMPLES] if current else store.read_store_table(spark, store_root, store.SAMPLES)
    buckets = store.open_store(store_root, held)
    samples = store.current_rows(spark, store_root, store.SAMPLES, buckets, current)
    sleep = samples.filter(F.col("metric") == catalog.SLEEP)
    mine = sleep if subjects is None else sleep.join(subjects.select("subject_id").distinct(), "subject_id", "left_semi")
    parts = mine.select(*store.PARTITIONS[store.SAMPLES]).distinct().persist()
    content = clean_sleep(mine.select(*SLEEP_COLUMNS)).withColumns(
        {"metric": F.lit(catalog.SLEEP), "value": F.lit(None).cast("double")}
    )
    if subjects is not None:  # the same partitions hold other people's sleep too
        others = store.in_partitions(sleep, parts, store.SAMPLES).join(subjects, "subject_id", "left_anti")
        content = content.select(*SAMPLE_COLUMNS).unionByName(others.select(*SAMPLE_COLUMNS))
    staged = store.stage(content, store.SAMPLES, buckets, parts)
    before = mine.groupBy("subject_id").agg(F.count(F.lit(1)).alias("rows_before"))
    after = store.live(staged).groupBy("subject_id").agg(F.count(F.lit(1)).alias("rows_after"))
    report = before.join(after, "subject_id", "left").select(
        "subject_id", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        (F.col("rows_before") - F.coalesce("rows_after", F.lit(0))).alias("removed"),
    )
    report_path = posixpath.join(run_dir(spark, "clean-sleep"), "report")
    report.write.mode("overwrite").parquet(report_path)
    store.publish(store_root, staged)
    parts.unpersist()
    return spark.read.parquet(report_path)


def sleep_cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean every subject's stored sleep into a new store folder; report rows removed per subject."""
    return clean_sleep_in_store(spark, run_dir(spark, "store"), current=stored_tables(spark, root))


def clean_sleep_slices(spark: SparkSession, root: str) -> DataFrame:
    """Every subject's stored sleep, cleaned and written to a new store folder.

    Returns the written rows. The store's ``sleep_cleaning`` table says how many rows cleaning
    removed per subject.
    """
    store_root = run_dir(spark, "store")
    return cleaned_into(spark, store_root, stored_tables(spark, root))


def cleaned_into(spark: SparkSession, store_root: str, current: Mapping[str, DataFrame]) -> DataFrame:
    """Clean all sleep of ``current`` into the store, with the report beside it; return the cleaned rows."""
    report = clean_sleep_in_store(spark, store_root, current=current)
    report.write.mode("append").parquet(posixpath.join(store_root, CLEANING))
    written = store.read_store_table(spark, store_root, store.SAMPLES)
    return written.filter(F.col("metric") == catalog.SLEEP).select(*SLEEP_COLUMNS)
