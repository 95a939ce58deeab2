"""Filling the holes that missed syncs left in the store with what the XML exports hold."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.functions import sleep_night
from vitalflow.operators.sleep import clean_sleep
from vitalflow.plans.importer import complete_exports, stored_tables
from vitalflow.session import kept, run_dir, written
from vitalflow.sources import exports as ex
from vitalflow.sources import store
from vitalflow.sources.tables import SAMPLE_COLUMNS, SEQ_COLUMNS, SLEEP_COLUMNS, WORKOUT_COLUMNS, read_table

EXPORT_ORDER = ["exported_at", "export_id"]


def _of_exports(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Typed rows of the exports in ``files`` that a store can place in time, as arrivals before any payload."""
    seq = dict(zip(SEQ_COLUMNS, (F.lit(0).cast("long"), F.lit(0).cast("long"), F.col("pos")), strict=True))
    return rows.where("start_ts IS NOT NULL AND subject_id IS NOT NULL").join(files, "export_id").withColumns(seq)


def missing_rows(exported: DataFrame, stored: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each key that no stored row has, the row of the latest export with the greatest position.

    Null keys are equal. Stored and exported rows meet in one grouping, so copies combine before the shuffle.
    """
    rest = [c for c in columns if c not in keys]
    candidates = exported.select(
        *keys, F.struct(*rest).alias("row"), F.struct(*EXPORT_ORDER, "pos").alias("order"), F.lit(False).alias("stored")
    )
    held = stored.select(*keys, F.lit(True).alias("stored"))
    return (
        candidates.unionByName(held, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max_by("row", "order").alias("row"), F.bool_or("stored").alias("stored"))
        .where("NOT stored")
        .select(*keys, "row.*")
        .select(*columns)
    )


def missing_nights(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Cleaned sleep of nights without stored sleep, each night from the latest export that has any for it."""
    # The export is part of the subject here, so that cleaning keeps a person's exports apart.
    whose = F.struct("subject_id", F.struct(*EXPORT_ORDER).alias("export"))
    cleaned = clean_sleep(exported.withColumn("subject_id", whose).select(*SLEEP_COLUMNS)).withColumns(
        {"export": F.col("subject_id.export"), "subject_id": F.col("subject_id.subject_id"), "night": sleep_night("start_ts")}
    )
    nights = stored.select("subject_id", sleep_night("start_ts").alias("night")).distinct()
    latest = F.max("export").over(Window.partitionBy("subject_id", "night"))
    return (
        cleaned.join(nights, ["subject_id", "night"], "left_anti")
        .withColumn("latest", latest)
        .where("export = latest")
        .withColumns({"metric": F.lit(catalog.SLEEP), "value": F.lit(None).cast("double")})
        .select(*SAMPLE_COLUMNS)
    )


def backfill_report(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Per subject and metric: rows held before and added, days that had none, and the added dates' range.

    Both inputs have ``subject_id, metric, date``.
    """
    days = (
        stored.withColumn("new", F.lit(0))
        .unionByName(added.withColumn("new", F.lit(1)))
        .groupBy("subject_id", "metric", "date")
        .agg(F.sum("new").alias("added"), F.count("*").alias("rows"))
    )
    date_added = F.when(F.col("added") > 0, F.col("date"))
    return days.groupBy("subject_id", "metric").agg(
        F.sum(F.col("rows") - F.col("added")).alias("rows_before"),
        F.sum("added").alias("rows_added"),
        F.count_if(F.col("added") == F.col("rows")).alias("days_filled"),
        F.min(date_added).alias("first_added"),
        F.max(date_added).alias("last_added"),
    )


def backfill_store(
    spark: SparkSession,
    store_root: str,
    records: DataFrame,
    workouts: DataFrame,
    export_files: DataFrame,
    current: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add to the store what complete exports hold and it lacks; return ``backfill_report``.

    A reading is lacking if the subject has none of that metric at its start time, a workout if
    there is none with its start and type, sleep if the whole night has none. Stored rows stay as
    they are, and a second run adds nothing. ``current`` is as in ``import_into_store``: tables
    that lie elsewhere, of which the store receives the changed partitions only.
    """
    buckets = store.open_store(store_root, export_files)
    old = {
        table: store.current_rows(spark, store_root, table, buckets, current) for table in (store.SAMPLES, store.WORKOUTS)
    }
    # Written first, so that Spark knows how short this list is and doesn't shuffle all records to join it.
    files = kept(complete_exports(export_files).select("export_id", "exported_at").distinct(), "complete-exports")
    # Told apart by type, before any time or number is parsed.
    sleep_type, asleep = F.col("type") == catalog.EXPORT_TYPES[catalog.SLEEP], F.col("metric") == catalog.SLEEP
    exported, slept = (_of_exports(ex.typed_samples(records.where(kind)), files) for kind in (~sleep_type, sleep_type))
    readings = missing_rows(
        exported, old[store.SAMPLES].where(~asleep), ["subject_id", "metric", "start_ts"], SAMPLE_COLUMNS
    )
    sessions = missing_rows(
        _of_exports(ex.typed_workouts(workouts), files),
        old[store.WORKOUTS],
        ["subject_id", "start_ts", "activity_type"],
        WORKOUT_COLUMNS,
    )
    lacking = {
        store.SAMPLES: readings.unionByName(missing_nights(slept, old[store.SAMPLES].where(asleep))),
        store.WORKOUTS: sessions,
    }
    added = {table: kept(rows, f"missing-{table}") for table, rows in lacking.items()}
    staged = []
    for table, rows in added.items():
        parts = kept(
            store.located(rows, table, buckets).select(*store.PARTITIONS[table]).distinct(), f"changed-{table}-partitions"
        )
        columns = store.COLUMNS[table]
        content = store.in_partitions(old[table], parts, table).select(*columns).unionByName(rows)
        staged.append(store.stage(content, table, buckets, parts))

    def dated(tables: Mapping[str, DataFrame]) -> DataFrame:
        return tables[store.SAMPLES].select("subject_id", "metric", "date").unionByName(
            tables[store.WORKOUTS].select("subject_id", F.lit(store.WORKOUTS).alias("metric"), "date")
        )

    report = written(backfill_report(dated(old), dated(added)), posixpath.join(run_dir(spark, "backfill"), "report"))
    store.publish(store_root, *staged)
    return report


def backfill_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """Fill the holes of the stored state from all complete XML exports; report what was added.

    The changed partitions go to a new store folder; the given tables stay as they are.
    """
    inputs = (read_table(spark, root, name) for name in ("health_records", "workout_elements", "export_files"))
    return backfill_store(spark, run_dir(spark, "store"), *inputs, current=stored_tables(spark, root))
