"""Data-quality audits of the store and of incoming payload rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.functions import seq_struct
from vitalflow.plans.payloads import batch_samples
from vitalflow.sources.tables import SAMPLE_COLUMNS, read_table


def data_quality(samples: DataFrame) -> DataFrame:
    """Per subject and metric: rows, repeated rows, null values, null times, shared starts.

    Three aggregation levels, each much smaller than the last: distinct rows with their
    multiplicity, then start times, then (subject, metric).
    """
    distinct_rows = samples.groupBy(*SAMPLE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_start = distinct_rows.groupBy("subject_id", "metric", "start_ts").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("value").isNull() & (F.col("metric") != catalog.SLEEP), F.col("c"))).alias("nv"),
        F.sum(F.when(F.col("end_ts").isNull(), F.col("c"))).alias("ne"),
    )
    return per_start.groupBy("subject_id", "metric").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("k")).alias("repeated"),
        F.coalesce(F.sum("nv"), F.lit(0)).cast("long").alias("null_value"),
        F.coalesce(F.sum(F.when(F.col("start_ts").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_start"),
        F.coalesce(F.sum("ne"), F.lit(0)).cast("long").alias("null_end"),
        F.count(F.when(F.col("start_ts").isNotNull() & (F.col("k") > 1), F.lit(1))).alias("shared_starts"),
    )


def subject_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per subject and metric: counts of repeated rows, null values, null times and shared starts."""
    return data_quality(read_table(spark, root, "sample_store"))


def cross_source_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Readings where several sources report one metric at the same start time."""
    rows = read_table(spark, root, "sample_store").filter(
        (F.col("metric") != catalog.SLEEP) & F.col("start_ts").isNotNull()
    )
    return (
        rows.groupBy("subject_id", "metric", "start_ts")
        .agg(
            F.count_distinct("source").alias("sources"),
            F.count(F.lit(1)).alias("rows"),
            (F.max("value") - F.min("value")).alias("value_spread"),
        )
        .filter(F.col("sources") >= 2)
    )


def unit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which one subject's metric is stored in more than one unit."""
    rows = read_table(spark, root, "sample_store").filter(
        (F.col("metric") != catalog.SLEEP) & F.col("date").isNotNull()
    )
    return (
        rows.groupBy("subject_id", "metric", "date")
        .agg(F.array_sort(F.collect_set("unit")).alias("u"), F.count(F.lit(1)).alias("rows"))
        .filter(F.size("u") >= 2)
        .select("subject_id", "metric", "date", F.array_join("u", ",").alias("units"), "rows")
    )


def late_samples(samples: DataFrame, batch: DataFrame) -> DataFrame:
    """Incoming samples dated before the subject's latest stored date of that metric."""
    last = (
        samples.filter(F.col("date").isNotNull())
        .groupBy("subject_id", "metric")
        .agg(F.max("date").alias("last_stored"))
    )
    return (
        batch.join(last, ["subject_id", "metric"])
        .filter(F.col("date") < F.col("last_stored"))
        .select(
            "subject_id", "seq_batch", "seq_entry", "seq_pos", "metric", "date", "last_stored",
            F.datediff("last_stored", "date").cast("int").alias("lag_days"),
        )
    )


def late_payload_samples(spark: SparkSession, root: str) -> DataFrame:
    """Payload samples that arrive for dates older than the latest stored date of their metric."""
    return late_samples(read_table(spark, root, "sample_store"), batch_samples(spark, root))


def overwrites(samples: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored samples an incoming sample would replace with a different value.

    Per (subject, metric, start) present on both sides, the winner is the latest arrival
    over both; a row is reported when the winner is incoming and its value differs
    (null-safe) from at least one stored value. Stored rows that no incoming row meets are
    dropped before the grouping.
    """
    keys = ["subject_id", "metric", "start_ts"]
    stored = samples.select(*keys, "value", *["seq_batch", "seq_entry", "seq_pos"]).withColumn("_in", F.lit(False))
    incoming = batch.select(*keys, "value", "seq_batch", "seq_entry", "seq_pos").withColumn("_in", F.lit(True))
    stored = stored.join(incoming.select(keys).distinct(), keys, "left_semi")
    is_stored = ~F.col("_in")
    agg = (
        stored.unionByName(incoming)
        .groupBy(*keys)
        .agg(
            F.max_by(F.struct("_in", "value"), seq_struct()).alias("w"),
            F.count(F.when(is_stored, F.lit(1))).alias("stored_rows"),
            F.count(F.when(is_stored & F.col("value").isNull(), F.lit(1))).alias("_nulls"),
            F.min(F.when(is_stored, F.col("value"))).alias("old_min"),
            F.max(F.when(is_stored, F.col("value"))).alias("old_max"),
        )
    )
    new = F.col("w.value")
    differs = F.when(new.isNull(), F.col("old_min").isNotNull()).otherwise(
        (F.col("_nulls") > 0) | (F.col("old_min") != new) | (F.col("old_max") != new)
    )
    return agg.filter((F.col("stored_rows") > 0) & F.col("w._in") & differs).select(
        *keys, "stored_rows", "old_min", "old_max", new.alias("new_value")
    )


def upsert_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Audit of stored samples that payload samples would replace with a different value."""
    return overwrites(read_table(spark, root, "sample_store"), batch_samples(spark, root))


CROSS_SOURCE_DUPLICATES_SQL = """
SELECT subject_id, metric, start_ts, count(DISTINCT source)::BIGINT AS sources, count(*)::BIGINT AS rows,
       max(value) - min(value) AS value_spread
FROM sample_store WHERE metric <> 'sleep' AND start_ts IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT source) >= 2
"""
UNIT_CONFLICTS_SQL = """
SELECT subject_id, metric, date, array_to_string(list_sort(list_distinct(list(unit))), ',') AS units,
       count(*)::BIGINT AS rows
FROM sample_store WHERE metric <> 'sleep' AND date IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT unit) >= 2
"""
SUBJECT_DATA_QUALITY_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM sample_store GROUP BY ALL),
s AS (SELECT subject_id, metric, start_ts, count(*) AS k, sum(c) AS rows,
             sum(c) FILTER (WHERE value IS NULL AND metric <> 'sleep') AS nv,
             sum(c) FILTER (WHERE end_ts IS NULL) AS ne
      FROM d GROUP BY subject_id, metric, start_ts)
SELECT subject_id, metric, sum(rows)::BIGINT AS rows, (sum(rows) - sum(k))::BIGINT AS repeated,
       coalesce(sum(nv), 0)::BIGINT AS null_value,
       coalesce(sum(rows) FILTER (WHERE start_ts IS NULL), 0)::BIGINT AS null_start,
       coalesce(sum(ne), 0)::BIGINT AS null_end,
       count(*) FILTER (WHERE start_ts IS NOT NULL AND k > 1)::BIGINT AS shared_starts
FROM s GROUP BY ALL
"""
