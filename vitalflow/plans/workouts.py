"""Workout reports: totals for an activity pattern, counts per type, and the session list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.functions import exact_avg, exact_sum, report_round
from vitalflow.operators.filters import filter_activity, filter_dates, select_metrics
from vitalflow.sources.tables import SEQ_COLUMNS, read_table


def workout_totals_for(workouts: DataFrame, pattern: str | None = None, start=None, end=None) -> DataFrame:
    """Number, total hours and total energy of matching workouts per subject.

    Without a range every row counts, undated ones included.
    """
    rows = filter_activity(workouts, pattern)
    if start is not None or end is not None:
        rows = filter_dates(rows, start, end)
    return rows.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("workouts"),
        report_round(exact_sum("duration_min") / F.lit(60.0), 1).alias("total_hours"),
        report_round(exact_sum("energy_kcal"), 0).alias("total_kcal"),
    )


def workout_list_for(
    workouts: DataFrame, limit: int = 50, pattern: str | None = None, start=None, end=None
) -> DataFrame:
    """Each subject's first ``limit`` workouts in time order (undated last, then arrival).

    Without a range undated workouts count too.

    The ``row_number() <= limit`` filter lets Spark keep only the top rows of each
    subject in every partition before the shuffle, so a subject with a huge history
    never sorts it in one task.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    w = Window.partitionBy("subject_id").orderBy(
        F.col("start_ts").asc_nulls_last(), "seq_batch", "seq_entry", "seq_pos"
    )
    rows = filter_activity(workouts, pattern)
    if start is not None or end is not None:
        rows = filter_dates(rows, start, end)
    return (
        rows
        .withColumn("n", F.row_number().over(w))
        .filter(F.col("n") <= limit)
        .select(
            "subject_id",
            F.col("n").cast("int").alias("n"),
            "date",
            F.col("activity_type").alias("type"),
            F.col("duration_min").alias("mins"),
            F.col("distance").alias("dist"),
            F.col("distance_unit").alias("dist_unit"),
            F.col("energy_kcal").alias("kcal"),
            "avg_hr",
            "max_hr",
            "source",
        )
    )


def workout_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per subject: number, hours and energy of workouts whose type matches 'run'."""
    return workout_totals_for(read_table(spark, root, "workout_store"), "run")


def workout_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of workouts per subject and exact activity type."""
    rows = read_table(spark, root, "workout_store").filter(F.col("activity_type").isNotNull())
    return rows.groupBy("subject_id", "activity_type").agg(F.count(F.lit(1)).alias("workouts"))


def workout_list(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's first 50 workouts in time order."""
    return workout_list_for(read_table(spark, root, "workout_store"), 50)


def workout_list_running(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's first 50 workouts whose type matches 'run', in time order."""
    return workout_list_for(read_table(spark, root, "workout_store"), 50, "run")


def workout_totals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per subject and exact activity type: number, total hours and total energy of workouts."""
    rows = read_table(spark, root, "workout_store").filter(F.col("activity_type").isNotNull())
    return rows.groupBy("subject_id", "activity_type").agg(
        F.count(F.lit(1)).alias("workouts"),
        report_round(exact_sum("duration_min") / F.lit(60.0), 1).alias("total_hours"),
        report_round(exact_sum("energy_kcal"), 0).alias("total_kcal"),
    )


def readings_during(workouts: DataFrame, samples: DataFrame) -> DataFrame:
    """Each workout with the heart rate, steps and energy measured between its start and end.

    Workouts and readings meet by subject and day, so a subject with very many readings is
    spread over the days; a workout is looked up on every day it touches, within the days on
    which its subject has readings at all. Workouts of the same times share one lookup.
    """
    readings = (
        select_metrics(samples, "heart_rate", "steps", "active_energy")
        .where("start_ts IS NOT NULL AND value IS NOT NULL")
        .select("subject_id", "metric", "value", F.col("start_ts").alias("at"), F.to_date("start_ts").alias("day"))
    )
    known = readings.groupBy("subject_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    times = ["subject_id", "start_ts", "end_ts"]
    first = F.greatest(F.to_date("start_ts"), "first_day")
    last = F.least(F.to_date("end_ts"), "last_day")
    spans = workouts.where("start_ts <= end_ts").select(times).distinct().join(known, "subject_id")
    during = (
        spans.where(first <= last)
        .select(*times, F.explode(F.sequence(first, last)).alias("day"))
        .join(readings, ["subject_id", "day"])
        .where("at BETWEEN start_ts AND end_ts")
    )

    def of(metric: str) -> Column:
        return F.when(F.col("metric") == metric, F.col("value"))

    def total(metric: str) -> Column:
        return F.when(F.count(of(metric)) > 0, exact_sum(of(metric)))

    measured = during.groupBy(times).agg(
        F.count(of("heart_rate")).alias("hr_readings"),
        exact_avg(of("heart_rate")).alias("avg_bpm"),
        F.max(of("heart_rate")).alias("max_bpm"),
        total("steps").alias("steps"),
        total("active_energy").alias("active_energy"),
    )
    return workouts.join(measured, times, "left").select(
        "subject_id",
        *SEQ_COLUMNS,
        "activity_type",
        F.coalesce("hr_readings", F.lit(0)).alias("hr_readings"),
        "avg_bpm",
        "max_bpm",
        "steps",
        "active_energy",
        F.col("avg_hr").alias("stored_avg_hr"),
    )


def workout_readings(spark: SparkSession, root: str) -> DataFrame:
    """Heart rate, steps and energy measured during every stored workout."""
    return readings_during(read_table(spark, root, "workout_store"), read_table(spark, root, "sample_store"))


WORKOUT_READINGS_SQL = """
WITH w AS (SELECT row_number() OVER () AS id, * FROM workout_store),
m AS (
  SELECT w.id, count(*) FILTER (metric = 'heart_rate')::BIGINT AS n, avg(value) FILTER (metric = 'heart_rate') AS mean,
         max(value) FILTER (metric = 'heart_rate') AS most, sum(value) FILTER (metric = 'steps') AS steps,
         sum(value) FILTER (metric = 'active_energy') AS energy
  FROM w JOIN sample_store s ON s.subject_id = w.subject_id AND s.start_ts BETWEEN w.start_ts AND w.end_ts
  WHERE value IS NOT NULL GROUP BY ALL)
SELECT subject_id, seq_batch, seq_entry, seq_pos, activity_type, coalesce(n, 0) AS hr_readings, mean AS avg_bpm,
       most AS max_bpm, steps, energy AS active_energy, avg_hr AS stored_avg_hr
FROM w LEFT JOIN m USING (id)
"""
WORKOUT_TOTALS_SQL = """
SELECT subject_id, count(*)::BIGINT AS workouts,
       round_even(coalesce(sum(duration_min::DECIMAL(38,10)), 0)::DOUBLE / 60 * 10, 0) / 10 AS total_hours,
       round_even(coalesce(sum(energy_kcal::DECIMAL(38,10)), 0)::DOUBLE, 0) AS total_kcal
FROM workout_store WHERE regexp_matches(activity_type, 'run', 'i') GROUP BY ALL
"""
WORKOUT_TYPE_COUNTS_SQL = """
SELECT subject_id, activity_type, count(*)::BIGINT AS workouts
FROM workout_store WHERE activity_type IS NOT NULL GROUP BY ALL
"""
WORKOUT_LIST_SQL = """
SELECT subject_id, n::INTEGER AS n, date, type, mins, dist, dist_unit, kcal, avg_hr, max_hr, source FROM (
  SELECT subject_id, row_number() OVER (PARTITION BY subject_id
           ORDER BY start_ts ASC NULLS LAST, seq_batch, seq_entry, seq_pos) AS n,
         date, activity_type AS type, duration_min AS mins, distance AS dist, distance_unit AS dist_unit,
         energy_kcal AS kcal, avg_hr, max_hr, source
  FROM workout_store)
WHERE n <= 50
"""
WORKOUT_LIST_RUNNING_SQL = WORKOUT_LIST_SQL.replace(
    "FROM workout_store)", "FROM workout_store WHERE regexp_matches(activity_type, 'run', 'i'))"
)
WORKOUT_TOTALS_BY_TYPE_SQL = """
SELECT subject_id, activity_type, count(*)::BIGINT AS workouts,
       round_even(coalesce(sum(duration_min::DECIMAL(38,10)), 0)::DOUBLE / 60 * 10, 0) / 10 AS total_hours,
       round_even(coalesce(sum(energy_kcal::DECIMAL(38,10)), 0)::DOUBLE, 0) AS total_kcal
FROM workout_store WHERE activity_type IS NOT NULL GROUP BY ALL
"""
