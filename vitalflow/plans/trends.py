"""Reports over time: a day against the weeks before it, one period against another, and gaps in the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.functions import exact_avg, exact_sum, sleep_night
from vitalflow.operators.filters import DateBound, in_dates, select_metrics, stage_label
from vitalflow.sources.tables import read_table

WORKOUTS = "workouts"
# What a day's readings of a metric amount to: their sum or their mean.
SUMMED = ("steps", *catalog.ACTIVITY_METRICS, *catalog.NUTRITION_UNITS)
AVERAGED = ("heart_rate", "resting_hr", *catalog.BODY_METRICS)


def _figure(value: Column) -> Column:
    return F.when(F.col("metric").isin(*SUMMED), exact_sum(value)).otherwise(exact_avg(value))


def baselines(samples: DataFrame, metrics: tuple[str, ...], days: int = 28) -> DataFrame:
    """Each day's figure of the metrics beside those of the subject's preceding ``days`` calendar days.

    Days without readings are missing from the baseline, not zero. The window orders one
    subject's days of one metric, never single readings.
    """
    figures = (
        select_metrics(samples, *metrics)
        .where("date IS NOT NULL AND value IS NOT NULL")
        .groupBy("subject_id", "metric", "date")
        .agg(_figure(F.col("value")).alias("value"))
    )
    before = (
        Window.partitionBy("subject_id", "metric").orderBy(F.unix_date("date").cast("long")).rangeBetween(-days, -1)
    )
    return figures.select(
        "subject_id",
        "metric",
        "date",
        "value",
        F.count("value").over(before).alias("base_days"),
        F.avg("value").over(before).alias("base_mean"),
        F.min("value").over(before).alias("base_low"),
        F.max("value").over(before).alias("base_high"),
    )


def daily_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Steps, active energy and heart rates of every day against the 28 days before it."""
    return baselines(
        read_table(spark, root, "sample_store"), ("steps", "active_energy", "heart_rate", "resting_hr")
    )


def compare_periods(
    samples: DataFrame,
    workouts: DataFrame,
    earlier: tuple[DateBound, DateBound],
    later: tuple[DateBound, DateBound],
) -> DataFrame:
    """Every report's headline figure of two date ranges, side by side per subject.

    Quantities are the mean of daily sums or daily means, sleep is the mean of nightly hours
    asleep, workouts are counted and their hours summed. A range without rows gives null.
    Ranges may overlap; a row then counts in both.
    """
    ranges = {"earlier": earlier, "later": later}

    def in_ranges(rows: DataFrame) -> DataFrame:
        names = F.array(*(F.when(in_dates(*bounds), F.lit(name)) for name, bounds in ranges.items()))
        return rows.withColumn("range", F.explode(F.array_compact(names)))

    is_sleep = F.col("metric") == catalog.SLEEP
    usable = ~is_sleep | (F.col("start_ts").isNotNull() & F.col("category").isNotNull())
    asleep = F.when(stage_label().isin(*catalog.ASLEEP_LABELS), F.unix_micros("end_ts") - F.unix_micros("start_ts"))
    days = (
        in_ranges(select_metrics(samples, *SUMMED, *AVERAGED, catalog.SLEEP).where(usable))
        .withColumn("day", F.when(is_sleep, sleep_night("start_ts")).otherwise(F.col("date")))
        .groupBy("subject_id", "metric", "range", "day")
        .agg(_figure(F.col("value")).alias("figure"), F.sum(asleep.cast("double")).alias("asleep"))
        .withColumn("figure", F.when(is_sleep, F.coalesce("asleep", F.lit(0.0)) / 3.6e9).otherwise(F.col("figure")))
    )
    by_metric = days.groupBy(
        "subject_id", F.when(is_sleep, "total_sleep_h").otherwise(F.col("metric")).alias("figure_name")
    ).agg(*(exact_avg(F.when(F.col("range") == name, F.col("figure"))).alias(name) for name in ranges))
    sessions = in_ranges(workouts).groupBy("subject_id").agg(
        *(F.count(F.when(F.col("range") == name, 1)).alias(f"n_{name}") for name in ranges),
        *(exact_sum(F.when(F.col("range") == name, F.col("duration_min"))).alias(f"min_{name}") for name in ranges),
    )

    def session_figure(name: str, value: str) -> Column:
        given = [F.when(F.col(f"n_{r}") > 0, F.expr(value.format(r)).cast("double")).alias(r) for r in ranges]
        return F.struct(F.lit(name).alias("figure_name"), *given)

    by_workouts = sessions.select(
        "subject_id",
        F.inline(F.array(session_figure(WORKOUTS, "n_{}"), session_figure("workout_hours", "min_{} / 60"))),
    )
    return by_metric.unionByName(by_workouts).withColumnRenamed("figure_name", "figure")


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """All headline figures of 2025 beside those of 2024."""
    return compare_periods(
        read_table(spark, root, "sample_store"),
        read_table(spark, root, "workout_store"),
        ("2024-01-01", "2024-12-31"),
        ("2025-01-01", "2025-12-31"),
    )


def gaps(samples: DataFrame, workouts: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` days on which a subject's metric has no rows.

    A metric that stopped before the subject's latest date has a gap that is still open.
    Rows are folded to distinct days first; both windows then share one shuffle by subject.
    """
    dated = samples.select("subject_id", "metric", "date").unionByName(
        workouts.select("subject_id", F.lit(WORKOUTS).alias("metric"), "date")
    )
    series = Window.partitionBy("subject_id", "metric").orderBy("date")
    return (
        dated.where("date IS NOT NULL")
        .distinct()
        .withColumn("latest", F.max("date").over(Window.partitionBy("subject_id")))
        .withColumn("next", F.lead("date").over(series))
        .select(
            "subject_id",
            "metric",
            F.date_add("date", 1).alias("gap_start"),
            F.coalesce(F.date_sub("next", 1), "latest").alias("gap_end"),
            F.datediff(F.coalesce(F.date_sub("next", 1), "latest"), "date").alias("days"),
            F.col("next").isNull().alias("still_open"),
        )
        .where(F.col("days") >= min_days)
    )


def sync_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every week or more in which a subject's metric stopped arriving."""
    return gaps(read_table(spark, root, "sample_store"), read_table(spark, root, "workout_store"))


DAILY_BASELINE_SQL = """
WITH d AS (
  SELECT subject_id, metric, date,
         CASE WHEN metric IN ('steps', 'active_energy') THEN sum(value) ELSE avg(value) END AS value
  FROM sample_store
  WHERE metric IN ('steps', 'active_energy', 'heart_rate', 'resting_hr') AND date IS NOT NULL AND value IS NOT NULL
  GROUP BY subject_id, metric, date)
SELECT d.subject_id, d.metric, d.date, d.value, count(b.value)::BIGINT AS base_days,
       avg(b.value) AS base_mean, min(b.value) AS base_low, max(b.value) AS base_high
FROM d LEFT JOIN d b ON b.subject_id = d.subject_id AND b.metric = d.metric AND b.date BETWEEN d.date - 28 AND d.date - 1
GROUP BY d.subject_id, d.metric, d.date, d.value
"""
PERIOD_COMPARISON_SQL = """
WITH r(name, lo, hi) AS (VALUES ('earlier', DATE '2024-01-01', DATE '2024-12-31'),
                                ('later', DATE '2025-01-01', DATE '2025-12-31')),
s AS (SELECT * FROM sample_store JOIN r ON date BETWEEN lo AND hi),
d AS (
  SELECT subject_id, metric AS figure, name, date AS day, coalesce(sum(value), 0) AS v FROM s
  WHERE metric IN ('steps', 'active_energy', 'basal_energy', 'distance_walk', 'flights_climbed', 'dietary_energy',
                   'dietary_protein', 'dietary_carbs', 'dietary_fat') GROUP BY ALL
  UNION ALL
  SELECT subject_id, metric, name, date, avg(value) FROM s
  WHERE metric IN ('heart_rate', 'resting_hr', 'body_mass', 'bmi', 'body_fat', 'lean_body_mass') GROUP BY ALL
  UNION ALL
  SELECT subject_id, 'total_sleep_h', name, (start_ts - INTERVAL 12 HOURS)::DATE,
         coalesce(sum(epoch_us(end_ts) - epoch_us(start_ts)) FILTER (category IN (
           'HKCategoryValueSleepAnalysisAsleepCore', 'HKCategoryValueSleepAnalysisAsleepDeep',
           'HKCategoryValueSleepAnalysisAsleepREM', 'HKCategoryValueSleepAnalysisAsleepUnspecified')), 0) / 3.6e9
  FROM s WHERE metric = 'sleep' AND start_ts IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
w AS (SELECT * FROM workout_store JOIN r ON date BETWEEN lo AND hi)
SELECT subject_id, figure, avg(v) FILTER (name = 'earlier') AS earlier, avg(v) FILTER (name = 'later') AS later
FROM d GROUP BY ALL
UNION ALL
SELECT subject_id, 'workouts', nullif(count(*) FILTER (name = 'earlier'), 0)::DOUBLE,
       nullif(count(*) FILTER (name = 'later'), 0)::DOUBLE FROM w GROUP BY ALL
UNION ALL
SELECT subject_id, 'workout_hours',
       CASE WHEN count(*) FILTER (name = 'earlier') > 0
            THEN coalesce(sum(duration_min) FILTER (name = 'earlier'), 0) / 60 END,
       CASE WHEN count(*) FILTER (name = 'later') > 0
            THEN coalesce(sum(duration_min) FILTER (name = 'later'), 0) / 60 END
FROM w GROUP BY ALL
"""
SYNC_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT subject_id, metric, date FROM sample_store WHERE date IS NOT NULL
  UNION
  SELECT subject_id, 'workouts', date FROM workout_store WHERE date IS NOT NULL),
n AS (
  SELECT *, lead(date) OVER (PARTITION BY subject_id, metric ORDER BY date) AS next,
         max(date) OVER (PARTITION BY subject_id) AS latest FROM d)
SELECT subject_id, metric, date + 1 AS gap_start, coalesce(next - 1, latest) AS gap_end,
       (coalesce(next - 1, latest) - date)::INTEGER AS days, next IS NULL AS still_open
FROM n WHERE coalesce(next - 1, latest) - date >= 7
"""
