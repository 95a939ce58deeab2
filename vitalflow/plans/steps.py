"""Step reports: daily totals, grand totals and weekly, monthly and yearly roll-ups.

Daily sums are taken first and rolled up unrounded; each level rounds only its own
output, and an average over periods is the unweighted mean of the periods' rounded
averages, as the reports have always presented it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions import exact_avg, exact_sum, period_key, report_round
from vitalflow.operators.aggregates import daily_sums
from vitalflow.operators.filters import filter_dates, select_metrics
from vitalflow.sources.tables import read_table


def step_days(samples: DataFrame, start=None, end=None) -> DataFrame:
    """Unrounded daily step sums per subject (days of only nulls sum to 0)."""
    steps = filter_dates(select_metrics(samples, "steps"), start, end)
    return daily_sums(steps).drop("metric")


def steps_by_period(days: DataFrame, granularity: str) -> DataFrame:
    return (
        days.withColumn("period", period_key("date", granularity))
        .groupBy("subject_id", "period")
        .agg(
            report_round(exact_sum("day_sum"), 0).cast("long").alias("total"),
            report_round(exact_avg("day_sum"), 0).cast("long").alias("avg_daily"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def steps_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily step totals per subject, rounded half to even to whole steps."""
    days = step_days(read_table(spark, root, "sample_store"))
    return days.select("subject_id", "date", report_round("day_sum", 0).cast("long").alias("steps"))


def steps_totals(spark: SparkSession, root: str) -> DataFrame:
    """Grand total (truncated) and average daily steps per subject."""
    steps = filter_dates(select_metrics(read_table(spark, root, "sample_store"), "steps"))
    days = daily_sums(steps)
    return days.groupBy("subject_id").agg(
        exact_sum("day_sum").cast("long").alias("total"),
        report_round(exact_avg("day_sum"), 0).cast("long").alias("avg_daily"),
    )


def steps_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Steps per subject and ISO week: total, average daily steps, days with data."""
    return steps_by_period(step_days(read_table(spark, root, "sample_store")), "weekly")


def steps_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Steps per subject and month: total, average daily steps, days with data."""
    return steps_by_period(step_days(read_table(spark, root, "sample_store")), "monthly")


def steps_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Steps per subject and year: total, average daily steps, days with data."""
    return steps_by_period(step_days(read_table(spark, root, "sample_store")), "yearly")


def steps_weekly_average(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, the unweighted mean over ISO weeks of each week's rounded daily average."""
    weeks = steps_by_period(step_days(read_table(spark, root, "sample_store")), "weekly")
    return weeks.groupBy("subject_id").agg(report_round(exact_avg("avg_daily"), 0).cast("long").alias("avg_daily"))


def steps_monthly_average(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, the unweighted mean over months of each month's rounded daily average."""
    months = steps_by_period(step_days(read_table(spark, root, "sample_store")), "monthly")
    return months.groupBy("subject_id").agg(report_round(exact_avg("avg_daily"), 0).cast("long").alias("avg_daily"))


# Reference SQL (DuckDB, tables registered as views) for the step reports.
_STEP_DAYS_SQL = """
  SELECT subject_id, date, coalesce(sum(value::DECIMAL(38,10)), 0)::DOUBLE AS day_sum
  FROM sample_store WHERE metric = 'steps' AND date IS NOT NULL GROUP BY ALL
"""
STEPS_DAILY_SQL = f"""
WITH d AS ({_STEP_DAYS_SQL})
SELECT subject_id, date, round_even(day_sum, 0)::BIGINT AS steps FROM d
"""
STEPS_TOTALS_SQL = f"""
WITH d AS ({_STEP_DAYS_SQL})
SELECT subject_id, trunc(sum(day_sum::DECIMAL(38,10)))::BIGINT AS total,
       round_even((sum(day_sum::DECIMAL(38,10))::DOUBLE / count(day_sum))::DOUBLE, 0)::BIGINT AS avg_daily
FROM d GROUP BY ALL
"""


def _steps_period_sql(fmt: str) -> str:
    return f"""
WITH d AS ({_STEP_DAYS_SQL})
SELECT subject_id, strftime(date, '{fmt}') AS period,
       round_even(sum(day_sum::DECIMAL(38,10))::DOUBLE, 0)::BIGINT AS total,
       round_even((sum(day_sum::DECIMAL(38,10))::DOUBLE / count(day_sum))::DOUBLE, 0)::BIGINT AS avg_daily,
       count(*)::BIGINT AS days
FROM d GROUP BY ALL
"""


STEPS_WEEKLY_SQL = _steps_period_sql("%G-W%V")
STEPS_MONTHLY_SQL = _steps_period_sql("%Y-%m")
STEPS_YEARLY_SQL = _steps_period_sql("%Y")
STEPS_MONTHLY_AVERAGE_SQL = f"""
WITH w AS ({STEPS_MONTHLY_SQL})
SELECT subject_id, round_even((sum(avg_daily::DECIMAL(38,10))::DOUBLE / count(avg_daily))::DOUBLE, 0)::BIGINT AS avg_daily FROM w GROUP BY ALL
"""
STEPS_WEEKLY_AVERAGE_SQL = f"""
WITH w AS ({STEPS_WEEKLY_SQL})
SELECT subject_id, round_even((sum(avg_daily::DECIMAL(38,10))::DOUBLE / count(avg_daily))::DOUBLE, 0)::BIGINT AS avg_daily FROM w GROUP BY ALL
"""
