"""A person's usual figures beside those of their peers, and sleep beside the day that follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.functions import exact_avg
from vitalflow.operators.sleep import sleep_rows, time_asleep
from vitalflow.plans.devices import READINGS_SQL, one_device_days
from vitalflow.plans.exports import PROFILE_SUMMARY_SQL, profile_summaries
from vitalflow.plans.sleep import SLEEP_TIME_COVERED_SQL
from vitalflow.plans.trends import DAILY_BASELINE_SQL, baselines
from vitalflow.sources.tables import read_table

COUNTED, MEASURED = ("steps", "active_energy"), ("heart_rate", "resting_hr")
# Two figures that are no further apart count as equal.
SAME = 1e-9


def day_figures(samples: DataFrame) -> DataFrame:
    """One value per subject, metric and day: totals of one device at a time, and mean heart rates."""
    totals = one_device_days(samples, COUNTED).select("subject_id", "metric", "date", F.col("total").alias("value"))
    return totals.unionByName(baselines(samples, MEASURED).select("subject_id", "metric", "date", "value"))


def nights_asleep(samples: DataFrame) -> DataFrame:
    """Hours asleep per subject and night, overlaps counted once."""
    return time_asleep(sleep_rows(samples)).select("subject_id", "night", "covered_h")


def among_peers(samples: DataFrame, people: DataFrame) -> DataFrame:
    """Each subject's mean figures against people of the same sex and birth decade.

    ``people`` has ``subject_id, date_of_birth, sex``. ``lower`` counts the group's members with a
    lower value. Without a known sex or decade there is no group. A window orders one value
    per person, never readings.
    """
    usual = day_figures(samples).groupBy("subject_id", "metric").agg(exact_avg("value").alias("value"))
    asleep = nights_asleep(samples).groupBy("subject_id").agg(exact_avg("covered_h").alias("value"))
    born = F.when(F.col("date_of_birth").rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_date("date_of_birth", "yyyy-MM-dd"))
    known = people.select(
        "subject_id",
        F.when(~F.col("sex").isin("?", "NotSet"), F.col("sex")).alias("sex"),
        (F.floor(F.year(born) / 10) * 10).cast("int").alias("birth_decade"),
    )
    group = ["sex", "birth_decade", "metric"]
    figures = usual.unionByName(asleep.withColumn("metric", F.lit(catalog.SLEEP))).join(known, "subject_id", "left")
    sizes = figures.dropna(subset=group).groupBy(*group).agg(
        F.count("*").alias("group_size"), F.percentile("value", F.lit(0.5)).alias("group_median")
    )
    place = F.rank().over(Window.partitionBy(*group).orderBy("value"))
    return (
        figures.withColumn("lower", (place - 1).cast("long"))
        .join(sizes, group, "left")
        .withColumn("lower", F.when(F.col("group_size").isNotNull(), F.col("lower")))
        .select("subject_id", "metric", "sex", "birth_decade", "value", "group_size", "lower", "group_median")
    )


def sleep_and_next_day(samples: DataFrame) -> DataFrame:
    """How a subject's hours asleep go together with the next day's figures.

    Correlation and slope need three nights, and hours and figures that differ.
    """
    nights = nights_asleep(samples).select("subject_id", F.date_add("night", 1).alias("date"), "covered_h")
    hours, value = F.col("covered_h"), F.col("value")
    # Unlike corr, which divides in every group, this doesn't fail where all hours or figures are equal.
    spread = F.stddev_pop(hours) * F.stddev_pop(value)
    tells = (F.count("*") >= 3) & (F.max(hours) - F.min(hours) > SAME) & (F.max(value) - F.min(value) > SAME)
    return (
        day_figures(samples)
        .join(nights, ["subject_id", "date"])
        .groupBy("subject_id", "metric")
        .agg(
            F.count("*").alias("nights"),
            exact_avg(hours).alias("mean_sleep_h"),
            exact_avg(value).alias("mean_value"),
            F.when(tells, F.covar_pop(hours, value) / spread).alias("correlation"),
            F.when(tells, F.regr_slope(value, hours)).alias("slope"),
        )
    )


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Usual steps, energy, heart rates and sleep of each subject among people of their sex and age."""
    people = profile_summaries(read_table(spark, root, "profile_elements"), read_table(spark, root, "export_files"))
    return among_peers(read_table(spark, root, "sample_store"), people)


def sleep_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Sleep against the next day's steps, energy and heart rates, per subject."""
    return sleep_and_next_day(read_table(spark, root, "sample_store"))


FIGURES_SQL = f"""
WITH {READINGS_SQL},
nights AS ({SLEEP_TIME_COVERED_SQL}),
figures AS (
  SELECT subject_id, metric, date, total AS value FROM days WHERE metric IN ('steps', 'active_energy')
  UNION ALL SELECT subject_id, metric, date, value FROM ({DAILY_BASELINE_SQL}) WHERE metric IN ('heart_rate', 'resting_hr'))
"""
PEER_COMPARISON_SQL = f"""
{FIGURES_SQL},
u AS (SELECT subject_id, metric, avg(value) AS value FROM figures GROUP BY ALL
      UNION ALL SELECT subject_id, 'sleep', avg(covered_h) FROM nights GROUP BY ALL),
p AS (SELECT subject_id, CASE WHEN sex NOT IN ('?', 'NotSet') THEN sex END AS sex,
             year(TRY_CAST(CASE WHEN regexp_full_match(date_of_birth, '\\d{{4}}-\\d\\d-\\d\\d') THEN date_of_birth END AS DATE))
             // 10 * 10 AS birth_decade FROM ({PROFILE_SUMMARY_SQL})),
f AS (SELECT u.*, sex, birth_decade FROM u LEFT JOIN p USING (subject_id))
SELECT subject_id, metric, sex, birth_decade, value,
       CASE WHEN k THEN count(*) OVER g END AS group_size,
       CASE WHEN k THEN rank() OVER (g ORDER BY value) - 1 END AS lower,
       CASE WHEN k THEN median(value) OVER g END AS group_median
FROM (SELECT *, sex IS NOT NULL AND birth_decade IS NOT NULL AS k FROM f) WINDOW g AS (PARTITION BY sex, birth_decade, metric)
"""
SLEEP_NEXT_DAY_SQL = f"""
{FIGURES_SQL},
p AS (SELECT f.subject_id, metric, covered_h AS h, value AS v FROM figures f JOIN nights n
      ON f.subject_id = n.subject_id AND f.date = n.night + 1)
SELECT subject_id, metric, count(*) AS nights, avg(h) AS mean_sleep_h, avg(v) AS mean_value,
       CASE WHEN t THEN corr(h, v) END AS correlation, CASE WHEN t THEN regr_slope(v, h) END AS slope
FROM (SELECT *, count(*) OVER w >= 3 AND max(h) OVER w - min(h) OVER w > 1e-9 AND max(v) OVER w - min(v) OVER w > 1e-9 AS t
      FROM p WINDOW w AS (PARTITION BY subject_id, metric)) GROUP BY subject_id, metric, t
"""
