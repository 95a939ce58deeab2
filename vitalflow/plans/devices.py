"""Activity and energy without counting twice what several devices recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.functions import exact_avg, exact_sum, period_key, utc_date
from vitalflow.operators.filters import select_metrics
from vitalflow.sources.tables import read_table

DISTANCES = ("distance_walk", "distance_cycling")
BURNED = ("active_energy", "basal_energy")
ACTIVITY = ("steps", "flights_climbed", *DISTANCES, *BURNED)
INTAKE, MASS = "dietary_energy", "body_mass"
KM_PER_MILE, KJ_PER_KCAL, KG_PER_POUND = 1.609344, 4.184, 0.45359237
READING = ["subject_id", "metric", "source", "start_ts", "end_ts", "value", "unit"]


def in_one_unit() -> Column:
    """A reading's value in km, kcal or kg; readings in any other unit, or none, stay as they are."""

    def given(metrics: tuple[str, ...], unit: str) -> Column:
        return F.col("metric").isin(*metrics) & (F.col("unit") == unit)

    return (
        F.when(given(DISTANCES, "mi"), F.col("value") * KM_PER_MILE)
        .when(given((*BURNED, INTAKE), "kJ"), F.col("value") / KJ_PER_KCAL)
        .when(given((MASS,), "lb"), F.col("value") * KG_PER_POUND)
        .otherwise(F.col("value"))
    )


def distinct_readings(samples: DataFrame, *metrics: str) -> DataFrame:
    """Readings with a start and a value, each once however often it is stored, in one unit per metric."""
    rows = select_metrics(samples, *metrics).where("start_ts IS NOT NULL AND value IS NOT NULL")
    return rows.select(*READING).distinct().withColumns({"value": in_one_unit(), "date": utc_date("start_ts")})


def one_device_days(samples: DataFrame, metrics: tuple[str, ...] = ACTIVITY) -> DataFrame:
    """Daily totals with each hour taken from the one device that recorded most in it.

    A reading belongs to the hour in which it starts. ``all_devices`` adds up all devices
    instead, and ``devices`` counts those of the day; readings without a source count as one.
    Devices are combined per hour before the day is, so a day's readings never meet in one task.
    """
    day = ["subject_id", "metric", "date"]
    hours = (
        distinct_readings(samples, *metrics)
        .groupBy(*day, F.hour("start_ts").alias("hour"), "source")
        .agg(exact_sum("value").alias("value"))
        .groupBy(*day, "hour")
        .agg(F.max("value").alias("most"), exact_sum("value").alias("all"), F.collect_set(F.struct("source")).alias("sources"))
    )
    return hours.groupBy(*day).agg(
        exact_sum("most").alias("total"),
        exact_sum("all").alias("all_devices"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sources")))).cast("long").alias("devices"),
    )


def energy_balance(samples: DataFrame) -> DataFrame:
    """Food energy against energy burned, per subject and ISO week, beside the body mass.

    Days count where they have food, or both kinds of burned energy. ``prev_mass_kg`` is the
    latest earlier week's that has any. What has no data is null.
    """
    week = ["subject_id", "period"]
    burned = (
        one_device_days(samples, BURNED)
        .groupBy("subject_id", "date")
        .agg(exact_sum("total").alias("value"), F.count("*").alias("kinds"))
        .where(F.col("kinds") == len(BURNED))
        .select("subject_id", "date", F.lit("burned_kcal").alias("figure"), "value")
    )
    readings = distinct_readings(samples, INTAKE, MASS)
    eaten = readings.where(F.col("metric") == INTAKE).groupBy("subject_id", "date").agg(exact_sum("value").alias("value"))
    weighed = readings.where(F.col("metric") == MASS).select("subject_id", "date", F.lit("mass_kg").alias("figure"), "value")
    figures = burned.unionByName(eaten.withColumn("figure", F.lit("intake_kcal"))).unionByName(weighed)
    before = Window.partitionBy("subject_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    names = ("intake_kcal", "burned_kcal", "mass_kg")
    return (
        figures.groupBy("subject_id", period_key("date", "weekly").alias("period"))
        .agg(*(exact_avg(F.when(F.col("figure") == name, F.col("value"))).alias(name) for name in names))
        .select(
            *week,
            "intake_kcal",
            "burned_kcal",
            (F.col("intake_kcal") - F.col("burned_kcal")).alias("balance_kcal"),
            "mass_kg",
            F.last("mass_kg", ignorenulls=True).over(before).alias("prev_mass_kg"),
        )
    )


def activity_daily_one_device(spark: SparkSession, root: str) -> DataFrame:
    """Steps, flights, distances and energy per day, each hour from one device."""
    return one_device_days(read_table(spark, root, "sample_store"))


def energy_balance_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Energy eaten and burned per week, with the body mass."""
    return energy_balance(read_table(spark, root, "sample_store"))


READINGS_SQL = """
readings AS (
  SELECT DISTINCT subject_id, metric, source, start_ts, end_ts, value, unit, start_ts::date AS date,
         CASE WHEN metric LIKE 'distance%' AND unit = 'mi' THEN value * 1.609344
              WHEN metric LIKE '%energy' AND unit = 'kJ' THEN value / 4.184
              WHEN metric = 'body_mass' AND unit = 'lb' THEN value * 0.45359237 ELSE value END AS amount
  FROM sample_store WHERE start_ts IS NOT NULL AND value IS NOT NULL),
hours AS (
  SELECT subject_id, metric, date, date_trunc('hour', start_ts) AS h, source, sum(amount) AS s FROM readings
  WHERE metric IN ('steps', 'flights_climbed', 'distance_walk', 'distance_cycling', 'active_energy', 'basal_energy')
  GROUP BY ALL),
days AS (
  SELECT subject_id, metric, date, sum(m) AS total FROM (
    SELECT subject_id, metric, date, h, max(s) AS m FROM hours GROUP BY ALL) GROUP BY ALL)
"""
ACTIVITY_DAILY_ONE_DEVICE_SQL = f"""
WITH {READINGS_SQL}
SELECT subject_id, metric, date, total, all_devices, devices FROM days JOIN (
  SELECT subject_id, metric, date, sum(s) AS all_devices,
         count(DISTINCT source) + max(CASE WHEN source IS NULL THEN 1 ELSE 0 END) AS devices
  FROM hours GROUP BY ALL) USING (subject_id, metric, date)
"""
ENERGY_BALANCE_WEEKLY_SQL = f"""
WITH {READINGS_SQL},
f AS (
  SELECT subject_id, date, 'i' AS k, sum(amount) AS v FROM readings WHERE metric = 'dietary_energy' GROUP BY ALL
  UNION ALL SELECT subject_id, date, 'b', sum(total) FROM days WHERE metric LIKE '%energy' GROUP BY ALL HAVING count(*) = 2
  UNION ALL SELECT subject_id, date, 'm', amount FROM readings WHERE metric = 'body_mass'),
w AS (
  SELECT subject_id, strftime(date, '%G-W%V') AS period, avg(v) FILTER (k = 'i') AS intake_kcal,
         avg(v) FILTER (k = 'b') AS burned_kcal, avg(v) FILTER (k = 'm') AS mass_kg
  FROM f GROUP BY ALL)
SELECT subject_id, period, intake_kcal, burned_kcal, intake_kcal - burned_kcal AS balance_kcal, mass_kg,
       last_value(mass_kg IGNORE NULLS) OVER (
         PARTITION BY subject_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_mass_kg
FROM w
"""
