"""Per-metric daily reports, coverage, unit labels, and the body, activity and nutrition groups.

Units are never converted: the reports label a metric with the unit of its first stored
row, and mixed units add up as numbers, as the source data has always been reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.functions import exact_avg, exact_sum, report_round
from vitalflow.operators.aggregates import (
    AGGREGATIONS,
    SLEEP_AGGREGATIONS,
    daily_sums,
    daily_values,
    first_unit,
)
from vitalflow.operators.filters import filter_dates, select_metrics
from vitalflow.sources.tables import read_table


def _known(metric: str) -> str:
    if metric not in catalog.METRICS:
        raise ValueError(f"unknown metric {metric!r}; use one of {', '.join(catalog.METRICS)}")
    return metric


def query_metric(samples: DataFrame, metric: str, start=None, end=None, aggregation: str = "sum") -> DataFrame:
    """Daily aggregate of any catalogued metric within an inclusive date range."""
    _known(metric)
    if aggregation not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {aggregation!r}; use one of {sorted(AGGREGATIONS)}")
    if metric == catalog.SLEEP and aggregation not in SLEEP_AGGREGATIONS:
        raise ValueError(f"sleep rows hold stages; use one of {SLEEP_AGGREGATIONS}")
    rows = filter_dates(select_metrics(samples, metric), start, end)
    if metric == catalog.SLEEP:
        rows = rows.withColumn("value", F.col("category"))
    return daily_values(rows, aggregation, 2).select("subject_id", "metric", "date", "value")


def metric_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sum of every quantity metric per subject, to two places."""
    samples = read_table(spark, root, "sample_store")
    return daily_values(samples.filter(F.col("metric") != catalog.SLEEP), "sum", 2)


def metric_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean active energy per subject in the first half of 2025."""
    return query_metric(
        read_table(spark, root, "sample_store"), "active_energy", "2025-01-01", "2025-06-30", "mean"
    )


# Readings below this magnitude with at most six decimals (but for floating-point noise) are
# whole micro-units, whose sums and squares are exact. Other days' variance comes from each value's distance to the mean.
_EXACT_LIMIT = 1e9
_INT = "decimal(38,0)"


def daily_statistics(samples: DataFrame) -> DataFrame:
    """Daily count, distinct count, sum, mean, min, max, median, std and var per subject and metric.

    Two aggregation levels: first per distinct reading value with its multiplicity (so
    repeated readings, however many, are combined map-side before any shuffle), then per
    subject-metric-day over distinct values weighted by multiplicity. The median is an
    exact weighted percentile. Where all readings of a day are whole micro-units, the
    variance comes from their exact sums, so one lying on a rounding tie rounds half to even.
    """
    rows = samples.filter(F.col("date").isNotNull())
    values = rows.groupBy("subject_id", "metric", "date", "value").agg(F.count(F.lit(1)).alias("c"))
    v, c = F.col("value"), F.col("c")
    cnt = F.when(v.isNotNull(), c)
    day = Window.partitionBy("subject_id", "metric", "date")
    values = values.withColumn("_centre", F.try_divide(F.sum(v * cnt).over(day), F.sum(cnt).over(day)))
    units = v * F.lit(1e6)
    whole = (F.abs(v) < F.lit(_EXACT_LIMIT)) & (F.abs(units - F.rint(units)) < F.lit(1e-3))
    micro = F.when(whole, F.round(units).cast(_INT))
    days = values.groupBy("subject_id", "metric", "date").agg(
        F.coalesce(F.sum(cnt), F.lit(0)).cast("long").alias("n"),
        F.count(v).alias("n_distinct"),
        exact_sum(v * cnt).alias("_sum"),
        F.sum(micro * c.cast(_INT)).alias("_s1"),
        F.try_sum(micro * micro * c.cast(_INT)).alias("_s2"),
        F.sum(F.when(v.isNotNull() & micro.isNull(), c)).alias("_big"),
        F.max("_centre").alias("_centre"),
        F.sum((v - F.col("_centre")) * (v - F.col("_centre")) * cnt).alias("_spread"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        F.percentile(v, F.lit(0.5), F.coalesce(cnt, F.lit(0))).alias("_median"),
    )
    n = F.col("n")
    exact = F.col("_big").isNull() & F.col("_s2").isNotNull()
    pairs = (n * (n - 1)).cast(_INT)
    # n * s2 - s1^2 in micro-units squared: exact integer arithmetic.
    num = F.try_subtract(F.try_multiply(n.cast(_INT), F.col("_s2")), F.try_multiply(F.col("_s1"), F.col("_s1")))
    var_x100 = F.bround(F.try_divide(num, pairs * F.lit(10**10).cast(_INT)), 0) / F.lit(100.0)
    var_float = F.try_divide(F.col("_spread"), n - 1)
    var_real = F.when(exact & num.isNotNull(), F.try_divide(num, pairs).cast("double") / F.lit(1e12)).otherwise(var_float)
    mean = F.when(exact, F.try_divide(F.col("_s1"), n).cast("double") / F.lit(1e6)).otherwise(
        F.col("_centre")
    )
    return days.select(
        "subject_id",
        "metric",
        "date",
        "n",
        "n_distinct",
        report_round("_sum", 2).alias("sum_value"),
        F.when(n > 0, report_round(mean, 2)).alias("mean_value"),
        report_round("_min", 2).alias("min_value"),
        report_round("_max", 2).alias("max_value"),
        F.when(n > 0, report_round("_median", 2)).alias("median_value"),
        F.when(n > 1, report_round(F.sqrt(F.greatest(var_real, F.lit(0.0))), 2)).alias("std_value"),
        F.when(n > 1, F.when(exact & num.isNotNull(), F.greatest(var_x100, F.lit(0.0))).otherwise(
            report_round(var_real, 2))).alias("var_value"),
    )


def metric_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, distinct count, mean, min, max, median, std and var of every quantity metric."""
    samples = read_table(spark, root, "sample_store").filter(F.col("metric") != catalog.SLEEP)
    return daily_statistics(samples).drop("sum_value")


def metric_statistics(samples: DataFrame, metric: str, start=None, end=None) -> DataFrame:
    """All daily statistics of any catalogued metric within an inclusive date range.

    Sleep rows hold stages and no values, so theirs count nothing; ``query_metric`` counts stages.
    """
    return daily_statistics(filter_dates(select_metrics(samples, _known(metric)), start, end))


def metric_daily_aggregations(spark: SparkSession, root: str) -> DataFrame:
    """All daily statistics of heart rate from July 2024 to June 2025."""
    return metric_statistics(read_table(spark, root, "sample_store"), "heart_rate", "2024-07-01", "2025-06-30")


def metric_units(spark: SparkSession, root: str) -> DataFrame:
    """Unit label of each subject's metric: that of its first stored row."""
    return first_unit(read_table(spark, root, "sample_store"))


def coverage(samples: DataFrame, workouts: DataFrame) -> DataFrame:
    """Row count and first and last date of every stored metric, and of workouts."""
    per_metric = samples.groupBy("subject_id", "metric").agg(
        F.count(F.lit(1)).alias("records"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    per_workouts = workouts.groupBy("subject_id").agg(
        F.lit("workouts").alias("metric"),
        F.count(F.lit(1)).alias("records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_metric.unionByName(per_workouts)


def data_summary(spark: SparkSession, root: str) -> DataFrame:
    """Coverage per subject of every stored metric and of workouts."""
    return coverage(read_table(spark, root, "sample_store"), read_table(spark, root, "workout_store"))


def labelled_daily(samples: DataFrame, metrics: tuple[str, ...], aggregation: str, start=None, end=None) -> DataFrame:
    """Daily aggregate of several metrics in an inclusive date range, with the range's first unit."""
    rows = filter_dates(select_metrics(samples, *metrics), start, end)
    daily = daily_values(rows, aggregation, 2)
    units = first_unit(rows)
    return daily.join(units, ["subject_id", "metric"]).select("subject_id", "metric", "unit", "date", "value")


def body_metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean body mass, BMI, body fat and lean mass per subject, with the first unit."""
    return labelled_daily(read_table(spark, root, "sample_store"), catalog.BODY_METRICS, "mean")


def activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sums of active and basal energy, walking distance and flights, with the first unit."""
    return labelled_daily(read_table(spark, root, "sample_store"), catalog.ACTIVITY_METRICS, "sum")


def total_activity(samples: DataFrame, start=None, end=None) -> DataFrame:
    """Per subject and activity metric: total and average daily sum of an inclusive date range, to one place."""
    rows = filter_dates(select_metrics(samples, *catalog.ACTIVITY_METRICS), start, end)
    totals = daily_sums(rows).groupBy("subject_id", "metric").agg(
        report_round(exact_sum("day_sum"), 1).alias("total"),
        report_round(exact_avg("day_sum"), 1).alias("avg_daily"),
    )
    return totals.join(first_unit(rows), ["subject_id", "metric"]).select(
        "subject_id", "metric", "unit", "total", "avg_daily"
    )


def activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per subject and activity metric: grand total and average daily sum."""
    return total_activity(read_table(spark, root, "sample_store"))


def nutrition(samples: DataFrame, start=None, end=None) -> DataFrame:
    """Daily intake of dietary energy (kcal), protein, carbohydrates and fat (g) in an inclusive date range."""
    rows = filter_dates(select_metrics(samples, *catalog.NUTRITION_UNITS), start, end)
    units = F.create_map(*[x for m, u in catalog.NUTRITION_UNITS.items() for x in (F.lit(m), F.lit(u))])
    return daily_values(rows, "sum", 2).select(
        "subject_id", "metric", units[F.col("metric")].alias("unit"), "date", "value"
    )


def nutrition_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily intake of energy and nutrients per subject."""
    return nutrition(read_table(spark, root, "sample_store"))


def _r(expr: str, places: int) -> str:
    return f"round_even(({expr})::DOUBLE * {10 ** places}, 0) / {10 ** places}"


_SUM = "coalesce(sum(value::DECIMAL(38,10)), 0)"
_AVG = "(sum(value::DECIMAL(38,10))::DOUBLE / count(value))"
METRIC_DAILY_SQL = f"""
SELECT subject_id, metric, date, {_r(_SUM, 2)} AS value
FROM sample_store WHERE metric <> 'sleep' AND date IS NOT NULL GROUP BY ALL
"""
METRIC_DAILY_RANGE_SQL = f"""
SELECT subject_id, metric, date, {_r(_AVG, 2)} AS value
FROM sample_store WHERE metric = 'active_energy' AND date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY ALL
"""
METRIC_DAILY_STATS_SQL = f"""
WITH m AS (
  SELECT subject_id, metric, date, value, round(value * 1e6)::HUGEINT AS u
  FROM sample_store WHERE metric <> 'sleep' AND date IS NOT NULL),
g AS (
  SELECT subject_id, metric, date, count(value)::BIGINT AS n, count(DISTINCT value)::BIGINT AS n_distinct,
         (sum(value::DECIMAL(38,10))::DOUBLE / count(value)) AS mean_v, min(value) AS min_v, max(value) AS max_v,
         quantile_cont(value, 0.5) AS median_v,
         count(value)::HUGEINT * sum(u * u) - sum(u) * sum(u) AS num
  FROM m GROUP BY ALL),
q AS (SELECT *, (n::HUGEINT * (n - 1)::HUGEINT) * 10000000000::HUGEINT AS d FROM g)
SELECT subject_id, metric, date, n, n_distinct,
       {_r('mean_v', 2)} AS mean_value, {_r('min_v', 2)} AS min_value, {_r('max_v', 2)} AS max_value,
       {_r('median_v', 2)} AS median_value,
       CASE WHEN n > 1 THEN {_r('sqrt(greatest(num::DOUBLE / (n * (n - 1)) / 1e12, 0))', 2)} END AS std_value,
       CASE WHEN n > 1 THEN (num // d + CASE WHEN 2 * (num % d) > d OR (2 * (num % d) = d AND (num // d) % 2 = 1)
                                             THEN 1 ELSE 0 END)::DOUBLE / 100 END AS var_value
FROM q
"""
METRIC_DAILY_AGGREGATIONS_SQL = (
    METRIC_DAILY_STATS_SQL.replace("metric <> 'sleep' AND date IS NOT NULL",
                                   "metric = 'heart_rate' AND date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'")
    .replace("count(DISTINCT value)::BIGINT AS n_distinct,", f"count(DISTINCT value)::BIGINT AS n_distinct, {_SUM} AS sum_v,")
    .replace("n, n_distinct,\n", f"n, n_distinct, {_r('sum_v', 2)} AS sum_value,\n")
)
METRIC_UNITS_SQL = """
SELECT subject_id, metric,
       arg_min_null(unit, (start_ts IS NULL, start_ts, seq_batch, seq_entry, seq_pos)) AS unit
FROM sample_store WHERE date IS NOT NULL GROUP BY ALL
"""
DATA_SUMMARY_SQL = """
SELECT subject_id, metric, count(*)::BIGINT AS records, min(date) AS first_date, max(date) AS last_date
FROM sample_store GROUP BY ALL
UNION ALL
SELECT subject_id, 'workouts', count(*)::BIGINT, min(date), max(date) FROM workout_store GROUP BY ALL
"""


def _labelled_sql(metrics: tuple[str, ...], agg: str) -> str:
    names = ", ".join(f"'{m}'" for m in metrics)
    return f"""
WITH u AS ({METRIC_UNITS_SQL.replace('WHERE date', f'WHERE metric IN ({names}) AND date')})
SELECT s.subject_id, s.metric, u.unit, s.date, {_r(agg, 2)} AS value
FROM sample_store s JOIN u USING (subject_id, metric)
WHERE s.metric IN ({names}) AND s.date IS NOT NULL GROUP BY s.subject_id, s.metric, u.unit, s.date
"""


BODY_METRICS_DAILY_SQL = _labelled_sql(catalog.BODY_METRICS, _AVG)
ACTIVITY_DAILY_SQL = _labelled_sql(catalog.ACTIVITY_METRICS, _SUM)
ACTIVITY_TOTALS_SQL = f"""
WITH u AS ({METRIC_UNITS_SQL}),
d AS (SELECT subject_id, metric, date, {_SUM}::DOUBLE AS s FROM sample_store
      WHERE metric IN ('active_energy', 'basal_energy', 'distance_walk', 'flights_climbed')
        AND date IS NOT NULL GROUP BY ALL)
SELECT d.subject_id, d.metric, u.unit, {_r('sum(s::DECIMAL(38,10))', 1)} AS total,
       {_r('(sum(s::DECIMAL(38,10))::DOUBLE / count(s))', 1)} AS avg_daily
FROM d JOIN u USING (subject_id, metric) GROUP BY d.subject_id, d.metric, u.unit
"""
NUTRITION_DAILY_SQL = f"""
SELECT subject_id, metric, CASE WHEN metric = 'dietary_energy' THEN 'kcal' ELSE 'g' END AS unit, date,
       {_r(_SUM, 2)} AS value
FROM sample_store
WHERE metric IN ('dietary_energy', 'dietary_protein', 'dietary_carbs', 'dietary_fat') AND date IS NOT NULL
GROUP BY ALL
"""
