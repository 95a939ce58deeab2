"""Approximate audience and distribution reports, built on mergeable sketches.

Every sketch aggregates partially on the map side, so a date or subject with a third of
all rows is combined before the shuffle. Distinct counts use HyperLogLog sketches
(DataSketches): below a few hundred distinct values the sketch keeps exact coupons, so
small counts come out exact; above that its relative error is about 0.8%. Percentiles
use Spark's Greenwald-Khanna summary with a rank error of 1/10000 of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.functions import period_key
from vitalflow.plans.steps import step_days
from vitalflow.sources.tables import read_table

HLL_LG_K = 14
PERCENTILE_ACCURACY = 10000


def distinct_estimate(column) -> F.Column:
    """Aggregate: sketch-based estimate of the number of distinct values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double")


def steps_daily_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per date, across all subjects: approximate median and 90th percentile of daily step totals."""
    days = step_days(read_table(spark, root, "sample_store"))
    q = F.percentile_approx("day_sum", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        days.groupBy("date")
        .agg(F.count(F.lit(1)).alias("subjects"), q.alias("q"))
        .select("date", "subjects", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heart_rate_monthly_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median heart-rate reading per subject and month, with the exact count."""
    rows = read_table(spark, root, "sample_store").filter(
        (F.col("metric") == "heart_rate") & F.col("date").isNotNull() & F.col("value").isNotNull()
    )
    return (
        rows.withColumn("period", period_key("date", "monthly"))
        .groupBy("subject_id", "period")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx("value", 0.5, PERCENTILE_ACCURACY).alias("median_bpm"),
        )
    )


def active_subjects_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct subjects with any stored reading per date and metric."""
    rows = read_table(spark, root, "sample_store").filter(F.col("date").isNotNull())
    return rows.groupBy("date", "metric").agg(distinct_estimate(F.col("subject_id")).alias("subjects_est"))


def metric_distinct_values_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct reading values per subject and metric."""
    rows = read_table(spark, root, "sample_store").filter(
        (F.col("metric") != catalog.SLEEP) & F.col("value").isNotNull()
    )
    # Values compare as doubles: adding 0.0 folds -0.0 into 0.0 before taking the text.
    as_text = (F.col("value") + F.lit(0.0)).cast("string")
    return rows.groupBy("subject_id", "metric").agg(distinct_estimate(as_text).alias("values_est"))
