"""Daily aggregation of readings and unit labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import exact_avg, exact_sum, report_round

# Aggregations a metric query accepts. std and var are sample statistics.
AGGREGATIONS: dict[str, Callable[[Column], Column]] = {
    "sum": exact_sum,
    "mean": exact_avg,
    "min": F.min,
    "max": F.max,
    "count": lambda c: F.count(c).cast("double"),
    "median": F.median,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "nunique": lambda c: F.count_distinct(c).cast("double"),
}
# Sleep rows carry a stage, not a number: only counting makes sense.
SLEEP_AGGREGATIONS = ("count", "nunique")


def daily_values(samples: DataFrame, aggregation: str = "sum", places: int = 2) -> DataFrame:
    """One aggregate of ``value`` per subject, metric and dated day, rounded.

    Days without rows are absent; a day of only nulls sums to 0 and averages to null.
    """
    if aggregation not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {aggregation!r}; use one of {sorted(AGGREGATIONS)}")
    agg = AGGREGATIONS[aggregation]
    return (
        samples.filter(F.col("date").isNotNull())
        .groupBy("subject_id", "metric", "date")
        .agg(report_round(agg(F.col("value")), places).alias("value"))
    )


def daily_sums(samples: DataFrame) -> DataFrame:
    """Unrounded daily sums per subject, metric and dated day (0 for a day of nulls)."""
    return (
        samples.filter(F.col("date").isNotNull())
        .groupBy("subject_id", "metric", "date")
        .agg(exact_sum("value").alias("day_sum"))
    )


def first_unit(samples: DataFrame) -> DataFrame:
    """Unit label of each subject's metric: that of its first dated row.

    Rows are ordered by start (nulls last), then arrival order; the unit is reported as
    stored, even when null or empty.
    """
    order = F.struct(
        F.col("start_ts").isNull(), F.col("start_ts"), F.col("seq_batch"), F.col("seq_entry"), F.col("seq_pos")
    )
    return (
        samples.filter(F.col("date").isNotNull())
        .groupBy("subject_id", "metric")
        .agg(F.min_by(F.col("unit"), order).alias("unit"))
    )
