"""Reports on small made-up stores with hand-computed answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from vitalflow.plans import metrics, people, steps, workouts
from vitalflow.sources.tables import SAMPLE_SCHEMA, WORKOUT_SCHEMA

UTC = dt.timezone.utc


def _store(spark, samples=(), sessions=()):
    """Write a one-subject store as the report jobs read it; rows are made up for the test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = []
    for i, (metric, when, value, unit) in enumerate(samples):
        rows.append(("s1", metric, when, when, value, None, unit, "Phone", when.date() if when else None, 1, 0, i))
    spark.createDataFrame(rows, SAMPLE_SCHEMA).write.parquet(os.path.join(folder, "sample_store.parquet"))
    wrows = []
    for i, (kind, when, mins, kcal) in enumerate(sessions):
        wrows.append(("s1", kind, when, when, mins, None, None, kcal, None, None, "Watch", when.date(), 1, 0, i))
    spark.createDataFrame(wrows, WORKOUT_SCHEMA).write.parquet(os.path.join(folder, "workout_store.parquet"))
    return folder


def t(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def test_steps_across_the_iso_year(spark):
    # 2024-12-29 is in 2024-W52; 2024-12-30 and 12-31 are in 2025-W01.
    folder = _store(spark, [
        ("steps", t(2024, 12, 29, 23), 100.0, "count"), ("steps", t(2024, 12, 30, 9), 200.0, "count"),
        ("steps", t(2024, 12, 30, 10), None, "count"), ("steps", t(2024, 12, 31, 9), 301.0, "count"),
    ])
    daily = {r.date.day: r.steps for r in steps.steps_daily(spark, folder).collect()}
    assert daily == {29: 100, 30: 200, 31: 301}
    totals = steps.steps_totals(spark, folder).first()
    assert (totals.total, totals.avg_daily) == (601, 200)
    weekly = {r.period: (r.total, r.avg_daily, r.days) for r in steps.steps_weekly(spark, folder).collect()}
    assert weekly == {"2024-W52": (100, 100, 1), "2025-W01": (501, 250, 2)}
    assert steps.steps_weekly_average(spark, folder).first().avg_daily == 175


def test_metric_sums_and_means_of_null_days(spark):
    folder = _store(spark, [("distance_cycling", t(2024, 3, 1), 12.0, "km"), ("distance_cycling", t(2024, 3, 2), None, "km")])
    samples = spark.read.parquet(os.path.join(folder, "sample_store.parquet"))
    sums = sorted((r.date.day, r.value) for r in metrics.query_metric(samples, "distance_cycling").collect())
    means = sorted((r.date.day, r.value) for r in metrics.query_metric(samples, "distance_cycling", None, None, "mean").collect())
    assert sums == [(1, 12.0), (2, 0.0)]
    assert means == [(1, 12.0), (2, None)]


def test_workout_totals_types_and_list(spark):
    folder = _store(spark, sessions=[
        ("Running", t(2024, 3, 1), 30.0, 300.0), ("Cycling", t(2024, 3, 2), 60.0, None),
        ("Running", t(2024, 3, 3), 30.0, 250.0),
    ])
    rows = spark.read.parquet(os.path.join(folder, "workout_store.parquet"))
    total = workouts.workout_totals_for(rows, "ING$").first()
    assert (total.workouts, total.total_hours, total.total_kcal) == (3, 2.0, 550.0)
    counts = {r.activity_type: r.workouts for r in workouts.workout_type_counts(spark, folder).collect()}
    assert counts == {"Running": 2, "Cycling": 1}
    first = workouts.workout_list_for(rows, 1, "ING$").collect()
    assert [(r.n, r.date) for r in first] == [(1, dt.date(2024, 3, 1))]
    assert workouts.workout_totals_for(rows, "RUN").filter(F.col("subject_id") == "s1").first().total_kcal == 550.0


def test_equal_nights_or_days_have_no_correlation(spark):
    folder = _store(spark, [("steps", t(2024, 3, day), 100.0, "count") for day in (2, 3, 4)] + [
        ("heart_rate", t(2024, 3, day), 60.0 + day, "count/min") for day in (2, 3, 4)
    ])
    nights = [
        ("s1", "sleep", t(2024, 3, day, 1), t(2024, 3, day, 1 + hours), None, "HKCategoryValueSleepAnalysisAsleepCore",
         None, "Watch", dt.date(2024, 3, day), 1, 0, 100 + day)
        for day, hours in ((2, 5), (3, 6), (4, 7))
    ]
    path = os.path.join(folder, "sample_store.parquet")
    spark.createDataFrame(nights, SAMPLE_SCHEMA).write.mode("append").parquet(path)
    got = {r.metric: r for r in people.sleep_next_day(spark, folder).collect()}
    assert (got["steps"].nights, got["steps"].correlation, got["steps"].slope) == (3, None, None)
    assert (round(got["heart_rate"].correlation, 9), round(got["heart_rate"].slope, 9)) == (1.0, 1.0)
