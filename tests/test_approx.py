"""Sketch-based queries against brute-force answers computed by DuckDB on the same files."""

from __future__ import annotations

import math
import os

import duckdb

from vitalflow.plans import approx


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW sample_store AS SELECT * FROM '{os.path.join(folder, 'sample_store.parquet')}'")
    return con


def _within(est, exact):
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_estimates(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = _duck(folder)
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        "SELECT date, metric, count(DISTINCT subject_id) FROM sample_store WHERE date IS NOT NULL GROUP BY ALL"
    ).fetchall())
    got = {(r.date, r.metric): r.subjects_est for r in approx.active_subjects_daily_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)

    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        "SELECT subject_id, metric, count(DISTINCT value) FROM sample_store "
        "WHERE metric <> 'sleep' AND value IS NOT NULL GROUP BY ALL"
    ).fetchall())
    got = {(r.subject_id, r.metric): r.values_est for r in approx.metric_distinct_values_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def _rank_ok(values, answer, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(r - target) <= slack for r in ranks)


def test_percentile_ranks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = _duck(folder)
    totals = {}
    for date, total in con.execute(
        "SELECT date, coalesce(sum(value::DECIMAL(38,10)), 0)::DOUBLE FROM sample_store "
        "WHERE metric = 'steps' AND date IS NOT NULL GROUP BY subject_id, date"
    ).fetchall():
        totals.setdefault(date, []).append(total)
    rows = approx.steps_daily_percentiles_approx(spark, folder).collect()
    assert {r.date for r in rows} == set(totals)
    for r in rows:
        assert r.subjects == len(totals[r.date])
        assert _rank_ok(totals[r.date], r.p50, 0.5) and _rank_ok(totals[r.date], r.p90, 0.9)

    readings = {}
    for subject, period, value in con.execute(
        "SELECT subject_id, strftime(date, '%Y-%m'), value FROM sample_store "
        "WHERE metric = 'heart_rate' AND date IS NOT NULL AND value IS NOT NULL"
    ).fetchall():
        readings.setdefault((subject, period), []).append(value)
    rows = approx.heart_rate_monthly_median_approx(spark, folder).collect()
    assert {(r.subject_id, r.period) for r in rows} == set(readings)
    for r in rows:
        values = readings[(r.subject_id, r.period)]
        assert r.readings == len(values)
        assert _rank_ok(values, r.median_bpm, 0.5)
