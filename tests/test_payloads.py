"""Payload parsing, flattening and merges on a hand-written payload."""

from __future__ import annotations

import datetime as dt
import json
from vitalflow.operators.sleep import nightly_stages
from vitalflow.sources import payloads as pl
from vitalflow.sources.tables import PAYLOAD_SCHEMA, SAMPLE_SCHEMA

UTC = dt.timezone.utc
CORE = "HKCategoryValueSleepAnalysisAsleepCore"

# Made-up payload for the test, in the webhook exporter's shape.
PAYLOAD = {
    "data": {
        "metrics": [
            {"name": "step_count", "units": "count", "data": [
                {"date": "2024-03-01 11:00:00 +0000", "qty": 25},
                {"startDate": "2024-03-01T12:00:00Z", "value": "30"},
                {"date": "2024-03-01 13:00:00 +0000", "qty": 0},
                {"date": "not a date", "qty": 5},
            ]},
            {"name": "unlisted", "data": [{"date": "2024-03-01", "qty": 1}]},
            {"name": "sleep_analysis", "data": [
                {"date": "2024-03-01 00:00:00 +0100", "core": 4, "deep": {"qty": 1.5}, "rem": 0, "awake": "0.5"},
            ]},
        ],
        "workouts": [
            {"name": "Outdoor Run", "start": "2024-03-01 08:00:00 +0100", "duration": 1800,
             "distance": {"qty": 5, "units": "km"}, "totalEnergyBurned": 300,
             "heartRateData": [{"Avg": 140, "Max": 150}, {"Avg": {"qty": 150}, "Max": 171}, {}]},
            {"start": "", "duration": 60},
        ],
    }
}


def _arrivals(spark, bodies):
    rows = [("s1", batch, f"landing/subject_id=s1/{batch}.json", dt.datetime(2024, 3, 2, tzinfo=UTC), body)
            for batch, body in bodies]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def _parsed(spark):
    return pl.parse_payloads(_arrivals(spark, [(10, json.dumps(PAYLOAD))]))


def test_validation_reasons(spark):
    bodies = [(1, '{"metrics": []}'), (2, '{"data": null}'), (3, "[1, 2]"), (4, '{"metrics": [{"name":'),
              (5, '{"data": {"workouts": null}}'), (5, '{"data": {"workouts": null}}')]
    summary = {r.batch: r for r in pl.payload_summary(pl.parse_payloads(_arrivals(spark, bodies))).collect()}
    assert len(summary) == 5
    assert (summary[1].ok, summary[1].metric_entries, summary[1].workouts) == (True, 0, 0)
    assert (summary[2].ok, summary[2].reason) == (False, "bad_shape")
    assert summary[3].reason == "bad_shape"
    assert (summary[4].reason, summary[4].metric_entries) == ("invalid_json", None)
    assert (summary[5].ok, summary[5].workouts) == (True, 0)


def test_duplicate_keys_keep_the_last_value(spark):
    body = '{"metrics": [{"name": "step_count", "data": [{"date": "2024-03-01", "qty": 1, "qty": 2}]}]}'
    rows = pl.payload_samples(pl.parse_payloads(_arrivals(spark, [(1, body)]))).collect()
    assert [r.value for r in rows] == [2.0]


def test_samples_drop_zero_qty_and_bad_dates(spark):
    rows = pl.payload_samples(_parsed(spark)).orderBy("start_ts").collect()
    assert [(r.start_ts.hour, r.value, r.source, r.unit) for r in rows] == [
        (11, 25.0, "HealthAutoExport", "count"), (12, 30.0, "HealthAutoExport", "count"),
    ]
    assert [(r.seq_batch, r.seq_entry, r.seq_pos) for r in rows] == [(10, 0, 0), (10, 0, 1)]


def test_rejects(spark):
    rejects = {(r["item"], r["index"]): r["reason"] for r in pl.payload_rejects(_parsed(spark)).collect()}
    assert rejects == {("step_count", "0/2"): "no_value", ("step_count", "0/3"): "no_start", ("workout", "1"): "no_start"}


def test_sleep_intervals_keep_fixed_offsets(spark):
    rows = {r.category: r for r in pl.payload_sleep_intervals(_parsed(spark)).collect()}
    assert set(rows) == {CORE, "HKCategoryValueSleepAnalysisAsleepDeep", "HKCategoryValueSleepAnalysisAwake"}
    core, awake = rows[CORE], rows["HKCategoryValueSleepAnalysisAwake"]
    assert (core.start_ts, core.end_ts) == (dt.datetime(2024, 3, 1, 22, 0), dt.datetime(2024, 3, 2, 2, 0))
    assert (awake.start_ts, awake.end_ts) == (dt.datetime(2024, 3, 1, 22, 3), dt.datetime(2024, 3, 1, 22, 33))
    assert core.date == dt.date(2024, 3, 1)


def test_workout_fields(spark):
    w = pl.payload_workouts(_parsed(spark)).first()
    assert (w.activity_type, w.start_ts, w.end_ts) == ("Outdoor Run", dt.datetime(2024, 3, 1, 7), dt.datetime(2024, 3, 1, 7))
    assert (w.duration_min, w.distance, w.distance_unit, w.energy_kcal, w.avg_hr, w.max_hr) == (
        30.0, 5.0, "km", 300.0, 145.0, 171.0,
    )


def _store(spark):
    def row(hour, value, source, pos):
        start = dt.datetime(2024, 3, 1, hour, tzinfo=UTC)
        return ("s1", "steps", start, start, value, None, "count", source, start.date(), 1, 0, pos)

    return spark.createDataFrame([row(10, 10.0, "Phone", 0), row(10, 12.0, "Watch", 1), row(11, 20.0, "Phone", 2)],
                                 SAMPLE_SCHEMA)
