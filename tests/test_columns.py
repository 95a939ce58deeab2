"""Column functions against hand-computed values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitalflow.functions import (
    json_quantity,
    json_truthy,
    local_date,
    parse_number,
    parse_timestamp,
    period_key,
    report_round,
    sleep_night,
)

UTC = dt.timezone.utc


def _one(spark, expr, rows, schema="t string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_timestamp(spark):
    texts = [
        ("2024-03-01 23:00:00 +0100",), ("2022-11-09T01:23:00Z",), ("2024-02-30 10:00:00 +0100",),
        ("12:30:00",), ("2023-11-05 1:30:00 PM +0000",), ("yesterday",), ("2024-03-01",), (None,), ("",),
    ]
    got = _one(spark, parse_timestamp("t"), texts)
    want = [
        dt.datetime(2024, 3, 1, 22, 0), dt.datetime(2022, 11, 9, 1, 23), None, None,
        None, None, dt.datetime(2024, 3, 1), None, None,
    ]
    assert got == want


def test_local_date_ignores_offset(spark):
    got = _one(spark, local_date("t"), [("2024-03-01 00:00:00 +0100",), ("not a date",)])
    assert got == [dt.date(2024, 3, 1), None]


def test_parse_number_rejects_spark_only_forms(spark):
    texts = [("12.5",), ("-3",), ("1e3",), ("abc",), ("1d",), ("NaN",), ("inf",), ("1e30",), ("12,5",), ("",), (None,)]
    got = _one(spark, parse_number("t"), texts)
    assert got == [12.5, -3.0, 1000.0, None, None, None, None, None, None, None, None]


def test_report_round_is_half_even_on_scaled_double(spark):
    rows = [(1.015,), (0.545,), (250.5,), (251.5,), (0.125,)]
    got0 = _one(spark, report_round("x", 2), rows, "x double")
    assert got0 == [1.01, 0.55, 250.5, 251.5, 0.12]
    assert _one(spark, report_round("x", 0), rows, "x double")[2:4] == [250.0, 252.0]


def test_period_key_uses_iso_week_year(spark):
    rows = [(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),), (dt.date(2024, 12, 29),)]
    assert _one(spark, period_key("d", "weekly"), rows, "d date") == ["2020-W53", "2025-W01", "2024-W52"]
    assert _one(spark, period_key("d", "monthly"), rows, "d date") == ["2021-01", "2024-12", "2024-12"]
    assert _one(spark, period_key("d", "yearly"), rows, "d date") == ["2021", "2024", "2024"]


def test_sleep_night_cuts_at_noon_utc(spark):
    rows = [(dt.datetime(2024, 3, 2, 11, 59, tzinfo=UTC),), (dt.datetime(2024, 3, 2, 12, 0, tzinfo=UTC),)]
    assert _one(spark, sleep_night("ts"), rows, "ts timestamp") == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_json_truthiness_and_quantities(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Made-up document for the test: one key per kind of JSON value.
    doc = '{"z": 0, "s": "0", "e": "", "o": {}, "q": {"qty": "3.5"}, "n": null, "a": [], "x": "abc", "d": 1, "d": 2}'
    df = spark.createDataFrame([(doc,)], "b string").select(F.parse_json("b").alias("v"))
    keys = ["z", "s", "e", "o", "q", "n", "a", "x", "d", "missing"]
    fields = [F.try_variant_get("v", f"$.{k}", "variant") for k in keys]
    truthy = df.select(*[json_truthy(f) for f in fields]).first()
    assert list(truthy) == [False, True, False, False, True, False, False, True, True, False]
    qty = df.select(*[json_quantity(f) for f in fields]).first()
    assert list(qty) == [0.0, 0.0, None, None, 3.5, None, None, None, 2.0, None]
