"""Opening a stored table needs no Spark job, however many months it has."""

from __future__ import annotations

import datetime as dt

from vitalflow.session import kept


def test_kept_rows_are_read_in_few_tasks(spark):
    rows = spark.range(100).repartition("id")
    again = kept(rows, "test-kept")
    assert sorted(r.id for r in again.collect()) == list(range(100))
    assert again.rdd.getNumPartitions() < 8
