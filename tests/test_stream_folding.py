"""Folding change folders: in any order, in parts, twice, and after an interruption."""

from __future__ import annotations

import datetime as dt
import posixpath
import random

from vitalflow.session import run_dir
from vitalflow.streaming import changes as ch


def _write(spark, folder: str, epoch: int, rows: list[tuple]) -> None:
    full = [
        ("s", metric, start, None, value, "u", "d", start.date(), *order) for metric, start, value, order in rows
    ]
    spark.createDataFrame(full, ch.SCHEMA).write.parquet(posixpath.join(folder, f"epoch=e{epoch}"))


def test_folding_in_parts_equals_folding_at_once(spark):
    pick = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    batches = [
        [(pick.choice("ab"), start + dt.timedelta(hours=pick.randrange(6)), float(k), (pick.randrange(9), k, n)) for n in range(8)]
        for k in range(6)
    ]
    latest = {}
    for metric, at, value, order in (row for rows in batches for row in rows):
        latest[metric, at] = max(latest.get((metric, at), ((-1,), 0.0)), (order, value))
    expected = sorted((metric, at, value) for (metric, at), (_, value) in latest.items())

    def state(rows) -> list[tuple]:
        return sorted((r["metric"], r["start_ts"], r["value"]) for r in rows.collect())

    root = run_dir(spark, "fold-test")
    folder, table = posixpath.join(root, "changes"), posixpath.join(root, "table")
    assert ch.fold_changes(spark, folder, table).collect() == []
    for part in ((4, 5), (0,), (1, 2, 3)):
        for epoch in part:
            _write(spark, folder, epoch, batches[epoch])
        before = state(ch.latest_samples(spark, folder, table))
        assert state(ch.fold_changes(spark, folder, table)) == before
    assert state(ch.fold_changes(spark, folder, table)) == expected
    assert state(ch.latest_samples(spark, folder, table)) == expected
    assert {r["folder"] for r in ch.folded_folders(spark, table).collect()} == {f"e{k}" for k in range(6)}

    _write(spark, folder, 6, batches[0])  # delivered again
    assert state(ch.fold_changes(spark, folder, table)) == expected
    # A table that no log entry names, as an interrupted run leaves it, changes nothing.
    ch.latest_samples(spark, folder, table).limit(1).write.parquet(posixpath.join(table, "rows-unfinished"))
    assert state(ch.latest_samples(spark, folder, table)) == expected
