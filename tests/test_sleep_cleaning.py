"""Sleep cleaning on a hand-built night covering every rule, plus merge properties."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalflow.operators import sleep as ops
from vitalflow.sources.tables import SLEEP_COLUMNS

CORE = "HKCategoryValueSleepAnalysisAsleepCore"
DEEP = "HKCategoryValueSleepAnalysisAsleepDeep"
IN_BED = "HKCategoryValueSleepAnalysisInBed"
SCHEMA = (
    "subject_id string, start_ts timestamp, end_ts timestamp, category string, unit string, "
    "source string, date date, seq_batch long, seq_entry long, seq_pos long"
)


def ts(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


# Made-up night for the test: progressive updates, copies, overlaps, nested and touching
# intervals, a long in-bed session, and a second source that must not be merged.
ROWS = [
    ("Zepp Life", CORE, ts(1, 23), ts(1, 23, 30)),
    ("Zepp Life", CORE, ts(1, 23), ts(2, 0)),
    ("Zepp Life", CORE, ts(1, 23), ts(2, 0)),
    ("Zepp Life", CORE, ts(1, 23, 45), ts(2, 1)),
    ("Zepp Life", CORE, ts(2, 1), ts(2, 2)),
    ("Zepp Life", CORE, ts(2, 1, 10), ts(2, 1, 20)),
    ("Zepp Life", CORE, ts(2, 1, 30), ts(2, 1, 40)),
    ("Zepp Life", CORE, ts(2, 3), ts(2, 4)),
    ("Zepp Life", IN_BED, ts(1, 13), ts(1, 23)),
    ("Zepp Life", IN_BED, ts(1, 22), ts(2, 5)),
    ("Watch", DEEP, ts(2, 2), ts(2, 3)),
    ("Watch", DEEP, ts(2, 2, 30), ts(2, 3, 30)),
    ("Zepp Life", IN_BED, ts(2, 12), ts(3, 3)),
]


def _frame(spark, rows):
    data = [
        ("s1", start, end, cat, "", src, start.date(), 1, 0, i)
        for i, (src, cat, start, end) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_each_cleaning_step(spark):
    sleep = _frame(spark, ROWS)
    assert ops.sleep_distinct(sleep).count() == 12
    assert ops.sleep_latest_update(sleep).count() == 11
    cleaned = ops.clean_sleep(sleep)
    assert cleaned.count() == 5
    assert cleaned.columns == SLEEP_COLUMNS
    core = cleaned.filter(F.col("category") == CORE).orderBy("start_ts").collect()
    assert [(r.start_ts.hour, r.end_ts.hour) for r in core] == [(23, 2), (3, 4)]


def test_nightly_report_after_cleaning(spark):
    nightly = ops.nightly_stages(ops.clean_sleep(_frame(spark, ROWS))).orderBy("night").collect()
    first, second = nightly
    assert (first.night, first.core_h, first.deep_h, first.in_bed_h, first.total_sleep_h) == (
        dt.date(2024, 3, 1), 4.0, 2.0, 0.0, 6.0,
    )
    assert (second.night, second.in_bed_h, second.total_sleep_h) == (dt.date(2024, 3, 2), 15.0, 0.0)
    averages = ops.sleep_averages(ops.nightly_stages(ops.clean_sleep(_frame(spark, ROWS)))).first()
    assert (averages.core_h, averages.deep_h, averages.in_bed_h, averages.total_sleep_h) == (2.0, 1.0, 7.5, 3.0)


def test_trailing_space_source_is_another_device(spark):
    rows = [("Zepp Life ", CORE, ts(1, 23), ts(2, 0)), ("Zepp Life ", CORE, ts(1, 23, 30), ts(2, 1))]
    assert ops.clean_sleep(_frame(spark, rows)).count() == 2


def test_null_stage_night_has_no_row(spark):
    data = [("s1", ts(1, 23), ts(2, 1), None, "", "Watch", dt.date(2024, 3, 1), 1, 0, 0)]
    assert ops.nightly_stages(spark.createDataFrame(data, SCHEMA)).count() == 0


intervals = st.lists(
    st.tuples(st.integers(0, 600), st.integers(0, 240)), min_size=1, max_size=25
)


@settings(max_examples=15, deadline=None)
@given(intervals)
def test_merge_preserves_cover_and_leaves_disjoint_runs(spark, spans):
    base = ts(1, 13)
    rows = [("Zepp Life", CORE, base + dt.timedelta(minutes=a), base + dt.timedelta(minutes=a + b)) for a, b in spans]
    runs = ops.merge_runs(_frame(spark, rows)).orderBy("start_ts").collect()

    def covered(pairs):
        minutes = set()
        for s, e in pairs:
            minutes.update(range(int(s.timestamp() // 60), int(e.timestamp() // 60)))
        return minutes

    assert covered([(r.start_ts, r.end_ts) for r in runs]) == covered([(s, e) for _, _, s, e in rows])
    for left, right in zip(runs, runs[1:]):
        assert left.end_ts < right.start_ts
    assert sum(r.rows for r in runs) == len(rows)
