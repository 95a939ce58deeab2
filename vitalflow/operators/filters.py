"""Row selection: metrics, inclusive date ranges, activity patterns, sleep stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.functions import duration_hours

DateBound = str | dt.date | None


def select_metrics(samples: DataFrame, *metrics: str) -> DataFrame:
    """Rows of the given metrics (a partition filter on a store partitioned by metric)."""
    if len(metrics) == 1:
        return samples.filter(F.col("metric") == F.lit(metrics[0]))
    return samples.filter(F.col("metric").isin(list(metrics)))


def _as_date(bound: DateBound) -> dt.date | None:
    if bound is None or bound == "":
        return None
    if isinstance(bound, dt.date):
        return bound
    return dt.date.fromisoformat(bound)


def in_dates(start: DateBound = None, end: DateBound = None, column: str = "date") -> Column:
    """Inclusive bounds on a date column; a missing bound is open, null dates never pass."""
    lo, hi = _as_date(start), _as_date(end)
    cond = F.col(column).isNotNull()
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi))
    return cond


def filter_dates(df: DataFrame, start: DateBound = None, end: DateBound = None, column: str = "date") -> DataFrame:
    """Rows whose date lies ``in_dates``.

    On a table that is partitioned by ``month``, the bounds on ``date`` bound the months too, so
    that no other folder is read.
    """
    if column == "date" and "month" in df.columns:
        for bound, keeps in ((_as_date(start), "__ge__"), (_as_date(end), "__le__")):
            if bound is not None:
                df = df.filter(getattr(F.col("month"), keeps)(f"{bound:%Y-%m}"))
    return df.filter(in_dates(start, end, column))


def activity_matches(pattern: str) -> Column:
    """Case-insensitive, unanchored regular-expression match; null types never match."""
    return F.coalesce(F.col("activity_type").rlike(f"(?iu){pattern}"), F.lit(False))


def filter_activity(workouts: DataFrame, pattern: str | None) -> DataFrame:
    """Workouts whose type matches ``pattern``; an empty pattern keeps every row."""
    if not pattern:
        return workouts
    return workouts.filter(activity_matches(pattern))


def stage_label() -> Column:
    """Report label of a stored sleep category; unknown non-null categories are ``other``."""
    pairs = []
    for category, label, _field in catalog.SLEEP_STAGES:
        pairs += [F.lit(category), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("category")), F.lit("other"))


def is_progressive_source(sources: tuple[str, ...] = catalog.PROGRESSIVE_SLEEP_SOURCES) -> Column:
    """Rows from a device that rewrites sleep progressively (exact text; null is not)."""
    return F.coalesce(F.col("source").isin(list(sources)), F.lit(False))


def drop_long_inbed(
    sleep: DataFrame,
    sources: tuple[str, ...] = catalog.PROGRESSIVE_SLEEP_SOURCES,
    max_hours: float = catalog.MAX_IN_BED_HOURS,
) -> DataFrame:
    """Drop device in-bed rows strictly longer than ``max_hours``; null durations stay."""
    too_long = (
        is_progressive_source(sources)
        & (F.col("category") == F.lit(catalog.IN_BED))
        & (duration_hours("start_ts", "end_ts") > F.lit(float(max_hours)))
    )
    return sleep.filter(~F.coalesce(too_long, F.lit(False)))
