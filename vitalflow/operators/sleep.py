"""Sleep: cleaning of device intervals and nightly stage reports.

Cleaning follows the way one popular wrist device writes sleep: it re-sends a session
with the same start and a growing end, and appends overlapping segments. Its rows are
deduplicated, collapsed to the latest update, merged into maximal runs per night and
stage, and over-long in-bed sessions are dropped. Other sources pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.functions import exact_avg, period_key, report_round, seq_struct, sleep_night, utc_date
from vitalflow.operators.filters import drop_long_inbed, is_progressive_source, stage_label
from vitalflow.sources.tables import SEQ_COLUMNS, SLEEP_COLUMNS

_ROW_FIELDS = [c for c in SLEEP_COLUMNS if c not in ("subject_id",)]


def sleep_rows(samples: DataFrame) -> DataFrame:
    """Sleep rows of the sample store, in the sleep column layout."""
    return samples.filter(F.col("metric") == F.lit(catalog.SLEEP)).select(*SLEEP_COLUMNS)


def sleep_distinct(sleep: DataFrame) -> DataFrame:
    """One row per subject and distinct (start, end, category, source), nulls equal.

    The kept row is the earliest arrival; unit is not part of the key.
    """
    keys = ["subject_id", "start_ts", "end_ts", "category", "source"]
    rest = [c for c in SLEEP_COLUMNS if c not in keys]
    return (
        sleep.groupBy(*keys)
        .agg(F.min_by(F.struct(*rest), seq_struct()).alias("r"))
        .select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])
        .select(*SLEEP_COLUMNS)
    )


def sleep_latest_update(
    sleep: DataFrame, sources: tuple[str, ...] = catalog.PROGRESSIVE_SLEEP_SOURCES
) -> DataFrame:
    """Distinct rows, with progressive updates collapsed: per device row (start, stage) the latest end.

    A null end counts as the latest. Other sources keep every distinct row: their end and source
    join the grouping key, so that one grouping serves all rows.
    """
    keys = ["subject_id", "start_ts", "category"]
    rest = [c for c in SLEEP_COLUMNS if c not in keys]
    own = F.when(~is_progressive_source(sources), F.struct("end_ts", "source"))
    earliest = [part for c in SEQ_COLUMNS for part in (F.col(c).isNull(), -F.col(c))]
    return (
        sleep.groupBy(*keys, own.alias("_own"))
        .agg(F.max_by(F.struct(*rest), F.struct(F.col("end_ts").isNull(), "end_ts", *earliest)).alias("r"))
        .select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])
        .select(*SLEEP_COLUMNS)
    )


def merge_runs(device_sleep: DataFrame, apart: Column | None = None) -> DataFrame:
    """Merge intervals that overlap or touch, per subject, night and stage.

    Gaps and islands: in start order a row joins the current run when it starts at or
    before the greatest end so far (so nested rows never end a run). Rows need a start,
    end and category. Returns one row per run with ``night`` and ``rows`` added; other
    columns come from the run's earliest-starting row and ``date`` is recomputed.
    Rows that are ``apart`` join no run and keep their date.

    Exact repeats of an interval are first folded into one weighted row (a partial
    aggregation, so even a huge pile of copies is combined before any shuffle); the
    window then orders only distinct intervals of one night.
    """
    carried = ["unit", "source", "date", *SEQ_COLUMNS]
    run = ["subject_id", "night", "category", "_own"]
    keys = [*run, "start_ts", "end_ts"]
    own = F.struct("start_ts", "end_ts", "source")
    rows = (
        device_sleep.withColumn("night", sleep_night("start_ts"))
        .withColumn("_own", F.lit(None) if apart is None else F.when(apart, own))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by(F.struct(*carried), F.struct("seq_batch", "seq_entry", "seq_pos")).alias("_r"),
        )
    )
    w = Window.partitionBy(run).orderBy("start_ts", "end_ts")
    prev_end = F.max("end_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_run = (prev_end.isNull() | (F.col("start_ts") > prev_end)).cast("int")
    runs = rows.withColumn("_new", starts_run).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        runs.groupBy(*run, "_run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("_n").alias("rows"),
            F.min_by(F.col("_r"), F.struct("start_ts", "_r.seq_batch", "_r.seq_entry", "_r.seq_pos")).alias("r"),
        )
        .withColumn("date", F.when(F.col("_own").isNull(), utc_date("start_ts")).otherwise(F.col("r.date")))
        .select(
            "subject_id", "night", "category", "start_ts", "end_ts", "rows", "date",
            *[F.col(f"r.{c}").alias(c) for c in carried if c != "date"],
        )
    )


def mergeable(sources: tuple[str, ...] = catalog.PROGRESSIVE_SLEEP_SOURCES):
    return (
        is_progressive_source(sources)
        & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
        & F.col("category").isNotNull()
    )


def clean_sleep(
    sleep: DataFrame,
    sources: tuple[str, ...] = catalog.PROGRESSIVE_SLEEP_SOURCES,
    max_in_bed_hours: float = catalog.MAX_IN_BED_HOURS,
) -> DataFrame:
    """Full cleaning: distinct rows, latest updates, merged runs, long in-bed rows dropped.

    Device rows without a stage are dropped; device rows missing a start or end cannot be
    placed in a run and pass through unmerged. The input is read once.
    """
    latest = sleep_latest_update(sleep, sources).filter(~is_progressive_source(sources) | F.col("category").isNotNull())
    merged = merge_runs(latest, apart=~mergeable(sources)).select(*SLEEP_COLUMNS)
    return drop_long_inbed(merged, sources, max_in_bed_hours)


# ---------------------------------------------------------------------------
# Nightly reports
# ---------------------------------------------------------------------------

_LABELS = [label for _cat, label, _field in catalog.SLEEP_STAGES] + ["other"]


def nightly_stages(sleep: DataFrame) -> DataFrame:
    """Hours per stage and total sleep per subject and night.

    Rows with a null category are ignored; a night exists when it has a staged row. Each
    cell is the rounded sum of its hours (0 when absent); ``total_sleep_h`` adds the
    rounded core, deep, REM and unspecified-asleep cells. Sources are not deduplicated.
    """
    micros = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    staged = sleep.filter(F.col("category").isNotNull()).select(
        "subject_id", sleep_night("start_ts").alias("night"), stage_label().alias("stage"), micros.alias("us")
    )
    cells = [
        report_round(
            F.coalesce(F.sum(F.when(F.col("stage") == F.lit(label), F.col("us"))), F.lit(0)) / F.lit(3.6e9), 2
        ).alias(f"{label}_h")
        for label in _LABELS
    ]
    nightly = staged.groupBy("subject_id", "night").agg(*cells)
    total = sum(F.col(f"{label}_h") for label in catalog.ASLEEP_LABELS)
    return nightly.withColumn("total_sleep_h", report_round(total, 2)).select(
        "subject_id", "night", *catalog.STAGE_COLUMNS
    )


def sleep_by_period(nightly: DataFrame, granularity: str = "weekly") -> DataFrame:
    """Mean of each nightly column per period of the night, plus the number of nights."""
    return (
        nightly.withColumn("period", period_key("night", granularity))
        .groupBy("subject_id", "period")
        .agg(
            *[report_round(exact_avg(c), 2).alias(c) for c in catalog.STAGE_COLUMNS],
            F.count(F.lit(1)).alias("nights"),
        )
    )


def sleep_averages(nightly: DataFrame) -> DataFrame:
    """Mean of each nightly column over a subject's nights, zeros included."""
    return nightly.groupBy("subject_id").agg(
        *[report_round(exact_avg(c), 2).alias(c) for c in catalog.STAGE_COLUMNS]
    )


def sleep_period_average(nightly: DataFrame, granularity: str = "weekly") -> DataFrame:
    """Unweighted mean over periods of each period's mean total sleep."""
    periods = sleep_by_period(nightly, granularity)
    return periods.groupBy("subject_id").agg(report_round(exact_avg("total_sleep_h"), 2).alias("total_sleep_h"))


def time_asleep(sleep: DataFrame) -> DataFrame:
    """Hours asleep per subject and night with every moment counted once, whoever reports it.

    Repeats of an interval are folded before the window, which then orders one night's distinct
    intervals by start: each adds the time after the latest end so far. Lengths are added as
    whole microseconds, so the time covered is never above the sum of the intervals.
    """
    asleep = stage_label().isin(*catalog.ASLEEP_LABELS)
    start, end = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    night = ["subject_id", "night"]
    so_far = Window.partitionBy(night).orderBy("start_ts", "end_ts", "source").rowsBetween(Window.unboundedPreceding, -1)
    hour = F.lit(3.6e9)
    return (
        sleep.where(asleep & (F.col("end_ts") > F.col("start_ts")))
        .groupBy("subject_id", sleep_night("start_ts").alias("night"), "start_ts", "end_ts", "source")
        .agg(F.count(F.lit(1)).alias("times"))
        .withColumn("from", F.greatest(start, F.max(end).over(so_far)))
        .groupBy(night)
        .agg(
            (F.sum(F.greatest(end - F.col("from"), F.lit(0)).cast("decimal(20,0)")).cast("double") / hour).alias("covered_h"),
            (F.sum((end - start).cast("decimal(19,0)") * F.col("times").cast("decimal(18,0)")).cast("double") / hour).alias(
                "summed_h"
            ),
            F.count_distinct("source").alias("sources"),
            F.min("start_ts").alias("first_start"),
            F.max("end_ts").alias("last_end"),
        )
    )
