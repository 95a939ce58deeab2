"""Webhook payloads: validation and flattening into store rows.

A payload is a JSON document ``{"metrics": [...], "workouts": [...]}``, optionally
wrapped in ``{"data": ...}``. Fields are loosely typed (a quantity may be a number, a
numeric string or ``{"qty": x}``), so bodies are parsed once into Spark's Variant type and
typed columns are extracted before any grouping. Arrival order is explicit: a row's
``(seq_batch, seq_entry, seq_pos)`` is the payload's batch number, the index of its metric
entry and the index of the element within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow import catalog
from vitalflow.functions import (
    json_quantity,
    json_text,
    json_truthy,
    local_date,
    parse_timestamp,
    utc_date,
)
from vitalflow.session import prepare


def _get(v: Column, key: str) -> Column:
    """A field of a JSON object (SQL null when the key is missing)."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _array(v: Column, key: str) -> Column:
    """A JSON array field as ``array<variant>``; missing, null or non-array is empty."""
    return F.coalesce(F.try_variant_get(v, f"$.{key}", "array<variant>"), F.array().cast("array<variant>"))


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate every column once, here.

    Filters are otherwise pushed below the projection that computes their columns,
    which inlines the expensive JSON expressions a second time (and the JSON parse
    into every inferred ``size(array) > 0`` check). Filters cannot move below a
    generator's output, so a one-row ``inline`` keeps each value computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def distinct_arrivals(payloads: DataFrame) -> DataFrame:
    """An arrival delivered twice carries the same (subject_id, batch); keep it once."""
    return payloads.dropDuplicates(["subject_id", "batch"])


def parse_payloads(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Validate each distinct arrival and expose its metric entries and workouts.

    ``ok`` is true when the body is JSON with an object root and, when a ``data`` key is
    present, an object under it (which then becomes the root). ``reason`` is
    ``invalid_json`` or ``bad_shape`` otherwise. Duplicate keys keep the last value.
    """
    prepare(payloads.sparkSession)
    v = F.try_parse_json(F.col("body"))
    arrivals = distinct_arrivals(payloads) if dedupe else payloads
    parsed = materialize(arrivals.withColumn("_v", v)).withColumn("_data", _get(F.col("_v"), "data"))
    has_data = F.col("_data").isNotNull()
    root = F.when(has_data, F.col("_data")).otherwise(F.col("_v"))
    ok = (
        F.col("_v").isNotNull()
        & _is_object(F.col("_v"))
        & (~has_data | _is_object(F.col("_data")))
    )
    return materialize(
        parsed.withColumn("ok", ok)
        .withColumn(
            "reason",
            F.when(F.col("_v").isNull(), F.lit("invalid_json")).when(~F.col("ok"), F.lit("bad_shape")),
        )
        .withColumn("metrics", F.when(F.col("ok"), _array(root, "metrics")))
        .withColumn("workouts", F.when(F.col("ok"), _array(root, "workouts")))
        .drop("_v", "_data")
    )


def payload_summary(parsed: DataFrame) -> DataFrame:
    """Per arrival: validity and the number of metric entries and workouts."""
    return parsed.select(
        "subject_id",
        "batch",
        "ok",
        "reason",
        F.size("metrics").cast("int").alias("metric_entries"),
        F.size("workouts").cast("int").alias("workouts"),
    )


def _text_or(field: Column, default: str) -> Column:
    """A field's text, or ``default`` where its key is missing; an explicit null stays null."""
    return F.when(field.isNull(), F.lit(default)).otherwise(json_text(field))


def metric_elements(parsed: DataFrame) -> DataFrame:
    """One row per data element of every metric entry of a valid payload."""
    entries = parsed.filter("ok").select(
        "subject_id", "batch", F.posexplode("metrics").alias("entry", "m")
    )
    return entries.select(
        "subject_id",
        "batch",
        F.col("entry").cast("long").alias("entry"),
        json_text(_get(F.col("m"), "name")).alias("name"),
        _text_or(_get(F.col("m"), "units"), "").alias("units"),
        F.posexplode(_array(F.col("m"), "data")).alias("pos", "d"),
    ).withColumn("pos", F.col("pos").cast("long"))


def _quantity_map() -> Column:
    pairs = []
    for name, metric in catalog.WEBHOOK_METRICS.items():
        pairs += [F.lit(name), F.lit(metric)]
    return F.create_map(*pairs)


def _with_fields(df: DataFrame, source: str, keys: dict[str, str]) -> DataFrame:
    """Extract JSON fields into their own columns, and a truthiness flag for each.

    Staging the lookups in separate projections keeps each generated method small and
    lets later expressions reuse the extracted values instead of re-walking the JSON.
    """
    df = df.withColumns({alias: _get(F.col(source), key) for alias, key in keys.items()})
    return df.withColumns({f"{alias}_t": json_truthy(F.col(alias)) for alias in keys})


def _first_truthy(*aliases: str) -> Column:
    """The first truthy staged field, or else the last one as it is."""
    result = F.col(aliases[-1])
    for alias in reversed(aliases[:-1]):
        result = F.when(F.col(f"{alias}_t"), F.col(alias)).otherwise(result)
    return result


def sample_candidates(elements: DataFrame) -> DataFrame:
    """Quantity elements typed as samples, with ``reject`` set for rows that cannot apply.

    Start is the first truthy of ``date`` and ``startDate``; value the first truthy of
    ``qty``, ``Avg`` and ``value`` (else the last as is, so ``qty: 0`` falls through).
    """
    rows = elements.filter(F.col("name").isin(list(catalog.WEBHOOK_METRICS)))
    rows = _with_fields(
        rows, "d",
        {"_date": "date", "_startDate": "startDate", "_qty": "qty", "_Avg": "Avg", "_value": "value"},
    )
    rows = rows.withColumns(
        {
            "_start_text": json_text(_first_truthy("_date", "_startDate")),
            "_value_v": _first_truthy("_qty", "_Avg", "_value"),
            "_end": _get(F.col("d"), "endDate"),
            "_source": _text_or(_get(F.col("d"), "source"), catalog.DEFAULT_PAYLOAD_SOURCE),
        }
    )
    return (
        rows.select(
            "subject_id",
            "name",
            F.try_element_at(_quantity_map(), F.col("name")).alias("metric"),
            parse_timestamp(F.col("_start_text")).alias("start_ts"),
            "_end",
            json_quantity(F.col("_value_v")).alias("value"),
            F.col("units").alias("unit"),
            F.col("_source").alias("source"),
            F.col("batch").alias("seq_batch"),
            F.col("entry").alias("seq_entry"),
            F.col("pos").alias("seq_pos"),
        )
        .withColumn(
            "end_ts",
            F.when(F.col("_end").isNotNull(), parse_timestamp(json_text(F.col("_end")))).otherwise(F.col("start_ts")),
        )
        .withColumn(
            "reject",
            F.when(F.col("start_ts").isNull(), F.lit("no_start")).when(F.col("value").isNull(), F.lit("no_value")),
        )
        .withColumn("date", utc_date("start_ts"))
        .withColumn("category", F.lit(None).cast("string"))
        .drop("_end")
    ).transform(materialize)


SAMPLE_OUT = [
    "subject_id", "metric", "start_ts", "end_ts", "value", "unit", "source", "date",
    "seq_batch", "seq_entry", "seq_pos",
]


def payload_samples(parsed: DataFrame) -> DataFrame:
    """Quantity samples of valid payloads that have a valid start and value."""
    return sample_candidates(metric_elements(parsed)).filter(F.col("reject").isNull()).select(*SAMPLE_OUT)


def sleep_candidates(elements: DataFrame) -> DataFrame:
    """Sleep elements (nightly stage hours) with their night date; null when it does not parse."""
    rows = elements.filter(F.col("name") == catalog.WEBHOOK_SLEEP)
    rows = _with_fields(rows, "d", {"_date": "date"})
    rows = rows.withColumns(
        {f"_h{i}": json_quantity(_get(F.col("d"), field)) for i, (_c, _l, field) in enumerate(catalog.SLEEP_STAGES)}
    )
    stages = F.array(
        *[
            F.struct(F.lit(cat).alias("category"), F.col(f"_h{i}").alias("hours"))
            for i, (cat, _label, _field) in enumerate(catalog.SLEEP_STAGES)
        ]
    )
    night = F.when(F.col("_date_t"), local_date(json_text(F.col("_date"))))
    return rows.select(
        "subject_id",
        "name",
        night.alias("night"),
        stages.alias("stages"),
        F.coalesce(json_text(_get(F.col("d"), "source")), F.lit(catalog.DEFAULT_PAYLOAD_SOURCE)).alias("source"),
        F.col("batch").alias("seq_batch"),
        F.col("entry").alias("seq_entry"),
        F.col("pos").alias("seq_pos"),
    ).withColumn("reject", F.when(F.col("night").isNull(), F.lit("no_start"))).transform(materialize)


SLEEP_OUT = [
    "subject_id", "start_ts", "end_ts", "category", "unit", "source", "date",
    "seq_batch", "seq_entry", "seq_pos",
]


# The first and last instant that a calendar year of four digits has.
TIMESTAMP_MICROS = (-62_135_596_800e6, 253_402_300_799e6)


def payload_sleep_intervals(parsed: DataFrame) -> DataFrame:
    """Synthetic sleep intervals: one per non-zero stage of each dated night.

    Each starts at 22:00 UTC on the night's date plus the stage's minute offset (its
    position in the stage list, fixed before empty stages are skipped) and lasts the
    given hours. An end outside of the years 1 to 9999 is null.
    """
    nights = sleep_candidates(metric_elements(parsed)).filter(F.col("night").isNotNull())
    exploded = nights.select("*", F.posexplode("stages").alias("offset", "stage"))
    start = F.to_timestamp(F.col("night")) + F.make_dt_interval(
        F.lit(0), F.lit(22), F.col("offset").cast("int")
    )
    hours = F.col("stage.hours")
    end = F.unix_micros("start_ts") + F.round(hours * F.lit(3.6e9))
    return (
        exploded.filter(hours.isNotNull() & (hours != 0))
        .withColumn("start_ts", start)
        .withColumn(
            "end_ts",
            F.timestamp_micros(F.when(end.between(*TIMESTAMP_MICROS), end).cast("long")),
        )
        .select(
            "subject_id", "start_ts", "end_ts", F.col("stage.category").alias("category"),
            F.lit("").alias("unit"), "source", F.col("night").alias("date"),
            "seq_batch", "seq_entry", "seq_pos",
        )
    )


def _is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def workout_candidates(parsed: DataFrame) -> DataFrame:
    """Workouts of valid payloads typed as store rows, with ``reject`` for unusable ones."""
    rows = parsed.filter("ok").select("subject_id", "batch", F.posexplode("workouts").alias("idx", "w"))
    rows = _with_fields(
        rows, "w",
        {
            "_start": "start", "_startDate": "startDate", "_end": "end", "_endDate": "endDate",
            "_distance": "distance", "_totalDistance": "totalDistance",
            "_active": "activeEnergyBurned", "_total": "totalEnergyBurned",
        },
    )
    rows = rows.withColumns(
        {
            "_start_text": json_text(_first_truthy("_start", "_startDate")),
            "_end_raw": _first_truthy("_end", "_endDate"),
            "_has_end": F.col("_end_t") | F.col("_endDate_t"),
            "_dist": _first_truthy("_distance", "_totalDistance"),
            "_energy": _first_truthy("_active", "_total"),
            "_name": _get(F.col("w"), "name"),
            "_points": _array(F.col("w"), "heartRateData"),
        }
    )
    rows = rows.withColumns(
        {
            "_avgs": F.filter(F.transform("_points", lambda p: json_quantity(_get(p, "Avg"))), lambda x: x.isNotNull()),
            "_maxes": F.filter(F.transform("_points", lambda p: json_quantity(_get(p, "Max"))), lambda x: x.isNotNull()),
            "_units": _get(F.col("_dist"), "units"),
            "start_ts": parse_timestamp(F.col("_start_text")),
        }
    )
    return rows.select(
        "subject_id",
        F.when(F.col("_name").isNull(), F.lit(catalog.DEFAULT_WORKOUT_NAME))
        .otherwise(json_text(F.col("_name")))
        .alias("activity_type"),
        "start_ts",
        F.when(F.col("_has_end"), parse_timestamp(json_text(F.col("_end_raw"))))
        .otherwise(F.col("start_ts"))
        .alias("end_ts"),
        (json_quantity(_get(F.col("w"), "duration")) / 60).alias("duration_min"),
        json_quantity(F.col("_dist")).alias("distance"),
        F.when(
            _is_json_object(F.col("_dist")),
            F.when(F.col("_units").isNull(), F.lit("")).otherwise(json_text(F.col("_units"))),
        )
        .otherwise(F.lit(""))
        .alias("distance_unit"),
        json_quantity(F.col("_energy")).alias("energy_kcal"),
        F.when(F.size("_avgs") > 0, F.aggregate("_avgs", F.lit(0.0), lambda a, x: a + x) / F.size("_avgs")).alias(
            "avg_hr"
        ),
        F.array_max("_maxes").alias("max_hr"),
        F.coalesce(json_text(_get(F.col("w"), "source")), F.lit(catalog.DEFAULT_PAYLOAD_SOURCE)).alias("source"),
        utc_date("start_ts").alias("date"),
        F.col("batch").alias("seq_batch"),
        F.lit(0).cast("long").alias("seq_entry"),
        F.col("idx").cast("long").alias("seq_pos"),
        F.when(F.col("start_ts").isNull(), F.lit("no_start")).alias("reject"),
    ).transform(materialize)


WORKOUT_OUT = [
    "subject_id", "activity_type", "start_ts", "end_ts", "duration_min", "distance", "distance_unit",
    "energy_kcal", "avg_hr", "max_hr", "source", "date", "seq_batch", "seq_entry", "seq_pos",
]


def payload_workouts(parsed: DataFrame) -> DataFrame:
    """Workouts of valid payloads whose start parses."""
    return workout_candidates(parsed).filter(F.col("reject").isNull()).select(*WORKOUT_OUT)


REJECT_OUT = ["subject_id", "batch", "item", "index", "reason"]


def payload_rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: invalid payloads, and elements or workouts that cannot apply.

    Unknown metric names are skipped silently, as the exporter sends many metrics the
    store does not keep.
    """
    bad = parsed.filter(~F.col("ok")).select(
        "subject_id", "batch", F.lit("payload").alias("item"), F.lit(None).cast("string").alias("index"),
        F.col("reason"),
    )
    elements = metric_elements(parsed)
    element_index = F.concat_ws("/", F.col("seq_entry").cast("string"), F.col("seq_pos").cast("string"))
    samples = sample_candidates(elements).filter(F.col("reject").isNotNull()).select(
        "subject_id", F.col("seq_batch").alias("batch"), F.col("name").alias("item"),
        element_index.alias("index"), F.col("reject").alias("reason"),
    )
    sleep = sleep_candidates(elements).filter(F.col("reject").isNotNull()).select(
        "subject_id", F.col("seq_batch").alias("batch"), F.col("name").alias("item"),
        element_index.alias("index"), F.col("reject").alias("reason"),
    )
    workouts = workout_candidates(parsed).filter(F.col("reject").isNotNull()).select(
        "subject_id", F.col("seq_batch").alias("batch"), F.lit("workout").alias("item"),
        F.col("seq_pos").cast("string").alias("index"), F.col("reject").alias("reason"),
    )
    return bad.unionByName(samples).unionByName(sleep).unionByName(workouts)


def latest_valid_payload(parsed: DataFrame) -> DataFrame:
    """Per subject, the valid arrival with the greatest batch, body exactly as received."""
    return (
        parsed.filter("ok")
        .groupBy("subject_id")
        .agg(F.max_by(F.struct("batch", "body"), F.col("batch")).alias("p"))
        .select("subject_id", "p.batch", "p.body")
    )
