"""Input tables and the typed schemas of the store.

Tables live as Parquet under one folder, one ``<name>.parquet`` each. Readers take that
folder as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitalflow.session import prepare

SEQ_COLUMNS = ["seq_batch", "seq_entry", "seq_pos"]

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("seq_batch", T.LongType()),
        T.StructField("seq_entry", T.LongType()),
        T.StructField("seq_pos", T.LongType()),
    ]
)
SAMPLE_COLUMNS = SAMPLE_SCHEMA.fieldNames()

# Sleep rows as the sleep operators return them: samples without metric and value.
SLEEP_COLUMNS = [c for c in SAMPLE_COLUMNS if c not in ("metric", "value")]

WORKOUT_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.StringType()),
        T.StructField("activity_type", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("duration_min", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("distance_unit", T.StringType()),
        T.StructField("energy_kcal", T.DoubleType()),
        T.StructField("avg_hr", T.DoubleType()),
        T.StructField("max_hr", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("seq_batch", T.LongType()),
        T.StructField("seq_entry", T.LongType()),
        T.StructField("seq_pos", T.LongType()),
    ]
)
WORKOUT_COLUMNS = WORKOUT_SCHEMA.fieldNames()

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("attr_names", T.ArrayType(T.StringType())),
        T.StructField("attr_values", T.ArrayType(T.StringType())),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table ``<root>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
