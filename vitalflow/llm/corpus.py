"""What the corpus operators share: row identity, staged tables and expression helpers."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.session import run_dir

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Identity of a row while an operator passes it around. Ids need not be unique or present:
# rows that share both the id and the text are interchangeable.
ROW_ID, ROW_TEXT = "__row_id", "__row_text"
NO_ID = 2**63 - 1


# Bytes of text that a Python worker gets at once, unless one text alone is larger.
BATCH_BYTES = 4 << 20


def bound_batches() -> None:
    """Bound the batches that Python functions get by size: documents differ in length by far."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def with_identity(docs: DataFrame) -> DataFrame:
    """Add the identity columns; a null ``doc_id`` counts as the largest id."""
    return docs.withColumns(
        {
            ROW_ID: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
            ROW_TEXT: F.xxhash64("text"),
        }
    )


def staged(df: DataFrame, purpose: str, wide: bool = False) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage, so that a lost executor costs a reread and not a recomputation, and
    gives the planner the table's true size. ``wide`` rows hold megabytes each: every one is a row
    group of its own, since tasks write and read whole row groups in memory.
    """
    path = run_dir(df.sparkSession, purpose)
    writer = df.write.option("parquet.block.row.count.limit", 1) if wide else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


class Shared:
    """A broadcast value of bounded size for Python functions; executors need not know its class."""

    def __init__(self, value: Any) -> None:
        bound_batches()
        self._packed = SparkSession.active().sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Any:
        if self._value is None:
            self._value = pickle.loads(self._packed.value)
        return self._value
