"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.corpus import ROW_ID, ROW_TEXT, WORD, staged, with_identity
from vitalflow.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
# Bits of a document's hash that one histogram resolves.
LEVEL_BITS = 12
HASH_BITS = 60


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Words to take from each source, from one row ``source, source_size`` per source.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``total_share`` of all words by weight. None gets more than ``max_repeats`` times its
    own size; the others share the excess by weight until none is above.

    That end state gives every source ``min(limit, level * weight)`` for one common level,
    so sources sorted by limit per weight are full up to some point and share the rest.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    by_fill = Window.orderBy("fill", "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turns = F.array(*map(F.lit, weights))
    levels = (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(turns, F.col("place") % len(weights)))
        .withColumn("limit", F.col("source_size").cast("double") * max_repeats)
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(total_share))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("limit").over(by_fill), F.lit(0.0)))
        .withColumn(
            "sharing", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_fill), F.lit(0.0))
        )
        .withColumn("level", F.col("left") / F.col("sharing"))
    )
    # The first source that isn't filled sets the level for itself and all after it.
    level = F.min(F.when(F.col("level") < F.col("fill"), F.struct("fill", "place", "level"))).over(everything)["level"]
    return levels.select(
        "source",
        "source_size",
        F.least(F.coalesce(level * F.col("weight"), F.col("limit")), "limit").alias("target"),
    )


def _bucket(depth: int) -> Column:
    """The hash's next LEVEL_BITS after the first ``depth`` levels."""
    return F.shiftright("hash", HASH_BITS - LEVEL_BITS * (depth + 1)).bitwiseAND((1 << LEVEL_BITS) - 1)


def hash_thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash below which documents add up to its budget: ``source, threshold``.

    Takes ``source, hash, size`` and ``source, budget``. A histogram of words by the hash's
    leading bits tells which bucket the budget ends in; only that bucket is resolved
    further, by its next bits, until the end falls on a single hash. Documents of a
    smaller budget are always among those of a larger one. The document on the end is in
    if that comes nearer to the budget. Sources match null-safe. A source whose documents
    don't exceed its budget has no row.
    """
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("prefix"))
    for depth in range(HASH_BITS // LEVEL_BITS):
        known = ends.withColumnRenamed("source", "of")
        inside = F.shiftright("hash", HASH_BITS - LEVEL_BITS * depth) == F.col("prefix")
        histogram = (
            docs.join(known, docs["source"].eqNullSafe(known["of"]) & inside)
            .groupBy("source", "prefix", "left", _bucket(depth).alias("bucket"))
            .agg(F.sum("size").alias("size"))
        )
        before = F.col("upto") - F.col("size")
        found = (
            histogram.withColumn("upto", F.sum("size").over(running))
            .groupBy("source", "prefix", "left")
            .agg(
                F.min(F.when(F.col("upto") > F.col("left"), F.struct("bucket", before.alias("before"), "size"))).alias("end")
            )
        )
        # Where everything fits, the end lies behind the last bucket of this prefix.
        bucket = F.coalesce("end.bucket", F.lit(1 << LEVEL_BITS))
        ends = staged(
            found.select(
                "source",
                (F.col("left") - F.coalesce("end.before", F.lit(0))).alias("left"),
                (F.shiftleft("prefix", LEVEL_BITS) + bucket).alias("prefix"),
                F.coalesce("end.size", F.lit(0)).alias("size"),
            ),
            "mix-ends",
        )
        last, ends = ends, ends.drop("size")
    nearer = (F.col("left") * 2 > F.col("size")).cast("long")
    return last.select("source", (F.col("prefix") + nearer).alias("threshold"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How often a mixture takes each document, so that every source comes near its target.

    Takes ``doc_id, text, source``; returns one row per input row with ``doc_id``,
    ``size`` (words; 0 for a null text), ``source_size``, ``target``, ``copies`` and the
    identity columns. A source with a target of ``n`` whole times its size and a rest gives
    every document ``n`` times, and once more those whose hash is below the threshold for
    the rest. The hash covers id and text, so reruns agree and rows that repeat both are
    taken alike. No rows give an empty result.
    """
    rows = staged(
        with_identity(docs.select("doc_id", "text", "source")).select(
            "doc_id",
            "source",
            ROW_ID,
            ROW_TEXT,
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(ROW_ID, ROW_TEXT), 64 - HASH_BITS).alias("hash"),
        ),
        "document-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(
        source_targets(sizes, weights, total_share, max_repeats).withColumn("whole", whole), "source-targets"
    )
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    limits = hash_thresholds(rows, budgets).withColumnRenamed("source", "of")
    # Every rest is below its source's size, so only sources without any words have no threshold.
    plan = (
        targets.join(limits, targets["source"].eqNullSafe(limits["of"]), "left")
        .drop("of")
        .withColumnRenamed("source", "of")
        .withColumn("threshold", F.coalesce("threshold", F.lit(0)))
    )
    return rows.join(plan, rows["source"].eqNullSafe(plan["of"])).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.least(F.col("whole") + (F.col("hash") < F.col("threshold")).cast("long"), F.lit(max_repeats)).alias("copies"),
        ROW_ID,
        ROW_TEXT,
    )


def take_mixture(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as many times as ``mix`` takes it."""
    taken = (
        mix(docs, weights, total_share, max_repeats)
        .where("copies > 0")
        .groupBy(ROW_ID, ROW_TEXT)
        .agg(F.max("copies").cast("int").alias("__copies"))
    )
    return (
        with_identity(docs)
        .join(taken, [ROW_ID, ROW_TEXT])
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
        .select(docs.columns)
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words a mixture of all documents takes from each."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
