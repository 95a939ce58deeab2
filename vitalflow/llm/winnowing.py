"""Document fingerprints by winnowing, in Spark expressions only."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.corpus import ROW_ID, ROW_TEXT, let, with_identity
from vitalflow.sources.tables import read_table

# Both are powers of two: hashes of 4 words, the smallest of each 8 in a row.
GRAM_WORDS = 4
WINDOW_GRAMS = 8
LAST = 2**31 - 1
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _combined(values: Column, step: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each value with the one ``step`` places on; past the end that is null."""
    return let(values, lambda v: F.transform(v, lambda x, i: combine(x, F.get(v, i + step))))


def _doubled(values: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each ``width`` neighbours, by combining pairs of combinations half as wide."""
    step = 1
    while step < width:
        values = _combined(values, step, combine)
        step *= 2
    return let(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - width + 1, F.least(F.size(v), F.lit(1)))))


def winnowed(text: Column) -> Column:
    """Fingerprint of a text: an ``array<bigint>`` of selected word-gram hashes with their positions.

    Rolls a hash over every ``GRAM_WORDS`` words and selects the smallest of each
    ``WINDOW_GRAMS`` neighbouring hashes, the rightmost of equals. Any
    ``GRAM_WORDS + WINDOW_GRAMS - 1`` words that two texts share give both a common hash.
    The upper half of an entry is the hash, the lower half counts down with the gram's
    position. Shorter texts have one gram or one window; null or wordless texts none.
    """
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+", "")
    words = let(F.split(trimmed, WHITE_SPACE), lambda w: F.filter(w, lambda x: x != ""))
    grams = _doubled(F.transform(words, lambda w: F.xxhash64(w)), GRAM_WORDS, lambda a, b: F.xxhash64(a, b))
    placed = F.transform(grams, lambda g, i: g.bitwiseAND(-(2**32)).bitwiseOR((F.lit(LAST) - i).cast("long")))
    return F.array_distinct(_doubled(placed, WINDOW_GRAMS, lambda a, b: F.least(a, b)))


def gram_hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda p: F.shiftright(p, 32).cast("int")))


def gram_positions(fingerprint: Column) -> Column:
    """Positions of a fingerprint's grams, counted in words from 0."""
    return F.transform(fingerprint, lambda p: (F.lit(LAST) - p.bitwiseAND(LAST)).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of hashes; two empty sets are equal."""
    return let(
        F.size(F.array_intersect(a, b)),
        lambda both: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / (F.size(a) + F.size(b) - both)),
    )


def _constants(values: list[int], kind: str) -> Column:
    """An array of constants that takes one literal in the plan, however long it is."""
    if not values:
        return F.array().cast(f"array<{kind}>")
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def range_of(cuts: list[int]) -> Column:
    """Number of the range that a row belongs to, for sorted ``cuts`` that part all ids evenly.

    A range ends with its cut. An id that fills several ranges is the cut of each; its rows are
    dealt over them by their text's hash. Ranges follow each other in the order of id and hash.
    """
    counts = Counter(cuts)
    # The ids above the last cut have a range of their own.
    ends, shares = list(counts), [*counts.values(), 1]
    table, steps = _constants(ends, "long"), [1 << k for k in reversed(range(len(ends).bit_length()))]
    place = F.aggregate(
        _constants(steps, "int"),
        F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) < F.col(ROW_ID), at + step).otherwise(at),
    )
    if len(ends) == len(cuts):
        return place
    firsts = _constants([0, *accumulate(shares)], "int")

    def dealt(at: Column) -> Column:
        share = F.get(_constants(shares, "int"), at)
        part = F.floor((F.col(ROW_TEXT) / F.lit(2.0**64) + 0.5) * share).cast("int")
        return F.get(firsts, at) + F.when(F.get(table, at) == F.col(ROW_ID), F.least(part, share - 1)).otherwise(0)

    return let(place, dealt)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document that follows by descending ``doc_id``; the first follows the last.

    Documents are dealt into ranges of about equal size, and each range's first one also into
    the range before it, so no task sorts more than a range. The driver holds one row per range.
    Rows under one id, or without any, are ordered by their text's hash, and take as many ranges
    as they fill. Only copies of one text under one id stay together.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # several a task, to even them out
    keyed = with_identity(docs)
    cuts = keyed.agg(
        F.percentile_approx(ROW_ID, [k / ranges for k in range(1, ranges)] or [0.5], max(10_000, 100 * ranges))
    ).first()[0]
    dealt = keyed.withColumn("__range", range_of(sorted(cuts or [])))
    heads = sorted(
        dealt.groupBy("__range").agg(F.max(F.struct(ROW_ID, ROW_TEXT)).alias("head")).collect(), key=lambda row: row["__range"]
    )
    # The head of a range follows the last document of the next higher one.
    above = {row["__range"]: after["__range"] for row, after in zip(heads, heads[1:] + heads[:1], strict=True)}
    head = {row["__range"]: row["head"] for row in heads}
    numbers = range(max(head, default=-1) + 1)
    to = F.get(_constants([above.get(n, -1) for n in numbers], "int"), F.col("__range"))
    is_head = F.lit(True)
    for k, name in enumerate((ROW_ID, ROW_TEXT)):
        of_heads = _constants([head[n][k] if n in head else 0 for n in numbers], "long")
        is_head &= F.get(of_heads, F.col("__range")) == F.col(name)
    own = F.struct(F.col("__range").alias("range"), F.lit(False).alias("extra"))
    more = F.struct(to.alias("range"), F.lit(True).alias("extra"))
    order = Window.partitionBy("__at.range").orderBy("__at.extra", F.desc(ROW_ID), F.desc(ROW_TEXT))
    return (
        dealt.withColumn("__at", F.explode(F.when(is_head, F.array(own, more)).otherwise(F.array(own))))
        .withColumns({f"next_{name}": F.lead(name).over(order) for name in columns})
        .where("NOT __at.extra")
        .drop("__range", "__at", ROW_ID, ROW_TEXT)
    )


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints react when the second half of a text is replaced by the next document's start.

    For each document: its length, the edited text's checksum, digests of both
    fingerprints, and the likeness of its fingerprint to the edited text's and to the next
    document's. ``marks`` is the fingerprint itself: ``gram_hashes`` and ``gram_positions`` read
    from it where documents match. Null texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts.withColumn("marks", winnowed(F.col("text"))), ["text", "marks"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substr("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substr("next_text", F.lit(1), half)
    )
    rows = (
        paired.withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", edited)
        .withColumn("hashes", gram_hashes(F.col("marks")))
        .withColumn("next_hashes", gram_hashes(F.col("next_marks")))
        .withColumn("edited_hashes", gram_hashes(winnowed(F.col("edited"))))
    )

    def digest(hashes: str) -> Column:
        return F.md5(F.array_join(F.col(hashes).cast("array<string>"), " "))

    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        digest("hashes").alias("fingerprint"),
        digest("edited_hashes").alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
        "marks",
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_sensitivity(read_table(spark, sf_dir, "documents"))
