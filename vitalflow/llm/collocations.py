"""Phrases whose words occur together more often than apart.

Set-oriented mining in rounds of growing length. The relation of word occurrences is written
once, sorted by piece of text and position. Each round joins the occurrences of frequent phrases
with the words that follow them, counts the longer phrases by group, and keeps the frequent ones
for the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.corpus import Shared, bound_batches, staged
from vitalflow.sources.tables import read_table

MIN_COUNT = 10
MAX_WORDS = 3
# A phrase goes if a longer one around it has this share of its occurrences, in percent.
COVERED_PERCENT = 50
TOP = 2_000
SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Marks the end of a piece among the words; it can't be in one.
BREAK = b"."
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9)
# Slots of the filter that tells which phrases are frequent: 16 MB, however many there are.
FILTER_BITS = 27
PROBES = 2


def words_by_piece(text: bytes | None) -> list[bytes]:
    """Lower-cased words in order, with a ``BREAK`` behind each piece."""
    return ((text or b"").translate(_PIECES) + BREAK).replace(BREAK, b" . ").split()


def occurrences(docs: DataFrame) -> DataFrame:
    """The relation of all word occurrences, from ``text, lang``.

    A row holds some texts of one language: its distinct ``words``, and ``places``, the number
    of the word at each position of each piece in order. A -1 stands between two pieces, so
    neighbours in the array are neighbours in a piece.
    """
    bound_batches()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens: dict[str, list[bytes]] = {}
            for text, lang in zip(*batch.columns, strict=True):
                tokens.setdefault(lang.as_py(), []).extend(words_by_piece(text.as_py()))
            for lang, words in tokens.items():
                coded = pa.array(words, pa.binary()).dictionary_encode()
                codes = coded.indices.to_numpy()
                stop = coded.dictionary.index(BREAK).as_py()
                places = np.where(codes == stop, -1, codes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([coded.dictionary.to_pylist()], pa.list_(pa.binary())), pa.array([places])],
                    names=["lang", "words", "places"],
                )

    rows = docs.select(F.col("text").cast("binary"), F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    return staged(rows.mapInArrow(encode, "lang string, words array<binary>, places array<int>"), "word-occurrences", wide=True)


def _mixed(so_far: np.ndarray | int, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase from the hash of all but its last word, and that of this word."""
    so_far = np.asarray(so_far, dtype=np.uint64)
    return (so_far << np.uint64(21) | so_far >> np.uint64(43)) ^ word


def _mixed_column(so_far: Column, word: Column) -> Column:
    """``_mixed`` as a Spark expression."""
    return F.shiftleft(so_far, 21).bitwiseOR(F.shiftrightunsigned(so_far, 43)).bitwiseXOR(F.xxhash64(word))


class FrequentPhrases:
    """A Bloom filter of phrases. It knows all frequent ones, and may take others for frequent.

    Those cost time only: what a later round counts is judged by its own count.
    """

    def __init__(self, frequent: DataFrame) -> None:
        phrase = F.aggregate(F.array_append(F.split("phrase", " "), F.col("lang")), F.lit(0).cast("long"), _mixed_column)
        slots = [F.shiftrightunsigned("hash", FILTER_BITS * k).bitwiseAND((1 << FILTER_BITS) - 1) for k in range(PROBES)]
        maps = (
            frequent.select(phrase.alias("hash"))
            .select(F.explode(F.array(*slots)).alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
            .toArrow()
        )
        # Spark numbers buckets from 1, but for slot 0, which starts one of its own.
        self._bits = np.zeros((1 << FILTER_BITS - 15) + 1, dtype="V4096").view(np.uint8).reshape(-1, 4096)
        for bucket, bits in zip(maps.column("bucket").to_pylist(), maps.column("bits").to_pylist(), strict=True):
            self._bits[bucket] |= np.frombuffer(bits, dtype=np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for probe in range(PROBES):
            slot = (hashes >> np.uint64(FILTER_BITS * probe)).astype(np.int64) & (1 << FILTER_BITS) - 1
            bucket, bit = np.where(slot > 0, (slot - 1 >> 15) + 1, 0), np.where(slot > 0, slot - 1 & 32_767, 0)
            found &= (self._bits[bucket, bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
        return found


def _phrase_counts(occurring: DataFrame, length: int, frequent: FrequentPhrases | None) -> DataFrame:
    """Count the phrases of ``length`` words: ``lang, phrase, count``.

    Those that begin or end with a phrase that isn't ``frequent`` are left out.
    """
    known = Shared(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, places in zip(*batch.columns, strict=True):
                lang, words, places = lang.as_py(), words.values, places.values.to_numpy()
                starts = np.flatnonzero(places >= 0)
                if length > 1:
                    last = np.uint64(xxhash.xxh64_intdigest(lang.encode(), 42))
                    digests = [xxhash.xxh64_intdigest(word, 42) for word in words.to_pylist()]
                    hashes = np.array(digests, dtype=np.uint64)[places]
                    joined = reduce(_mixed, (hashes[k : len(places) - length + 2 + k] for k in range(length - 1)), 0)
                    shorter = np.zeros(len(places), dtype=bool)
                    shorter[: len(joined)] = known.value.has(_mixed(joined, last))
                    for k in range(length - 1):
                        shorter[: len(places) - k] &= places[k:] >= 0
                    # Two frequent phrases one place apart make up the longer one.
                    starts = np.flatnonzero(shorter[:-1] & shorter[1:])
                groups = np.zeros(len(starts), dtype=np.int64)
                for k in range(length):
                    keys = groups * len(words) + places[starts + k]
                    _, first, groups = np.unique(keys, return_index=True, return_inverse=True)
                if not len(starts):
                    continue
                spelled = [words.take(pa.array(places[starts[first] + k])) for k in range(length)]
                phrases = pc.binary_join_element_wise(*spelled, b" ") if length > 1 else spelled[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(first)), phrases, pa.array(np.bincount(groups))], names=["lang", "phrase", "count"]
                )

    return (
        occurring.mapInArrow(count, "lang string, phrase binary, count long")
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .withColumn("phrase", F.col("phrase").cast("string"))
    )


def _part(first: int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def _scored(frequent: DataFrame) -> DataFrame:
    """Candidates of two or more words with the counts and score of their weakest cut."""
    parts = frequent.select("lang", F.col("phrase").alias("part"), F.col("count").alias("n_part"))
    cuts = (
        frequent.withColumn("words", F.split("phrase", " "))
        .where(F.size("words") > 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
        .select(
            "lang", "phrase", F.col("count").alias("a"), "cut", _part(1, F.col("cut")).alias("left"),
            F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"),
        )
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "n_part": name}), ["lang", side])
    whole = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", whole["a"] * whole["a"] * F.lit(SCALE).cast("decimal(7,0)"), whole["l"] * whole["r"])
    return (
        cuts.withColumn("score", score.cast("long"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _around(frequent: DataFrame) -> DataFrame:
    """For each phrase inside of longer ones, the largest count among those: ``lang, phrase, around``."""
    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " ")
            ),
        )
    )
    longer = frequent.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 2)
    inner = longer.select("lang", F.explode(spans).alias("phrase"), "count")
    return inner.groupBy("lang", "phrase").agg(F.max("count").alias("around"))


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words per language whose words belong together.

    Takes ``text, lang`` and returns ``lang, rank, phrase, a, l, r, n, score``. Words never reach
    over ``.,;:!?`` or a line's end. Cutting a phrase in two gives a score: a million times its
    count ``a`` squared, over the product of the parts' counts ``l`` and ``r``; the weakest cut
    counts. Phrases with fewer than ``min_count`` occurrences don't, nor do those that mostly occur
    within a longer one. ``n`` is the number of the language's words.

    A null text counts as empty, a null language as ``und``; repeated rows count as often as they
    come; other columns are ignored. An empty table gives an empty result.
    """
    occurring = occurrences(docs)
    counted = staged(_phrase_counts(occurring, 1, None), "phrases-1")
    frequent = [counted.where(F.col("count") >= min_count)]
    for length in range(2, max_words + 1):
        found = _phrase_counts(occurring, length, FrequentPhrases(frequent[-1]))
        frequent.append(staged(found.where(F.col("count") >= min_count), f"phrases-{length}"))
    every = reduce(DataFrame.unionByName, frequent)
    scored = _scored(every).join(_around(every), ["lang", "phrase"], "left")
    kept = scored.where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True))).drop("around")
    best = F.desc("score"), F.desc("a"), "phrase"
    # First the best of every share of a language, so that no task sorts a whole language.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares)).alias("share")
    leading = (
        kept.select("*", share)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best)))
        .where(F.col("rank") <= top)
    )
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    sizes = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's strongest phrases over all documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
