"""Language identification with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.corpus import Shared
from vitalflow.sources.tables import read_table

# Documents per language that the filters are learned from, chosen by their id's hash.
SAMPLE_DOCS = 1_000
# An n-gram counts as a language's if this share of its sample documents have it.
MIN_SHARE = 0.003
GRAM = 3
SLOTS = 1 << 18
PROBES = 3
UNDETERMINED = "und"
# Texts are looked at together up to about this many characters; a longer one comes alone.
BATCH_CHARS = 500_000


@dataclass
class LanguageFilters:
    """Bloom filters of all languages in one array: a bit per language in every slot.

    One look at an n-gram's slots returns the set of languages that have it. ``slots`` has
    a row of 64-bit words per slot, so any number of languages fits.
    """

    languages: list[str]
    slots: np.ndarray

    @property
    def false_positives(self) -> np.ndarray:
        """Per language, how often an n-gram that it lacks seems to be there."""
        return np.array([self.has(self.slots, k).mean() ** PROBES for k in range(len(self.languages))])

    @staticmethod
    def has(words: np.ndarray, language: int) -> np.ndarray:
        return (words[:, language // 64] >> np.uint64(language % 64) & np.uint64(1)).astype(bool)

    def languages_of(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the language bits that all of its slots have."""
        found = self.slots[slot_of(grams, 0)]
        for probe in range(1, PROBES):
            found &= self.slots[slot_of(grams, probe)]
        return found


def slot_of(grams: np.ndarray, probe: int) -> np.ndarray:
    """The slot of each n-gram for one of the filter's hash functions."""
    mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * probe * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return (mixed >> np.uint64(40) ^ mixed >> np.uint64(13)) & np.uint64(SLOTS - 1)


def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def grams_of(texts: list[str], is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams around every letter of the texts, and the text that each is from.

    Letters are lower-cased and all else counts as a space.
    """
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), dtype=np.uint32)
    letter = is_letter[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    middle = np.flatnonzero(letter)
    grams = np.zeros(len(middle), dtype=np.uint64)
    for step in range(-(GRAM // 2), GRAM - GRAM // 2):
        grams = grams << np.uint64(21) | codes[middle + step]
    ends = np.cumsum([len(text) for text in padded])
    return grams, np.searchsorted(ends, middle, side="right")


def _batches(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in groups of bounded length, each with the place of its first; null counts as empty."""
    at, group, chars = 0, [], 0
    for text in texts:
        group.append(text.as_py() or "")
        chars += len(group[-1])
        if chars >= BATCH_CHARS:
            yield at, group
            at, group, chars = at + len(group), [], 0
    if group:
        yield at, group


def learn_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, min_share: float = MIN_SHARE) -> LanguageFilters:
    """Fit filters to ``doc_id, text, lang`` rows; those without a language are ignored.

    Learns from about ``sample_docs`` documents per language (all, if it has fewer), those
    with the lowest hashes of their ids, whole texts. What reaches the driver is one row per
    language and one per used filter slot.
    """
    labelled = labelled.where("lang IS NOT NULL").select("lang", "text", F.xxhash64("doc_id").alias("__order"))
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    cutoffs = {lang: int(2**64 * min(1.0, sample_docs / sizes[lang])) - 2**63 - 1 for lang in languages}
    words = max(1, -(-len(languages) // 64))
    slots = np.zeros((SLOTS, words), dtype=np.uint64)
    if not languages:
        return LanguageFilters([], slots)
    known = F.create_map(
        *(
            column
            for i, lang in enumerate(languages)
            for column in (F.lit(lang), F.struct(F.lit(i).alias("at"), F.lit(cutoffs[lang]).cast("long").alias("cutoff")))
        )
    )
    sample = (
        labelled.withColumn("__known", known[F.col("lang")])
        .where(F.col("__order") <= F.col("__known.cutoff"))
        .select(F.col("__known.at").alias("language"), "text")
    )
    needed = F.array(*(F.lit(min_share * min(sizes[lang], sample_docs)) for lang in languages))
    table = letters()

    def distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(*batch.columns, strict=True):
                grams = np.unique(grams_of([text.as_py() or ""], table)[0]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(grams), language.as_py(), dtype=np.int32)), pa.array(grams)],
                    names=["language", "gram"],
                )

    def used_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("gram").to_numpy().view(np.uint64)
            for probe in range(PROBES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("language"), pa.array(slot_of(grams, probe).astype(np.int32))], names=["language", "slot"]
                )

    bits = (
        sample.mapInArrow(distinct_grams, "language int, gram long")
        .groupBy("language", "gram")
        .count()
        .where(F.col("count") >= F.get(needed, F.col("language")))
        .select("language", "gram")
        .mapInArrow(used_slots, "language int, slot int")
        .groupBy("slot", F.floor(F.col("language") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, language % 64)")).alias("bits"))
        .toArrow()
    )
    at = bits.column("slot").to_numpy(), bits.column("word").to_numpy()
    slots[at] = bits.column("bits").to_numpy().view(np.uint64)
    return LanguageFilters(languages, slots)


def identified(text: str, filters: LanguageFilters) -> Column:
    """Struct ``lang, score`` for a text column, from the whole text.

    Counts per language how many of the text's n-grams its filter has, takes off what the
    filter's false positives add, and picks the largest (of equals, the language with most
    labelled documents).
    ``score`` is that language's share of the n-grams, 0 to 1. A null text, one without
    letters, or nothing learned gives ``und`` with score 0.
    """
    shared = Shared((filters, letters()))  # a fixed number of slots

    @F.arrow_udf("struct<lang string, score double>")
    def identify(texts: pa.Array) -> pa.Array:
        filters, is_letter = shared.value
        false = filters.false_positives
        chosen: list[str] = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for start, group in _batches(texts):
            grams, of = grams_of(group, is_letter)
            total = np.bincount(of, minlength=len(group))
            if not filters.languages or not len(grams):
                continue
            found = filters.languages_of(grams)
            hits = np.stack(
                [np.bincount(of[filters.has(found, k)], minlength=len(group)) for k in range(len(filters.languages))]
            )
            shares = np.clip((hits / np.maximum(total, 1) - false[:, None]) / (1 - false[:, None]), 0, 1)
            best = shares.argmax(axis=0)
            for i in np.flatnonzero(total).tolist():
                chosen[start + i] = filters.languages[best[i]]
                scores[start + i] = shares[best[i], i]
        return pa.StructArray.from_arrays([pa.array(chosen, pa.string()), pa.array(scores)], names=["lang", "score"])

    return identify(text)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_unknown_languages(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """``docs`` without texts in none of the languages that its own labels teach.

    A document goes if it has no letters, or if fewer than ``min_score`` of its n-grams are
    known in any one language. Where no document has a label, all with letters stay. All
    columns stay.
    """
    filters = learn_languages(docs.where(~held_out("doc_id")))
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identified("text", filters)
    return docs.withColumn("__found", found).where(
        (F.col("__found.lang") != UNDETERMINED) & (F.col("__found.score") >= min_score)
    ).drop("__found")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    filters = learn_languages(docs.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), identified("text", filters).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
