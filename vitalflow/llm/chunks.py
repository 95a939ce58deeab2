"""Substring deduplication by content-defined chunks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.corpus import NO_ID, ROW_ID, ROW_TEXT, WORD, bound_batches, staged, with_identity
from vitalflow.sources.tables import read_table

# A chunk ends at a word whose rolling hash is the smallest within this many words on
# either side: chunks have over REACH words, twice that on average.
REACH = 3
# Repeated text shorter than this stays, unless it is a whole document: common phrases repeat by chance.
MIN_WORDS = 20
# Seed for digests of whole short texts, so that these match each other and no passage.
WHOLE_TEXT = 1


def chunk_ends(hashes: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Word positions at which chunks end, from the 64-bit hashes of a text's words.

    The gear hash shifts by half its width per word, so it covers two words. With the
    comparison it makes an end depend on nearby words alone: text inserted before a passage
    moves its ends along and changes none beyond the insertion's neighbourhood.
    """
    rolled = hashes.copy()
    rolled[1:] += hashes[:-1] << np.uint64(32)
    lowest = np.ones(len(rolled), dtype=bool)
    for step in range(1, min(reach, len(rolled) - 1) + 1):
        lowest[step:] &= rolled[step:] < rolled[:-step]
        lowest[:-step] &= rolled[:-step] <= rolled[step:]
    return np.append(np.flatnonzero(lowest[:-1]) + 1, len(rolled))


def passages(text: bytes | None, reach: int = REACH, min_words: int = MIN_WORDS) -> tuple[list[int], ...]:
    """Digests of each two neighbouring chunks of a text, with the words they span.

    Returns ``digests, starts, stops, repeats``; ``repeats`` marks a digest that the text
    had before. A text of fewer than ``min_words`` words has one digest of all its words,
    which only its copies share; one without words has none.
    """
    words = text.split() if text else []
    digest = xxhash.xxh3_64_intdigest
    if not words:
        return [], [], [], []
    if len(words) < min_words:
        return [digest(b" ".join(words), seed=WHOLE_TEXT) - 2**63], [0], [len(words)], [False]
    bounds = [0, *chunk_ends(np.array([digest(word) for word in words], dtype=np.uint64), reach).tolist()]
    at = list(accumulate(map(len, words), lambda end, size: end + 1 + size, initial=-1))
    joined, seen = b" ".join(words), set()
    digests, starts, stops, repeats = [], [], [], []
    for start, stop in zip(bounds, bounds[2:] or bounds[1:], strict=False):
        value = digest(joined[at[start] + 1 : at[stop]]) - 2**63
        digests.append(value)
        starts.append(start)
        stops.append(stop)
        repeats.append(value in seen)
        seen.add(value)
    return digests, starts, stops, repeats


def passage_digests(docs: DataFrame, reach: int = REACH, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of every document: its digest, the document's identity and the words it spans."""
    bound_batches()

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, texts = batch.columns
            for low in range(0, len(batch), 256):  # keeps a batch's rows bounded by a few texts
                found = [passages(text.as_py(), reach, min_words) for text in texts[low : low + 256]]
                of = np.repeat(np.arange(low, low + len(found)), [len(f[0]) for f in found])
                flat = [[value for f in found for value in f[k]] for k in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(flat[0], pa.int64()),
                        ids.take(pa.array(of)),
                        hashes.take(pa.array(of)),
                        pa.array(flat[1], pa.int32()),
                        pa.array(flat[2], pa.int32()),
                        pa.array(flat[3], pa.bool_()),
                    ],
                    names=["digest", ROW_ID, ROW_TEXT, "start", "stop", "repeated"],
                )

    schema = f"digest long, {ROW_ID} long, {ROW_TEXT} long, start int, stop int, repeated boolean"
    return docs.select(ROW_ID, ROW_TEXT, F.col("text").cast("binary")).mapInArrow(digest_batches, schema)


def without_spans(text: str, starts: list[int], stops: list[int], min_words: int = MIN_WORDS) -> str:
    """``text`` without the words in ``[start, stop)`` spans, where joined spans have ``min_words`` or are all it has."""
    cuts: list[list[int]] = []
    for start, stop in sorted(zip(starts, stops, strict=True)):
        if cuts and start <= cuts[-1][1]:
            cuts[-1][1] = max(cuts[-1][1], stop)
        else:
            cuts.append([start, stop])
    begins = [word.start() for word in re.finditer(WORD, text)] + [len(text)]
    cuts = [cut for cut in cuts if cut[1] - cut[0] >= min(min_words, len(begins) - 1)]
    if not cuts:
        return text
    kept, at = [], 0
    for start, stop in cuts:
        kept.append(text[at : begins[start]])
        at = begins[stop]
    return "".join([*kept, text[at:]])


def with_own_identity(docs: DataFrame) -> DataFrame:
    """Add the identity columns so that rows without a ``doc_id`` are documents of their own.

    They come after all others: first one row of each text, then its copies.
    """
    unnamed = staged(
        with_identity(docs.where("doc_id IS NULL")).withColumn("__place", F.monotonically_increasing_id()), "rows-without-id"
    )
    firsts = unnamed.groupBy(ROW_TEXT).agg(F.min("__place").alias("__first"))
    placed = unnamed.join(firsts, ROW_TEXT).withColumn(
        ROW_ID, F.when(F.col("__place") == F.col("__first"), F.lit(NO_ID - 1)).otherwise(F.lit(NO_ID))
    )
    return with_identity(docs.where("doc_id IS NOT NULL")).unionByName(placed.drop("__place", "__first"))


def drop_repeated_passages(docs: DataFrame, reach: int = REACH, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from ``text`` every passage that an earlier document, or the same one before, has too.

    Documents are cut into content-defined chunks; each two neighbouring chunks form a
    passage, known by its digest. A passage stays in the document with the smallest
    ``doc_id`` that has it, at its first place there, and goes everywhere else, where at
    least ``min_words`` consecutive words go. A shorter document goes only as a whole, if an
    earlier one has the same words. Words and white space outside of removed
    passages stay as they are. All rows and columns stay; ``n_chars``, if present, is set
    to the new length. A document that repeats others entirely is left with an empty text.

    A null text stays null. Rows under one ``doc_id`` count as one document, so they don't
    lose what they share with each other. Each row without an id is a document of its own,
    after all that have one; among those the smallest hash of the text goes first.
    """
    keyed = with_own_identity(docs)
    rows = passage_digests(keyed, reach, min_words)
    unnamed = F.col(ROW_ID) == NO_ID - 1
    first = (
        rows.groupBy("digest")
        .agg(
            F.min(ROW_ID).alias("owner"),
            F.min(F.when(unnamed, F.col(ROW_TEXT))).alias("owner_text"),
            F.count("*").alias("times"),
        )
        .where("times > 1")
    )
    spans = (
        rows.join(first.select("digest", "owner", "owner_text"), "digest")
        .where(
            F.col("repeated") | (F.col(ROW_ID) != F.col("owner")) | unnamed & (F.col(ROW_TEXT) != F.col("owner_text"))
        )
        .groupBy(ROW_ID, ROW_TEXT)
        .agg(F.collect_set(F.struct("start", "stop")).alias("__spans"))  # copies without an id share their spans
        .withColumns({"__starts": F.col("__spans.start"), "__stops": F.col("__spans.stop")})
        .drop("__spans")
    )

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series(
            [
                text if a is None else without_spans(text, a, b, min_words)
                for text, a, b in zip(texts, starts, stops, strict=True)
            ],
            dtype=object,
        )

    out = keyed.join(staged(spans, "repeated-passages"), [ROW_ID, ROW_TEXT], "left").withColumn(
        "text", F.when(F.col("__starts").isNull(), F.col("text")).otherwise(cleaned("text", "__starts", "__stops"))
    )
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, each without the passages that earlier documents have."""
    return drop_repeated_passages(read_table(spark, sf_dir, "documents"))
