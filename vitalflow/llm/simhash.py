"""Near-duplicate documents by SimHash, found through deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.components import connected_components
from vitalflow.llm.corpus import ROW_ID, ROW_TEXT, bound_batches, staged, with_identity
from vitalflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints of one signature that a single task compares with each other; larger
# signatures are dealt out in pairs of blocks of this size.
BLOCK_ROWS = 20_000
# Up to this many fingerprints, a signature's pairs are compared in step with all others'.
SMALL_GROUP = 48


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    ends = list(accumulate(map(len, words), lambda at, size: at + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    spans = zip(starts, ends[shingle_words - 1 :] or ends[-1:], strict=False)
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a bigint."""
    bound_batches()

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return hashed(F.col(text).cast("binary"))


def signatures(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint ``fp`` and bit position: ``signature`` is a segment without that bit.

    With ``max_bits // 2 + 1`` segments, two fingerprints within ``max_bits`` differ by at
    most one bit in some segment, so they agree on the signature that leaves this bit out.
    """
    count = max_bits // 2 + 1
    edges = [round(64 * k / count) for k in range(count + 1)]
    variants = []
    for low, high in zip(edges, edges[1:], strict=False):
        segment = (1 << high) - (1 << low)
        for bit in range(low, high):
            mask = segment & ~(1 << bit)
            variants.append(F.struct(F.lit(bit).alias("bit"), F.lit(mask - (mask >> 63 << 64)).alias("mask")))
    return fingerprints.select("fp", F.explode(F.array(*variants)).alias("v")).select(
        F.xxhash64("v.bit", F.col("fp").bitwiseAND(F.col("v.mask"))).alias("signature"), "fp"
    )


def _differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(fps: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is within ``max_bits`` in one group: at most one per member."""
    left = fps
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            fp = queue.pop()
            near = _differing_bits(left, fp) <= max_bits
            if near.any():
                found = left[near]
                yield from ((int(fp), int(other)) for other in found)
                queue.extend(found)
                left = left[~near]


def _group_links(cells: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``cells``; both arrays are sorted by cell."""
    starts = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]).any(axis=1)])
    sizes = np.diff(np.r_[starts, len(fps)])
    found = []
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        links = list(_spanning_links(np.unique(fps[start : start + size]), max_bits))
        found.append(np.array(links, dtype=np.int64).reshape(-1, 2))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    group, fps = np.repeat(starts, sizes)[small], fps[small]
    for step in range(1, min(SMALL_GROUP, int(sizes.max(initial=0)))):
        same = np.flatnonzero(group[:-step] == group[step:])
        if not len(same):
            break
        a, b = fps[same], fps[same + step]
        near = (_differing_bits(a, b) <= max_bits) & (a != b)
        found.append(np.stack([a[near], b[near]], axis=1))
    links = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
    return links[:, 0], links[:, 1]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Equal signatures propose candidates, and every candidate's distance is verified. A
    signature shared by many fingerprints gives a spanning set of links instead of all its
    pairs; one shared by more than ``BLOCK_ROWS`` is split over tasks by pairs of blocks.
    """
    index = signatures(fingerprints, max_bits)
    crowded = staged(
        index.groupBy("signature")
        .count()
        .where(F.col("count") > BLOCK_ROWS)
        .select("signature", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")),
        "crowded-signatures",
    )
    slot = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cells = (
        index.join(crowded, "signature", "left")
        .select("signature", "fp", F.coalesce("blocks", F.lit(1)).alias("blocks"))
        .select("signature", "fp", slot.alias("slot"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "signature",
            (F.least("slot", "other").cast("long") * 2**31 + F.greatest("slot", "other")).alias("cell"),
            "fp",
        )
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), dtype=np.int64)
        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
            held = np.concatenate([held, rows])
            other = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
            if len(other):  # the last cell may go on in the next batch
                whole, held = held[: other[-1] + 1], held[other[-1] + 1 :]
                yield pa.RecordBatch.from_arrays(_arrow(whole), names=["a", "b"])
        if len(held):
            yield pa.RecordBatch.from_arrays(_arrow(held), names=["a", "b"])

    def _arrow(rows: np.ndarray) -> list[pa.Array]:
        return [pa.array(side) for side in _group_links(rows[:, :2], rows[:, 2], max_bits)]

    return (
        cells.repartition("signature", "cell")
        .sortWithinPartitions("signature", "cell")
        .mapInArrow(link, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``max_bits`` or fewer differing bits.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id``, ``fingerprint``
    (bigint), ``component_id`` (the smallest ``doc_id`` reachable over links), ``group_id``
    (a fingerprint that names the group even where all ids are null) and the identity
    columns. Other columns are ignored. Texts without words share fingerprint 0
    and link like any other. A null ``doc_id`` is kept and never names a component that
    has another id. An empty table gives an empty result.
    """
    prints = staged(
        with_identity(docs.select("doc_id", "text")).select(
            "doc_id", ROW_ID, ROW_TEXT, fingerprint("text", shingle_words).alias("fp")
        ),
        "fingerprints",
    )
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_fingerprints(distinct.select("fp"), max_bits), "a", "b")
    members = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "root").select("fp", "component_id", F.col("root").alias("group_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.col("fp").alias("fingerprint"), "component_id", "group_id", ROW_ID, ROW_TEXT
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All columns stay. Of rows that repeat one id and text, one stays; among different texts
    under that id, the one with the smallest text hash.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = (
        groups.where(F.coalesce("component_id", F.col(ROW_ID)) == F.col(ROW_ID))
        .groupBy("group_id", ROW_ID)
        .agg(F.min(ROW_TEXT).alias(ROW_TEXT))
        .select(ROW_ID, ROW_TEXT)
    )
    return (
        with_identity(docs)
        .join(kept, [ROW_ID, ROW_TEXT], "left_semi")
        .dropDuplicates([ROW_ID, ROW_TEXT])
        .drop(ROW_ID, ROW_TEXT)
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
