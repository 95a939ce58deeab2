"""Ranked search for many queries at once, over blocks of similar documents.

The postings of all query terms are clustered by how alike their documents are, so that every
term's list falls into the same blocks. A block stores the largest impact that each term has in
it. From these a query's best possible score in the block follows exactly; the block's postings
are only read where that reaches the query's current results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.corpus import NO_ID, Shared, bound_batches, staged
from vitalflow.sources.tables import read_table

TOP = 10
# Documents of one block.
BLOCK_DOCS = 128
# Distinct terms, and queries, that one search handles; more are searched in several rounds.
TERMS_AT_ONCE = 50_000
QUERIES_AT_ONCE = 1_000
# Hyperplanes that tell similar documents: each gives one bit of the order.
PLANES = 24
# Sums below this are exact in double precision.
EXACT = 2**53
_LETTERS = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; A-Z are lower-cased."""
    return text.translate(_LETTERS).split() if text else []


@dataclass
class Queries:
    """The queries of one round: their ids, and the distinct terms with the queries that have them."""

    ids: list
    terms: dict[bytes, int]
    has: np.ndarray  # queries x terms


def _query_rounds(queries: DataFrame) -> Iterator[Queries]:
    """Queries from ``item_id, text`` in rounds of bounded size; the texts of a repeated id count together."""
    bound_batches()

    @F.arrow_udf("array<binary>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(terms_of(text.as_py()))) for text in texts], pa.list_(pa.binary()))

    terms = staged(
        queries.select("item_id", distinct_terms(F.col("text").cast("binary")).alias("terms"))
        .groupBy("item_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")),
        "query-terms",
    )
    count, size = terms.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    rounds = max(-(-count // QUERIES_AT_ONCE), -(-size // TERMS_AT_ONCE))
    for at in range(rounds):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == at).collect()
        places = {term: k for k, term in enumerate(sorted({bytes(term) for row in rows for term in row["terms"]}))}
        has = np.zeros((len(rows), len(places)), dtype=bool)
        for k, row in enumerate(rows):
            has[k, [places[bytes(term)] for term in row["terms"]]] = True
        yield Queries([row["item_id"] for row in rows], places, has)


def _postings(docs: DataFrame, queries: Shared) -> DataFrame:
    """Per document its number of terms, and which query terms it has how often: ``doc_id, size, terms, times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value.terms
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                sizes.append(len(words))
                codes = np.fromiter(map(known.get, words, repeat(-1)), dtype=np.int32, count=len(words))
                found.append(np.unique(codes[codes >= 0], return_counts=True))
            ends = np.cumsum([0, *(len(codes) for codes, _ in found)], dtype=np.int32)
            terms, times = (
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, int), *side]).astype(np.int32)))
                for side in (zip(*found, strict=True) if found else ((), ()))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), terms, times], names=["doc_id", "size", "terms", "times"]
            )

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    return staged(rows.mapInArrow(count, "doc_id long, size long, terms array<int>, times array<int>"), "query-postings")


def _clustered(postings: DataFrame, weights: Shared) -> DataFrame:
    """Postings in an order that puts similar documents next to each other.

    The side of random hyperplanes on which a document's weighted terms lie gives its place;
    the id spreads documents that are alike over several tasks where they are many.
    """

    @F.arrow_udf("long")
    def place(terms: pa.Array) -> pa.Array:
        planes = np.random.default_rng(0).standard_normal((len(weights.value), PLANES)) * weights.value[:, None]
        bits = np.zeros((len(terms), PLANES), dtype=bool)
        for k, codes in enumerate(terms):
            bits[k] = planes[codes.values.to_numpy()].sum(axis=0) > 0
        return pa.array(bits @ (1 << np.arange(PLANES, dtype=np.int64)))

    placed = postings.where(F.size("terms") > 0).withColumn("place", place("terms"))
    return placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")


@dataclass
class Block:
    """Postings of some similar documents, and the largest impact of each of their terms."""

    ids: np.ndarray
    docs: np.ndarray
    terms: np.ndarray  # of each posting, as a place in ``known``
    impacts: np.ndarray
    known: np.ndarray
    largest: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, documents: int, total: int) -> Block:
        sizes = rows.column("size").to_numpy()
        length = 100 - 90 + 90 * sizes * documents // total
        terms, times = (rows.column(name) for name in ("terms", "times"))
        docs = np.repeat(np.arange(len(sizes)), terms.value_lengths().to_numpy())
        often = times.flatten().to_numpy().astype(np.int64)
        impacts = 1_000_000_000 * often // (1000 * often + 8 * length[docs])
        known, places = np.unique(terms.flatten().to_numpy(), return_inverse=True)
        largest = np.zeros(len(known), dtype=np.int64)
        np.maximum.at(largest, places, impacts)
        return cls(rows.column("doc_id").fill_null(NO_ID).to_numpy(), docs, places, impacts, known, largest)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Scores of all documents for the queries whose ``weights`` of the block's terms are given."""
        grid = np.zeros((len(self.known), len(self.ids)), dtype=weights.dtype)
        grid[self.terms, self.docs] = self.impacts
        return (weights @ grid).astype(np.int64)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query: ``item_id, rank, doc_id, score``.

    Takes ``doc_id, text`` and ``item_id, text``. Terms count by how rare they are and by how
    large a part of a document they make up, in whole numbers. Documents without any of a
    query's terms aren't returned; equal scores go by ``doc_id``, a null one last.

    Null texts have no terms. Repeated documents are returned as often as they come; the texts
    of a repeated ``item_id`` make up one query. No documents or no queries give an empty result.
    """
    results = [_search_round(docs, found, queries.schema["item_id"].dataType, top) for found in _query_rounds(queries)]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)


def _search_round(docs: DataFrame, queries: Queries, id_type, top: int) -> DataFrame:
    postings = _postings(docs, Shared(queries))
    documents, total = postings.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(queries.terms))
    found = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[found.column("term").to_numpy()] = found.column("count").to_numpy()
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    # A query's largest sum decides whether double precision adds it up exactly.
    exact = (queries.has @ weights).max(initial=0) * 1_000_000 < EXACT
    parts = Shared((queries.has * weights).astype(np.float64 if exact else np.int64))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = parts.value
        scores = np.zeros((len(weights), top), dtype=np.int64)  # best first
        ids = np.full((len(weights), top), NO_ID)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                block = Block.of(batch.slice(at, BLOCK_DOCS), documents, total)
                mine = weights[:, block.known]
                limits = mine @ block.largest.astype(mine.dtype)
                # A block that can at best equal the last result may still win by its ids.
                open_queries = np.flatnonzero((limits >= scores[:, -1]) & (limits > 0))
                if not len(open_queries):
                    continue
                found = block.scores(mine[open_queries])
                every = np.concatenate([scores[open_queries], found], axis=1)
                named = np.concatenate([ids[open_queries], np.broadcast_to(block.ids, found.shape)], axis=1)
                order = np.lexsort((named, -every), axis=1)[:, :top]
                scores[open_queries] = np.take_along_axis(every, order, axis=1)
                ids[open_queries] = np.take_along_axis(named, order, axis=1)
        query, rank = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids[query, rank]), pa.array(scores[query, rank])], names=["query", "doc_id", "score"]
        )

    leading = _clustered(postings, Shared(weights.astype(np.float64))).mapInArrow(best, "query long, doc_id long, score long")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = leading.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return ranked.join(names, "query").select(
        F.col("item_id").cast(id_type).alias("item_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
