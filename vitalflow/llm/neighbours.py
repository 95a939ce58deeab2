"""Nearest neighbours by inner product, through a forest of random-projection trees."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.corpus import Shared, staged
from vitalflow.sources.tables import read_table

TREES = 4
# Vectors that the trees' thresholds are learned from; every vector is indexed.
SAMPLE_VECTORS = 20_000
# Rows that a leaf should hold, and that one task compares with as many queries. Every
# searched leaf sends each query's best on, so large leaves mean few partial results.
LEAF_ROWS = 8_000
# Queries whose products with a leaf are in memory at once.
SCORED_QUERIES = 500
SCORED_PAIRS = 100_000
# Share of all trees' leaves that a query searches. Vectors without clusters need this
# many for a recall of 0.9; well clustered ones need far fewer.
SEARCHED_LEAVES = 0.3
SEED = 7


@dataclass
class Forest:
    """Trees of equal depth. Node k of a level splits into nodes 2k and 2k + 1 of the next.

    Vectors get one more component that makes all of them equally long, which turns the
    largest inner product into the smallest distance.
    """

    depth: int
    longest: float
    # By tree and level: a direction and a threshold for each node.
    directions: list[list[np.ndarray]]
    thresholds: list[list[np.ndarray]]

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, longest: float, trees: int = TREES) -> Forest:
        """Split at the median of random projections of the sample."""
        forest, random = cls(depth, longest, [], []), np.random.default_rng(SEED)
        points = forest.lengthened(sample)
        for _ in range(trees):
            node, directions, thresholds = np.zeros(len(points), dtype=np.int64), [], []
            for level in range(depth):
                towards = random.normal(size=(1 << level, points.shape[1]))
                directions.append(towards / np.linalg.norm(towards, axis=1, keepdims=True))
                along = np.einsum("ij,ij->i", points, directions[-1][node])
                middle = pd.Series(along).groupby(node).median().reindex(range(1 << level), fill_value=0.0)
                thresholds.append(middle.to_numpy())
                node = 2 * node + (along > thresholds[-1][node])
            forest.directions.append(directions)
            forest.thresholds.append(thresholds)
        return forest

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        missing = self.longest**2 - (vectors**2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(missing, 0))])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through all trees."""
        points, found = self.lengthened(vectors), []
        for tree, (directions, thresholds) in enumerate(zip(self.directions, self.thresholds, strict=True)):
            node = np.zeros(len(points), dtype=np.int64)
            for towards, middle in zip(directions, thresholds, strict=True):
                node = 2 * node + (np.einsum("ij,ij->i", points, towards[node]) > middle[node])
            found.append((tree << self.depth) + node)
        return np.stack(found, axis=1).reshape(len(points), -1)

    def nearest_leaves(self, query: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves that a query is nearest to, from one queue over all trees.

        The queue holds subtrees by how far the query lies on the wrong side of the splits
        above them.
        """
        point = np.append(query, 0.0)
        offsets = [
            [(towards @ point - middle).tolist() for towards, middle in zip(*tree, strict=True)]
            for tree in zip(self.directions, self.thresholds, strict=True)
        ]
        queue, found = [(0.0, tree, 0, 0) for tree in range(len(offsets))], []
        while queue and len(found) < count:
            wrong, tree, level, node = heapq.heappop(queue)
            if level == self.depth:
                found.append((tree << self.depth) + node)
                continue
            offset = offsets[tree][level][node]
            near = 2 * node + (offset > 0)
            heapq.heappush(queue, (wrong, tree, level + 1, near))
            heapq.heappush(queue, (wrong + offset * offset, tree, level + 1, near ^ 1))
        return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _rows(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector is present, finite, not all zero, and as long as most others (of equals the longer)."""
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = embeddings.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    size = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size("embedding") == (size["size"] if size else 0))


def _blocks(rows: DataFrame, leaf_rows: int) -> dict[int, int]:
    """For each leaf into how many blocks of ``leaf_rows`` its rows go; one entry per leaf of the forest."""
    return {row["leaf"]: math.ceil(row["count"] / leaf_rows) for row in rows.groupBy("leaf").count().collect()}


def _dealt(rows: DataFrame, key: str, own: dict[int, int], other: dict[int, int]) -> DataFrame:
    """Deal a leaf's rows into its blocks, each row once for every block of the other side."""

    def count(blocks: dict[int, int]) -> Column:
        if not blocks:
            return F.lit(1)
        table = F.map_from_arrays(F.array(*map(F.lit, blocks)), F.array(*map(F.lit, blocks.values())))
        return F.coalesce(F.get(F.array(table[F.col("leaf")]), 0), F.lit(1))

    return rows.withColumn("own", F.pmod(F.xxhash64(key), count(own)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), count(other) - 1))
    )


def _largest(a: np.ndarray, b: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``a`` the ``top`` rows of ``b`` by inner product, ties to smaller ``ids``.

    Returns rows of ``a``, rows of ``b`` and their exact products. Matrix products round
    differently, so all that come near the last place are computed again.
    """
    top, longest, found = min(top, len(b)), np.linalg.norm(b, axis=1).max(), []
    for at in range(0, len(a), SCORED_QUERIES):
        part = a[at : at + SCORED_QUERIES]
        about = part @ b.T
        last = np.partition(about, len(b) - top, axis=1)[:, len(b) - top]
        of, near = np.nonzero(about >= (last - 1e-12 * len(b.T) * np.linalg.norm(part, axis=1) * longest)[:, None])
        steps = range(0, len(of), SCORED_PAIRS)
        scores = np.concatenate([(part[of[i : i + SCORED_PAIRS]] * b[near[i : i + SCORED_PAIRS]]).sum(axis=1) for i in steps])
        order = np.lexsort((ids[near], -scores, of))
        of, near, scores = of[order], near[order], scores[order]
        leading = np.arange(len(of)) - np.searchsorted(of, of) < top
        found.append((of[leading] + at, near[leading], scores[leading]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 20, searched_leaves: float = SEARCHED_LEAVES) -> DataFrame:
    """The ``k`` rows of ``embeddings`` with the largest inner product for each query row.

    Both tables have ``vec_id, embedding``, and queries are among the embeddings. Returns
    ``query_id, rank, vec_id, score``; a query never finds itself, ties go to the smaller
    ``vec_id``, and scores are exact inner products in double precision. Recall depends on
    ``searched_leaves``. Rows that ``usable_vectors`` leaves out take no part.

    Repeated rows count once. Equal vectors are indexed once, with their ``k + 1`` smallest ids: no result can hold
    more of them. A leaf's vectors and queries meet in blocks of bounded size. Of each
    block only the best ``k + 1`` per query go on.
    """
    usable = usable_vectors(embeddings).distinct()
    same = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = staged(
        usable.withColumn("place", F.row_number().over(same))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vector_id"), F.collect_set("vec_id").alias("members")),
        "distinct-vectors",
    )
    asked = staged(
        queries.select(F.col("vec_id").alias("query_id"), "embedding")
        .join(vectors, "embedding")
        .select("query_id", "vector_id")
        .distinct(),
        "queries",
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    size = vectors.agg(F.count("*").alias("rows"), F.max(norm).alias("longest")).first()
    low = int(2**64 * min(1.0, SAMPLE_VECTORS / max(1, size["rows"]))) - 2**63 - 1
    sample = vectors.where(F.xxhash64("vector_id") <= low).select("embedding").toArrow().column(0).combine_chunks()
    depth = max(0, math.ceil(math.log2(max(1, min(size["rows"] / LEAF_ROWS, len(sample) / 16)))))
    forest = Forest.grow(_rows(sample) if len(sample) else np.zeros((0, 1)), depth, size["longest"] or 0.0)
    shared, count = Shared(forest), math.ceil(searched_leaves * (TREES << depth))  # bounded by the sample

    @F.arrow_udf("array<int>")
    def leaves(column: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.leaves_of(_rows(column))), pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def searched(column: pa.Array) -> pa.Array:
        return pa.array([shared.value.nearest_leaves(row, count) for row in _rows(column)], pa.list_(pa.int32()))

    points = staged(vectors.select("vector_id", "embedding", F.explode(leaves("embedding")).alias("leaf")), "leaves")
    seekers = staged(
        vectors.join(asked.select("vector_id").distinct(), "vector_id", "left_semi").select(
            F.col("vector_id").alias("seeker"), "embedding", F.explode(searched("embedding")).alias("leaf")
        ),
        "searches",
    )
    point_blocks, seeker_blocks = _blocks(points, LEAF_ROWS), _blocks(seekers, LEAF_ROWS)

    def best(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or held.empty:
            return pd.DataFrame({"seeker": [], "vector_id": [], "score": []})
        a, b = _matrix(wanted["embedding"]), _matrix(held["embedding"])
        of, found, scores = _largest(a, b, held["vector_id"].to_numpy(), k + 1)
        return pd.DataFrame(
            {"seeker": wanted["seeker"].to_numpy()[of], "vector_id": held["vector_id"].to_numpy()[found], "score": scores}
        )

    found = (
        _dealt(seekers, "seeker", seeker_blocks, point_blocks)
        .groupBy("leaf", F.col("own").alias("a"), F.col("other").alias("b"))
        .cogroup(
            _dealt(points, "vector_id", point_blocks, seeker_blocks).groupBy(
                "leaf", F.col("other").alias("a"), F.col("own").alias("b")
            )
        )
        .applyInPandas(best, "seeker long, vector_id long, score double")
        .groupBy("seeker", "vector_id")
        .agg(F.max("score").alias("score"))
    )
    by_score = Window.partitionBy("seeker").orderBy(F.desc("score"), "vector_id")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    members = (
        found.withColumn("place", F.row_number().over(by_score))
        .where(F.col("place") <= k + 1)
        .join(vectors.select("vector_id", "members"), "vector_id")
        .select("seeker", "score", F.explode("members").alias("vec_id"))
        .withColumn("place", F.row_number().over(Window.partitionBy("seeker").orderBy(F.desc("score"), "vec_id")))
        .where(F.col("place") <= k + 1)
        .select(F.col("seeker").alias("vector_id"), "vec_id", "score")
    )
    return (
        asked.join(members, "vector_id")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(by_query))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 20 = 0"))
