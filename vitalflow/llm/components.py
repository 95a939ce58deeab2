"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """A checksum of the edge set; equal before and after a round once nothing moves."""
    mixed = F.xxhash64("node", "root")
    return tuple(
        edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 24))).first()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, root`` for every linked node but the roots; a root is its component's smallest node.

    Alternates two contractions until every node points at its root: a node hands its
    smallest neighbour first to its larger neighbours, then to its smaller ones. Both are
    grouped minima and joins, so a node with very many links is combined before the shuffle
    and its join partition can be split. Each round is checkpointed. Null ends and loops
    are ignored; no links give an empty result.
    """
    a, b = F.col(left), F.col(right)
    edges = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("least"))
        grown = edges.join(
            nearest.select(F.col("node").alias("root"), F.least("node", "least").alias("least")), "root"
        ).select("node", F.col("least").alias("root"))
        grown = grown.distinct()
        smallest = grown.groupBy("node").agg(F.min("root").alias("least"))
        shrunk = grown.join(smallest, "node").select(
            F.explode(
                F.array(
                    F.struct("node", F.col("least").alias("root")),
                    F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
                )
            ).alias("edge")
        )
        edges = shrunk.select("edge.*").where("node != root").distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges
