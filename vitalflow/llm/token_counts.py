"""Token counts of a corpus for every context limit, from an exact length histogram."""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from vitalflow.llm.corpus import Shared, staged
from vitalflow.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern looks ahead from every place in a run of white space, which takes a stack as deep as
# the run. Longer runs than this are taken out before.
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANK = re.compile(_BLANK + "{1000,}")
# Lengths whose sums are carried on together.
BLOCK = 1024


def default_ranks() -> str:
    """Path of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte-pair ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encodings(ranks: dict[bytes, int]) -> tuple[Encoding, Encoding]:
    """The vocabulary's encoding, and one that takes white space as a single piece."""
    patterns = {"corpus": SPLIT_PATTERN, "blanks": _BLANK + "+"}
    return tuple(Encoding(name, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for name, p in patterns.items())


def count_tokens(text: str, encoding: Encoding, blanks: Encoding) -> int:
    """Number of tokens; ``blanks`` encodes white space as one piece.

    The pattern makes one piece of a run of white space but for its last character, which
    goes with the text that follows.
    """
    count = at = 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        count += len(encoding.encode_ordinary(text[at : run.start()])) + len(blanks.encode_ordinary(text[run.start() : end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


def token_count(text: str, ranks_path: str) -> Column:
    """Number of byte-pair tokens of a text column; 0 for null and for an empty text."""
    shared = Shared(read_ranks(ranks_path))  # bounded by the vocabulary
    made = []

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        if not made:
            made.extend(encodings(shared.value))
        return pa.array([count_tokens(text.as_py() or "", *made) for text in texts], pa.int64())

    return counted(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents per length, with what every limit at that length leaves: one row per distinct ``n_tokens``.

    ``documents`` have exactly this length. ``documents_from`` and ``tokens_from`` add up
    all documents this long or longer. ``tokens_within`` is the corpus size if each
    document is cut to this length. ``share_up_to`` is the share of documents this long or
    shorter, so the smallest length with 0.9 or more is the 90 % quantile.

    Sums run from the longest length down: first over blocks of lengths, then within each
    block, so no task sees more than one block's lengths or one row per block.
    """
    counts = staged(
        lengths.groupBy("n_tokens")
        .agg(F.count("*").alias("documents"))
        .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)),
        "length-counts",
    )
    tokens = F.col("documents") * F.col("n_tokens")
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        counts.groupBy("block")
        .agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("later_documents"),
            F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("later_tokens"),
            F.sum("d").over(everything).alias("all_documents"),
            F.sum("t").over(everything).alias("all_tokens"),
        )
    )
    down = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (
        counts.withColumns({"d": F.sum("documents").over(down), "t": F.sum(tokens).over(down)})
        .join(blocks, "block")
        .withColumn("documents_from", F.col("d") + F.col("later_documents"))
        .withColumn("tokens_from", F.col("t") + F.col("later_tokens"))
    )
    return sums.select(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("documents_from") * F.col("n_tokens")).alias("tokens_within"),
        ((F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents")).alias("share_up_to"),
    )


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut to ``limit``, for any limit and not only lengths that occur."""
    shorter = F.col("n_tokens") <= limit
    left = F.when(shorter, F.col("n_tokens")).otherwise(limit) * F.col("documents")
    return histogram.agg(F.coalesce(F.sum(left), F.lit(0))).first()[0]


def document_lengths(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens`` of every document."""
    return docs.select("doc_id", token_count("text", ranks_path or default_ranks()).alias("n_tokens"))


def corpus_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length histogram of all documents, with suffix sums for every context limit."""
    return length_histogram(document_lengths(read_table(spark, sf_dir, "documents")))
