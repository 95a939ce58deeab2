"""Prepare a training corpus: from raw documents to token ids, in five stages.

Every stage takes the session, the documents that the stage before kept and the folder of
input tables. Each result is written to the cluster's shared folder and read back, so a lost
executor never costs more than the stage it runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitalflow.llm import chunks, langid, mixing, sentencepiece, simhash
from vitalflow.llm.corpus import staged
from vitalflow.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or in none of the languages that the labels teach."""
    return langid.drop_unknown_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that an earlier document has."""
    return chunks.drop_repeated_passages(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from every source what its weight says, repeating documents where that is more than it has."""
    return mixing.take_mixture(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids."""
    return sentencepiece.encode_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", known_languages),
    ("simhash_near_dedup", near_duplicates),
    ("substring_dedup", repeated_passages),
    ("source_mixing", source_mixture),
    ("sentencepiece", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
