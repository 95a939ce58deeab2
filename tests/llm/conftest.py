"""Small documents that the tests build; every text here is made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows and repeated ids, clashing columns."""
    long = prose(1, 30_000)
    rows = [
        (1, prose(2, 80), "en", "a", 3),
        (1, prose(3, 80), "en", "a", 3),
        (2, prose(2, 80), "en", "b", 3),
        (2, prose(2, 80), "en", "b", 3),
        (3, "", "en", "b", 0),
        (4, None, None, None, None),
        (None, prose(4, 80), "de", None, 1),
        (None, None, None, None, None),
        (5, long, "en", "a", 1),
        (6, " \n\t ", "en", "c", 4),
        (7, "!" * 5_000, None, "c", 5_000),
        (8, "é漢字😀 x", "de", "é", 7),
    ]
    frame = spark.createDataFrame(rows, DOCS)
    return frame.selectExpr("*", "'x' AS fingerprint", "1 AS component_id", "2 AS size", "'y' AS score", "0 AS copies")
