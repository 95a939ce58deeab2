"""Language ID, SentencePiece and token counts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece as library

from tests.llm.conftest import DOCS, prose
from vitalflow.llm import langid, sentencepiece, token_counts
from vitalflow.sources.tables import read_table

ODD_TEXTS = ["", " ", "  two  spaces\n a\ttab", "é漢字😀 ​ ﬁ", "a\x00b", "▁mark here", "a" * 900 + "b", "xy" * 300, " " * 300 + "def"]


def some_texts() -> list[str]:
    pick = random.Random(5)
    parts = ["the ", "th", "e", "in", " ", "\n", "é", "λ", "漢", "23", "..", "http://", "-", "tion", "$$"]
    return ODD_TEXTS + ["".join(pick.choice(parts) for _ in range(pick.randint(0, 90))) for _ in range(800)]


def split(ids, counts):
    at = 0
    for count in counts:
        yield ids[at : at + count].tolist()
        at += count


def test_bpe_ids_equal_the_library():
    path, texts = sentencepiece.default_model(), some_texts()
    model = sentencepiece.PieceModel.load(path)
    found = list(split(*sentencepiece.encode_texts(texts, model)))
    assert found == library.SentencePieceProcessor(model_file=path).encode(texts)
    assert [sentencepiece.decode_ids(ids, model) for ids in found] == [text.replace("▁", " ") for text in texts]


def test_unigram_scores_equal_the_library(tmp_path):
    """The same pieces as a unigram model with made-up scores; ties may be cut differently."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(sentencepiece.default_model(), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = sentencepiece.UNIGRAM
    for i, piece in enumerate(proto.pieces):
        if piece.type == sentencepiece.NORMAL:
            piece.score = -5 - i * 7919 % 10_007 / 1000
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    model, texts = sentencepiece.PieceModel.load(str(path)), some_texts()
    wanted = library.SentencePieceProcessor(model_file=str(path)).encode(texts)
    for ids, other in zip(split(*sentencepiece.encode_texts(texts, model)), wanted, strict=True):
        assert model.scores[ids].sum() == pytest.approx(model.scores[other].sum(), rel=1e-5)


def test_encoding_odd_rows(spark, odd_docs):
    rows = sentencepiece.encode_documents(odd_docs).collect()
    assert len(rows) == 12
    assert all((row["piece_ids"] is None) == (row["n_pieces"] is None) for row in rows)
    assert sum(row["piece_ids"] is None for row in rows) == 2 and [r["n_pieces"] for r in rows if r["doc_id"] == 3] == [0]


def test_held_out_languages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = {row["doc_id"]: row["lang"] for row in read_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    rows = [row for row in langid.document_languages(spark, folder).collect() if row["held_out"]]
    assert sum(truth[row["doc_id"]] == row["lang_pred"] for row in rows) >= 0.98 * len(rows) > 0


def test_languages_of_odd_rows(spark, odd_docs):
    rows = odd_docs.select("doc_id", langid.identified("text", langid.learn_languages(odd_docs)).alias("f")).collect()
    assert all(0 <= row["f"]["score"] <= 1 for row in rows)
    assert {row["doc_id"] for row in rows if row["f"]["lang"] == "und"} == {3, 4, 6, 7, None}
    nothing = langid.learn_languages(odd_docs.where("lang = 'none'"))
    assert {r["f"]["lang"] for r in odd_docs.select(langid.identified("text", nothing).alias("f")).collect()} == {"und"}


def test_more_languages_than_bits(spark):
    rows = [(i, prose(i % 70, 400), f"l{i % 70:02}", "a", 0) for i in range(140)]
    docs = spark.createDataFrame(rows, DOCS)
    filters = langid.learn_languages(docs)
    found = docs.select("lang", langid.identified("text", filters)["lang"].alias("found")).collect()
    assert filters.slots.shape[1] == 2 and all(row["lang"] == row["found"] for row in found)


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 5, 1023, 1024, 1025, 5000]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    rows = {row["n_tokens"]: row for row in histogram.collect()}
    assert set(rows) == set(lengths)
    for n, row in rows.items():
        longer = [x for x in lengths if x >= n]
        assert (row["documents"], row["documents_from"], row["tokens_from"]) == (lengths.count(n), len(longer), sum(longer))
        assert row["tokens_within"] == sum(min(x, n) for x in lengths) == token_counts.tokens_within(histogram, n)
        assert row["share_up_to"] == pytest.approx(sum(x <= n for x in lengths) / len(lengths))
    assert token_counts.tokens_within(histogram, 4) == sum(min(x, 4) for x in lengths)


def test_lengths_of_odd_rows(spark, odd_docs):
    lengths = [(row["doc_id"], row["n_tokens"]) for row in token_counts.document_lengths(odd_docs).collect()]
    assert len(lengths) == 12 and lengths.count((3, 0)) == lengths.count((4, 0)) == lengths.count((None, 0)) == 1
    assert token_counts.length_histogram(token_counts.document_lengths(odd_docs.limit(0))).count() == 0


def test_long_white_space_counts_as_always():
    ranks = token_counts.read_ranks(token_counts.default_ranks())
    encoding, blanks = token_counts.encodings(ranks)
    for text in (f"{head}{blank * 1_500}{tail}" for head in ("", "a", "b ") for blank in (" ", "\n\t", "　") for tail in ("", "x", "1", "'s")):
        assert token_counts.count_tokens(text, encoding, blanks) == len(encoding.encode_ordinary(text))
    assert token_counts.count_tokens("a" + " " * 2_000_000 + "b", encoding, blanks) > 1
