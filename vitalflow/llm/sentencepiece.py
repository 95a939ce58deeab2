"""SentencePiece encoding and decoding in numpy batches."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.corpus import Shared
from vitalflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
NEVER = np.iinfo(np.int32).max
# A piece may stand for an unknown character at this much less than the worst score.
UNKNOWN_PENALTY = 10.0
# Longer words are merged one by one, with a heap.
MAX_BATCHED = 200
# Characters that are encoded together; a longer text makes a batch of its own.
BATCH_CHARS = 1_000_000
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass
class PieceModel:
    """A SentencePiece vocabulary as sorted arrays that numpy can probe."""

    kind: int
    pieces: list[bytes]
    byte_ids: np.ndarray | None
    unknown_id: int
    dummy_prefix: bool
    # Character classes, and which class may follow which inside a piece.
    classes: np.ndarray
    together: np.ndarray
    # Id of each character's own piece; a character without one is -1 - its code point.
    char_ids: np.ndarray
    # BPE: merges as sorted keys, with rank (0 first) and resulting piece.
    merge_keys: np.ndarray
    merge_ranks: np.ndarray
    merge_ids: np.ndarray
    # Unigram: sorted hashes of the pieces, with their ids and scores.
    piece_keys: np.ndarray
    piece_ids: np.ndarray
    scores: np.ndarray
    longest: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file of type unigram or BPE that does not rewrite characters."""
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError(f"{path}: only unigram and BPE models are supported")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError(f"{path}: models that normalise text are not supported")
        kinds = [piece.type for piece in proto.pieces]
        usable = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        scores = np.array([p.score for p in proto.pieces])

        alphabet = sorted({char for text in usable for char in text})
        classes = np.zeros(0x110000, dtype=np.uint16)
        classes[[ord(char) for char in alphabet]] = np.arange(1, len(alphabet) + 1)
        together = np.zeros((len(alphabet) + 1,) * 2, dtype=bool)
        for text in usable:
            of = classes[[ord(char) for char in text]]
            together[of[:-1], of[1:]] = True
        char_ids = -1 - np.arange(0x110000, dtype=np.int32)
        for text, i in usable.items():
            if len(text) == 1:
                char_ids[ord(text)] = i

        ranks = {score: rank for rank, score in enumerate(sorted({scores[i] for i in usable.values()}, reverse=True))}
        symbols = {char: int(char_ids[ord(char)]) for char in alphabet} | usable
        merges = sorted(
            (int(_pair(symbols[text[:cut]], symbols[text[cut:]])), ranks[scores[i]], i)
            for text, i in usable.items()
            for cut in range(1, len(text))
            if text[:cut] in symbols and text[cut:] in symbols
        )
        keyed = sorted((int(_prefix_hashes(_codes(text)[None])[0, -1]), i) for text, i in usable.items())
        literal = [p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        of_byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        for value, i in of_byte.items():
            literal[i] = bytes([value])
        for i, kind in enumerate(kinds):
            if kind not in (NORMAL, USER_DEFINED, BYTE):
                literal[i] = b" \xe2\x81\x87 " if kind == UNKNOWN else b""
        return cls(
            kind=proto.trainer_spec.model_type,
            pieces=literal,
            byte_ids=np.array([of_byte[b] for b in range(256)], dtype=np.int32) if len(of_byte) == 256 else None,
            unknown_id=kinds.index(UNKNOWN),
            dummy_prefix=spec.add_dummy_prefix,
            classes=classes,
            together=together,
            char_ids=char_ids,
            merge_keys=np.array([m[0] for m in merges], dtype=np.int64),
            merge_ranks=np.array([m[1] for m in merges], dtype=np.int32),
            merge_ids=np.array([m[2] for m in merges], dtype=np.int32),
            piece_keys=np.array([k for k, _ in keyed], dtype=np.uint64),
            piece_ids=np.array([i for _, i in keyed], dtype=np.int32),
            scores=scores,
            longest=max(map(len, usable), default=1),
        )


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
    return np.asarray(left, dtype=np.int64) * 2**32 + np.asarray(right, dtype=np.int64)


def _prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of each row; column 0 is the empty prefix."""
    out = np.zeros((words.shape[0], words.shape[1] + 1), dtype=np.uint64)
    for k in range(words.shape[1]):
        out[:, k + 1] = out[:, k] * np.uint64(HASH_BASE) + words[:, k] + np.uint64(1)
    return out


def _probe(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands among the sorted keys, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def viterbi(words: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Best-scoring pieces of equally long words: ``(ids, used)``, both one row a word.

    All words advance by one character at a time. The hash of every substring that ends
    there is looked up among the pieces, and each word keeps the piece that gives the
    highest sum of scores up to that point, as its way back.
    """
    count, length = words.shape
    hashes, single = _prefix_hashes(words), model.char_ids[words]
    best = np.full((count, length + 1), -np.inf)
    best[:, 0] = 0
    back, ids = np.zeros((count, length + 1), dtype=np.int32), np.zeros((count, length + 1), dtype=np.int32)
    worst = model.scores[model.piece_ids].min() - UNKNOWN_PENALTY
    powers = np.full(model.longest + 1, HASH_BASE, dtype=np.uint64)
    powers[0] = 1
    powers = powers.cumprod(dtype=np.uint64)
    for end in range(1, length + 1):
        alone = single[:, end - 1] < 0
        best[alone, end], back[alone, end], ids[alone, end] = best[alone, end - 1] + worst, 1, single[alone, end - 1]
        for size in range(min(end, model.longest), 0, -1):  # of equal scores, the longest piece counts
            at, found = _probe(model.piece_keys, hashes[:, end] - hashes[:, end - size] * powers[size])
            score = np.where(found, best[:, end - size] + model.scores[model.piece_ids[at]], -np.inf)
            better = score > best[:, end]
            best[better, end], back[better, end], ids[better, end] = score[better], size, model.piece_ids[at[better]]
    used, at, rows = np.zeros((count, length), dtype=bool), np.full(count, length), np.arange(count)
    while len(rows):
        used[rows, at[rows] - 1] = True
        at[rows] -= back[rows, at[rows]]
        rows = rows[at[rows] > 0]
    return ids[:, 1:], used


def merged(words: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """BPE pieces of equally long words: ``(ids, used)``, both one row a word.

    In each step every word makes its best merge, the leftmost of equals.
    """
    ids = model.char_ids[words]
    count, length = ids.shape
    used = np.ones((count, length), dtype=bool)
    if length == 1:
        return ids, used
    after = np.tile(np.arange(1, length + 1), (count, 1))
    before = after - 2

    def looked_up(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, found = _probe(model.merge_keys, _pair(left, right))
        return np.where(found, model.merge_ranks[at], NEVER), model.merge_ids[at]

    ranks, results = looked_up(ids[:, :-1], ids[:, 1:])
    rows = np.arange(count)
    while len(rows):
        at = ranks[rows].argmin(axis=1)
        go = ranks[rows, at] < NEVER
        rows, at = rows[go], at[go]
        right = after[rows, at]
        ids[rows, at], used[rows, right] = results[rows, at], False
        following = after[rows, right]
        after[rows, at] = following
        inner = right < length - 1
        ranks[rows[inner], right[inner]] = NEVER
        last = following == length
        ranks[rows[last], at[last]] = NEVER
        r, a, f = rows[~last], at[~last], following[~last]
        before[r, f] = a
        ranks[r, a], results[r, a] = looked_up(ids[r, a], ids[r, f])
        first = before[rows, at] < 0
        r, a = rows[~first], at[~first]
        p = before[r, a]
        ranks[r, p], results[r, p] = looked_up(ids[r, p], ids[r, a])
    return ids, used


def merged_long(word: np.ndarray, model: PieceModel) -> np.ndarray:
    """BPE pieces of one long word."""
    ids = model.char_ids[word].tolist()
    after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
    at, found = _probe(model.merge_keys, _pair(ids[:-1], ids[1:]))
    heap = [
        (int(model.merge_ranks[k]), i, ids[i], ids[i + 1], int(model.merge_ids[k]))
        for i, k in zip(np.flatnonzero(found).tolist(), at[found].tolist(), strict=True)
    ]
    heapq.heapify(heap)
    while heap:
        _, i, left, right, result = heapq.heappop(heap)
        j = after[i]
        if ids[i] != left or j < 0 or ids[j] != right:  # one of them was merged before
            continue
        ids[i], ids[j] = result, None
        after[i] = after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0:
                k, hit = _probe(model.merge_keys, _pair([ids[a]], [ids[b]]))
                if hit[0]:
                    heapq.heappush(heap, (int(model.merge_ranks[k[0]]), a, ids[a], ids[b], int(model.merge_ids[k[0]])))
    return np.array([i for i in ids if i is not None], dtype=np.int32)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the runs ``[start, start + size)``, one after the other."""
    ends = sizes.cumsum()
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _spelled_out(ids: np.ndarray, of: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece, held as negative ids, by byte pieces or the unknown piece."""
    missing = np.flatnonzero(ids < 0)
    if not len(missing):
        return ids, of
    if model.byte_ids is None:
        return np.where(ids < 0, model.unknown_id, ids), of
    spelled = [chr(-1 - code).encode() for code in ids[missing].tolist()]
    sizes = np.ones(len(ids), dtype=np.int64)
    sizes[missing] = [len(s) for s in spelled]
    out = np.repeat(ids, sizes)
    out[np.repeat(ids < 0, sizes)] = model.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
    return out, np.repeat(of, sizes)


def encode_texts(texts: Sequence[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and how many belong to each text.

    Texts are cut wherever no piece holds the two neighbouring characters, so the parts
    ("words") are independent. Each distinct word is encoded once, together with all others
    of its length.
    """
    prefix = SPACE if model.dummy_prefix else ""
    marked = [prefix + text.replace(" ", SPACE) if text else "" for text in texts]
    lengths = np.array([len(text) for text in marked], dtype=np.int64)
    codes = _codes("".join(marked))
    if not len(codes):
        return np.empty(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
    classes = model.classes[codes]
    cut = np.ones(len(codes), dtype=bool)
    cut[1:] = ~model.together[classes[:-1], classes[1:]]
    begins = lengths.cumsum() - lengths
    cut[begins[lengths > 0]] = True
    starts = np.flatnonzero(cut)
    sizes = np.diff(np.append(starts, len(codes)))

    distinct, inverse = np.empty(0, dtype=np.int64), np.empty(len(starts), dtype=np.int64)
    found_ids, found_sizes = [], []
    for size in np.unique(sizes).tolist():
        members = np.flatnonzero(sizes == size)
        if size > MAX_BATCHED and model.kind == BPE:
            parts = [merged_long(codes[s : s + size], model) for s in starts[members].tolist()]
            inverse[members] = len(distinct) + np.arange(len(members))
            found_ids += parts
            found_sizes.append(np.array([len(p) for p in parts]))
            distinct = np.append(distinct, members)
            continue
        words = codes[starts[members][:, None] + np.arange(size)]
        _, first, same = np.unique(_prefix_hashes(words)[:, -1], return_index=True, return_inverse=True)
        ids, used = (merged if model.kind == BPE else viterbi)(words[first], model)
        inverse[members] = len(distinct) + same
        distinct = np.append(distinct, members[first])
        found_ids.append(ids[used])
        found_sizes.append(used.sum(axis=1))
    pool, pool_sizes = np.concatenate(found_ids), np.concatenate(found_sizes)
    pool_starts = pool_sizes.cumsum() - pool_sizes
    ids = pool[_ragged(pool_starts[inverse], pool_sizes[inverse])]
    text_of = np.repeat(np.searchsorted(begins[lengths > 0], starts, side="right") - 1, pool_sizes[inverse])
    ids, text_of = _spelled_out(ids, text_of, model)
    counts = np.zeros(len(texts), dtype=np.int64)
    counts[lengths > 0] = np.bincount(text_of, minlength=int((lengths > 0).sum()))
    return ids.astype(np.int32), counts


def _in_batches(texts: Sequence[str | None]) -> Iterator[list[str]]:
    batch, chars = [], 0
    for text in texts:
        batch.append(text or "")
        chars += len(batch[-1])
        if chars >= BATCH_CHARS:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


def encoded(text: str, model_path: str) -> Column:
    """Piece ids of a text column; null for a null text, empty for an empty one."""
    shared = Shared(PieceModel.load(model_path))  # bounded by the vocabulary

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [encode_texts(batch, shared.value) for batch in _in_batches(texts.to_pylist())]
        values = np.concatenate([p[0] for p in parts]) if parts else np.empty(0, dtype=np.int32)
        ends = np.cumsum([0, *(count for p in parts for count in p[1].tolist())])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=texts.is_null())

    return ids(text)


def decode_ids(ids: Sequence[int], model: PieceModel) -> str:
    """The text of a sequence of piece ids; bytes that aren't UTF-8 become replacement characters."""
    text = b"".join(map(model.pieces.__getitem__, ids)).decode("utf-8", "replace")
    return text.removeprefix(" ") if model.dummy_prefix else text


def decoded(ids: str, model_path: str) -> Column:
    """Text of a column of piece ids; null for null."""
    shared = Shared(PieceModel.load(model_path))

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else decode_ids(row.tolist(), shared.value) for row in rows], dtype=object)

    return text(ids)


def default_model() -> str:
    """Path of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``piece_ids`` and ``n_pieces`` of every document (null for a null text)."""
    return docs.select("doc_id", encoded("text", model_path or default_model()).alias("piece_ids")).select(
        "doc_id", "piece_ids", F.when(F.col("piece_ids").isNotNull(), F.size("piece_ids")).alias("n_pieces")
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded, with the text that decoding gives back."""
    model_path = default_model()
    return encode_documents(read_table(spark, sf_dir, "documents"), model_path).select(
        "doc_id", "piece_ids", "n_pieces", decoded("piece_ids", model_path).alias("decoded")
    )
