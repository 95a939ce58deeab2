"""How probable a text is: prediction by partial matching over the bytes of its words.

A text is a sequence of lower-cased words and one end. Each word is spelled byte by byte; the
context of a byte is the word so far, whatever its length, and where the corpus never went on
with that byte, a shorter context of the last two bytes, one or none takes over. Documents of one
class (such as a language) share a trie; a text's probability is the mixture over all classes, so
its own class need not be known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.corpus import Shared, bound_batches, staged
from vitalflow.sources.tables import read_table

# The end of a text counts as a word. Neither it nor the end of a word (a space) is in any word.
END = b"\n"
SPACE = 32
# Words are looked up in the trie up to this depth; longer ones go on with short contexts.
DEPTH = 24
# Words that one task holds as a part of the trie; a word counts once per group of documents.
PART_WORDS = 300_000
# Words of documents that are looked up together.
SHEET_BYTES = 16 << 20
# Share of method C's escape probability that fits words best: they are seldom extended.
ESCAPE = 0.5
OTHER_CLASS = "und"
HELD_OUT = -1


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes to predict with their last two bytes as a number; each word's first byte and length.

    A word ends with a space; the end of a text is a single byte. What lies before a word looks
    the same for all words.
    """
    flat = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    firsts = np.cumsum(sizes) - sizes
    last = flat[:-1].astype(np.int32)
    earlier = np.r_[np.int32(SPACE), last[:-1]]
    earlier[last == SPACE] = SPACE
    ends = np.fromiter((word == END for word in words), dtype=bool, count=len(words))
    return flat[1:], earlier << 8 | last, firsts, sizes - ends


def _blend(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities of the 256 bytes in each row's context, from its counts and a shorter context's.

    Escapes with method C; bytes that the context has are excluded from the shorter one.
    """
    seen = counts > 0
    kinds, total = seen.sum(axis=-1, keepdims=True), counts.sum(axis=-1, keepdims=True)
    rest = np.where(seen, 0.0, lower)
    left = rest.sum(axis=-1, keepdims=True)
    escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0.0)
    return np.where(kinds > 0, (1 - escape) * counts / np.maximum(total, 1) + escape * rest / np.maximum(left, 1e-300), lower)


@dataclass
class Contexts:
    """What every task needs besides its own words.

    ``rows`` leads from the last two bytes to a row of ``logs``, the log10 probabilities of all
    bytes per class: at most 65,536 rows. ``shared`` has the bytes that follow those word
    beginnings whose words lie in several parts of the trie, with their counts per class.
    """

    rows: np.ndarray
    logs: np.ndarray
    shared: dict[bytes, dict[int, np.ndarray]]

    @classmethod
    def learned(cls, found: pa.Table, classes: int) -> Contexts:
        """From ``part_of_trie, context, symbol, counts`` rows."""
        counts = np.array(found.column("counts").to_pylist(), dtype=np.float64).reshape(-1, classes)
        shared: dict[bytes, dict[int, np.ndarray]] = {}
        short = []
        for at, (trie, context, symbol) in enumerate(
            zip(*(found.column(c).to_pylist() for c in ("part_of_trie", "context", "symbol")), strict=True)
        ):
            if trie:
                shared.setdefault(context, {})[symbol] = counts[at]
            else:
                short.append((context[0] << 8 | context[1], symbol, at))
        pairs, symbols, at = np.array(short, dtype=np.int64).reshape(-1, 3).T
        known, row = np.unique(pairs, return_inverse=True)
        two = np.zeros((classes, len(known), 256))
        two[:, row, symbols] = counts[at].T
        one = np.zeros((classes, 256, 256))
        np.add.at(one, (slice(None), known & 255), two)
        none = _blend(one.sum(axis=1), np.full((classes, 256), 1 / 256))
        single = _blend(one, np.broadcast_to(none[:, None], one.shape))
        rows = np.arange(65_536, dtype=np.int32) & 255  # unknown pairs use the last byte alone
        rows[known] = 256 + np.arange(len(known))
        double = _blend(two, single[:, known & 255])
        return cls(rows, np.log10(np.concatenate([single, double], axis=1)).astype(np.float32), shared)


def word_scores(words: list[bytes], counts: np.ndarray, contexts: Contexts) -> np.ndarray:
    """Log10 probability of each word per class, from one part of the trie.

    ``words`` are the part's distinct words in byte order, ``counts`` how often each class has them.
    """
    symbols, pairs, firsts, sizes = _spelled(words)
    low = contexts.logs[:, contexts.rows[pairs], symbols].T.astype(np.float64)
    upto = np.concatenate([np.zeros((1, low.shape[1])), np.cumsum(low, axis=0)])
    ends = upto[firsts + sizes]
    scores = np.zeros(counts.shape)
    inside = np.ones(counts.shape, dtype=bool)  # the word so far is in the class's trie
    at, parent = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
    for depth in range(DEPTH):
        going = (sizes[at] > depth) & inside[at].any(axis=1)
        at, parent = at[going], parent[going]
        if not len(at):
            break
        place = firsts[at] + depth
        new_parent = np.r_[True, parent[1:] != parent[:-1]]
        new_child = new_parent | np.r_[True, symbols[place][1:] != symbols[place][:-1]]
        child = np.cumsum(new_child) - 1
        heads = np.flatnonzero(new_child)
        parents = np.flatnonzero(new_parent[heads])
        mine = np.cumsum(new_parent[heads]) - 1
        held = np.add.reduceat(counts[at], heads)
        chance = 10.0 ** low[place[heads]]
        total = np.add.reduceat(held, parents)
        kinds = np.add.reduceat((held > 0).astype(np.float64), parents)
        excluded = np.add.reduceat(np.where(held > 0, chance, 0.0), parents)
        for edge in {0, len(parents) - 1}:  # only these can go on in other parts
            children = np.flatnonzero(mine == edge)
            head = heads[children[0]]
            following = contexts.shared.get(words[at[head]][:depth])
            if following is None:
                continue
            table = np.array(list(following.values()))
            logs = contexts.logs[:, contexts.rows[pairs[place[head]]], list(following)].T
            total[edge], kinds[edge] = table.sum(axis=0), (table > 0).sum(axis=0)
            excluded[edge] = np.where(table > 0, 10.0 ** logs.astype(np.float64), 0.0).sum(axis=0)
            nothing = np.zeros(counts.shape[1])
            held[children] = [following.get(int(symbols[place[heads[c]]]), nothing) for c in children]
        escape = ESCAPE * kinds / np.maximum(total + kinds, 1)
        known = (1 - escape[mine]) * held / np.maximum(total[mine], 1)
        novel = np.where(total > 0, escape, 1.0)[mine] * chance / np.maximum(1 - excluded[mine], 1e-9)
        step = np.log10(np.where(held > 0, known, novel))[child]
        stays = (held > 0)[child]
        rest = np.where(stays, 0.0, ends[at] - upto[place + 1])
        scores[at] += np.where(inside[at], step + rest, 0.0)
        inside[at] &= stays
        parent = child
    deep = sizes > DEPTH
    scores[deep] += np.where(inside[deep], ends[deep] - upto[firsts[deep] + DEPTH], 0.0)
    return scores


def _sheets(docs: DataFrame) -> DataFrame:
    """Documents in groups of bounded size: the group's distinct words once, and its texts as numbers of those.

    Takes ``doc_id, text, class``. A group is of one class, so a word that all documents share
    comes once per group from here on, with its ``counts``.
    """
    bound_batches()

    def encoded(of: int, docs: list[tuple[int | None, int]], tokens: list[pa.Array]) -> pa.RecordBatch:
        coded = pa.concat_arrays(tokens).dictionary_encode()
        codes = coded.indices.to_numpy()
        ids, lengths = (pa.array(side, kind) for side, kind in zip(zip(*docs, strict=True), (pa.int64(), pa.int32()), strict=True))
        lists = [ids, lengths, pa.array(codes, pa.int32()), coded.dictionary, pa.array(np.bincount(codes))]
        return pa.RecordBatch.from_arrays(
            [pa.array([of], pa.int32()), *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists)],
            names=["class", "doc_ids", "lengths", "codes", "words", "counts"],
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            new: dict[int, list[bytes]] = {}
            for doc_id, text, of in zip(*batch.columns, strict=True):
                words = (text.as_py() or b"").lower().split()
                held.setdefault(of.as_py(), ([], []))[0].append((doc_id.as_py(), len(words) + 1))
                new.setdefault(of.as_py(), []).extend([*words, END])
            for of, tokens in new.items():
                docs, arrays = held[of]
                arrays.append(pa.array(tokens, pa.binary()))
                if sum(array.nbytes for array in arrays) > SHEET_BYTES:
                    yield encoded(of, *held.pop(of))
        for of, (docs, arrays) in held.items():
            yield encoded(of, docs, arrays)

    schema = "class int, doc_ids array<long>, lengths array<int>, codes array<int>, words array<binary>, counts array<long>"
    rows = docs.select("doc_id", F.col("text").cast("binary"), "class").mapInArrow(encode, schema)
    return staged(rows.withColumn("sheet", F.monotonically_increasing_id()), "word-sheets", wide=True)


def _trie_parts(sheets: DataFrame, classes: int) -> DataFrame:
    """The corpus's words in byte order, cut into parts that one task holds; a row is a part.

    ``words`` are distinct, ``counts`` say how often each class has them. The words of each sheet
    refer to them: ``sheets`` and ``places`` say where, ``of`` which word.
    """
    size = sheets.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    entries = sheets.select("sheet", "class", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    ordered = (
        entries.select("sheet", "class", "place", "entry.words", "entry.counts")
        .repartitionByRange(size // PART_WORDS + 1, "words")
        .sortWithinPartitions("words")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        coded = table.column("words").chunk(0).dictionary_encode()
        of, learned = coded.indices.to_numpy(), table.column("class").to_numpy()
        used = learned >= 0
        counts = np.zeros((len(coded.dictionary), classes), dtype=np.int64)
        np.add.at(counts, (of[used], learned[used]), table.column("counts").to_numpy()[used])
        lists = [
            coded.dictionary, pa.array(counts.ravel()), table.column("sheet").chunk(0), table.column("place").chunk(0), coded.indices
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists],
            names=["words", "counts", "sheets", "places", "of"],
        )

    packed = ordered.mapInArrow(
        pack, "words array<binary>, counts array<long>, sheets array<long>, places array<int>, of array<int>"
    )
    return staged(packed, "trie-parts", wide=True)


def _held(part: dict, classes: int) -> tuple[list[bytes], np.ndarray]:
    """A part's words and their counts per class."""
    return part["words"].values.to_pylist(), part["counts"].values.to_numpy().reshape(-1, classes)


def _contexts(parts: DataFrame, classes: int) -> Contexts:
    """Gather short contexts, and the beginnings of words that several parts of the trie share."""
    heads = [bytes(row["head"]) for row in parts.select(F.get("words", F.lit(0)).alias("head")).collect()]  # one per part
    open_ends = Shared(frozenset(head[:size] for head in heads for size in range(min(len(head), DEPTH) + 1)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (dict(zip(batch.schema.names, row, strict=True)) for batch in batches for row in zip(*batch.columns, strict=True)):
            words, counts = _held(part, classes)
            following: dict[tuple[bytes, int], np.ndarray] = {}
            for word, held in zip(words, counts, strict=True):
                for size in range(min(len(word) + (word != END), DEPTH)):
                    if word[:size] not in open_ends.value:
                        break
                    key = word[:size], word[size] if size < len(word) else SPACE
                    following[key] = following.get(key, 0) + held
            symbols, pairs, firsts, sizes = _spelled(words)
            of = np.repeat(np.arange(len(words)), sizes)
            places = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(firsts, sizes)
            keys, inverse = np.unique(pairs[places] << 8 | symbols[places], return_inverse=True)
            types = np.stack(
                [np.bincount(inverse, weights=counts[of, k] > 0, minlength=len(keys)) for k in range(classes)], axis=1
            ).astype(np.int64)
            contexts = [bytes([key >> 16, key >> 8 & 255]) for key in keys.tolist()] + [key[0] for key in following]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(len(contexts)) >= len(keys)),
                    pa.array(contexts, pa.binary()),
                    pa.array([*(keys & 255).tolist(), *(key[1] for key in following)], pa.int32()),
                    pa.array([*types.tolist(), *(held.tolist() for held in following.values())], pa.list_(pa.int64())),
                ],
                names=["part_of_trie", "context", "symbol", "counts"],
            )

    found = (
        parts.select("words", "counts")
        .mapInArrow(gather, "part_of_trie boolean, context binary, symbol int, counts array<long>")
        .groupBy("part_of_trie", "context", "symbol")
        .agg(F.array(*(F.sum(F.get("counts", F.lit(k))) for k in range(classes))).alias("counts"))
    )
    return Contexts.learned(found.toArrow(), classes)


def _scored(parts: DataFrame, contexts: Shared, classes: int) -> DataFrame:
    """Count and scores of every sheet's words: ``sheet, places, counts, scores``, a row per part and sheet."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (dict(zip(batch.schema.names, row, strict=True)) for batch in batches for row in zip(*batch.columns, strict=True)):
            words, counts = _held(part, classes)
            scores = word_scores(words, counts.astype(np.float64), contexts.value).astype(np.float32)
            sheets, places, of = (part[name].values.to_numpy() for name in ("sheets", "places", "of"))
            order = np.argsort(sheets, kind="stable")
            named, starts = np.unique(sheets[order], return_index=True)
            ends, of = np.append(starts, len(of)).astype(np.int32), of[order]
            lists = [
                pa.ListArray.from_arrays(pa.array(ends), pa.array(places[order])),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.sum(axis=1)[of])),
                pa.ListArray.from_arrays(pa.array(ends * classes), pa.array(scores[of].ravel())),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(named), *lists], names=["sheet", "places", "counts", "scores"])

    return parts.mapInArrow(score, "sheet long, places array<int>, counts array<long>, scores array<float>")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text, learned from the documents that aren't ``held_out``.

    Takes ``doc_id, text, held_out`` and ``class``, a text that groups the documents to learn from;
    there should be dozens of classes at most. Returns per input row ``doc_id``, ``held_out``,
    ``n_tokens`` (words and the end), ``n_known`` (tokens that were learned), ``train_tokens``,
    ``base_score`` (words counted by themselves, 0.1 added to each count) and ``score``.

    A null text counts as empty, a null class as ``und``, a null ``held_out`` as false. Repeated
    rows are learned and returned as often as they come. With nothing to learn from, all
    bytes are equally probable. An empty table gives an empty result.
    """
    held_out, of = F.coalesce("held_out", F.lit(False)), F.coalesce("class", F.lit(OTHER_CLASS))
    docs = docs.select("doc_id", "text", F.when(~held_out, of).alias("class"))
    sizes = {row["class"]: row["count"] for row in docs.dropna(subset="class").groupBy("class").count().collect()}
    names = sorted(sizes) or [OTHER_CLASS]
    number = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col("class")) - 1, F.lit(HELD_OUT)).cast("int")
    sheets = _sheets(docs.withColumn("class", number))
    parts = _trie_parts(sheets, len(names))
    sums = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    tokens = parts.agg(F.coalesce(F.sum(sums), F.lit(0))).first()[0]
    every_class = F.sequence(F.lit(0), F.size("words") - 1)
    learned_words = F.filter(every_class, lambda k: F.exists(F.slice("counts", k * len(names) + 1, len(names)), lambda n: n > 0))
    known = parts.agg(F.coalesce(F.sum(F.size(learned_words)), F.lit(0))).first()[0]
    scored = _scored(parts, Shared(_contexts(parts, len(names))), len(names))
    found = scored.groupBy("sheet").agg(F.collect_list(F.struct("places", "counts", "scores")).alias("found"))
    prior = np.log10([sizes.get(name, 1) / max(sum(sizes.values()), 1) for name in names])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for of, ids, lengths, codes, found in (row for batch in batches for row in zip(*batch.columns, strict=True)):
            places, count, scores = (found.values.field(name).flatten().to_numpy() for name in ("places", "counts", "scores"))
            order = np.argsort(places)
            count, scores = count[order], scores.reshape(len(order), -1)[order].astype(np.float64)
            lengths, codes = lengths.values.to_numpy(), codes.values.to_numpy()
            starts = np.cumsum(lengths) - lengths
            base = np.log10((count + 0.1) / (tokens + 0.1 * (known + 1)))
            likely = np.stack([np.add.reduceat(column[codes], starts) for column in scores.T], axis=1) + prior
            top = likely.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.values,
                    pa.array(np.full(len(lengths), of.as_py() == HELD_OUT)),
                    pa.array(lengths.astype(np.int64)),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64)[codes], starts)),
                    pa.array(np.full(len(lengths), tokens, dtype=np.int64)),
                    pa.array(np.add.reduceat(base[codes], starts)),
                    pa.array(top + np.log10((10.0 ** (likely - top[:, None])).sum(axis=1))),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return (
        sheets.select("sheet", "class", "doc_ids", "lengths", "codes")
        .join(found, "sheet")
        .select("class", "doc_ids", "lengths", "codes", "found")
        .mapInArrow(
            add_up,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log-probability of every document, learned from nine tenths of them, a trie per language."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, sf_dir, "documents")
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out"), F.col("lang").alias("class")))
