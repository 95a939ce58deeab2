"""SimHash groups and repeated passages against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import xxhash

from tests.llm.conftest import DOCS, prose
from vitalflow.llm import chunks, components, simhash


def plain_simhash(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_counts_every_shingle():
    for text in ["", "One", "a b c", "a b c d", "A b c d a b c d a b c d", prose(1, 300), "é 漢字 x Y z"]:
        assert simhash.simhash(text.encode()) % 2**64 == plain_simhash(text)
    assert simhash.simhash(None) == 0


def test_components_match_union_find(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4), (9, 8), (8, 9)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()
    roots = {row["node"]: row["root"] for row in found}
    assert roots == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)} | {9: 8}
    assert len(found) == len(roots)


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    """A dense ball of fingerprints, split over blocks, and random ones."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(3)
    fps = {int(x) for x in draw.integers(-(2**63), 2**63 - 1, 300)}
    for centre in (12345, -1):
        for _ in range(150):
            flips = draw.choice(64, int(draw.integers(0, 7)), replace=False)
            value = (centre % 2**64) ^ sum(1 << int(bit) for bit in flips)
            fps.add(value - 2**64 * (value >> 63))
    ordered = sorted(fps)

    def groups(links):
        root = {fp: fp for fp in ordered}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in links:
            root[top(a)] = top(b)
        found = defaultdict(set)
        for fp in ordered:
            found[top(fp)].add(fp)
        return {frozenset(group) for group in found.values()}

    near = [(a, b) for a in ordered for b in ordered if a < b and (a ^ b).bit_count() <= 4 and (a < 0) == (b < 0)]
    near += [(a, b) for a in ordered for b in ordered if a < 0 <= b and ((a ^ b) % 2**64).bit_count() <= 4]
    links = simhash.linked_fingerprints(spark.createDataFrame([(fp,) for fp in ordered], "fp long")).collect()
    assert all(((row["a"] ^ row["b"]) % 2**64).bit_count() <= 4 for row in links)
    assert groups([(row["a"], row["b"]) for row in links]) == groups(near)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    wordless = {row["doc_id"] for row in rows if row["fingerprint"] == 0}
    assert wordless == {3, 4, 6, None} and {r["component_id"] for r in rows if r["fingerprint"] == 0} == {3}
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [row["text"] for row in kept.collect()]
    assert texts.count(prose(2, 80)) == 1 and prose(3, 80) in texts and prose(4, 80) in texts
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_repeated_passage_goes_from_later_documents(spark):
    shared = prose(50, 60)
    docs = [(i, f"{prose(100 + i, 90 + i)} {shared}\n{prose(200 + i, 40)}", "en", "a", 0) for i in range(8)]
    docs += [(20, prose(300, 200), "en", "a", 0), (21, f"{prose(5, 30)} {prose(6, 19)}", "en", "a", 0), (22, prose(6, 19), "en", "a", 0)]
    cleaned = {r["doc_id"]: r for r in chunks.drop_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()}
    assert cleaned[0]["text"] == docs[0][1]
    for i in range(1, 8):
        gone = len(docs[i][1].split()) - len(cleaned[i]["text"].split())
        assert 35 <= gone <= 60 and cleaned[i]["text"].startswith(prose(100 + i, 90 + i))
        assert cleaned[i]["text"].endswith(prose(200 + i, 40)) and cleaned[i]["n_chars"] == len(cleaned[i]["text"])
    for i, text in [(20, docs[8][1]), (21, docs[9][1]), (22, docs[10][1])]:
        assert cleaned[i]["text"] == text


def test_rows_without_id_are_documents_of_their_own(spark):
    shared, copied = prose(50, 60), prose(51, 70)
    docs = [(None, f"{prose(100 + i, 40)} {shared} {prose(200 + i, 40)}", "en", "a", 0) for i in range(4)]
    docs += [(None, copied, "en", source, 0) for source in "aab"] + [(None, "too short", "en", "a", 0)] * 2
    docs += [(7, prose(52, 50), "en", "a", 0), (None, prose(52, 50), "en", "a", 0)]
    texts = [row["text"] for row in chunks.drop_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()]
    assert len(texts) == len(docs)
    assert sum(shared in text for text in texts) == 1 and sum(len(text.split()) == 140 for text in texts) == 1
    assert texts.count(copied) == 1 and texts.count("") == 4
    assert texts.count("too short") == 1 and texts.count(prose(52, 50)) == 1


def test_short_documents_go_only_as_copies(spark):
    short = prose(60, 12)
    texts = [f"{short} {prose(61, 60)}", short, f" {short}\n", f"{short} more", prose(62, 19), prose(62, 19), "one", "one", " ", None]
    docs = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in enumerate(texts)], DOCS)
    cleaned = {row["doc_id"]: row["text"] for row in chunks.drop_repeated_passages(docs).collect()}
    assert cleaned == dict(enumerate(texts)) | {2: " ", 5: "", 7: ""}


def test_removed_passages_match_brute_force(spark):
    """Words go only where an earlier place has the same run of words; of long runs few words stay."""
    draw = np.random.default_rng(11)
    shared = [prose(400 + i, int(draw.integers(30, 90))) for i in range(12)]
    texts = []
    for i in range(60):
        parts = [prose(1000 + 10 * i + k, int(draw.integers(5, 40))) for k in range(3)]
        texts.append(" ".join([parts[0], shared[draw.integers(12)], parts[1], shared[draw.integers(12)], parts[2]]))
    docs = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in enumerate(texts)], DOCS)
    cleaned = {row["doc_id"]: row["text"].split() for row in chunks.drop_repeated_passages(docs).collect()}
    seen, repeated, removed = set(), 0, 0
    for i, text in enumerate(texts):
        words = text.split()
        known = [False] * len(words)  # words in a run of eight that came before
        for at in range(len(words) - 7):
            run = tuple(words[at : at + 8])
            if run in seen:
                known[at : at + 8] = [True] * 8
            seen.add(run)
        kept = iter(cleaned[i])
        assert all(word in kept for word in (w for w, k in zip(words, known, strict=True) if not k))
        repeated += sum(known)
        removed += len(words) - len(cleaned[i])
    assert 0.75 * repeated < removed <= repeated


def test_passages_of_odd_rows(spark, odd_docs):
    out = chunks.drop_repeated_passages(odd_docs)
    assert out.columns == odd_docs.columns
    rows = out.collect()
    assert len(rows) == 12
    assert [r["text"] for r in rows if r["doc_id"] == 2] == ["", ""]
    assert {r["text"] for r in rows if r["doc_id"] == 1} == {prose(2, 80), prose(3, 80)}
    assert chunks.drop_repeated_passages(odd_docs.limit(0)).count() == 0


def test_chunk_ends_resist_insertions():
    hashes = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    moved = np.concatenate([hashes[:100], hashes[400:413], hashes[100:]])
    before, after = set(chunks.chunk_ends(hashes).tolist()), set(chunks.chunk_ends(moved).tolist())
    assert {end + 13 for end in before if end > 105} <= after and {end for end in before if end < 95} <= after
