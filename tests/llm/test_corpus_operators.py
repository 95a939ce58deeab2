"""Fingerprints, mixtures, pages, URL rules, neighbours and the whole pipeline."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import DOCS, prose
from vitalflow.llm import html_text, mixing, neighbours, url_rules, winnowing
from vitalflow.llm.corpus import NO_ID, with_identity


def test_winnowing_selects_rightmost_minima(spark):
    texts = ["", "a", "a b c", "x " * 40, prose(1, 12), prose(2, 200), f"  {prose(3, 30)}\n"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in frame.select("text", winnowing.winnowed(F.col("text")).alias("f")).collect():
        words = row["text"].split()
        positions = sorted(winnowing.LAST - (p & winnowing.LAST) for p in row["f"])
        assert bool(positions) == bool(words)
        last = max(0, len(words) - winnowing.GRAM_WORDS)
        assert all(0 <= p <= last for p in positions)
        for start in range(max(1, last + 2 - winnowing.WINDOW_GRAMS) if words else 0):
            assert any(start <= p < start + winnowing.WINDOW_GRAMS for p in positions)
    repeated = frame.where("text LIKE 'x x%'").select(winnowing.gram_positions(winnowing.winnowed(F.col("text")))).first()[0]
    assert sorted(repeated) == list(range(7, 37))


def test_next_document_wraps_around(spark):
    rows = [(i * i, prose(i, 5 + i), "en", "a", 0) for i in range(60)]
    order = sorted(rows, reverse=True)
    found = {r["doc_id"]: r for r in winnowing.edit_sensitivity(spark.createDataFrame(rows, DOCS)).collect()}
    for row, following in zip(order, order[1:] + order[:1], strict=True):
        half = len(row[1]) // 2
        edited = row[1][: len(row[1]) - half] + following[1][:half]
        assert found[row[0]]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert np.mean([r["near_edited"] for r in found.values()]) > np.mean([r["near_next"] for r in found.values()])


def test_next_document_where_many_share_an_id(spark):
    """Rows without an id, and those of a frequent one, take several ranges and keep one order."""
    rows = [(None if i % 3 == 0 else 50 if i % 3 == 1 else i, prose(i, 4), "en", "a", 0) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    hashes = dict(docs.select("text", F.xxhash64("text")).collect())
    order = sorted(rows, key=lambda row: (2**63 if row[0] is None else row[0], hashes[row[1]]), reverse=True)
    want = {row[1]: following[1] for row, following in zip(order, order[1:] + order[:1], strict=True)}
    paired = winnowing.with_next(docs, ["text"])
    assert {row["text"]: row["next_text"] for row in paired.collect()} == want and paired.count() == len(rows)
    cuts = [10, 50, 50, 50, NO_ID, NO_ID]
    sizes = Counter(row[0] for row in with_identity(docs).select(winnowing.range_of(cuts)).collect())
    assert set(sizes) == set(range(6)) and max(sizes.values()) < 160


def test_fingerprint_likeness_matches_brute_force(spark):
    """Likeness is that of the sets of hashes, and equal marks stand where the texts share words."""
    shared = prose(77, 60)
    rows = [(i, f"{prose(i, 20 + i)} {shared if i % 2 else prose(500 + i, 50)}", "en", "a", 0) for i in range(20)]
    found = {r["doc_id"]: r for r in winnowing.edit_sensitivity(spark.createDataFrame(rows, DOCS)).collect()}

    def grams(i):
        words = rows[i][1].split()
        return {m >> 32: words[(at := winnowing.LAST - (m & winnowing.LAST)) : at + 4] for m in found[i]["marks"]}

    for i in range(20):
        a, b = grams(i), grams((i - 1) % 20)
        assert found[i]["near_next"] == pytest.approx(len(a.keys() & b.keys()) / len(a.keys() | b.keys()))
    common = grams(1).keys() & grams(3).keys()
    assert len(common) >= 6 and all(grams(1)[h] == grams(3)[h] for h in common)


def test_fingerprints_of_odd_rows(spark, odd_docs):
    rows = winnowing.edit_sensitivity(odd_docs).collect()
    assert len(rows) == 12 and all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)
    assert len({r["fingerprint"] for r in rows if r["doc_id"] in (3, 4, 6)}) == 1
    assert winnowing.edit_sensitivity(odd_docs.limit(0)).count() == 0


def shared_out(sizes: dict, weights=mixing.WEIGHTS) -> dict:
    """Targets by repeated sharing: whoever is above the limit keeps it, the others share the rest."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        left = total - sum(full.values())
        open_ = [s for s in names if s not in full]
        targets = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s: 2.0 * sizes[s] for s in open_ if targets[s] > 2 * sizes[s]}
        if not above:
            return full | targets
        full |= above


def test_mixture_reaches_targets(spark):
    docs = [(i, prose(i, 5 + i % 40), "en", "abcde"[min(4, i % 17)], 0) for i in range(1500)]
    docs += [(5000 + i, prose(i, 30), "en", None, 0) for i in range(30)]
    rows = mixing.mix(spark.createDataFrame(docs, DOCS)).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for row in rows:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["copies"]
        target[row["source"]] = row["target"]
    wanted = shared_out(dict(sizes))
    for source in sizes:
        assert target[source] == pytest.approx(wanted[source])
        assert abs(taken[source] - target[source]) <= 45
    assert {row["copies"] for row in rows} <= {0, 1, 2}


def test_mixture_of_odd_rows(spark, odd_docs):
    rows = mixing.mix(odd_docs).collect()
    assert len(rows) == 12 and all(0 <= row["copies"] <= 2 for row in rows)
    assert mixing.take_mixture(odd_docs).columns == odd_docs.columns
    assert mixing.take_mixture(odd_docs).count() == sum(row["copies"] for row in rows)
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_sources_without_words_stay_in_the_mixture(spark):
    docs = [(i, prose(i, 20), "en", "a", 0) for i in range(9)]
    docs += [(20, None, "en", "b", 0), (21, "", "en", "b", 0), (22, " \n", "en", "b", 0), (23, None, "en", None, 0)]
    frame = spark.createDataFrame(docs, DOCS)
    rows = {row["doc_id"]: row for row in mixing.mix(frame).collect()}
    assert sorted(rows) == [doc[0] for doc in docs]
    assert all((rows[i]["source_size"], rows[i]["target"], rows[i]["copies"]) == (0, 0, 0) for i in range(20, 24))
    assert mixing.mix(frame.where("doc_id >= 20")).count() == 4


def test_page_text_without_furniture():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="menu-open"><header>Site</header>
    <nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><header><h1>Head&amp;line</h1></header>
    <p>One <b>b</b>old&nbsp; word<br>next<p>Un&#101;nded<script>var a="</p>";</script><div id="ad-3">Buy</div><form>Name<input></form>
    <section class="comments"><p>First!</p></section><!-- no --> 3 &lt; 4</article><aside>More</aside><footer>End</footer>"""
    assert html_text.Page(page).text() == "Head&line One bold word next Unended 3 < 4"
    assert [html_text.Page(odd).text() for odd in ("", "plain", "<p", "<b>x", "</div>a", "<script>x")] == ["", "plain", "<p", "x", "a", ""]


def test_names_do_not_remove_the_article():
    body = "<p>Only this is the text.</p>"
    for page in (
        f'<article style="overflow:hidden">{body}</article>',
        f'<div aria-hidden="false" data-id="menu">{body}</div>',
        f'<main><article class="post no-sidebar comments-open">{body}</article></main>',
        f'<div class="elementor-widget elementor-widget-container">{body}</div>',
        f'<div class="content-sidebar-wrap"><article id=post>{body}</article><p hidden>Not yet</p></div>',
        f'<main>{body}<div class="related"><article>Other</article></div><article class="comment">First!</article></main>',
        f'<div>{body}</div><div class="sidebar"><article>Teaser</article></div>',
    ):
        assert html_text.Page(page).text() == "Only this is the text.", page


def test_site_templates_go(spark):
    """Pages without telling names: what a host repeats is its template, what one page says is not."""
    rows = [(i, f"http://a.org/{i}", f"<div><div>Welcome to A</div><p>{prose(i, 20)}</p></div>") for i in range(12)]
    rows += [(100, "http://b.org/", "<div><div>Welcome to A</div><p>x</p></div>"), (101, None, None), (102, None, "<p>y</p>")]
    found = {r["page_id"]: r for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i]["text"] == prose(i, 20) for i in range(12))
    assert [found[i]["text"] for i in (100, 101, 102)] == ["Welcome to A x", "", "y"] and found[101]["n_chars"] == 0


def test_copies_of_a_page_are_no_template(spark):
    """A host with one page many times, and one whose pages carry one article in different frames."""
    menu, text = "<div><a href=/>Home</a></div>", prose(1, 30)
    rows = [(i, f"http://a.org/{i}", f"<html><body>{menu}<article><p>{text}</p></article></body></html>") for i in range(12)]
    rows += [(20 + i, f"http://b.org/{i}", f"<body>{menu}<div><article><p>{text}</p></article></div>{i}</body>") for i in range(12)]
    rows += [(40 + i, f"http://c.org/{i}", f"<html><body><div><p>{text}</p></div></body></html>") for i in range(12)]
    # Teasers in articles of their own remain template, also where they are longer than the text.
    teaser = f"<article>{prose(2, 40)}</article>"
    rows += [(60 + i, f"http://d.org/{i}", f"<main><article>{prose(100 + i, 9 + 9 * i)}</article>{teaser}</main>") for i in range(24)]
    found = dict(html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert all(found[i] == text for i in (*range(12), *range(20, 32), *range(40, 52)))
    assert all(found[60 + i] == prose(100 + i, 9 + 9 * i) for i in range(24))


def test_menus_of_sections_go(spark):
    """Four sections, by folder on one host and by language on another, each with a menu of its own."""
    rows = []
    for i in range(48):
        part, text = ("news", "sport", "arts", "money")[i % 4], f"<p>{prose(i, 20)}</p>"
        rows.append((i, f"http://a.org/{part}/{i}", f"<html><body><div>All of {part}</div>{text}</body></html>"))
        rows.append((100 + i, f"http://b.org/{i}", f'<html class=x lang="{part}-X"><body><div>All of {part}</div>{text}</body></html>'))
    found = dict(html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert all(found[i] == found[100 + i] == prose(i, 20) for i in range(48))


def test_rules_and_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://x.net/a", None),
        (2, "https://X.net/a#q", canonical("https://example.org/es/1")),
        (3, "http://y.net/", '<META http-equiv=refresh content="0; url=/b">'),
        (4, "http://y.net/b", canonical("//x.net/a")),
        (5, "http://z.net/b", ""),
        (6, None, None),
        (7, "http://w.net", canonical("http://q.org/es/")),
        (8, "http://q.org/es/", canonical("http://a.com/de/1")),
        (9, "no scheme/es/", None),
        (10, "http://www.example.org/en/12?x", None),
        (11, "http://notexample.org/es/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in url_rules.judge_urls(pages, url_rules.declared_aliases(pages)).collect()}
    assert [i for i in sorted(found) if found[i]["verdict"] == "block"] == [1, 2, 3, 4, 10]
    assert (found[10]["host"], found[10]["path"], found[10]["rule"]) == ("www.example.org", "/en/12", "example.org/en/1")
    assert found[11]["rule"] == "org/" and (found[9]["host"], found[9]["path"]) == ("", "") and len(found) == 11


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 60)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(12, 16))[draw.integers(0, 12, 900)] + 0.4 * draw.normal(size=(900, 16))
    vectors[300:600] = vectors[300]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [(901, None), (902, [0.0] * 16), (903, [None] + [1.0] * 15), (904, [float("nan")] * 16), (905, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in sorted(neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), k=10).collect(), key=lambda r: r["rank"]):
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    exact, hits = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64), 0
    for query in range(0, 900, 20):
        scores = exact @ exact[query]
        order = [int(i) for i in np.lexsort((np.arange(900), -scores.round(9))) if i != query][:10]
        hits += len(set(order) & {i for i, _ in found[query]})
        assert len(found[query]) == 10 and all(s == pytest.approx(scores[i]) for i, s in found[query])
    assert hits >= 0.9 * 10 * 45 and len(found) == 45
    equal = [i for i, _ in found[320] if 300 <= i < 600]
    assert equal == list(range(300, 300 + len(equal))) and len(equal) > 5
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_repeated_rows_have_the_same_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(60, 8)).astype(np.float32)
    vectors[20:50] = vectors[20]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    asked = frame.where("vec_id % 10 = 0")
    once = neighbours.nearest(frame, asked, k=10).select("query_id", "rank", "vec_id").collect()
    twice = neighbours.nearest(frame.union(frame), asked.union(asked), k=10).select("query_id", "rank", "vec_id").collect()
    assert len(once) == 60 and sorted(twice) == sorted(once)
    assert [i for query, _, i in sorted(twice) if query == 20] == list(range(21, 31))


def test_pipeline_stages_keep_the_table_form(spark, odd_docs):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_docs.columns, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count() > 0


def test_stray_quotes_lose_no_text():
    tags = ['<img alt="5" tall">', "<p title=it's>", '<p title="a>b">', "<p a = 'x>' b>", '<p "quoted">', "<p x=>"]
    for tag in tags:
        assert html_text.Page(f"<article>{tag}One.<p>Two.</p></article>").text() == "One. Two.", tag


def test_deeply_nested_elements():
    for tag in ("div", "b"):
        page = html_text.Page(f"<{tag}>" * 20_000 + "text" + f"</{tag}>" * 20_000)
        assert page.text() == "text"
        assert len(page.subtrees()[1]) == 20_000


def test_pages_of_small_hosts_share_a_template(spark):
    rows = [(k, f"http://a.org/{k}", f"<div>All pages</div><div>Only on page {k}</div>") for k in range(3)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["text"] for row in found} == {f"Only on page {k}" for k in range(3)}
    empty = html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string"))
    assert empty.collect() == []


def test_equal_scores_go_to_smaller_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 128)
    # Different vectors with equal products with the query: only the first component counts.
    rows = [(0, [1.0, 0.0, 0.0])] + [(k, [2.0, float(k), float(k * k % 7)]) for k in range(1, 600)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0"), searched_leaves=1.0).orderBy("rank").collect()
    assert [row["vec_id"] for row in found] == list(range(1, 21))
