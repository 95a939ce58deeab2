"""Main text of web pages, with each site's template removed."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.corpus import bound_batches, staged
from vitalflow.llm.url_rules import url_host, url_path
from vitalflow.sources.tables import read_table

# A subtree belongs to the site's template if this many pages of the host, or of one of its
# sections, have it, and this share of them. Where there are fewer pages, all must have it.
MIN_PAGES = 10
MIN_SHARE = 0.5

# A quote opens a value only right after an equals sign; any other is part of a name or value.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>|<[!?][^>]*>",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Content that is no markup up to the element's end tag.
RAW = frozenset("script style textarea title noframes noembed iframe xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
MAIN = frozenset(["article", "main"])
WHOLE = frozenset(["html", "body"])
# Elements that never hold main text.
ASIDE = frozenset(
    "head script style noscript template nav footer aside form button select option textarea input dialog iframe object"
    " embed svg canvas audio video menu title".split()
)
ASIDE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split()
)
# Words in class or id names that mark page furniture, adverts, notices and reader comments.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu"
    " breadcrumb breadcrumbs sidebar footer masthead topbar toolbar cookie cookies consent gdpr notice notices disclaimer"
    " popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended comment"
    " comments disqus respond replies pagination pager widget skip".split()
)
# Those of them that mark other texts than the page's own.
OTHER_TEXTS = frozenset("related recommended comment comments disqus respond replies".split())
# A name that starts with one of these tells of something elsewhere on the page, as in "no-sidebar".
ABOUT_OTHERS = frozenset("no not has have with without hide".split())
# How sure it is that an element is no main text: names alone never outweigh the page's article.
NAMED, OTHERS, CERTAIN = 1, 2, 3
# A new one of these ends an open one of the same kind.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div section article main aside nav header footer body blockquote form".split())


def _name_words(name: str) -> set[str]:
    """The words of a class or id name that tell what its element is."""
    words = [word for word in re.split(r"[^a-z]+", name) if word]
    if not words or words[0] in ABOUT_OTHERS:
        return set()
    # Page builders put every piece of content into a "...-widget-...".
    return {words[0], *(word for word in words if word != "widget")}


def _aside(tag: str, attributes: str, in_main: bool) -> int:
    """``CERTAIN``, ``OTHERS`` or ``NAMED`` for elements that hold no main text, else 0."""
    if tag in ASIDE or (tag == "header" and not in_main):
        return CERTAIN
    if tag in WHOLE:
        return 0
    found = 0
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden":
            return CERTAIN
        if name not in ("class", "id", "role"):
            continue
        names = unescape(value.strip("\"'")).lower().split()
        if name == "role":
            if not ASIDE_ROLES.isdisjoint(names):
                return CERTAIN
            continue
        # An article's class often lists what surrounds it; only a whole name tells what it is.
        words = set(names) if tag in MAIN else set().union(*map(_name_words, names))
        if not OTHER_TEXTS.isdisjoint(words):
            found = OTHERS
        elif not ASIDE_NAMES.isdisjoint(words):
            found = max(found, NAMED)
    return found


class Page:
    """A page's elements and text, as offsets into its source."""

    def __init__(self, html: str) -> None:
        self.html = html
        # Start, end, tag and ``_aside`` of every element, inner ones first, and its subtree's hash.
        self.elements: list[tuple[int, int, str, int]] = []
        self.hashes: list[int] = []
        # Offset and text of every piece; a block's edge is a piece with one space.
        self.pieces: list[tuple[int, str]] = []
        self._open: list[tuple[str, int, int, xxhash.xxh3_64]] = []
        self._opened: Counter[str] = Counter()
        self._read()

    def _close(self, end: int) -> None:
        tag, start, aside, source = self._open.pop()
        self._opened[tag] -= 1
        self.elements.append((start, end, tag, aside))
        self.hashes.append(source.intdigest() - 2**63)
        if self._open:  # an element's hash covers its own source and the hashes of what it holds
            self._open[-1][3].update(source.digest())

    def _hash_source(self, start: int, end: int) -> None:
        """Add a piece of source, white space aside, to the innermost open element's hash."""
        if self._open and (words := self.html[start:end].split()):
            self._open[-1][3].update(" ".join([*words, ""]).encode("utf-8", "replace"))

    def _read(self) -> None:
        html, at = self.html, 0
        while (mark := MARKUP.search(html, at)) is not None:
            if mark.start() > at:
                self.pieces.append((at, unescape(html[at : mark.start()])))
                self._hash_source(at, mark.start())
            at = mark.end()
            tag = (mark["tag"] or "").lower()
            if not tag:
                self._hash_source(mark.start(), at)
                continue
            if tag not in INLINE:
                self.pieces.append((mark.start(), " "))
            if mark["end"]:
                if self._opened[tag]:
                    while self._open[-1][0] != tag:
                        self._close(mark.start())
                    self._close(at)
                continue
            self._end_siblings(tag, mark.start())
            if tag in VOID:
                self._hash_source(mark.start(), at)
                continue
            in_main = any(self._opened[main] for main in MAIN)
            self._open.append((tag, mark.start(), _aside(tag, mark["attributes"], in_main), xxhash.xxh3_64()))
            self._opened[tag] += 1
            self._hash_source(mark.start(), at)
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
                self._hash_source(at, end.end() if end else len(html))
                at = end.end() if end else len(html)
                self._close(at)
        if at < len(html):
            self.pieces.append((at, unescape(html[at:])))
            self._hash_source(at, len(html))
        while self._open:
            self._close(len(html))

    def _end_siblings(self, tag: str, at: int) -> None:
        ends = CLOSED_BY.get(tag) or ({"p"} if tag not in INLINE and tag not in VOID else set())
        if not any(self._opened[end] for end in ends):
            return
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] in ends:
                while len(self._open) > depth:
                    self._close(at)
                return
            if self._open[depth][0] in SCOPES:
                return

    def subtrees(self) -> tuple[int, set[int]]:
        """Hash of the page's own text, and of each distinct subtree that may be template.

        Neither the whole page nor its article may, nor what the article stands in.
        """
        article = self.article()
        own = self._text(article, [], _joined([article]) if article else None)
        return _text_hash(own), {
            known
            for known, (start, end, tag, _) in zip(self.hashes, self.elements, strict=True)
            if tag not in WHOLE and not _holds((start, end), article)
        }

    def article(self, repeated: Sequence[tuple[int, int]] = ()) -> tuple[int, int] | None:
        """Where the page's own article stands: the longest element marked as one, else as main.

        One of the ``repeated`` elements only where no other is left. None if more text than
        it has, links aside, stands outside of such elements: then they are teasers beside an
        unmarked text.
        """
        certain = [(start, end) for start, end, _, aside in self.elements if aside == CERTAIN]
        others = [(start, end) for start, end, _, aside in self.elements if aside == OTHERS]
        links = _joined([(start, end) for start, end, tag, _ in self.elements if tag == "a"])
        for wanted in ("article", "main"):
            marked = [(start, end) for start, end, tag, _ in self.elements if tag == wanted]
            for avoided in ([*certain, *others, *repeated], [*certain, *others], certain) if marked else ():
                known = _joined(avoided)
                spans = _joined([span for span in marked if not _inside(known, span[0])])
                sizes, outside = [0] * len(spans[0]), 0
                for at, text in self.pieces:
                    if _inside(known, at):
                        continue
                    if _inside(spans, at):
                        sizes[bisect_right(spans[0], at) - 1] += len(text.strip())
                    elif not _inside(links, at):
                        outside += len(text.strip())
                if any(sizes) and max(sizes) >= outside:
                    longest = sizes.index(max(sizes))
                    return spans[0][longest], spans[1][longest]
        return None

    def text(self, template: Iterable[int] = ()) -> str:
        """The main text: blocks joined by a space, white space inside a block turned into one.

        If the page marks its main element, only what is inside counts. Asides and the
        subtrees whose hashes are in ``template`` are left out. Names don't make an aside of
        the page's own article or of what it stands in.
        """
        template = set(template)
        repeated = [
            (start, end)
            for known, (start, end, tag, _) in zip(self.hashes, self.elements, strict=True)
            if tag not in WHOLE and known in template
        ]
        article = self.article(repeated)
        if any(_holds(span, article) for span in repeated):
            # Other pages show this page's article too; it stays whole here.
            repeated = [span for span in repeated if not _holds(span, article) and not _holds(article, span)]
        return self._text(article, repeated)

    def _text(
        self,
        article: tuple[int, int] | None,
        repeated: list[tuple[int, int]],
        mains: tuple[list[int], list[int]] | None = None,
    ) -> str:
        out = _joined(
            repeated
            + [
                (start, end)
                for start, end, _, aside in self.elements
                if aside == CERTAIN or aside and not _holds((start, end), article)
            ]
        )
        if mains is None:
            mains = _joined([(start, end) for start, end, tag, _ in self.elements if tag in MAIN and not _inside(out, start)])
        kept = [text for at, text in self.pieces if not _inside(out, at) and (not mains[0] or _inside(mains, at))]
        return " ".join("".join(kept).split())


def _text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _holds(outer: tuple[int, int], inner: tuple[int, int] | None) -> bool:
    return inner is not None and outer[0] <= inner[0] and inner[1] <= outer[1]


def _joined(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the outermost spans of a nested set, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not ends or start >= ends[-1]:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _inside(spans: tuple[list[int], list[int]], at: int) -> bool:
    starts, ends = spans
    k = bisect_right(starts, at) - 1
    return k >= 0 and at < ends[k]


def site_section(url: Column, html: Column) -> Column:
    """The first folder of a page's path; the page's language where it lies in none; else empty."""
    folder = F.regexp_extract(url_path(url), r"^/+([^/]+)/+[^/]", 1)
    language = F.lower(F.regexp_extract(html, r"""(?i)<html\s(?:[^>]*\s)?lang\s*=\s*["']?([a-z]+)""", 1))
    return F.when(folder != "", F.concat(F.lit("/"), folder)).otherwise(F.coalesce(language, F.lit("")))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Hashes of the element subtrees that recur across a host's pages, or across those of a section.

    Takes ``host, section, html`` and returns ``host, section, template``, where an empty
    section stands for the whole host. Pages with the same text of their own count as one,
    and each counts a subtree once. A host or section has at most ``1 / min_share`` times as
    many as an average page of it has elements.
    """
    bound_batches()

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            found = [Page(html.as_py() or "").subtrees() for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("host"),
                    batch.column("section"),
                    pa.array([own for own, _ in found], pa.int64()),
                    pa.array([sorted(hashes) for _, hashes in found], pa.list_(pa.int64())),
                ],
                names=["host", "section", "own", "subtrees"],
            )

    distinct = staged(
        pages.select("host", "section", "html")
        .mapInArrow(hashed, "host string, section string, own long, subtrees array<long>")
        .withColumn("section", F.explode(F.array_distinct(F.array(F.lit(""), "section"))))
        .groupBy("host", "section", "own")
        .agg(F.min("subtrees").alias("subtrees")),
        "page-subtrees",
    )
    sizes = distinct.groupBy("host", "section").agg(F.count("*").alias("pages")).where("pages > 1")
    counts = (
        distinct.select("host", "section", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "section", "subtree")
        .count()
    )
    return (
        counts.where(F.col("count") > 1)
        .join(sizes, ["host", "section"])
        .where(F.col("count") >= F.greatest(F.col("pages") * min_share, F.least("pages", F.lit(min_pages))))
        .groupBy("host", "section")
        .agg(F.collect_list("subtree").alias("template"))
    )


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, without menus, adverts, forms and the like.

    Two things tell page furniture from the article: what its elements are called, and that
    the host, or the page's section of it, repeats the same subtree across its pages. A null
    or empty page gives an empty text. Pages without a host share no template.
    """
    hosted = pages.select(
        "page_id",
        "url",
        "html",
        F.nullif(url_host(F.col("url")), F.lit("")).alias("host"),
        site_section(F.col("url"), F.col("html")).alias("section"),
    )
    templates = staged(site_templates(hosted.where("host IS NOT NULL"), min_pages, min_share), "site-templates")
    of_host = templates.where("section = ''").select("host", F.col("template").alias("of_host"))
    of_section = templates.where("section != ''").withColumnRenamed("template", "of_section")

    @F.pandas_udf("string")
    def extracted(html: pd.Series, of_host: pd.Series, of_section: pd.Series) -> pd.Series:
        return pd.Series(
            [
                Page(page or "").text(hash for known in both if known is not None for hash in known.tolist())
                for page, *both in zip(html, of_host, of_section, strict=True)
            ],
            dtype=object,
        )

    return (
        hosted.join(of_host, "host", "left")
        .join(of_section, ["host", "section"], "left")
        .select("page_id", "url", extracted("html", "of_host", "of_section").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return main_text(read_table(spark, sf_dir, "pages"))
