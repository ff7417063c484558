"""Extracts the main text of web pages.

A page is read as a stream of parser events and written out as lines, one per block. Menus, adverts and
the like are left out by what their elements are or are called; a name doesn't count if its element turns out to hold
most of the page. Each line has a ratio of text to tags;
smoothed over its neighbours, the ratios fall into two clusters, and the parts of the page that reach the
upper one are its content. Such a part is kept whole, short lines included, and so is what belongs to it: the headline and intro
before it, parts between two such parts, and further articles, unless they are mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
# Elements that never hold the article's text.
ASIDE = frozenset("nav footer aside script style noscript template title button select textarea svg iframe object dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
# Words in classes and ids that name what surrounds an article.
NAMES = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion sidebar menu nav navbar "
                  "navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice banner popup modal overlay newsletter subscribe "
                  "signup login share sharing social related recommended recommendations comment comments disqus replies respond footer "
                  "masthead toolbar widget pagination pager search".split())
ARTICLE = frozenset(("article", "main"))
HEADLINES = frozenset(("h1", "h2"))
CONTAINERS = frozenset(("div", "section", "table", "center"))
WORD = re.compile(r"[^a-zA-Z0-9]+|(?<=[a-z])(?=[A-Z])")
# A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
SPACES = re.compile(r"\s+")


class Lines(HTMLParser):
    """Collects the lines of a page: their text, number of tags, and the part of the page they are in."""

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        """``kept`` has the numbers of elements to read although their names say to leave them out."""
        super().__init__(convert_charrefs=True)
        self.kept = kept
        self.number = 0  # of the newest element
        self.never = self.article = 0  # depth of the outermost element that is never read, and of the outermost article
        self.named: list[list[int]] = []  # open elements with such names: depth, number, characters, and those in articles
        self.wrappers: list[list[int]] = []  # the same once closed
        self.size = self.article_size = 0
        self.open: list[str] = []
        self.hidden = 0  # depth of the outermost element left out, or 0
        self.parts = [0]  # the part each open element is in
        self.articles: set[int] = set()
        self.headed: set[int] = set()  # parts with a headline
        self.linked: dict[int, int] = {}  # characters inside links by part
        self.lines: list[tuple[int, int, str]] = []
        self.text: list[str] = []
        self.tags = self.last_part = 0

    def end_line(self) -> None:
        text = SPACES.sub(" ", "".join(self.text)).strip()
        if text:
            self.lines.append((self.parts[-1], self.tags, text))
            self.tags = 0
        self.text.clear()

    def _close_named(self) -> None:
        """Add up the text of elements that are no longer open."""
        while self.named and self.named[-1][0] > len(self.open):
            self.wrappers.append(self.named.pop())
            if self.named:
                self.named[-1][2] += self.wrappers[-1][2]
                self.named[-1][3] += self.wrappers[-1][3]
        self.never = self.never if self.never <= len(self.open) else 0
        self.article = self.article if self.article <= len(self.open) else 0

    def main_wrappers(self) -> frozenset[int]:
        """The named elements that hold most of the page's text or of its articles."""
        self.open.clear()
        self._close_named()
        return frozenset(n for _, n, size, in_articles in self.wrappers if 2 * size > self.size or 2 * in_articles > self.article_size)

    def _never_read(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE or tag == "header" and not self.articles.intersection(self.parts):
            return True
        if tag in ARTICLE or tag in ("html", "body"):
            return False
        named = dict(attributes)
        return (named.get("role") or "").lower() in ROLES or "hidden" in named

    def _named_aside(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in ARTICLE or tag in ("html", "body"):
            return False
        named = dict(attributes)
        words = WORD.split(f"{named.get('class') or ''} {named.get('id') or ''}")
        return tag == "form" or (named.get("role") or "").lower() == "form" or not NAMES.isdisjoint(w.lower() for w in words)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if not self.hidden:
            self.tags += 1
            if tag not in INLINE:
                self.end_line()
        if tag in VOID:
            return
        if tag == "p" and self.open and self.open[-1] == "p":
            self.handle_endtag("p")
        self.open.append(tag)
        part = self.parts[-1]
        # the outermost article is one part; elsewhere each container right below the body is
        if not self.hidden and not self.articles.intersection(self.parts) and (
                tag in ARTICLE or tag in CONTAINERS and self.open[-2:-1] == ["body"]):
            self.last_part += 1
            part = self.last_part
            if tag in ARTICLE:
                self.articles.add(part)
        self.parts.append(part)
        if tag in HEADLINES and not self.hidden:
            self.headed.add(part)
        self.number += 1
        if self.never:
            return
        if self._never_read(tag, attributes):
            self.never = len(self.open)
            self.hidden = self.hidden or self.never
        elif self._named_aside(tag, attributes):
            self.named.append([len(self.open), self.number, 0, 0])
            if self.number not in self.kept:
                self.hidden = self.hidden or len(self.open)
        elif tag in ARTICLE and not self.article:
            self.article = len(self.open)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if not self.hidden:
            self.tags += 1
            if tag not in INLINE:
                self.end_line()
        if tag in self.open:
            while self.open.pop() != tag:
                self.parts.pop()
            self.parts.pop()
            self._close_named()
            if self.hidden > len(self.open):
                self.hidden = 0
                self.tags = 0

    def handle_data(self, data: str) -> None:
        if not self.never:
            size = len(data.strip())
            in_article = size if self.article and (not self.named or self.named[-1][0] < self.article) else 0
            self.size += size
            self.article_size += in_article
            if self.named:
                self.named[-1][2] += size
                self.named[-1][3] += in_article
        if not self.hidden:
            self.text.append(data)
            if "a" in self.open:
                self.linked[self.parts[-1]] = self.linked.get(self.parts[-1], 0) + len(data.strip())


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """The ratios under a Gaussian window of three standard deviations to each side."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    known = np.convolve(np.ones(len(ratios)), weights)[reach:reach + len(ratios)]
    return np.convolve(ratios, weights)[reach:reach + len(ratios)] / known


def threshold(values: np.ndarray) -> float:
    """The border between a lower and an upper cluster: half way between their means."""
    border = float(values.mean())
    for _ in range(50):
        low, high = values[values <= border], values[values > border]
        if not len(high) or not len(low):
            return border
        moved = float(low.mean() + high.mean()) / 2
        if abs(moved - border) < 1e-9:
            break
        border = moved
    return border


def _read(html: str) -> Lines:
    """The lines of a page; it is read again if a name had hidden most of it."""
    kept: frozenset[int] = frozenset()
    while True:
        parser = Lines(kept)
        parser.feed(html)
        parser.close()
        parser.end_line()
        if kept or not (kept := parser.main_wrappers()):
            return parser


def main_text(html: str | None) -> str:
    """The article of a page as one line; empty for an empty page or one without text of its own."""
    parser = _read(CUT_TAG.sub("", html or ""))
    lines = parser.lines
    if parser.articles:
        inside = [x for x in lines if x[0] in parser.articles]
        lines = inside or lines
    if not lines:
        return ""
    ratios = smoothed(np.array([len(text) / (tags + 1) for _, tags, text in lines]))
    border = threshold(ratios)
    content = {part for (part, _, _), ratio in zip(lines, ratios.tolist()) if ratio >= border}
    content |= _belonging(parser, lines, content)
    return " ".join(text for part, _, text in lines if part in content)


def _belonging(parser: Lines, lines: list[tuple[int, int, str]], content: set[int]) -> set[int]:
    """Parts that go with the content: its headline and what follows that, all between two of its parts, and further articles."""
    sizes: dict[int, int] = {}
    for part, _, text in lines:
        sizes[part] = sizes.get(part, 0) + len(text)
    order = [part for part in sizes if 2 * parser.linked.get(part, 0) <= sizes[part]]
    if parser.articles.intersection(content):
        return parser.articles.intersection(order)
    first, last = min(content), max(content)
    first = max((part for part in order if part <= first and part in parser.headed), default=first)
    return {part for part in order if first <= part <= last}


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    Character references are decoded. White space inside a block is one space, and so is what joins blocks. Null
    pages are empty; broken ones are read as far as they go.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                              "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    pages = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")
