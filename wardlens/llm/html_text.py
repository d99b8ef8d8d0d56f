"""Main text of web pages by minimum-cut labelling of their text blocks."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .page_examples import PAGES

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z!?][^>]*>", re.DOTALL
)
# Elements that hold nothing but text up to their end tag, and others without visible text.
RAW = {"script", "style", "textarea", "title"}
HIDDEN = {"noscript", "template", "select", "svg", "iframe", "object", "button"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINERS = {
    "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "fieldset", "figure", "footer", "form", "header",
    "html", "li", "main", "menu", "nav", "ol", "section", "table", "tbody", "td", "th", "thead", "tr", "ul", "dialog",
}
# Elements whose text is never the article's, and names that make it less likely.
OUTSIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
OUTSIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "reply", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
INSIDE_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# How much such a name says, alone and beside another name that speaks for the article.
NAMED, DISPUTED = 1.0, 0.5
# Words of notices and page furniture in English, German, French and Spanish.
NOTICE = re.compile(
    r"\b(?:cookies?|newsletter|subscribe|copyright|privacy|advertisement|consent|accept|abonnieren|datenschutz|impressum|anzeige"
    r"|akzeptieren|abonnez|confidentialité|publicité|accepter|suscríbete|privacidad|publicidad|aceptar)\b|©",
    re.IGNORECASE,
)
# How firmly the costs keep to zero where the labelled blocks say little.
SHRINKAGE = 0.3
# Cost of different labels for neighbours in one container or article, and for others.
TOGETHER, APART = 2.0, 0.2
# Flows below this are rounding errors.
TINY = 1e-9


@dataclass
class Block:
    """Text between two block boundaries and where it stands in the page."""

    text: str
    linked: int
    parent: int
    heading: bool
    place: _Element | None = None


@dataclass
class _Element:
    """A container and the number of the one around it. ``inside`` and the marks
    after it hold for all text below."""

    above: int
    name: str
    named: float
    inside: bool = False
    outside: bool = False
    other: bool = False
    title: bool = False
    length: int = 0


@dataclass
class _Place:
    name: str
    number: int
    hidden: bool = False


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    places: list[_Place] = field(default_factory=lambda: [_Place("", 0)])
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    heading: bool = False
    elements: list[_Element] = field(default_factory=lambda: [_Element(0, "", 0.0)])

    def close_block(self) -> None:
        if self.pieces:
            text = " ".join(html.unescape("".join(self.pieces)).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.places[-1].number, self.heading))
        self.pieces, self.linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        named = 0.0
        names = [x for m in NAMES.finditer(attributes) for x in (m[1] or m[2] or m[3] or "").split()] if attributes else []
        words = [{w.lower() for w in WORDS.findall(x)} for x in names] if name not in ("html", "body") else []
        favour = any(w & INSIDE_WORDS and not w & OUTSIDE_WORDS for w in words)
        if any(w & OUTSIDE_WORDS for w in words):
            named = DISPUTED if favour else NAMED
        self.elements.append(_Element(self.places[-1].number, name, named, inside=favour or name == "main"))
        self.places.append(_Place(name, len(self.elements) - 1))

    def settle(self) -> None:
        """Works out what the elements around each block say about it.

        The article is the outermost ``article`` element with a title or, next,
        the most text; others are comments or teasers. A small one without the
        page's title is a comment too. Names and tags that speak
        against the article do not count on elements that hold it, or that hold
        the title and most of the text.
        """
        elements = self.elements
        for b in self.blocks:
            elements[b.parent].length += len(b.text)
        for e in reversed(elements[1:]):
            elements[e.above].length += e.length
            elements[e.above].title |= e.title
        nested, articles = [False] * len(elements), []
        for i, e in enumerate(elements[1:], 1):
            nested[i] = nested[e.above] or elements[e.above].name == "article"
            if e.name == "article" and not nested[i]:
                articles.append(i)
        article = max(articles, key=lambda i: (elements[i].title, elements[i].length), default=0)
        if elements[0].title and not elements[article].title and 2 * elements[article].length < elements[0].length:
            article = 0
        holders, i = set(), article
        while i:
            holders.add(i)
            i = elements[i].above
        for i, e in enumerate(elements[1:], 1):
            above = elements[e.above]
            holds = i in holders or e.title and 2 * e.length > elements[0].length
            e.inside |= above.inside or i == article
            e.other = above.other or e.name == "article" and i != article
            e.outside = above.outside or not holds and (e.name in OUTSIDE or e.name == "header" and not e.inside)
            e.named = above.named + (0.0 if holds else e.named)
        for b in self.blocks:
            b.place = elements[b.parent]

    def hide(self, name: str) -> None:
        self.places.append(_Place(name, self.places[-1].number, True))

    def close(self, name: str) -> None:
        for i in range(len(self.places) - 1, 0, -1):
            if self.places[i].name == name:
                if not self.places[i].hidden:
                    self.close_block()
                del self.places[i:]
                return


def text_blocks(page: str) -> list[Block]:
    """The visible text blocks of a page in order. Broken markup is tolerated:
    missing end tags end with their container, stray ones are ignored."""
    reader, at, in_link = _Reader(), 0, False
    while m := MARKUP.search(page, at):
        hidden = reader.places[-1].hidden
        if m.start() > at and not hidden:
            reader.pieces.append(page[at : m.start()])
            reader.linked += in_link * (m.start() - at)
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name in RAW and not m[1]:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name in HIDDEN:
            if m[1]:
                reader.close(name)
            elif name != "svg" or not m[3].endswith("/"):
                reader.hide(name)
        elif hidden:
            if name in CONTAINERS:
                reader.close(name) if m[1] else reader.hide(name)
        elif name == "a":
            in_link = not m[1]
        elif name == "br":
            reader.pieces.append(" ")
        elif name not in INLINE:
            reader.close_block()
            in_link = False
            reader.elements[reader.places[-1].number].title |= name == "h1"
            reader.heading = not m[1] and name in ("h1", "h2", "h3", "h4", "h5", "h6")
            if name in CONTAINERS:
                reader.close(name) if m[1] else reader.open(name, m[3])
    if not reader.places[-1].hidden:
        reader.pieces.append(page[at:])
    reader.close_block()
    reader.settle()
    return reader.blocks


def features(b: Block) -> list[float]:
    """What the classifier sees of a block: its text, and the elements around it."""
    size, place = len(b.text), b.place
    return [
        1.0,
        max(-2.0, min(2.0, math.log(size / 40))),
        float(b.text[-1] in ".!?:;\"'»”"),
        b.linked / size,
        float(b.heading),
        len(NOTICE.findall(b.text)) / math.sqrt(b.text.count(" ") + 1),
        float(place.outside),
        float(place.other),
        min(place.named, 2.0),
    ]


@lru_cache(maxsize=1)
def block_weights() -> tuple[float, ...]:
    """Logistic regression over the labelled blocks of the example pages."""
    rows, labels = [], []
    for page in PAGES:
        for b in text_blocks(page):
            labels.append(b.text.startswith("+"))
            b.text = b.text.removeprefix("+")
            rows.append(features(b))
    x, y = np.array(rows), np.array(labels, float)
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - SHRINKAGE * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + SHRINKAGE * np.eye(len(weights)), slope)
    return tuple(weights.tolist())


def content_score(b: Block) -> float:
    """Log-odds that a block belongs to the article, on its own: the difference
    between the costs of its two labels."""
    return sum(w * x for w, x in zip(block_weights(), features(b)))


def neighbours(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Smoothness edges: blocks that follow each other, the more so in one
    container, and blocks that are next to each other within one container or
    within the article."""
    edges = [(i - 1, i, TOGETHER if blocks[i - 1].parent == blocks[i].parent else APART) for i in range(1, len(blocks))]
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        article = b.place.inside and not (b.place.outside or b.place.other or b.place.named)
        for group in (b.parent, -1) if article else (b.parent,):
            if group in last and (group < 0 or last[group] < i - 1):
                edges.append((last[group], i, TOGETHER))
            last[group] = i
    return edges


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least total cost: a node's score if it is labelled against its
    sign, and an edge's weight if its ends differ.

    Nodes whose score outweighs all their edges are settled first, which passes
    their edges on to their neighbours' scores; the rest is solved by max-flow.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    scores, label = list(scores), [None] * len(scores)
    todo = list(range(len(scores)))
    while todo:
        i = todo.pop()
        if label[i] is None and abs(scores[i]) >= sum(near[i].values()):
            label[i] = scores[i] > 0
            for j, w in near[i].items():
                scores[j] += w if label[i] else -w
                del near[j][i]
                todo.append(j)
    left = [i for i, x in enumerate(label) if x is None]
    if left:
        for i, x in zip(left, _max_flow(left, scores, near)):
            label[i] = x
    return label


def _max_flow(nodes: list[int], scores: list[float], near: list[dict[int, float]]) -> list[bool]:
    """Whether each node stays on the source's side of a minimum cut.

    Positive scores are flow to send and negative ones are flow to take. Each
    wave moves what a node holds one step closer to the nearest taker, from the
    farthest nodes on. Nodes that no longer reach a taker are the source's side.
    """
    held = {i: scores[i] for i in nodes}
    room = {i: dict(near[i]) for i in nodes}
    while True:
        order = [i for i in nodes if held[i] < -TINY]
        steps = dict.fromkeys(order, 0)
        for b in order:  # grows on the way
            for a in room[b]:
                if a not in steps and room[a][b] > TINY:
                    steps[a] = steps[b] + 1
                    order.append(a)
        if all(held[i] <= TINY for i in order):
            return [i not in steps for i in nodes]
        for a in reversed(order):
            for b, free in room[a].items():
                if held[a] <= TINY:
                    break
                if free > TINY and steps.get(b) == steps[a] - 1:
                    flow = min(held[a], free)
                    held[a] -= flow
                    held[b] += flow
                    room[a][b] -= flow
                    room[b][a] += flow


def main_text(page: str | None) -> str:
    """The article's blocks, joined by line breaks; empty if there are none."""
    blocks = text_blocks(page or "")
    labels = minimum_cut([content_score(b) for b in blocks], neighbours(blocks))
    return "\n".join(b.text for b, inside in zip(blocks, labels) if inside)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, from its whole ``html``.

    NULL pages and pages without an article give an empty text. Repeated rows
    stay; other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page) for page in batch["html"]]
            out = batch[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])
            yield out.astype({"page_id": "Int64"})

    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return rows.mapInPandas(extract, "page_id bigint, url string, text string, n_chars bigint")
