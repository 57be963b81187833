"""Main text of web pages: boosted trees judge every block of the page, a tree decoding picks a consistent set.

A page becomes a tree of its block elements. Trees trained on pages laid out
from the corpus's own paragraphs estimate for each element whether it belongs
to the article, from its size, links, depth, siblings and attribute words.
The decoding maximises the summed evidence under one rule: nothing inside a
dropped element can be kept.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.llm.boosting import Boosted, boosted

SAMPLE_PAGES = 200
"""Pages whose paragraphs the training layouts are filled with: those with the smallest hashed ids."""

LAYOUTS = 700
PAGE_ROWS = 256
CUT = 0.2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}  # elements that an opening tag ends
_SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+")

# Words of tags and attributes by the part of a page they usually name.
_HINTS = {
    "main": "article main content post entry story body text articlebody",
    "menu": "nav menu navigation breadcrumb breadcrumbs toc pagination pager tabs",
    "head": "header masthead banner logo topbar",
    "foot": "footer copyright colophon legal",
    "side": "aside sidebar complementary widget related recommended trending more",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "comment": "comment comments discussion replies reply respond disqus",
    "notice": "cookie cookies consent notice alert popup modal overlay newsletter subscribe paywall",
    "form": "form search login signup fieldset",
    "share": "share social sharing follow tags meta byline",
}
_GROUP = {word: i for i, words in enumerate(_HINTS.values()) for word in words.split()}


@dataclass
class Element:
    """A block element: its parent's index, its hint groups, and what lies directly or anywhere in it."""

    tag: str
    parent: int
    depth: int
    hints: int
    above: int
    place: int = 0
    children: int = 0
    chars: int = 0
    linked: int = 0
    stops: int = 0
    blocks: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _hints(tag: str, attributes: str) -> int:
    groups = 1 << _GROUP[tag] if tag in _GROUP else 0
    if "=" in attributes:
        for named in _NAMED.finditer(attributes):
            for word in _WORDS.findall("".join(filter(None, named.groups()))):
                if word.lower() in _GROUP:
                    groups |= 1 << _GROUP[word.lower()]
    return groups


def parse(source: str) -> Page:
    """Block elements in page order and the text blocks they directly hold.

    Missing end tags are implied as browsers do for paragraphs, list items
    and table cells; stray end tags are ignored.
    """
    page = Page([Element("", -1, 0, 0, 0)])
    elements, stack, parts, linked, link = page.elements, [0], [], 0, False

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", "".join(parts)).strip(" ")
        parts.clear()
        if text:
            owner = elements[stack[-1]]
            owner.chars += len(text)
            owner.linked += min(linked, len(text))
            owner.stops += text.count(".") + text.count(",")
            owner.blocks += 1
            page.blocks.append((stack[-1], text))
        linked = 0

    def close(upto: int) -> None:
        end_block()
        del stack[upto:]

    at = 0
    for token in _TOKEN.finditer(source):
        if token.start() > at:
            text = html.unescape(source[at : token.start()])
            parts.append(text)
            linked += len(text) * link
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                link = not token["close"]
            elif tag == "br":
                parts.append(" ")
        elif token["close"]:
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag == tag:
                    close(i)
                    break
        else:
            ends = _CLOSES.get(tag, set())
            for i in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[i]].tag
                if open_tag == "p" or open_tag in ends:
                    close(i)
                elif open_tag in ("ul", "ol", "dl", "table") or not ends:
                    break
            end_block()
            link = False
            parent = elements[stack[-1]]
            hints = _hints(tag, token["attributes"])
            elements.append(Element(tag, stack[-1], parent.depth + 1, hints, parent.above | parent.hints, parent.children))
            parent.children += 1
            if tag not in _VOID:
                stack.append(len(elements) - 1)
    parts.append(html.unescape(source[at:]))
    close(1)
    return page


def describe(page: Page) -> np.ndarray:
    """One row of features per element."""
    elements = page.elements
    own = np.array([(e.chars, e.linked, e.stops, e.blocks, 1) for e in elements], float)
    parent = np.array([e.parent for e in elements])
    whole = own.copy()
    for i in range(len(elements) - 1, 0, -1):
        whole[parent[i]] += whole[i]
    shape = np.array([(e.depth, e.place, e.children, elements[e.parent].children - e.place, e.tag == "p", e.tag in ("ul", "ol", "li"), e.tag[:1] == "h" and e.tag[1:].isdigit()) for e in elements], float)
    hints, above = (np.array([getattr(e, name) for e in elements]) for name in ("hints", "above"))
    bits = np.arange(len(_HINTS))
    chars = np.maximum(whole[:, 0], 1)
    return np.column_stack(
        [
            shape,
            np.log1p(whole[:, 0]),
            whole[:, 0] / max(whole[0, 0], 1),
            whole[:, 0] / np.maximum(whole[parent, 0], 1),
            whole[:, 1] / chars,
            whole[:, 2] / chars,
            whole[:, 3] / chars,
            whole[:, 4],
            hints[:, None] >> bits & 1,
            above[:, None] >> bits & 1,
        ]
    )


def decode(page: Page, evidence: np.ndarray) -> np.ndarray:
    """Elements to keep: the largest summed log-odds with nothing kept inside a dropped element.

    Dropping an element out of a kept one costs CUT, as parts of an article
    mostly share its fate.
    """
    keep, drop = evidence.copy(), -evidence
    for i in range(len(evidence) - 1, 0, -1):
        parent = page.elements[i].parent
        keep[parent] += max(keep[i], drop[i] - CUT)
        drop[parent] += drop[i]
    kept = np.ones(len(evidence), bool)
    for i in range(1, len(evidence)):
        kept[i] = kept[page.elements[i].parent] and keep[i] > drop[i] - CUT
    return kept


_PARTS = {  # tags and attribute words that pages use for each part; an empty name leaves no hint
    "menu": ["nav", "div class='menu'", "ul class='nav-list'", "div id='navigation'", "div"],
    "head": ["header", "div class='masthead'", "div id='header'"],
    "foot": ["footer", "div class='footer'", "div id='copyright'"],
    "side": ["aside", "div class='sidebar'", "section class='related'", "div class='widget'"],
    "advert": ["div class='ad'", "div class='advertisement'", "div class='promo'", "aside class='sponsored'"],
    "comment": ["section class='comments'", "div id='comments'", "div class='discussion'", "ol class='comment-list'"],
    "notice": ["div class='cookie-notice'", "div class='newsletter'", "div role='alert'", "div class='consent'"],
    "form": ["form", "form class='search'", "div class='login'"],
    "share": ["div class='share'", "div class='social'"],
}
_MAIN = ["article", "main", "div class='content'", "div class='post-body'", "div id='story'", "section class='entry'", "div"]


def layout(rng: random.Random, paragraphs: list[str]) -> tuple[str, int]:
    """A made-up page around corpus paragraphs, and the position where its article starts."""

    def text(most: int) -> str:
        words = rng.choice(paragraphs).split()
        start = rng.randrange(max(1, len(words) - most))
        return html.escape(" ".join(words[start : start + rng.randint(max(1, most // 3), most)]))

    def element(opening: str, inside: str) -> str:
        return f"<{opening}>{inside}</{opening.split()[0]}>"

    def part(kind: str) -> str:
        opening = rng.choice(_PARTS[kind])
        if kind in ("menu", "share") or kind == "side" and rng.random() < 0.5:
            items = "".join(f"<li><a href='/x'>{text(3)}</a></li>" for _ in range(rng.randint(3, 9)))
            return element(opening, items if opening[:2] in ("ul", "ol") else f"<ul>{items}</ul>")
        if kind == "comment":
            return element(opening, "".join(element(rng.choice(["p", "div class='comment'", "li"]), text(60)) for _ in range(rng.randint(1, 6))))
        if kind == "form":
            return element(opening, f"<label>{text(3)}</label><input><button>{text(2)}</button>")
        return element(opening, text(25) if rng.random() < 0.5 else f"<p>{text(25)}</p>")

    body = [f"<h1>{text(12)}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.randint(1, 12)):
        body.append(element(rng.choice(["p"] * 8 + ["h2", "blockquote", "div"]), text(rng.choice([6, 40, 120]))))
    for kind in ("advert", "share", "side", "notice"):
        if rng.random() < 0.15:
            body.insert(rng.randint(0, len(body)), part(kind))
    before = [part(k) for k in ("notice", "head", "menu", "advert", "form") if rng.random() < 0.5]
    after = [part(k) for k in ("share", "side", "comment", "advert", "form", "foot") if rng.random() < 0.5]
    rng.shuffle(before)
    wrappers = rng.randint(0, 2)
    start = "<html><body>" + "<div>" * wrappers + "".join(before)
    return start + element(rng.choice(_MAIN), "".join(body)) + "".join(after) + "</div>" * wrappers + "</body></html>", len(start)


def labelled(source: str, start: int) -> tuple[Page, np.ndarray]:
    """A made-up page and its true labels: the article, what it holds but inserts, and all around it."""
    page = parse(source)
    article = len(parse(source[:start]).elements)
    label = np.zeros(len(page.elements), int)
    at = article
    while at >= 0:
        label[at], at = 1, page.elements[at].parent
    inserts = (1 << len(_HINTS)) - 2
    for i, e in enumerate(page.elements[article + 1 :], article + 1):
        label[i] = e.parent >= article and label[e.parent] and not e.hints & inserts
    return page, label


def examples(paragraphs: list[str], count: int = LAYOUTS) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the elements of made-up pages."""
    rng = random.Random(5)
    pages = [labelled(*layout(rng, paragraphs)) for _ in range(count)]
    return np.concatenate([describe(page) for page, _ in pages]), np.concatenate([label for _, label in pages])


def main_texts(pages: list[str], model: Boosted) -> list[str]:
    """The kept blocks of each page, joined by line ends."""
    parsed = [parse(p) for p in pages]
    if not parsed:
        return []
    score = np.clip(model.score(np.concatenate([describe(p) for p in parsed])), 1e-4, 1 - 1e-4)
    evidence = np.split(np.log(score / (1 - score)), np.cumsum([len(p.elements) for p in parsed])[:-1])
    texts = []
    for page, odds in zip(parsed, evidence, strict=True):
        kept = decode(page, odds)
        texts.append("\n".join(text for owner, text in page.blocks if kept[owner]))
    return texts


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Article text of every page without menus, notices, adverts, forms and comments.

    Returns page_id, url, text and n_chars. Character references are decoded,
    white space within a block becomes one space, blocks are joined by one
    line end. A NULL, empty or textless page gives an empty text.
    """
    # Chosen by id first, so that the tasks do not each send a full sample of pages to the driver.
    hashed = F.xxhash64("page_id")
    named = pages.where(F.col("page_id").isNotNull() & (F.length("html") > 0))
    chosen = [r[0] for r in named.select("page_id").distinct().orderBy(hashed).limit(sample_pages).collect()]
    sample = named.where(F.col("page_id").isin(chosen)).groupBy("page_id").agg(F.min("html").alias("html")).orderBy(hashed).select("html").collect()
    paragraphs = [text for row in sample for _, text in parse(row[0]).blocks if len(text) > 40]
    model = boosted(*examples(paragraphs or ["a short text of a few words, then more."]), depth=5)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGE_ROWS):
                part = batch.slice(at, PAGE_ROWS)
                texts = main_texts([x or "" for x in part.column(2).to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    slim = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return slim.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
