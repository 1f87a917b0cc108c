"""Extracting the main text of web pages by the consensus of each host.

A page's containers are scored by how much running text they hold outside
links. Each page votes for the path of its best container, written as tags and
classes with numbers blanked, so that pages of one template agree. Spark adds
up the votes per host, and every page is extracted again from the containers
on its host's winning path; a page that has clearly less text there keeps its own best
container.

Only the votes are shuffled, already summed per task. The winning paths are
joined back by host, so a host with a third of all pages costs no more than
others.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.common import column, with_columns
from fundmart.session import stored

# Each alternative ends at the end of the page at the latest, so no part of a broken page is read twice.
_TOKEN = regex.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)(?:((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|([^>]*)(?:>|\Z))",
    regex.I | regex.S,
)
_NAMES = regex.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.I)
_WORD = regex.compile(r"\w")
CLEARLY_LESS = 0.95  # of the text of a page's own best container

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Parts of a page that are never its article.
SKIPPED = frozenset("nav header footer aside menu button select dialog head".split())
# Whole names of classes, ids and roles that mark such parts, as in site-nav, sidebar_left and ad-2.
BOILERPLATE = regex.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|article|entry|user|reader|google|mobile|sticky|js)[_-]+)*"
    r"(?:nav\w*|menus?|header|footer|side-?bar|aside|ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notices?|popup|modal|newsletter|subscribe"
    r"|comments?|replies|share|social|related|breadcrumbs?|pagination|widgets?|form|login)"
    r"(?:[_-]+(?:\d+|left|right|top|bottom|wrap|wrapper|container|box|area|list|links?|items?|bar|block|section|inner|main|content|banner|notice|slot|unit|posts?|articles?|form|buttons?|icons?|media|menu|nav))*\d*",
    regex.I,
)
CONTROLS = frozenset("input select textarea button".split())
TEXT_PER_CONTROL = 200  # characters of running text from which on a form is more than its controls
DEEPEST = 12  # steps of a path, counted from its end
# Elements whose start ends an open paragraph or item.
CLOSES_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
CONTAINERS = frozenset("article main section div td body".split())


@dataclass
class Element:
    """A container: its path and the blocks of text inside it."""

    path: str
    start: int
    end: int = -1


@dataclass
class Page:
    """The text blocks of a page in order, how much of each is running text outside links, and its containers."""

    blocks: list[str] = field(default_factory=list)
    running: list[int] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)


def _name(tag: str, attributes: str) -> tuple[str, bool]:
    """The tag with its classes, numbers blanked; whether any of its names marks boilerplate."""
    if "=" not in attributes:
        return tag, False
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)}
    classes = regex.sub(r"\d+", "0", found.get("class", ""))
    marked = any(BOILERPLATE.fullmatch(name) for value in found.values() for name in value.split())
    return ".".join([tag, *sorted(set(classes.lower().split()))]), marked and tag not in ("body", "html", "article", "main")


@dataclass
class Open:
    """An element that is still open; a doubtful one is judged by what it held when it closes."""

    tag: str
    path: str
    skipped: bool
    doubtful: bool = False
    element: Element | None = None
    start: int = 0
    containers: int = 0
    controls: int = 0
    articles: int = 0


def parse(html: str) -> Page:
    """Read a page in one pass, forgiving unclosed tags; text of skipped parts is left out.

    A form, or an element that only its name marks, is a plain container after
    all if it holds an article, and a form also if it is mostly running text.
    """
    page, text, unlinked, at = Page(), [], [], 0
    stack: list[Open] = []
    opened: Counter[str] = Counter()
    articles = controls = 0

    def flush() -> None:
        block = " ".join(unescape("".join(text)).split())
        if block:
            outside = block if len(unlinked) == len(text) else " ".join(unescape("".join(unlinked)).split())
            page.blocks.append(block)
            page.running.append(len(outside) if _WORD.search(outside) else 0)
        text.clear()
        unlinked.clear()

    def close() -> None:
        last = stack.pop()
        opened[last.tag] -= 1
        if last.tag not in INLINE or last.doubtful:
            flush()
        if last.doubtful and articles == last.articles:
            running = sum(page.running[last.start :])
            if last.tag != "form" or running <= TEXT_PER_CONTROL * max(1, controls - last.controls):
                del page.blocks[last.start :], page.running[last.start :], page.containers[last.containers :]
        if last.element:
            last.element.end = len(page.blocks)

    def add(piece: str) -> None:
        if piece and not (stack and stack[-1].skipped):
            text.append(piece)
            if not opened["a"]:
                unlinked.append(piece)

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            if opened[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in CLOSES_P and opened["p"]:
            while stack[-1].tag != "p":
                close()
            close()
        elif tag in ("li", "td", "th", "tr", "dt", "dd", "option") and stack and stack[-1].tag == tag:
            close()
        attributes = token[4] or token[5] or ""
        controls += tag in CONTROLS
        above = stack[-1] if stack else None
        if tag in VOID or attributes.endswith("/"):
            if tag not in INLINE:
                flush()
            continue
        name, marked = _name(tag, attributes)
        skipped = tag in SKIPPED or bool(above and above.skipped)
        doubtful = not skipped and (marked or tag == "form")
        if tag not in INLINE or doubtful:
            flush()
        articles += tag in ("article", "main") and not skipped
        path = f"{above.path}/{name}" if above and tag not in INLINE else above.path if above else name
        if path.count("/") >= DEEPEST:
            path = path[path.index("/") + 1 :]
        entry = Open(tag, path, skipped, doubtful, None, len(page.blocks), len(page.containers), controls, articles)
        if tag in CONTAINERS and not skipped:
            entry.element = Element(path, len(page.blocks))
            page.containers.append(entry.element)
        opened[tag] += 1
        stack.append(entry)
    add(html[at:])
    while stack:
        close()
    flush()
    return page


def _held(page: Page, element: Element) -> int:
    return sum(page.running[element.start : element.end])


def best_container(page: Page) -> Element | None:
    """The innermost container that holds all running text outside links, but nothing inside an article element."""
    until = [0, *accumulate(page.running)]
    held = [until[e.end] - until[e.start] for e in page.containers]
    most = max(held, default=0)
    # Containers with all the text lie within each other, the innermost last.
    whole = [e for h, e in zip(held, page.containers, strict=True) if h == most]
    article = (e for e in whole if regex.search(r"(?:^|/)article[^/]*\Z", e.path))
    return next(article, whole[-1]) if most else None


def main_text(page: Page, path: str | None) -> str:
    """The blocks of the containers on ``path``, or of the best one where the page has clearly less text there."""
    best = best_container(page)
    chosen, held, at = [], 0, 0
    for element in page.containers:
        if element.path == path and element.end > at:
            chosen.append((max(at, element.start), element.end))
            held += sum(page.running[slice(*chosen[-1])])
            at = element.end
    if best and held < CLEARLY_LESS * _held(page, best):
        chosen = [(best.start, best.end)]
    return " ".join(b for start, end in chosen or [(0, None)] for b in page.blocks[start:end])


def _votes(html: pa.Array) -> pa.Array:
    best = (best_container(parse(x or "")) for x in html.to_pylist())
    return pa.array([b.path if b else None for b in best], pa.string())


def _texts(html: pa.Array, path: pa.Array) -> pa.Array:
    return pa.array([main_text(parse(x or ""), p) for x, p in zip(html.to_pylist(), path.to_pylist(), strict=True)], pa.string())


def host_of(url: Column) -> Column:
    """The lower-case host of an address; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", output: str = "text") -> DataFrame:
    """Add the article text of every whole page, without anything around it.

    White space is one space, character references are decoded and blocks
    follow in page order. Null and empty pages give an empty text. Pages without
    a host vote together. Repeated rows vote each and get the same text. A
    column of the same name is replaced.
    """
    rows = pages.select(
        F.struct(*[column(c) for c in pages.columns]).alias("row"), host_of(column(url_col)).alias("host"), column(html_col).alias("html")
    )
    vote = F.arrow_udf(_votes, "string").asNondeterministic()
    votes = rows.select("host", vote("html").alias("path")).groupBy("host", "path").count().where(F.col("path").isNotNull())
    winners = votes.groupBy("host").agg(F.max(F.struct("count", "path")).alias("best"))
    winners = stored(winners.select("host", F.col("best.path").alias("path")))
    text = F.arrow_udf(_texts, "string").asNondeterministic()
    return with_columns(rows.join(winners, "host", "left"), **{output: text("html", "path")})
