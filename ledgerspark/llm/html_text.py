"""The main text of web pages, found where the pages of a host agree that it stands.

Each page names the element that holds most of its prose, by a generalised
path of tags and classes, innermost first (``article>div.post-#>body``). The votes are counted
per host, and every page is then read again at the path that its host prefers
among those it has. So a page with little text of its own is read in the
right place too. A page whose host has no path in common with it is read at
the element it named itself.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from ..operators.hot_keys import join_hot, largest_keys
from ..operators.topk import top_k_per_group
from ..sources.tables import bounded_broadcast
from .storage import save

# Paths that a host's pages may choose from, the preferred one first.
PATHS_PER_HOST = 20
# An element with this share of the prose around it is looked into for a smaller one.
MOST_PROSE = 0.8
# Enclosing elements in a path.
PATH_STEPS = 12
# Hosts whose paths are broadcast; more are joined by host.
BROADCAST_HOSTS = 100_000

CONTAINERS = frozenset("article center div main section td".split())
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer header iframe menu nav noscript object script select style svg template textarea title video".split()
)
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote body caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html"
    " legend li menu nav ol option p pre summary table tbody tfoot th thead tr ul".split()
)
# Elements of these classes or ids are left out like those of LEFT_OUT, also with a word before or after ("site-header", "ad-top").
LEFT_OUT_NAMES = (
    "ads? advert advertisement advertising sponsor sponsored promo promotion banner cookies? consent gdpr notice notification alert popup modal"
    " newsletter subscribe signup login search sidebar aside menu nav navbar navigation breadcrumbs? toolbar masthead header footer copyright"
    " comments? replies respond disqus related recommended share sharing social widget"
)
_left_out_name = re.compile(rf"(?!has-|no-|with-)(?:[a-z0-9]+[-_]+)?(?:{'|'.join(LEFT_OUT_NAMES.split())})(?:[-_]+[a-z0-9]+)?", re.I)

# A comment, a tag with its name and attributes, or a declaration. Quoted values may hold ">".
_markup = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>|[!?/][^>]*>)""", re.S)
_names = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_raw_ends = {tag: re.compile(rf"</{tag}\b", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}


@dataclass
class Element:
    """A part of a page that can hold its text."""

    path: str
    parent: int
    is_article: bool = False
    prose: int = 0
    titles: int = 0


@dataclass
class Page:
    """The parts of a page in order; each block is its text and the number of its innermost element."""

    elements: list[Element]
    blocks: list[tuple[str, int]]

    def main_element(self) -> int:
        """The smallest element with most of the prose that leaves no main heading out; an article is not divided."""
        best = 0
        # Elements are numbered in page order, so an element's inner ones follow it.
        for k, inner in enumerate(self.elements):
            around = self.elements[best]
            if around.is_article or inner.parent != best:
                continue
            if inner.prose and inner.prose >= MOST_PROSE * around.prose and (best == 0 or inner.titles == around.titles):
                best = k
        return best

    def text_of(self, element: int) -> str:
        """The blocks inside an element, one a line."""
        inside = [False] * len(self.elements)
        for k, e in enumerate(self.elements):
            inside[k] = k == element or (k > 0 and inside[e.parent])
        return "\n".join(text for text, owner in self.blocks if inside[owner])

    def at(self, paths: Sequence[str]) -> str:
        """The text at the first of ``paths`` where the page has any, else in its own main element."""
        for path in paths:
            found = [k for k, e in enumerate(self.elements) if e.path == path]
            text = self.text_of(max(found, key=lambda k: self.elements[k].prose)) if found else ""
            if text:
                return text
        return self.text_of(self.main_element())


def _left_out(tag: str, attributes: str) -> tuple[bool, str]:
    """Whether an element's tag or names tell that it isn't main text, and its generalised step in a path."""
    classes, plain = [], tag in ("article", "main")
    out = tag in LEFT_OUT
    for kind, *values in _names.findall(attributes) if attributes else ():
        words = "".join(values).split()
        if kind.lower() == "class":
            classes += words
        out = out or (not plain and any(map(_left_out_name.fullmatch, words))) or (plain and "comment" in words)
    return out, ".".join([tag, *sorted({re.sub(r"\d+", "#", c.lower()) for c in classes})])


def read_page(source: str | None) -> Page:
    """Split a page into blocks of text, without what is left out.

    Tags may be unclosed, as in real pages: an end tag closes all that was
    opened since its start, and one without a start does nothing. Text in a form counts
    only if the page has no other, as some pages are one form as a whole.
    """
    source = source or ""
    elements = [Element("body", -1)]
    blocks: list[tuple[str, int]] = []
    in_forms: list[tuple[str, int, int, bool]] = []
    kept: list[tuple[str, int, int, bool]] = []
    # Open tags with the element they are in, and whether their text is left out or in a form.
    opened: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    pieces: list[str] = []
    link, linked, title = False, 0, False

    def end_block() -> None:
        nonlocal pieces, linked
        text = "".join(pieces)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            _, owner, _, form = opened[-1]
            (in_forms if form else kept).append((text, owner, max(0, len(text) - linked), title))
        pieces, linked = [], 0

    place = 0
    while True:
        found = _markup.search(source, place)
        end = found.start() if found else len(source)
        if end > place and not opened[-1][2]:
            pieces.append(source[place:end])
            linked += (end - place) * link
        if not found:
            break
        place = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS or tag in LEFT_OUT:
            end_block()
            link, title = False, tag == "h1" and not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag == "a":
            link = not closing
        if closing:
            if tag in CONTAINERS or tag in LEFT_OUT or tag == "form":
                start = next((k for k in range(len(opened) - 1, 0, -1) if opened[k][0] == tag), None)
                del opened[start or len(opened) :]
            continue
        if tag in _raw_ends:
            stop = _raw_ends[tag].search(source, place)
            place = stop.start() if stop else len(source)
            continue
        if attributes.endswith("/") and tag not in BLOCKS:
            continue
        if tag in CONTAINERS or tag in LEFT_OUT or tag == "form":
            _, owner, out, form = opened[-1]
            drops, step = _left_out(tag, attributes)
            if tag in CONTAINERS and not out and not drops:
                above = elements[owner].path.split(">", PATH_STEPS)[:PATH_STEPS]
                elements.append(Element(">".join([step, *above]), owner, tag == "article"))
                owner = len(elements) - 1
            opened.append((tag, owner, out or drops, form or tag == "form"))
    end_block()

    for text, owner, prose, heads in kept or in_forms:
        blocks.append((text, owner))
        elements[owner].prose += prose
        elements[owner].titles += heads
    for inner in reversed(elements[1:]):
        elements[inner.parent].prose += inner.prose
        elements[inner.parent].titles += inner.titles
    return Page(elements, blocks)


@F.pandas_udf(StructType().add("path", StringType()).add("weight", DoubleType()))
def _vote(pages: pd.Series) -> pd.DataFrame:
    """The path that each page names, weighing more the more prose there is."""
    votes = []
    for source in pages:
        page = read_page(source)
        element = page.elements[page.main_element()]
        votes.append((element.path if element.prose else None, math.log2(1 + element.prose)))
    return pd.DataFrame(votes, columns=["path", "weight"])


@F.pandas_udf(StringType())
def _text_at(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([read_page(source).at(() if own is None else own) for source, own in zip(pages, paths, strict=True)], dtype=object)


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without port and user; NULL if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def preferred_paths(pages: DataFrame) -> DataFrame:
    """The paths of main text per host (``_host``, ``_paths``), best first, and how many pages voted (``_pages``).

    ``pages`` has ``url`` and ``html``. Votes are added up per host and path
    before they meet, so a host with most of the pages is no burden. Ties go to the
    path that comes first in the alphabet.
    """
    votes = pages.select(host_of(F.col("url")).alias("_host"), _vote("html").alias("vote")).where("_host IS NOT NULL AND vote.path IS NOT NULL")
    counted = votes.groupBy("_host", F.col("vote.path").alias("path")).agg(F.sum(F.round("vote.weight", 3).cast("decimal(20,3)")).alias("weight"), F.count("*").alias("pages"))
    best = top_k_per_group(counted, ["_host"], [F.col("weight").desc(), F.col("path")], PATHS_PER_HOST, "place")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("place", "path"))), lambda p: p["path"])
    return best.groupBy("_host").agg(in_order.alias("_paths"), F.sum("pages").alias("_pages"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the main text of every page as ``text``; blocks are lines, white space in them is one space.

    ``pages`` has ``url`` and ``html``; other columns are kept, but one named
    ``text`` is replaced. Every row gives one row: repeated ones have equal
    texts, and a page that is NULL, empty or without main text has an empty one.
    Pages without a host are read at the element they name themselves.
    """
    paths = save(preferred_paths(pages))
    small = bounded_broadcast(paths, BROADCAST_HOSTS)
    placed = pages.withColumn("_host", host_of(F.col("url")))
    if small is not paths:
        placed = placed.join(small, "_host", "left")
    else:
        placed = join_hot(placed, paths, "_host", largest_keys(paths, "_host", "_pages"), "left")
    return placed.withColumn("text", _text_at("html", "_paths")).drop("_host", "_paths", "_pages")
