"""Main text of web pages: parser events, text-to-tag ratios, smoothing and clustering.

The standard library's parser streams its events into blocks, one line of text
each, split where block-level tags open or close. A block's ratio is its text
length over the number of tags around it. The ratios are smoothed with a
Gaussian, and a page's blocks fall into content and the rest at the threshold
that separates the two clusters best. A region (an article, or else the element
around a block's own) is kept whole when it holds a content block, so short
paragraphs and headings stay, and so do the regions beside it in one element unless
they consist of links.

Elements for menus, headers, footers, sidebars, forms and the like never count. Class
names are a hint for the same, and for notices, adverts and reader comments: it is
ignored where the element holds the article or its heading, or where nothing else is left.

Null and empty pages have the empty text. Unclosed tags end with their parent.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SMOOTHING = 1.0

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
DROPPED = frozenset("head title script style noscript template svg math iframe object canvas audio video select button "
                    "textarea form nav footer aside menu dialog fieldset datalist".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog menu menubar".split())
DROPPED_NAMES = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\belementor)[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|footer|site-?header|masthead|"
    r"cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommended|comments?|commentlist|disqus|replies|respond|widget|toolbar|pagination|pager)(?:$|[\s_-])", re.I)
PARAGRAPH_ENDS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                           "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())


@dataclass(frozen=True)
class _Element:
    number: int
    tag: str
    dropped: bool
    article: int  # number of the article around it, 0 without one
    named: tuple[int, ...]  # elements around it, or itself, whose names speak against it


@dataclass(frozen=True)
class _Block:
    text: str
    tags: int
    region: int
    beside: int  # the element that holds the region; 0 for the page itself
    linked: int  # characters in links
    named: tuple[int, ...]


_PAGE = _Element(0, "", False, 0, ())


class _Blocks(HTMLParser):
    """Collects the blocks of one page with their number of tags and their region."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.elements = self.linked = 0
        self.parts: list[str] = []
        self.tags = 1
        self.blocks: list[_Block] = []
        self.holders: set[int] = set()  # elements that hold an article or heading

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own, around, beyond, *_ = [*(x for x in reversed(self.open) if x.tag not in INLINE), _PAGE, _PAGE, _PAGE]
            region = own.article or around.number or own.number
            beside = beyond.number if region == around.number and beyond.tag not in ("html", "body") else 0
            self.blocks.append(_Block(text, self.tags, region, beside, self.linked, self.open[-1].named if self.open else ()))
            self.tags = 1
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in PARAGRAPH_ENDS:
            self._close("p")
        self.elements += 1
        above = self.open[-1] if self.open else _PAGE
        attributes = dict(attrs)
        role = attributes.get("role")
        marked = tag in ("article", "main") or role in ("article", "main")
        if not above.dropped and (marked or tag == "h1"):
            self.holders.update(above.named)
        dropped = above.dropped or tag in DROPPED or role in DROPPED_ROLES or "hidden" in attributes or (tag == "header" and not above.article)
        named = above.named
        if tag not in ("html", "body", "article", "main") and DROPPED_NAMES.search(f"{attributes.get('class') or ''} {attributes.get('id') or ''}"):
            named = (*named, self.elements)
        self.open.append(_Element(self.elements, tag, dropped, above.article or (self.elements if marked else 0), named))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if tag in INLINE and self.open[k].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1].dropped:
            self.parts.append(data)
            self.linked += len(data) if any(x.tag == "a" for x in self.open) else 0


def split_clusters(values: np.ndarray) -> float:
    """The threshold between two clusters with the least spread within them."""
    v = np.sort(values)
    n = np.arange(1, len(v))
    low, all_ = np.cumsum(v)[:-1], v.sum()
    between = n * (len(v) - n) * (low / n - (all_ - low) / (len(v) - n)) ** 2
    k = int(np.argmax(between))
    return (v[k] + v[k + 1]) / 2


def content_blocks(lengths: np.ndarray, tags: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """Which blocks are content by their smoothed text-to-tag ratio."""
    ratio = np.log1p(lengths / tags)
    if len(ratio) < 3 or np.ptp(ratio) < 1:
        return np.ones(len(ratio), bool)
    reach = int(3 * smoothing)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * smoothing**2))
    smooth = np.convolve(np.pad(ratio, reach, "edge"), kernel / kernel.sum(), "valid")
    return smooth >= split_clusters(smooth)


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by line breaks."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = [b for b in page.blocks if page.holders.issuperset(b.named)] or page.blocks
    if not blocks:
        return ""
    content = content_blocks(np.array([len(b.text) for b in blocks]), np.array([b.tags for b in blocks]))
    found = [b for b, c in zip(blocks, content, strict=True) if c]
    regions, around = {b.region for b in found}, {b.beside for b in found} - {0}
    return "\n".join(b.text for b in blocks if b.region in regions or (b.beside in around and 2 * b.linked < len(b.text)))


@F.arrow_udf(T.StringType())
def html_text(pages: pa.Array) -> pa.Array:
    """Text column of the main text of an HTML column."""
    return pa.array([main_text(x.as_py() or "") for x in pages], pa.string())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in characters, for every page of a folder of tables."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", html_text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
