"""Main text of web pages by the ratios of their tag paths.

A page is read as text blocks, each with the path of block-level tags from the root
to it. Blocks of one path look alike on the page, so text length and punctuation are
averaged per path. Both ratios are smoothed over neighbouring blocks and multiplied,
and paths whose mean reaches a share of the spread are content. The element that
holds most of the content text is the article: its blocks are taken, headings and
short paragraphs too, except lists of links. Parts that say they are
something else, by tag or by class name, never take part.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8  # of the standard deviation of the fused ratios
SMOOTHING = (0.25, 0.5, 0.25)  # weights of the block before, the block and the one after
LINKED = 0.6  # share of a path's text inside links from which it is a list of links
MOST = 0.5  # share of the content text that the article element holds at least
MAX_DEPTH = 512  # elements nested deeper count as part of the one at that depth, as in browsers

_TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
                      | <(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
                      | </?[a-zA-Z!?/][^>]*(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？।؟،]")
_INVISIBLE = re.compile(r"display\s*:\s*none")

# Elements whose text is never shown as text; the first ones hold no markup either.
RAW_TAGS = frozenset("script style textarea title iframe noscript".split())
SILENT_TAGS = RAW_TAGS | set("template svg object canvas audio video select button datalist map".split())
VOID_TAGS = frozenset("area base col embed img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                        "samp small span strike strong sub sup time tt u var".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = frozenset(["article", "main"])
# What stands beside an article: by tag; by tag or by a word of class, id or role, unless the article lies inside.
BESIDE_TAGS = frozenset("nav footer aside dialog menu".split())
OUTER_TAGS = frozenset(["form", "header"])
OUTER_NAMES = frozenset("header site-header page-header topbar top-bar".split())
OUTER_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "commentlist complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice notices notification outbrain pager pagination popular popup promo "
    "promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription taboola toolbar trending".split())
# An open element is closed by the start of one of these, if no list or table lies between.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": {"body"}}
NESTING_TAGS = BESIDE_TAGS | ARTICLE_TAGS | {"ul", "ol", "dl", "table"}


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None
    path: str
    depth: int = 0
    beside: bool = False

    def around(self) -> Iterator[Element]:
        """The element itself and all that it lies in."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False, slots=True)
class Block:
    element: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _opened(tag: str, source: str, parent: Element) -> Element:
    attributes = {k.lower(): html.unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(source)} if source else {}
    names = " ".join(attributes.get(k, "") for k in ("class", "id", "role")).split()
    words = {w.lower() for name in names for w in _WORD.findall(name)}
    if tag == "article":
        beside = "comment" in words
    elif tag in ("html", "body", "main"):
        beside = False
    elif tag == "header" or not OUTER_NAMES.isdisjoint(names):  # an article's own header is part of it
        beside = not any(e.tag in ARTICLE_TAGS for e in parent.around())
    else:
        beside = tag in BESIDE_TAGS or tag in OUTER_TAGS or not OUTER_WORDS.isdisjoint(words)
    beside = beside or "hidden" in attributes or bool(_INVISIBLE.search(attributes.get("style", "")))
    path = f"{parent.path}/{'.'.join([tag, *attributes.get('class', '').split()])}"
    return Element(tag, parent, path, parent.depth + 1, beside)


def _parent_for(tag: str, here: Element) -> Element:
    """Where a new block element belongs once those that its start closes are closed."""
    for e in here.around():
        if e.tag in CLOSED_BY and (CLOSED_BY[e.tag] is None or tag in CLOSED_BY[e.tag]):
            return e.parent
        if e.tag in NESTING_TAGS:
            break
    return here


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, without those beside the article."""
    here = Element("", None, "")
    blocks, in_link, position, never_closed = [Block(here)], False, 0, set()
    while position < len(page):
        token = _TOKEN.search(page, position)
        if text := html.unescape(page[position:token.start() if token else len(page)]):
            blocks[-1].pieces.append(text)
            blocks[-1].linked += len(text.strip()) if in_link else 0
        if not token:
            break
        position, tag = token.end(), (token["tag"] or "").lower()
        if tag in SILENT_TAGS and not token["close"] and tag not in never_closed:
            if end := re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, position):
                position = end.start()
            elif tag in RAW_TAGS:
                break
            else:
                never_closed.add(tag)
        elif tag == "a":
            in_link = not token["close"] and "href" in token["attributes"].lower()
        elif tag == "br":
            blocks[-1].pieces.append(" ")
        elif not tag or tag in INLINE_TAGS or tag in VOID_TAGS or tag in SILENT_TAGS:
            continue
        elif token["close"]:
            here = next((e.parent for e in here.around() if e.tag == tag and e.parent), here)
            blocks.append(Block(here))
        else:
            here = _parent_for(tag, here)
            if tag != "hr" and here.depth < MAX_DEPTH:
                here = _opened(tag, token["attributes"], here)
            if (tag in ARTICLE_TAGS or tag == "h1") and not here.beside:
                for e in here.around():
                    e.beside = e.beside and e.tag in BESIDE_TAGS
            blocks.append(Block(here))
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [b for b in blocks if b.text and not any(e.beside for e in b.element.around())]


def content_paths(blocks: list[Block]) -> set[str]:
    """The tag paths whose smoothed and fused text and punctuation ratios reach the threshold."""
    nodes, length, points = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        nodes[b.element.path] += 1
        length[b.element.path] += max(0, len(b.text) - b.linked)
        points[b.element.path] += len(_PUNCTUATION.findall(b.text))
    order = [b.element.path for b in blocks]

    def smoothed(total: dict[str, int]) -> list[float]:
        ratios = [total[p] / nodes[p] for p in order]
        padded = [ratios[0], *ratios, ratios[-1]]
        return [sum(w * x for w, x in zip(SMOOTHING, padded[i:])) for i in range(len(ratios))]

    fused = [a * (1 + b) for a, b in zip(smoothed(length), smoothed(points))]
    mean = sum(fused) / len(fused)
    spread = math.sqrt(sum((x - mean) ** 2 for x in fused) / len(fused))
    by_path = defaultdict(float)
    for path, x in zip(order, fused):
        by_path[path] += x / nodes[path]
    least = min(THRESHOLD * spread, max(by_path.values()))
    return {p for p, x in by_path.items() if x >= least}


def main_text(page: str) -> str:
    """The text of the page's article: its blocks in order, parted by an empty line."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    chosen = content_paths(blocks)
    linked, length, held = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        linked[b.element.path] += b.linked
        length[b.element.path] += len(b.text)
        if b.element.path in chosen:
            for e in b.element.around():
                held[e] += len(b.text)
    # The innermost element that holds most of the content, a declared article before any other.
    most = [e for e, n in held.items() if n > MOST * max(held.values()) and e.tag not in HEADING_TAGS and e.tag != "p"]
    declared = [e for e in most if e.tag in ARTICLE_TAGS]
    article = max(declared or most, key=lambda e: e.depth)
    return "\n\n".join(
        b.text for b in blocks
        if (article in b.element.around() or (not declared and b.element.path in chosen))
        and (b.element.tag in HEADING_TAGS or linked[b.element.path] < LINKED * length[b.element.path]))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) per page row.

    Null, empty and text-free pages give an empty text; text without any markup is
    one block. Cut-off tags, missing end tags and unknown tags do no harm. White
    space of any kind inside a block becomes one space. Repeated rows are all
    returned; columns other than page_id, url and html are not read.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
