"""The main text of web pages, by two passes over their blocks.

The first pass decides each block on its own: parts of the page that their elements or class names
mark as furniture are out, so are blocks that are mostly links; long blocks with many stop words are
in.  Blocks that are short or hold few stop words stay open, and take the label of the nearest
decided block in the second pass.  An article and what surrounds it don't lend each other labels.

Names such as ``has-sidebar`` or ``entry-header`` also stand on the frame around an article and on its own
head.  There they decide nothing: see :func:`page_blocks`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Blocks of fewer characters are decided by their neighbours.
SHORT = 70
#: Share of a block's characters in links beyond which it counts as a menu.
MOST_LINKS = 0.5
#: Share of stop words from which a long block counts as prose.
LEAST_STOP_WORDS = 0.15

STOP_WORDS = frozenset(
    # English, German, French and Spanish function words.
    """
    a an and are as at be by for from has have he in is it its not of on or she that the they this to was were which with
    als auch auf aus bei das dem den der des die ein eine einer es für im ist mit nicht oder sich sie sind und von war wie zu
    au aux avec ce ces dans de des du elle en est et il la le les ne ou par pas pour qui que sur un une
    al como con del el ella en es esta las lo los más no o para pero por se sin su sus una y
    """.split()
)
#: Elements whose content is never text of the page; the first kind runs to the end of the page if it isn't closed.
_RAW = {"script", "style", "noscript", "iframe", "textarea", "title"}
_SILENT = _RAW | {"template", "svg", "math", "object", "select", "button"}
#: Elements that hold page furniture.
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Words of class, id or role attributes that mark page furniture.
_MARKS = frozenset(
    """
    ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices popup
    promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are often left open; their marks hold for their own block only.
_LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6"}

_MARKUP = re.compile(
    r"""<!--|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?]?[a-z][^>]*+>""",
    re.IGNORECASE,
)
_CLOSING = {"!": re.compile("-->")} | {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _SILENT}
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    linked: int
    article: int
    furniture: bool


def _marked(attributes: str, in_article: bool) -> bool:
    """Whether a name marks furniture; the header of an article is part of it."""
    names = {name for m in _ATTRIBUTE.finditer(attributes) for name in _NAME.findall(m[1].lower())}
    return not _MARKS.isdisjoint(names - {"header"} if in_article else names)


def _markup(html: str) -> Iterator[tuple[int, int, re.Match]]:
    """Start, end and match of each tag, comment and silent element, in one pass over the page."""
    at, last, unclosed = 0, max(html.rfind(">") + 1, html.rfind("<!--") + 4), set()
    while m := _MARKUP.search(html, at, last):
        at, tag = m.end(), "!" if m[0] == "<!--" else (m[2] or "").lower()
        if tag in _CLOSING and not m[1] and not (tag in ("svg", "math") and m[3].endswith("/")):
            # Each name is looked for in vain only once, however often it is left open.
            closing = None if tag in unclosed else _CLOSING[tag].search(html, at)
            if closing:
                at = closing.end()
            elif tag == "!" or tag in _RAW:
                at = len(html)
            else:
                unclosed.add(tag)
        yield m.start(), at, m


def page_blocks(html: str) -> list[Block]:
    """The page's non-empty blocks in order, white space joined and character references decoded.

    Marks of elements around the first article, or around a main element, are dropped; later articles
    in marked elements of their own are comments or teasers.
    """
    blocks: list[Block] = []
    open_elements: list[tuple[str, int, bool, bool]] = []
    article, articles, furniture, loose = 0, 0, False, False
    marks, article_seen = 0, False
    parts: list[str] = []
    linked, in_link, done = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, article, furniture or loose or marks > 0))
        parts.clear()
        linked = 0

    for start, end, m in _markup(html):
        if start > done:
            parts.append(html[done:start])
            linked += in_link * (start - done)
        done = end
        tag, ends = (m[2] or "").lower(), bool(m[1])
        if not tag or tag in _SILENT:
            continue
        if tag in _INLINE:
            in_link = in_link if tag != "a" else not ends
            continue
        close()
        loose = False
        if tag in _VOID:
            continue
        if tag in _LOOSE:
            loose = not ends and _marked(m[3], article > 0)
        elif not ends:
            if tag == "main" or (tag == "article" and not article_seen and not furniture):
                open_elements = [(*x[:3], False) for x in open_elements]
                marks = 0
                article_seen = article_seen or tag == "article"
            decides = tag not in ("html", "body", "main", "article") and not (tag == "header" and article)
            marked = decides and _marked(m[3], article > 0)
            open_elements.append((tag, article, furniture, marked))
            marks += marked
            if tag in ("article", "main") and not article:
                articles += 1
                article = articles
            furniture = furniture or tag in _FURNITURE or (tag == "header" and not article)
        elif any(tag == x[0] for x in open_elements):
            while open_elements:
                name, article, furniture, marked = open_elements.pop()
                marks -= marked
                if name == tag:
                    break
    parts.append(html[done:])
    close()
    return blocks


def _decide(block: Block) -> bool | None:
    if block.furniture or block.linked > MOST_LINKS * len(block.text):
        return False
    words = block.text.lower().split()
    if len(block.text) >= SHORT and sum(w in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words):
        return True
    return None


def main_text(html: str | None) -> str:
    """The page's main text: its blocks joined by one space; empty for null or if nothing is left.

    Open blocks without a decided neighbour are kept inside an article, and on pages without one.
    """
    blocks = page_blocks(html or "")
    labels = [_decide(b) for b in blocks]
    has_article = any(b.article for b in blocks)
    nearest: list[tuple[int, bool]] = [(len(blocks) + 1, False)] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            region = blocks[i].article
            if labels[i] is not None and not blocks[i].furniture:
                last[region] = (i, labels[i])
            elif region in last:
                at, label = last[region]
                nearest[i] = min(nearest[i], (abs(i - at), not label), key=lambda x: x)
    kept = []
    for block, label, (distance, is_out) in zip(blocks, labels, nearest, strict=True):
        if label is None:
            label = not is_out if distance <= len(blocks) else bool(block.article) or not has_article
        if label and (block.article or not has_article):
            kept.append(block.text)
    return " ".join(kept)


def extract_text(html: Column) -> Column:
    """The main text of a page; never null."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p) for p in pages.to_pylist()], pa.string()), "string")(html)


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each page's main text and its length in code points."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
