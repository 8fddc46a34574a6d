"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text at block-level tags.  The first pass decides
blocks by their share of links, length and density of stop words; blocks in
elements that never hold article text (menus, footers, forms, adverts, reader
comments ...) are decided by that.  The second pass gives each block that was
too short to decide the label of its nearest decided neighbour.  On a page in a
language without known stop words, length and the end of a sentence decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import read_corpus

MOST_LINKS = 0.35       # share of a block's characters inside links
SHORT, LONG = 60, 180   # characters: below, a block is not decided; above, few stop words are enough
STOP_SHARE, FEW_STOPS = 0.2, 0.08
SENTENCE_ENDS = tuple(".!?…。！？।؟۔")

STOP_WORDS = frozenset(
    # English
    "a an and are as at be but by for from had has have he her his if in is it its not of on or she so that "
    "the their there they this to was we were which who will with you "
    # French
    "au aux avec ce ces dans de des du elle en est et il ils la le les leur lui mais ne nous on ou par pas "
    "pour que qui sa se ses son sont sur un une vous "
    # German
    "als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im "
    "ist mit nach nicht noch oder sich sie sind über um und von war wie wird zu zum zur "
    # Spanish
    "al como con del el ella en entre era es esta este fue ha las lo los más no o para pero por se ser si sin "
    "su sus también una y ya".split())

# Elements whose whole content is dropped unread; without an end tag, those of
# plain text run to the page's end and the others are empty.
PLAIN = frozenset("script style textarea iframe".split())
UNREAD = PLAIN | frozenset("title noscript template svg math object select canvas audio video".split())
# Drawings and formulas end where one of these begins, unless an element that may hold them is open.
LEAVES = re.compile(r"<(?:(body|div|p|h[1-6]|ul|ol|dl|table|blockquote|pre|img|br|hr)|foreignobject|desc|title|"
                    r"annotation-xml|m[inost]|mtext)\b", re.IGNORECASE)
# Elements that hold no article text.
OUTSIDE = frozenset("nav footer aside form menu dialog button".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
CONTAINERS = frozenset(
    "article aside blockquote body button details dialog div dl fieldset figure footer form header li main menu nav "
    "ol section table td ul".split())
# Words of class, id and role attributes that mark such elements.
MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>?"
    r"|<[!?/][^>]*>?", re.IGNORECASE | re.DOTALL)
# Names such as with-sidebar or noComments say what stands beside or inside an element.
BESIDE = re.compile(r"(?<![\w-])(?:with|without|has|no|hide|show)[-_A-Z][\w-]*")
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/\s*\Z")
END_TAGS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in UNREAD}


@dataclass
class Block:
    text: str
    links: int            # characters inside links
    outside: bool         # in an element that holds no article text
    part: int             # number of the article or main element around it, 0 if none
    heading: bool
    good: bool | None = None


def _is_outside(tag: str, attributes: str, in_part: bool) -> bool:
    if tag in OUTSIDE or tag == "header" and not in_part:
        return True
    return tag not in ("body", "html", "article", "main") and any(
        word.lower() in MARKS for value in ATTRIBUTE.findall(attributes) for word in NAME.findall(BESIDE.sub("", value)))


def _unread_end(html: str, tag: str, start: int, unclosed: set[str]) -> int:
    """Where the content of an ``UNREAD`` element ends that begins at ``start``.
    ``unclosed`` collects elements without a further end tag, to search once."""
    closing = None if tag in unclosed else END_TAGS[tag].search(html, start)
    if not closing:
        unclosed.add(tag)
        return len(html) if tag in PLAIN else start
    if tag in ("svg", "math"):
        leaves = LEAVES.search(html, start, closing.start())
        if leaves and leaves[1]:
            return leaves.start()
    return closing.end()


def blocks(html: str, named: bool = True) -> list[Block]:
    """The text blocks of a page in order; white space inside a block is one space.
    Unless ``named``, class, id and role say nothing about an element."""
    found: list[Block] = []
    pieces: list[str] = []
    inside: list[tuple[str, bool, int]] = []    # open containers: tag, outside, part
    links, in_link, heading, parts, end = 0, False, False, 0, 0
    unclosed: set[str] = set()

    def close() -> None:
        nonlocal links, pieces
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            _, outside, part = inside[-1] if inside else ("", False, 0)
            found.append(Block(text, links, outside, part, heading))
        pieces, links = [], 0

    def read(text: str) -> None:
        nonlocal links
        pieces.append(text)
        if in_link:
            links += len(text.strip())

    while token := TOKEN.search(html, end):
        if token.start() > end:
            read(html[end:token.start()])
        end = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if tag in UNREAD and not closing:
            if not SELF_CLOSED.search(attributes):
                end = _unread_end(html, tag, end, unclosed)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close()
            in_link = False
            heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6") and not closing
            if tag in CONTAINERS and closing:
                if any(tag == t for t, _, _ in inside):
                    while inside.pop()[0] != tag:
                        pass
            elif tag in CONTAINERS:
                _, outside, part = inside[-1] if inside else ("", False, 0)
                if tag in ("article", "main"):
                    parts += 1
                    part = parts
                inside.append((tag, outside or _is_outside(tag, attributes if named else "", part > 0), part))
    read(html[end:])
    close()
    return found


def stop_share(text: str) -> float:
    """Share of stop words among the words of a text."""
    words = [w.strip(".,;:!?\"'()*#%&$").lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words) / len(words)


def first_pass(page: list[Block]) -> None:
    """Label article text True, the rest False, and leave None what is too short
    to tell.  Links count against a block only outside article elements."""
    shares = {}
    for i, block in enumerate(page):
        linked = block.links > MOST_LINKS * len(block.text)
        block.good = False if block.outside or linked and not block.part else None
        if block.good is None and not linked and len(block.text) >= SHORT:
            shares[i] = stop_share(block.text)
    known = max(shares.values(), default=0) >= FEW_STOPS       # whether the language has stop words here
    for i, share in shares.items():
        size = len(page[i].text)
        if share >= STOP_SHARE or size >= LONG and share >= FEW_STOPS or not known and (
                size >= LONG or page[i].text.endswith(SENTENCE_ENDS)):
            page[i].good = True


def _decided_before(page: list[Block], order: range) -> dict[int, int]:
    """For each undecided block the nearest decided one that comes before it in
    ``order``; for a block of an article element, one of the same element."""
    found, latest, inner, part = {}, None, None, 0
    for i in order:
        block = page[i]
        if block.part != part:
            inner, part = None, block.part
        if block.good is None:
            near = inner if part else latest
            if near is not None:
                found[i] = near
        else:
            latest = i
            inner = inner if block.outside else i
    return found


def second_pass(page: list[Block]) -> None:
    """Label what the first pass left open by the nearest decided neighbour.

    Neighbours in the same article or main element come first, and an element
    without any decided block is article text.  Elsewhere a tie between two
    sides is article text only for a sentence, or a heading that stands before some.
    """
    before, after = (_decided_before(page, order) for order in (range(len(page)), range(len(page) - 1, -1, -1)))
    first = [b.good for b in page]
    for i, block in enumerate(page):
        if first[i] is not None:
            continue
        left, right = (first[side[i]] if i in side else None for side in (before, after))
        gap = i - before[i] - (after[i] - i) if i in before and i in after else 0
        if left is None and right is None:
            block.good = block.part > 0
        elif left is None or block.heading and right is not None:
            block.good = bool(right)
        elif right is None or gap:
            block.good = left if right is None or gap < 0 else right
        else:
            block.good = left or right if block.part or block.text.endswith(SENTENCE_ENDS) else left and right


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = blocks(html or "")
    if page and all(b.outside for b in page):
        # a name on the frame of the whole page says nothing about the article in it
        page = blocks(html, named=False)
        page = page if any(b.part and not b.outside for b in page) else []
    first_pass(page)
    second_pass(page)
    has_part = any(b.good and b.part for b in page)
    return "\n".join(b.text for b in page if b.good and (b.part or not has_part))


def extracted_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A null or empty page, and one without article text, gives an empty text.
    Repeated rows stay repeated; other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": list(map(len, texts))})

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
                        ).mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted_text(read_corpus(spark, data_dir, "pages"))
