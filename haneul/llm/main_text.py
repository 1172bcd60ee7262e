"""The main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. What a block's own words, links and enclosing elements say is
the capacity of its edge to the content or the boilerplate terminal. Neighbouring blocks, and more so
those of one parent element, are tied by edges of their own. The minimum cut labels all blocks at once,
so a short paragraph goes with the article around it.
"""

from __future__ import annotations

import html
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*"
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])" + ATTRIBUTES + r"(?<=/)>"
                   r"|<(script|style|textarea|title|noscript|template|svg|iframe|select|button)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][a-z0-9-]*)(" + ATTRIBUTES + r")>|<[!?/][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside head menu dialog".split())
MAIN = re.compile(r"\b(?:id|role)\s*=\s*[\"']?(?:main|content|main-?content)(?=[\"'\s]|$)", re.I)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer login menu modal nav navbar "
    "navigation newsletter notice pagination popup promo promoted recommended related share sharing sidebar social sponsored subscribe toolbar widget".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
# Names that begin so, such as has-sidebar or category-social, tell of the page or its topic, not of what the element is.
DESCRIBING = frozenset("category format has hide is layout no not show tag template theme type with without".split())
# Closing an element of the key also ends an open one of these, as browsers do.
IMPLIED_END = {"p": {"p"}, "li": {"li", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
NEIGHBOURS, SIBLINGS = 8, 8
# What an element's tag and its names add to the capacity of the blocks inside. Hidden text never counts as content.
TAGGED, NAMES, UNSEEN = 100, 80, 1000


def _named(tag: str, attributes: str) -> int:
    """1 if class, id and role name content, -1 if they name boilerplate, else 0. In an article, content names go first."""
    words = set()
    for value in NAMED.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = re.split(r"[^a-z]+", name)
            if parts[0] not in DESCRIBING:
                words.update(parts)
    if tag == "article" and words & CONTENT_NAMES:
        return 1
    return -1 if tag == "form" or words & BOILERPLATE_NAMES else bool(words & CONTENT_NAMES)


def _lean(tag: str, attributes: str, named: int, holds: bool, inherited: int) -> int:
    """What an element adds to its blocks: positive inside content, negative inside boilerplate.

    Boilerplate inside an article stays boilerplate. An article or main element inside an element that is
    only named like boilerplate is content again. ``holds``: it has such an element inside.
    """
    if inherited == -UNSEEN or tag in ("html", "body"):
        return inherited
    if HIDDEN.search(attributes):
        return -UNSEEN
    if tag == "main" or MAIN.search(attributes):
        return TAGGED
    if inherited == -TAGGED or (tag in BOILERPLATE_TAGS and not (tag == "header" and inherited > 0)):
        return -TAGGED
    if tag == "article":
        return TAGGED if named >= 0 else min(inherited, 0)
    if inherited < 0 or (named < 0 and not holds):
        return -NAMES
    return max(inherited, NAMES * named, 0)


def blocks_of(page: str) -> list[tuple[str, int, int, int, bool]]:
    """Text blocks in page order: text, characters inside links, lean of the enclosing elements, parent element, and whether it is a plain list item."""
    found, parts = [], []
    stack, links, in_link, at = [("", 0)], 0, False, 0
    elements, holding = [("", "", 0, 0)], set()

    def end_block() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            parent = stack[-2] if len(stack) > 1 else stack[-1]
            found.append((text, links, stack[-1][1], parent[1]))
        parts.clear()
        links = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            text = html.unescape(page[at:token.start()])
            parts.append(text)
            links += len(text) if in_link else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE or "-" in tag:  # elements of a page's own stand in the line unless styled
            in_link = not token[2] if tag == "a" else in_link
            continue
        if tag == "br":
            parts.append(" ")
            continue
        end_block()
        if token[2]:
            if any(tag == t for t, _ in stack[1:]):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            while stack[-1][0] in IMPLIED_END.get(tag, ()):
                stack.pop()
            named = _named(tag, token[4]) if token[4] or tag == "form" else 0
            if tag == "main" or (tag == "article" and named >= 0) or MAIN.search(token[4]):
                holding.update(number for _, number in stack)
            elements.append((tag, token[4], named, stack[-1][1]))
            stack.append((tag, len(elements) - 1))
    parts.append(html.unescape(page[at:]))
    end_block()
    leans = [0]
    for number, (tag, attributes, named, parent) in enumerate(elements[1:], 1):
        leans.append(_lean(tag, attributes, named, number in holding, leans[parent]))
    return [(text, links, leans[number], parent, elements[number][0] == "li" and not links) for text, links, number, parent in found]


def _capacity(text: str, links: int, lean: int, item: bool) -> int:
    """How much a block alone looks like content; negative for boilerplate. Short list items without links go with the text around them."""
    if abs(lean) >= TAGGED:
        return lean
    words = text.count(" ") + 1
    alone = min(60, 3 * words) + 10 * (text[-1] in ".!?") - 25 - 80 * links // len(text)
    return (max(alone, 0) if item else alone) + lean


def minimum_cut(own: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """True for each node on the content side. ``own`` is a node's capacity to content, negative to boilerplate."""
    room: list[dict[int, int]] = [{} for _ in own]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    left = list(own)
    settled: set[int] = set()

    def reach(start: list[int], stop: bool) -> tuple[dict[int, int], int | None]:
        came, queue = dict.fromkeys(start, -1), deque(start)
        while queue:
            a = queue.popleft()
            for b, capacity in room[a].items():
                if capacity and b not in came and (not stop or b not in settled):
                    came[b] = a
                    if stop and left[b] < 0:
                        return came, b
                    queue.append(b)
        return came, None

    for node in range(len(own)):
        while left[node] > 0 and node not in settled:
            came, end = reach([node], True)
            if end is None:
                settled.update(came)  # no boilerplate can be reached from any of them, now or later
                break
            path, b = [], end
            while came[b] >= 0:
                path.append((came[b], b))
                b = came[b]
            flow = min(left[node], -left[end], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
            left[node] -= flow
            left[end] += flow
    inside, _ = reach([i for i, x in enumerate(left) if x > 0], False)
    return [i in inside for i in range(len(own))]


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by empty lines; empty for a null page or one without content."""
    blocks = blocks_of(page or "")
    edges, last_child = [], {}
    for i, (_, _, _, parent, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS))
        if parent in last_child:
            edges.append((last_child[parent], i, SIBLINGS))
        last_child[parent] = i
    kept = minimum_cut([_capacity(text, links, lean, item) for text, links, lean, _, item in blocks], edges)
    if not any(kept) and any(block[2] == -NAMES for block in blocks):
        # Names tell parts of a page apart. Where they leave nothing, they stand for the page as a whole.
        kept = minimum_cut([_capacity(text, links, 0 if lean == -NAMES else lean, item) for text, links, lean, _, item in blocks], edges)
    return "\n\n".join(block[0] for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page, from its whole html. Other columns are left out."""
    def extract(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([main_text(p) for p in part.column(2).to_pylist()], pa.string())],
                                                 names=["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
