"""The main text of web pages, cut from its surroundings by a minimum cut.

A page is read as a row of text blocks. A classifier gives each block a cost for being called
content and one for being called boilerplate, from its place in the page, its links and its
wording. Blocks next to each other, and like blocks under the same parent, pay for being
called differently. The cheapest labelling of the whole page is a minimum cut of that graph: a short
line within an article stays with it, and a long line within a menu goes.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S
)
_NAMED = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose text is never shown as such or belongs to a form control.
UNSHOWN = frozenset(
    "head script style noscript template iframe object svg math textarea select button canvas audio video".split()
)
#: Elements that do not begin a block of their own.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr link meta base nobr acronym".split()
)
VOID = frozenset("area col embed hr source track param".split())
#: A new element of the first kind closes an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

APART = frozenset("nav footer aside menu dialog".split())
APART_ROLES = frozenset("navigation contentinfo complementary search dialog alert alertdialog menu menubar".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond reply replies discussion".split())
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar widget footer masthead topbar "
    "share sharing social related recommended newsletter subscribe signup login search pagination pager toolbar".split()
)
MAIN_WORDS = frozenset("article content post entry story main body text page wrapper container".split())

# What a block's place says for content, and what its wording adds.
PLACE_WEIGHT = {"main": 4.0, "open": 0.0, "edge": -3.0, "apart": -14.0}
WORDS_WEIGHT, MOST_WORDS = 0.1, 40
LINK_WEIGHT, SENTENCE_WEIGHT, HEADING_WEIGHT, RIGHTS_WEIGHT = -4.0, 1.0, 1.0, -4.0
NEXT_WEIGHT, SIBLING_WEIGHT = 0.5, 1.0
_RIGHTS = re.compile(r"©|\(c\)\s|copyright\b|all rights reserved", re.I)


class Block(NamedTuple):
    text: str
    linked: float  # share of its characters inside links
    place: str
    parent: int
    heading: bool


def _place(outer: str, tag: str, attributes: str) -> str:
    """Where an element lies, given where its parent does: in the ``main`` part, ``apart`` from
    it (for good), at the ``edge`` (unless a main part begins inside), or in the ``open``."""
    if outer == "apart" or tag in APART:
        return "apart"
    words: set[str] = set()
    if attributes:
        for name, value in _NAMED.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name in ("class", "id"):
                words.update(w.lower() for w in _WORD.findall(value))
            elif name == "role" and value.lower() in APART_ROLES:
                return "apart"
            elif name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
                return "apart"
            elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                return "apart"
    if tag not in ("html", "body", "main") and words & COMMENT_WORDS:
        return "apart"
    if tag in ("article", "main"):
        return "main"
    if tag not in ("html", "body") and words & APART_WORDS and not words & MAIN_WORDS:
        return "apart"
    if tag == "form" or (tag == "header" or "header" in words) and outer != "main":
        return "edge"
    return outer


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space
    made single. Unclosed and stray tags are taken as browsers take them."""
    blocks: list[Block] = []
    stack = [("", "open", 0)]
    parts: list[str] = []
    linked = opened = at = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            tag, place, parent = stack[-1]
            heading = len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            owner = stack[-2][2] if len(stack) > 1 else parent
            blocks.append(Block(text, min(1.0, linked / len(text)), place, owner, heading))
        parts.clear()
        linked = 0

    while True:
        found = _TAG.search(html, at)
        run = html[at : found.start()] if found else html[at:]
        if run:
            parts.append(run)
            linked += len(run) * in_link
        if not found:
            break
        at = found.end()
        name = found[2]
        if not name:
            continue
        tag = name.lower()
        if tag in UNSHOWN and not found[1]:
            if not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>" + (r"|(?=<body\b)" if tag == "head" else ""), re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not found[1]
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        if found[1]:
            if any(tag == x[0] for x in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ()):
                stack.pop()
            opened += 1
            stack.append((tag, _place(stack[-1][1], tag, found[3]), opened))
            in_link = False
    flush()
    return blocks


def content_score(block: Block) -> float:
    """How much more it costs to call the block boilerplate than to call it content."""
    return (
        PLACE_WEIGHT[block.place]
        + WORDS_WEIGHT * min(block.text.count(" ") + 1, MOST_WORDS)
        + LINK_WEIGHT * block.linked
        + SENTENCE_WEIGHT * (block.text[-1] in ".!?…:;\"”’»)")
        + HEADING_WEIGHT * block.heading
        + RIGHTS_WEIGHT * bool(_RIGHTS.match(block.text))
    )


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling (true: content) that costs least: a node pays the size of its score if it
    is labelled against it, an edge its weight if it joins different labels.

    A node whose score outweighs all its edges is settled at once and pulls its neighbours;
    the maximum flow only has to part the nodes that are left.
    """
    n = len(scores)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    score, label = list(scores), [None] * n
    queue = deque(range(n))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(score[i]) >= sum(near[i].values()):
            label[i] = score[i] > 0
            for j, weight in near[i].items():
                score[j] += weight if label[i] else -weight
                del near[j][i]
                queue.append(j)
            near[i] = {}
    left = [i for i in range(n) if label[i] is None]
    if left:
        reached = _source_side(left, score, near)
        for i in left:
            label[i] = i in reached
    return label


def _source_side(nodes: list[int], score: list[float], near: list[dict[int, float]]) -> set[int]:
    """Nodes on the content side after a maximum flow from content (-1) to boilerplate (-2)."""
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in nodes} | {-1: {}, -2: {}}
    for i in nodes:
        a, b = (-1, i) if score[i] > 0 else (i, -2)
        room[a][b], room[b][a] = abs(score[i]), 0.0
    while True:
        came, queue = {-1: -1}, deque([-1])
        while queue and -2 not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if -2 not in came:
            return set(came)
        path, j = [], -2
        while j != -1:
            path.append((came[j], j))
            j = came[j]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str) -> str:
    """The content blocks of a page, one to a line."""
    blocks = read_blocks(html)
    edges: dict[tuple[int, int], float] = {}
    last: dict[tuple[int, str], int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_WEIGHT
        if (sibling := last.get((block.parent, block.place))) is not None:
            pair = (sibling, i)
            edges[pair] = edges.get(pair, 0.0) + SIBLING_WEIGHT
        last[block.parent, block.place] = i
    keep = minimum_cut([content_score(b) for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (and html).

    A null or empty page, and one without main text, gives an empty text.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    found = pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
