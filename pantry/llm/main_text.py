"""Main text of web pages: blocks are labelled by a minimum cut.

A page becomes its blocks of text in order. A linear classifier over the elements
around a block, its links and its length gives the cost of calling it content or
boilerplate. Neighbouring blocks pay for unlike labels, and more so the closer they
are in the element tree; blocks of one parent are also tied across others between
them. The cheapest labelling of the page is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from pantry.llm.batches import append_columns

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                     r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|<(?=/?[a-zA-Z])[^>]*\Z", re.S | re.I)
_LABEL = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_BLOCK = frozenset("p".split())
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
# Elements and words in class or id names that speak against or for content.
AGAINST = frozenset("nav footer aside form button menu dialog header head".split())
FOR = frozenset("article main".split())
AGAINST_NAMES = frozenset("ad ads advert advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
                          "sidebar side footer header masthead cookie cookies consent notice popup modal comment comments reply replies "
                          "respond disqus share social related newsletter subscribe signup login widget pagination pager".split())
FOR_NAMES = frozenset("article content post entry story main body text".split())


# Inside an article, a header holds its title.
TITLE_NAMES = frozenset(("header", "head"))


@dataclass
class Block:
    text: str
    element: int
    score: int
    link_share: float


@dataclass
class Element:
    parent: int
    depth: int
    name: str
    against: frozenset[str]
    named_for: bool


def score_elements(elements: list[Element], blocks: list[Block]) -> tuple[list[int], list[bool]]:
    """What each element and all around it say about their text, above 0 for content, and whether it lies in the article.

    Names such as "has-sidebar" on an element around the article tell of the layout of
    the page, so they do not count against its text. The article is the `article`
    element with the most text that is not itself named boilerplate, or else `main`.
    """
    amount = [0] * len(elements)
    for block in blocks:
        amount[block.element] += len(block.text)
    for n in range(len(elements) - 1, 0, -1):  # an element comes after its parent
        amount[elements[n].parent] += amount[n]
    mains = [n for n, e in enumerate(elements) if e.name == "main"]
    articles = [n for n, e in enumerate(elements) if e.name == "article" and not e.against]
    centres = [max(articles, key=amount.__getitem__)] if articles else []
    around: set[int] = set()
    for n in mains + centres:
        n = elements[n].parent
        while n and n not in around:
            around.add(n)
            n = elements[n].parent
    scores, inside = [-6], [False]
    for n, e in enumerate(elements[1:], 1):
        score, within = scores[e.parent], inside[e.parent]
        against = ({e.name} & AGAINST) | (e.against if n not in around and e.name not in ("html", "body", "main") else frozenset())
        if against - TITLE_NAMES if within else against:
            score -= 60
        elif e.name in FOR or e.named_for:
            score += 20
        scores.append(max(-120, min(score, 40)))
        inside.append(within or n in (centres or mains))
    return scores, inside


def page_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Blocks of visible text with the classifier's score, above 0 for content, and the elements of the page."""
    blocks: list[Block] = []
    elements = [Element(0, 0, "", frozenset(), False)]  # the first stands for the page
    stack: list[tuple[str, int]] = []  # name and number of the open elements
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    linked = inside_link = size = 0

    def close() -> None:
        nonlocal linked, size
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            score = 4 + min(len(text) // 40, 6) + (3 if text[-1] in ".!?:\"" else 0)
            blocks.append(Block(text, stack[-1][1] if stack else 0, score, linked / max(size, 1)))
        parts.clear()
        linked = size = 0

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            piece = page[at:m.start()]
            parts.append(piece)
            size += len(piece)
            linked += len(piece) if inside_link else 0
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                inside_link = not m[2]
            continue
        close()
        inside_link = 0
        if m[2]:
            while still_open[name]:
                closed, _ = stack.pop()
                still_open[closed] -= 1
                if closed == name:
                    break
            continue
        if stack and (stack[-1][0] in CLOSED_BY_BLOCK or name in CLOSED_BY_SAME and stack[-1][0] == name):
            still_open[stack.pop()[0]] -= 1
        if name in VOID or m[4].endswith("/"):
            continue
        words = {w for found in _LABEL.findall(m[4]) for w in re.split(r"[^a-z]+", "".join(found).lower())} if m[4] else set()
        parent = stack[-1][1] if stack else 0
        elements.append(Element(parent, elements[parent].depth + 1, name, frozenset(words & AGAINST_NAMES), bool(words & FOR_NAMES)))
        stack.append((name, len(elements) - 1))
        still_open[name] += 1
    parts.append(page[at:])
    close()
    scores, inside = score_elements(elements, blocks)
    for block in blocks:
        # Links speak against a block, but an article may list links or link whole paragraphs.
        block.score += (scores[block.element] if block.element else 0) - (34 if block.link_share > 0.6 and not inside[block.element] else 0)
    return blocks, elements


def steps_apart(elements: list[Element], a: int, b: int) -> int:
    """Elements to leave and enter on the way from one to the other."""
    steps = 0
    while a != b:
        if elements[a].depth >= elements[b].depth:
            a = elements[a].parent
        else:
            b = elements[b].parent
        steps += 1
    return steps


def minimum_cut(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes lie on the source side of a minimum cut.

    A node with a score above 0 is tied to the source by that much, one below 0 to
    the sink; `edges` are (node, node, capacity) in both directions.
    """
    left = list(scores)
    room: list[dict[int, int]] = [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity

    kept = [False] * len(scores)

    def search(start: int) -> tuple[dict[int, int], int | None]:
        """Where each node reached from `start` was reached from, and the first node found that takes flow."""
        came = {start: -1}
        queue = deque(came)
        while queue:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 0 and j not in came and not kept[j]:
                    came[j] = i
                    if left[j] < 0:
                        return came, j
                    queue.append(j)
        return came, None

    for start in range(len(scores)):
        while left[start] > 0 and not kept[start]:
            came, end = search(start)
            if end is None:
                # No path leads out of these nodes any more, so later searches can pass them over.
                for i in came:
                    kept[i] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(room[i][j] for j, i in zip(path, path[1:])))
            left[start] -= flow
            left[end] += flow
            for j, i in zip(path, path[1:]):
                room[i][j] -= flow
                room[j][i] = room[j].get(i, 0) + flow
    return kept


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, one line each; empty for null or where there is none."""
    blocks, elements = page_blocks(page or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        parent = elements[block.element].parent if block.element else -1
        if i:
            edges.append((i - 1, i, 8 if steps_apart(elements, blocks[i - 1].element, block.element) <= 2 else 2))
        if parent in last and last[parent] < i - 1:
            edges.append((last[parent], i, 4))
        last[parent] = i
    kept = minimum_cut([b.score for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, keep_html: bool = True) -> DataFrame:
    """pages with `text`, the main text of the whole `html`; empty where html is null or holds no article."""
    return append_columns(pages, "text string", lambda column: [pa.array([main_text(p.as_py()) for p in column], pa.string())],
                          text="html", keep_text=keep_html)
