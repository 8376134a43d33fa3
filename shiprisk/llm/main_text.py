"""Extract the main text of web pages by a minimum cut.

A page becomes a sequence of text blocks.  A scored look at each block (the
elements around it, their class names, links, length) gives the cost of calling
it content and that of calling it boilerplate; these are its capacities to the
two ends of a flow network.  Neighbours on the page and in the document tree
are joined by edges, so that separating them costs as well.  The minimum cut is
the labelling of lowest total cost: clear blocks decide by themselves, unclear
ones follow their surroundings.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shiprisk.llm.batches import add_text_columns

PART = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|</?[A-Za-z](?:[^>"']|"[^"]*"|'[^']*')*(?:>|\Z)|</?[A-Za-z][^>]*(?:>|\Z)""",
                  re.DOTALL)
TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)(.*)", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# elements whose content is never text of the page
UNSEEN = {"script", "style", "head", "title", "noscript", "template", "svg", "math", "iframe", "object", "canvas",
          "select", "textarea", "button", "datalist", "audio", "video"}
RAW = {"script", "style", "title", "textarea", "iframe"}  # no markup inside them but their own end
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br"}
# an opening tag of these ends an open element of the second set
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE = {"nav": 8, "footer": 8, "aside": 8, "form": 8, "header": 8, "menu": 8, "dialog": 8}
CONTENT = {"article": 5, "main": 4}
BAD_NAME = re.compile(
    r"(?:^|[\s_-])(?:nav(?:bar|igation)?|menu|header|masthead|footer|sidebar|aside|ads?|adverts?|advertisement|banner|"
    r"sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notice|popup|modal|comments?|replies|disqus|respond|share|"
    r"sharing|social|related|recommended|newsletter|subscribe|signup|login|search|breadcrumbs?|pagination|pager|"
    r"complementary|contentinfo|navigation|widget|toolbar|legal|copyright)(?:$|[\s_-])", re.IGNORECASE)
# of the above, those that are never the subject of a part of an article
SURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|cookies?|gdpr|comments?|replies|disqus|respond|"
    r"related|recommended|newsletter|sidebar|breadcrumbs?|pagination|pager)(?:$|[\s_-])", re.IGNORECASE)
GOOD_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|body|text)(?:$|[\s_-])", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    leaning: float  # what the surrounding elements say: above 0 for content
    heading: bool
    parent: int  # number of the block element that holds it
    section: int  # number of the element that last turned the leaning


class Element(NamedTuple):
    tag: str
    number: int


class Opened(NamedTuple):
    parent: int  # number of the element around it
    tag: str
    names: str


CLOSED = -8.0  # leaning that nothing inside an element turns back
DOUBTFUL = -1.0  # leaning that a long text outweighs


def is_doubtful(names: str) -> bool:
    """Whether names hold a word of boilerplate among more others, as ``social-media-history`` does."""
    bad = [n for n in names.split() if BAD_NAME.search(n)]
    return bool(bad) and not SURE_NAME.search(names) and all(
        2 * sum(bool(BAD_NAME.search(w)) for w in parts) < len(parts) for parts in (re.split("[_-]+", n) for n in bad))


def is_wrapper(e: Opened, ended: bool) -> bool:
    """Whether an element may be boilerplate, but may as well be wrapped around the whole page.

    One without an end tag holds all that follows it."""
    return e.tag == "form" or e.tag in BOILERPLATE and not ended or e.tag not in (*BOILERPLATE, *CONTENT, "html", "body") and bool(BAD_NAME.search(e.names))


def leaning(e: Opened, around: float, cost: float | None) -> float:
    """Leaning inside an element, from that of the elements around it; ``cost`` is that of a wrapper."""
    if e.tag in ("html", "body") or around <= CLOSED:
        return around  # nothing inside a menu or an advert is content
    if cost is not None:
        if around > 0 and e.tag not in BOILERPLATE and is_doubtful(e.names):
            return DOUBTFUL
        return min(around, 0) + cost if cost > CLOSED else CLOSED
    if e.tag in BOILERPLATE and not (e.tag == "header" and around > 0):  # an article's header holds its title
        return -BOILERPLATE[e.tag]
    if e.tag in CONTENT:
        return max(around, 0) + CONTENT[e.tag]
    if BAD_NAME.search(e.names):
        return CLOSED
    return around + 2 * bool(GOOD_NAME.search(e.names))


def leanings(opened: list[Opened], ended: set[int], sizes: dict[int, int]) -> list[tuple[float, int]]:
    """Leaning of each element, and the number of the element that last turned it.

    ``ended`` are the elements with an end tag of their own, and ``sizes`` has the
    characters of text right inside an element.  A form or a
    class name counts in full against an element with up to half of the page's
    text, menus and the like left out; the more it holds beyond, the less.
    """
    costs: dict[int, float | None] = {n: 0.0 for n, e in enumerate(opened) if n and is_wrapper(e, n in ended)}

    def follow() -> list[tuple[float, int]]:
        out = [(0.0, 0)]
        for n, e in enumerate(opened[1:], 1):
            around, section = out[e.parent]
            own = leaning(e, around, costs.get(n))
            turns = (own < 0) != (around < 0) or (section == 0 and own != around)
            out.append((own, n if turns else section))
        return out

    found = follow()
    if not costs:
        return found
    inside = [sizes.get(n, 0) if own > CLOSED else 0 for n, (own, _) in enumerate(found)]
    for n in range(len(opened) - 1, 0, -1):
        inside[opened[n].parent] += inside[n]
    for n in costs:
        costs[n] = max(CLOSED, 2 * CLOSED * (1 - inside[n] / inside[0])) if inside[n] else CLOSED
    return follow()


def blocks_of(html: str) -> list[Block]:
    """Text blocks of a page in their order; broken markup is read as far as it makes sense."""
    stack = [Element("", 0)]
    opened = [Opened(0, "", "")]
    ended: set[int] = set()
    found: list[Block] = []
    text: list[str] = []
    linked, links, number, at, unseen = 0, 0, 0, 0, 0
    heading = False

    def close() -> None:
        nonlocal linked, text
        own = " ".join("".join(text).split())
        if own:
            top = next(e for e in reversed(stack) if e.tag not in INLINE)
            found.append(Block(own, linked, 0.0, heading, top.number, 0))
        text, linked = [], 0

    size = len(html)
    while at < size:
        m = PART.search(html, at)
        begin = m.start() if m else size
        if begin > at and not unseen:
            piece = unescape(html[at:begin])
            text.append(piece)
            if links:
                linked += len(piece.strip())
        if not m:
            break
        at = m.end()
        part = TAG.match(m[0])
        if not part:
            continue
        closing, tag, rest = part[1], part[2].lower(), part[3]
        if tag not in INLINE and not unseen:
            close()
        elif tag == "br" and not unseen:
            text.append(" ")
        if closing:
            if any(e.tag == tag for e in stack):
                while (e := stack.pop()).tag != tag:
                    unseen -= e.tag in UNSEEN
                    links -= e.tag == "a"
                ended.add(e.number)
                unseen -= tag in UNSEEN
                links -= tag == "a"
            heading = heading and not re.fullmatch("h[1-6]", tag)
            continue
        if tag in VOID:
            continue
        if tag == "body":  # ends a head left open
            stack, unseen, links = stack[:1], 0, 0
        while stack[-1].tag in ENDS.get(tag, ()) or tag == "a" == stack[-1].tag:
            links -= stack[-1].tag == "a"
            stack.pop()
        if rest.rstrip(">").endswith("/") and tag not in ("p", "div", "a", "span"):
            continue
        around = stack[-1]
        if tag == "p" or tag not in INLINE:
            # an open paragraph, with what is in it, ends where a block begins
            at_p = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
            if stack[at_p].tag == "p":
                links -= sum(e.tag == "a" for e in stack[at_p:])
                del stack[at_p:]
                around = stack[-1]
        number += 1
        names = " ".join(filter(None, (n for m in NAMES.finditer(rest) for n in m.groups())))
        opened.append(Opened(around.number, tag, names))
        stack.append(Element(tag, number))
        links += tag == "a"
        heading = heading or bool(re.fullmatch("h[1-6]", tag))
        if tag in UNSEEN:
            unseen += 1
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
                at = end.start() if end else size
    close()
    sizes: dict[int, int] = {}
    for b in found:
        sizes[b.parent] = sizes.get(b.parent, 0) + len(b.text)
    sides = leanings(opened, ended, sizes)
    return [b._replace(leaning=sides[b.parent][0], section=sides[b.parent][1]) for b in found]


def preference(block: Block) -> float:
    """Cost of calling the block boilerplate less that of calling it content."""
    words = block.text.count(" ") + 1
    score = block.leaning + min(words, 40) / 20 - 0.04
    score -= 4 * block.linked / len(block.text)
    return score + 0.5 * block.heading


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of lowest total cost: True costs ``-cost`` where it is below 0, False where it is above.

    ``edges`` (a, b, cost) charge neighbours with different labels.  Found by
    augmenting paths from nodes above 0 to nodes below 0.
    """
    room = [dict() for _ in costs]
    for a, b, cost in edges:
        room[a][b] = room[a].get(b, 0) + cost
        room[b][a] = room[b].get(a, 0) + cost
    left = list(costs)
    dead = [False] * len(costs)  # no path leads from here to a node below 0
    for source, cost in enumerate(costs):
        while cost > 0 and left[source] > 1e-9 and not dead[source]:
            came, queue, sink = {source: source}, deque([source]), -1
            while queue and sink < 0:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in came and not dead[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            sink = b
                            break
                        queue.append(b)
            if sink < 0:
                for a in came:
                    dead[a] = True
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path[:-1], strict=True))
            flow = min(left[source], -left[sink], *(room[a][b] for a, b in steps))
            left[source] -= flow
            left[sink] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    # what flow can still reach from a node above 0 stays on its side
    return [d or x > 1e-9 for d, x in zip(dead, left, strict=True)]


def main_text(html: str) -> str:
    blocks = blocks_of(html)
    last: dict[int, int] = {}
    edges = []
    for i, b in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 1.0 if b.section == blocks[i - 1].section else 0.1))
        if b.parent in last and last[b.parent] < i - 1:
            edges.append((last[b.parent], i, 0.5))
        last[b.parent] = i
    labels = minimum_cut([preference(b) for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, labels, strict=True) if content)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of each page: the article without what surrounds it.

    Blocks stand in page order with one line break between them; character
    references are decoded, and white space inside a block is one blank.  Pages
    without content, and null or empty ones, give an empty text.  A column of
    the new name is replaced; rows stay as they are, repeated ones too.
    """
    def prepare():
        return lambda pages: [[main_text(p) for p in pages]]

    return add_text_columns(pages, html_column, [T.StructField(text_column, T.StringType())], prepare)
