"""Main text of web pages by tag-path ratios.

Text nodes of an article share few tag paths from the root, and hold long runs of punctuated
text; menus, adverts and notices sit on other paths with short ones. So text length and
punctuation are aggregated per path, smoothed over neighbouring paths, fused into one score,
and thresholded. The nodes on the chosen paths then point out the element that holds the
article, from which headings and short paragraphs are taken too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.common import steps, text_of

#: Elements without end tags.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a block of text, formulas included.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr "
    "math semantics mi mn mo ms mtext mrow mfrac msqrt mroot mstyle mpadded mfenced menclose "
    "msub msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd".split()
)
#: Elements that never hold an article's text.
OUTSIDE = frozenset(
    "head title script style noscript template nav footer aside button select option "
    "textarea input iframe object canvas svg audio video menu dialog annotation annotation-xml".split()
)
#: Words in class, id or role that mark an element as no part of the article, unless it
#: wraps the article. Forms count as marked. A word that is only part of a class, or stands in an
#: id, which may be made from a heading, says little: the element's text has to bear it out.
MARKS = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar "
    "navigation newsletter notice notification popup promo promoted related reply replies share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks of readers' prose, which can be longer than the article.
TALK = frozenset("comment comments disqus reply replies".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PAGE = frozenset(("", "html", "body"))
#: A start tag ends the open elements named for it, up to the nearest of the second set.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?¿¡…。、，！？؟،]")
_SHARE = 0.6  # of the chosen text that an element must hold to be entered
_TALK_SHARE = 10  # times the other text that marked talk must hold to count as a wrapper
_WORD = re.compile(r"[a-z]+")
Block = tuple[int, str, int]  # element, text, characters in links


class _Page(HTMLParser):
    """Elements of a page as a tree in arrays, and its blocks of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.path, self.outside = [-1], [""], [0], [False]
        self.marks: dict[int, frozenset[str]] = {}  # of elements that are marked
        self.doubtful: set[int] = set()  # marked by part of a name only
        self.home = [0]  # the nearest element that isn't inline
        self.count: Counter[str] = Counter()  # of open elements
        self.paths: dict[tuple[int, str], int] = {}
        self.open = [0]
        self.runs: list[tuple[int, list[tuple[int, str, bool]]]] = []  # element, parts
        self.parts: list[tuple[int, str, bool]] = []  # element, text, whether in a link

    def end_block(self) -> None:
        if self.parts:
            self.runs.append((self.home[self.open[-1]], self.parts))
            self.parts = []

    def blocks(self, left_out: list[bool]) -> list[Block]:
        """Blocks of text, without the parts in elements that are left out."""
        out = []
        for at, parts in self.runs:
            kept = [p for p in parts if not left_out[p[0]]]
            text = _SPACE.sub(" ", "".join([p[1] for p in kept])).strip()
            if text:
                out.append((at, text, sum(len(p[1]) for p in kept if p[2])))
        return out

    def without(self, wrappers: set[int]) -> list[bool]:
        """Whether each element is in a marked one that is no wrapper."""
        out = [False] * len(self.tag)
        for at in range(1, len(out)):  # parents come before their children
            out[at] = out[self.parent[at]] or (at in self.marks and at not in wrappers)
        return out

    def pop_to(self, depth: int) -> None:
        if any(self.tag[e] not in INLINE for e in self.open[depth:]):
            self.end_block()
        self.count.subtract(self.tag[e] for e in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append((0, " ", False))
        if tag not in INLINE:
            ended, within = IMPLIED_ENDS.get(tag, (("p",), ("table", "button", "article", "div")))
            for depth in range(len(self.open) - 1 if any(self.count[e] for e in ended) else 0, 0, -1):
                name = self.tag[self.open[depth]]
                if name in ended:
                    self.pop_to(depth)
                    break
                if name in within:
                    break
            self.end_block()
        if tag in VOID:
            return
        up = self.open[-1]
        names = [(k, v.lower()) for k, v in attrs if k in ("class", "id", "role") and v]
        marks = {w for _, v in names for w in _WORD.findall(v)} & MARKS
        plain = {w for k, v in names if k != "id" for w in v.split()}
        inside = tag != "header" or any(self.count[e] for e in ARTICLE)
        self.parent.append(up)
        self.tag.append(tag)
        self.path.append(self.paths.setdefault((self.path[up], tag), len(self.paths) + 1))
        self.home.append(self.home[up] if tag in INLINE else len(self.tag) - 1)
        if tag == "form" or (marks and tag not in ("html", "body", *ARTICLE, *HEADINGS)):
            self.marks[len(self.tag) - 1] = frozenset(marks)
            if tag != "form" and not marks & (plain | TALK):
                self.doubtful.add(len(self.tag) - 1)
        self.outside.append(self.outside[up] or tag in OUTSIDE or not inside)
        self.open.append(len(self.tag) - 1)
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1 if self.count[tag] else 0, 0, -1):
            if self.tag[self.open[depth]] == tag:
                self.pop_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.outside[self.open[-1]]:
            self.parts.append((self.open[-1], data, self.count["a"] > 0))


def path_scores(paths: list[int], texts: list[str]) -> dict[int, float]:
    """Fused ratio of each tag path: mean text length per node times the square root of mean
    punctuation, both smoothed over the paths next to it in page order."""
    order = {p: i for i, p in enumerate(dict.fromkeys(paths))}
    at = np.array([order[p] for p in paths])
    nodes = np.bincount(at)
    ratios = [
        np.bincount(at, weights) / nodes
        for weights in ([len(t) for t in texts], [len(_PUNCTUATION.findall(t)) for t in texts])
    ]
    padded = [np.pad(r, 1, mode="edge") for r in ratios]
    length, marks = (0.1 * p[:-2] + 0.8 * p[1:-1] + 0.1 * p[2:] for p in padded)
    return dict(zip(order, (length * np.sqrt(1 + marks)).tolist(), strict=True))


def _chosen(page: _Page, blocks: list[Block]) -> tuple[list[Block], float]:
    """Blocks on high-scoring tag paths, and the score from which a path is chosen."""
    scores = path_scores([page.path[at] for at, _, _ in blocks], [t for _, t, _ in blocks])
    limit = min(float(np.std(list(scores.values()))), max(scores.values()))
    return [b for b in blocks if scores[page.path[b[0]]] >= limit], limit


def _held(page: _Page, blocks: list[Block]) -> list[int]:
    """Characters outside links that each element holds."""
    held = [0] * len(page.tag)
    for at, text, linked in blocks:
        held[at] += max(0, len(text) - linked)
    for at in range(len(held) - 1, 0, -1):
        held[page.parent[at]] += held[at]
    return held


def _clear_doubtful(page: _Page) -> None:
    """Take the mark off elements with doubtful ones whose text reads like the article's: not
    mostly links, and partly on high-scoring paths. Headings alone are cleared as well."""
    blocks = page.blocks([False] * len(page.tag)) if page.doubtful else []
    if not blocks:
        return
    chosen = {page.path[at] for at, _, _ in _chosen(page, blocks)[0]}
    size, linked, prose = ([0] * len(page.tag) for _ in range(3))
    for at, text, links in blocks:
        if page.tag[at] not in HEADINGS:
            size[at] += len(text)
            linked[at] += links
            prose[at] += page.path[at] in chosen
    for at in range(len(size) - 1, 0, -1):
        up = page.parent[at]
        size[up], linked[up], prose[up] = size[up] + size[at], linked[up] + linked[at], prose[up] + prose[at]
    for at in page.doubtful:
        if not size[at] or (prose[at] and 2 * linked[at] <= size[at]):
            del page.marks[at]


def _wrappers(page: _Page) -> set[int]:
    """Marked elements around the article: a mark such as "has-sidebar" tells of the layout.

    They hold an article element while no article text stands outside marked elements, or
    they hold most of the text on high-scoring paths. Beside an article element, a marked one
    is none of its wrappers, and readers' talk needs more than most of the text.
    """
    blocks = page.blocks([False] * len(page.tag)) if page.marks else []
    if not blocks:
        return set()
    chosen, _ = _chosen(page, blocks)
    held = _held(page, chosen)
    owner, article, has_article = [0] * len(held), [False] * len(held), [False] * len(held)
    for at in range(1, len(held)):
        up = page.parent[at]
        owner[at] = at if at in page.marks else owner[up]
        article[at] = article[up] or page.tag[at] in ARTICLE
    for at in range(len(held) - 1, 0, -1):
        has_article[at] = (has_article[at] or page.tag[at] in ARTICLE) and not page.outside[at]
        has_article[page.parent[at]] |= has_article[at]
    own, own_article = dict.fromkeys([0, *page.marks], 0), dict.fromkeys([0, *page.marks], 0)
    for at, text, linked in chosen:
        own[owner[at]] += max(0, len(text) - linked)
        own_article[owner[at]] += article[at] * max(0, len(text) - linked)
    with_article = {owner[at] for at, _, _ in blocks if article[at]}
    free, free_article, found = own[0], own_article[0], {0}
    for at in sorted(page.marks, key=lambda e: -held[e]):  # outer elements first
        if not held[at] or owner[page.parent[at]] not in found:
            continue
        talk = bool(page.marks[at] & TALK)
        if has_article[at]:
            wraps = not free_article or (held[at] > free and not talk)
        elif article[at] or not with_article & found:
            wraps = not free_article and held[at] > (_TALK_SHARE if talk else 1) * free
        else:
            wraps = False
        if wraps:
            found.add(at)
            free, free_article = free + own[at], free_article + own_article[at]
    return found


def _common(page: _Page, elements: set[int]) -> int:
    """The smallest element that holds all of ``elements``."""
    left = [-e for e in elements]
    heapify(left)
    while True:  # parents have smaller numbers
        last = -heappop(left)
        while left and -left[0] == last:
            heappop(left)
        if not left:
            return last
        heappush(left, -page.parent[last])


def _article_by_paths(page: _Page, blocks: list[Block], chosen: list[Block], limit: float) -> list[Block]:
    """Blocks of the smallest element that holds all prose on the chosen paths, with the
    headings right before it. If that is the page's body, which holds the menus too, parts
    before and after the prose that are mostly links are left out."""
    prose = {
        at
        for at, text, linked in chosen
        if 2 * linked <= len(text) and len(text) * (1 + len(_PUNCTUATION.findall(text))) ** 0.5 >= limit
    } or {at for at, _, _ in chosen}
    home = _common(page, prose)
    end = list(range(len(page.tag)))  # the last element within each, as children follow their parents
    for at in range(len(end) - 1, 0, -1):
        end[page.parent[at]] = max(end[page.parent[at]], end[at])
    first = next(i for i, b in enumerate(blocks) if home <= b[0] <= end[home])
    while True:
        while first and home <= blocks[first - 1][0] <= end[home]:
            first -= 1
        start = first
        while start and page.tag[blocks[start - 1][0]] in HEADINGS:
            start -= 1
        around = _common(page, {home, *(b[0] for b in blocks[start:first])})
        if around == home or page.tag[around] in PAGE:
            break
        home = around
    within = [home <= at <= end[home] for at in range(len(end))]
    if page.tag[home] not in PAGE:
        return blocks[start:first] + [b for b in blocks if within[b[0]]]

    part = list(range(len(page.tag)))  # the child of the body that each element is in
    for at in range(1, len(part)):
        if page.parent[at] != home and within[at] and at != home:
            part[at] = part[page.parent[at]]
    size, links, paths = {}, {}, {page.path[at] for at, _, _ in chosen}
    for at, text, linked in blocks:
        size[part[at]] = size.get(part[at], 0) + len(text)
        links[part[at]] = links.get(part[at], 0) + linked
    kept = [i for i, b in enumerate(blocks) if b[0] in prose]
    return [
        b
        for i, b in enumerate(blocks)
        if (within[b[0]] or start <= i < first)
        and (kept[0] <= i <= kept[-1] or page.path[b[0]] in paths or 2 * links[part[b[0]]] <= size[part[b[0]]])
    ]


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by line feeds; empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    _clear_doubtful(page)
    blocks = page.blocks(page.without(_wrappers(page)))
    if not blocks:
        return ""
    chosen, limit = _chosen(page, blocks)
    held = _held(page, chosen)
    direct = {at for at, _, _ in blocks}
    home = 0
    for at in range(1, len(held)):  # parents come before their children
        if page.parent[at] == home and at not in direct and held[at] > _SHARE * held[0]:
            home = at
    while home > 0 and page.tag[home] not in ARTICLE:
        home = page.parent[home]
    if home <= 0:
        return "\n".join(text for _, text, _ in _article_by_paths(page, blocks, chosen, limit))
    # Articles beside it are further parts of the text, if they hold any prose.
    within = [False] * len(held)
    for at in range(1, len(held)):
        beside = page.parent[at] == page.parent[home] and page.tag[at] == "article" and held[at] > 0
        within[at] = at == home or beside or within[page.parent[at]]
    return "\n".join(text for at, text, _ in blocks if within[at])


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length in code points.

    A null, empty or textless page has an empty text. Repeated rows each get a row, and an
    empty table gives an empty result. Pages of any length are taken whole, in time that grows
    with their length however badly their tags are nested.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "html"):
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), text_of("html").alias("html"))
    return rows.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
