"""Main text of web pages by scoring the element tree.

Each paragraph gives points for its length and its commas to the elements around it, all to
its parent and less the further up. An element's points are discounted by the share of its
text that stands in links. The best element holds the article; its neighbours are kept
too, however short, unless they are mostly links. On pages with article elements, these are kept whole instead.
Menus, headers, forms and the like are left out by their tag or by their class and id before anything is scored,
unless they hold the article.

A null or empty page, and one without text, gives an empty text. Every row gets a result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
#: Elements whose text is never part of an article.
SKIPPED = frozenset("""aside audio button canvas dialog embed fieldset footer form head iframe input label menu nav
noscript object script select style svg template textarea title video""".split())
#: Names of what stands around an article, as used in classes, ids and roles.
FURNITURE = frozenset("""ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment
comments cookie cookies disqus footer header legal masthead menu modal nav navbar navigation newsletter notice notices pager
pagination popup promo promotion related replies reply share sharing sidebar social sponsor sponsored sponsors subscribe
toolbar widget widgets""".split())
#: Words that say where such a part stands or what form it has, and nothing of its content.
PLACING = frozenset("""area bar block bottom box button buttons container content footer global inner left links list main outer
page primary right secondary section site slot text thread top wrap wrapper""".split())
#: Names of readers' comments, which may well be longer than the article.
COMMENTS = frozenset("comment comments disqus replies".split())
NAME_PARTS = re.compile("[_-]+")
#: A tag of the first group ends an open paragraph; one of the same name ends an item or cell.
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "caption", "tbody", "td", "tfoot", "th", "thead", "tr"}
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
               "tr": ("tr", "td", "th"), "option": ("option",)}
HOLDERS = frozenset("ul ol dl table".split())
ARTICLE = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold one run of text, and so pass their points on rather than keep them.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre figcaption caption blockquote".split())


def marked(names: str) -> tuple[bool, bool]:
    """Whether classes, ids and roles name page furniture, and readers' comments. All parts of a
    name must fit: "left-sidebar" does, "has-sidebar" and "social-policy" don't."""
    parts = [set(filter(None, NAME_PARTS.split(name.lower()))) for name in names.split()]
    found = [p for p in parts if p & FURNITURE and p <= FURNITURE | PLACING]
    return bool(found), any(p & COMMENTS for p in found)


class Node:
    """An element with its text's length, how much of that is linked, and its points."""

    __slots__ = ("tag", "parent", "skipped", "furniture", "comments", "has_article", "in_article", "out", "chars", "linked",
                 "points", "branch", "links")

    def __init__(self, tag: str, parent: Node | None, skipped: bool, names: str = ""):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        # A single run of text is never left out for its name.
        self.furniture, self.comments = marked(names) if names and tag not in LEAVES else (False, False)
        self.has_article = self.in_article = self.out = self.links = False
        self.chars = self.linked = 0
        self.points = 0.0
        self.branch: Node | None = None

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0

    @property
    def mostly_links(self) -> bool:
        return 2 * self.linked > self.chars


class PageTree(HTMLParser):
    """Open elements while a page is read, and its blocks of text in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = Node("", None, False)
        self.nodes = [self.open]    # each after the one around it
        self.opened: Counter[str] = Counter()
        self.links = 0
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[Node, str, int]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open, text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def close_until(self, tags: tuple[str, ...], stop: frozenset[str]) -> None:
        if not any(self.opened[tag] for tag in tags):
            return
        node, closed = self.open, [self.open.tag]
        while node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
            closed.append(node.tag)
        self.end_block()
        self.opened.subtract(closed)
        self.open = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.links = 1
        if tag in VOID or tag not in BLOCKS and tag not in SKIPPED:
            return
        if tag in ENDS_PARAGRAPH:
            self.close_until(("p",), HOLDERS | {"td", "th", "li", "dd"})
        if tag in ENDS_ITSELF:
            self.close_until(ENDS_ITSELF[tag], HOLDERS)
        self.end_block()
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        header = tag == "header" and not self.open.in_article
        node = Node(tag, self.open, self.open.skipped or tag in SKIPPED or header, names)
        node.in_article = self.open.in_article or tag in ARTICLE and not node.furniture
        self.open = node
        self.opened[tag] += 1
        self.nodes.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in BLOCKS or tag in SKIPPED:
            self.close_until((tag,), frozenset())

    def handle_data(self, data: str) -> None:
        if not self.open.skipped:
            self.text.append(data)
            self.linked += self.links * len(data)


def paragraph_points(text: str) -> float:
    return 1 + len(text) / 100 + text.count(",")


def add_up(nodes: list[Node], blocks: list[tuple[Node, str, int]]) -> None:
    """Give each element its blocks' length and points, and pass them on to the elements around
    it: lengths whole, points less with each step."""
    for node in nodes:
        node.chars, node.linked, node.points = 0, 0, 0.0
    for node, text, linked in blocks:
        node.chars += len(text)
        node.linked += linked
        node.points += paragraph_points(text)
    for node in reversed(nodes):
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.points += node.points if node.tag in LEAVES else node.points / 2


def leave_out_furniture(nodes: list[Node]) -> bool:
    """Mark what stands in page furniture, and tell whether the page has an article element. A
    name may also tell of a page's layout, so it doesn't count on an element that holds an article
    element or most of the text around it."""
    for node in reversed(nodes):
        if node.parent is not None and node.chars:
            node.parent.has_article |= node.has_article or node.tag in ARTICLE and not node.furniture
    found = nodes[0].has_article
    whole = nodes[0].chars
    for node in nodes[1:]:
        small = 2 * node.chars <= whole or found and not node.in_article
        node.out = node.parent.out or node.comments and not node.has_article or (
            node.furniture and not node.has_article and node.tag not in ("html", "body") and small)
    return found


def beside_the_best(nodes: list[Node]) -> Callable[[Node], bool]:
    """Whether an element belongs to the best one or to a neighbour of it. Parts that are mostly
    links don't, unless a heading introduces them."""
    best = max((n for n in nodes if n.tag not in LEAVES), key=lambda n: n.score)
    # An element around all of the best one's text and no more has the same neighbours.
    while best.parent is not None and best.parent.chars == best.chars:
        best = best.parent
    best.branch = best
    last: dict[Node, Node] = {}
    for node in nodes[1:]:
        node.branch = node if node.parent is best.parent else node.parent.branch
        before = last.get(node.parent)
        introduced = before is not None and before.tag in HEADINGS
        whole = node.tag not in LEAVES or node is node.branch
        node.links = node.parent.links or node is not best and whole and node.mostly_links and not introduced
        if node.chars:
            last[node.parent] = node
    return lambda node: node is best.parent or node.branch is not None and not node.links


def article_blocks(page: PageTree) -> list[str]:
    """Texts of the page's article elements, or else of the best element and its neighbours."""
    nodes = page.nodes
    add_up(nodes, page.blocks)
    found = leave_out_furniture(nodes)
    blocks = [b for b in page.blocks if not b[0].out]
    if found:
        return [text for node, text, _ in blocks if node.in_article]
    if not blocks:
        return []
    add_up(nodes, blocks)
    belongs = beside_the_best(nodes)
    return [text for node, text, _ in blocks if belongs(node)]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line."""
    page = PageTree()
    page.feed(html or "")
    page.close()
    page.end_block()
    return "\n\n".join(article_blocks(page))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of the text) of every page."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
