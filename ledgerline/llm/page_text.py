"""The main text of web pages by composite text density.

Every block element gets the characters per tag below it, lowered for text
inside links. The element whose children have the greatest densities together
holds the article; parents up to the body join it while they are as dense as the
path requires.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.state import widened

# Elements that never hold a page's article.
SKIPPED = frozenset(
    "script style noscript template head nav footer aside form button select textarea iframe object svg canvas "
    "dialog menu".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line; all others begin a block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var".split()
)
# Words in class, id or role that name page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Elements that end an open element of the same kind.
CLOSED_BY_NEXT = frozenset("p li td th tr dt dd option".split())
# What may stand in a page's head; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())


class Node:
    """A block element: its pieces of text and child elements in order, and totals below it.

    ``left_out``: it or an element around it is page furniture.
    """

    __slots__ = ("tag", "parent", "left_out", "content", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, left_out: bool = False):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.content: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0

    def children(self) -> list[Node]:
        return [x for x in self.content if isinstance(x, Node)]

    def path(self) -> Iterator[Node]:
        node: Node | None = self
        while node:
            yield node
            node = node.parent


class PageReader(HTMLParser):
    """Builds the tree of block elements, without page furniture and markup.

    Furniture is followed like all else, so that it ends where its markup does,
    but stays out of the tree.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("body", None)
        self.order = [self.root]
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.node.tag == "head" and tag not in IN_HEAD:
            self._close("head")
        if tag == "body":
            self.node = self.root
        if tag in VOID:
            if not self.node.left_out:
                self.node.tags += 1
                if tag in ("br", "hr"):
                    self.node.content.append(" ")
            return
        if tag not in INLINE and self._in_paragraph():
            self._close("p")
        if tag in CLOSED_BY_NEXT:
            self._close(tag)
        if tag in ("html", "body"):
            return
        if self.node.left_out or tag != "main" and self._is_furniture(tag, attrs):
            self.node = Node(tag, self.node, left_out=True)
        elif tag in INLINE:
            self.node.tags += 1
            if tag == "a":
                self.links += 1
                self.node.link_tags += 1
        else:
            child = Node(tag, self.node)
            self.node.content.append(child)
            self.order.append(child)
            self.node = child

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE or self.node.left_out:
            self._close(tag)
        elif tag == "a":
            self.links = max(self.links - 1, 0)

    def handle_data(self, data: str) -> None:
        if self.node.tag == "head" and data.strip():
            self._close("head")
        if not self.node.left_out:
            self.node.content.append(data)
            n = len(data.strip())
            self.node.chars += n
            self.node.link_chars += n if self.links else 0

    def _in_paragraph(self) -> bool:
        """Whether a paragraph is open that a new block ends."""
        node = self.node
        while node.tag in INLINE and node.parent:
            node = node.parent
        return node.tag == "p"

    def _close(self, tag: str) -> None:
        """Leave the innermost open ``tag``, if there is one before the element that bounds it."""
        for node in self.node.path():
            if node.tag == tag and node.parent:
                self.node = node.parent
                return
            if tag in CLOSED_BY_NEXT and node.tag in ("ul", "ol", "table", "dl", "article", "section"):
                return

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        in_article = tag in ("header", "article") and any(x.tag == "article" for x in self.node.path())
        if tag in SKIPPED or tag == "header" and not in_article:
            return True
        is_article = tag == "article" and not in_article  # one inside another may be a comment
        for name, value in attrs:
            if name == "hidden" or name == "style" and "display:none" in (value or "").replace(" ", ""):
                return True
            if name in ("class", "id", "role") and value and not is_article:
                words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
                if not FURNITURE.isdisjoint(words):
                    return True
        return False


def measure(order: list[Node]) -> None:
    """Set totals and composite densities; ``order`` has parents before their children."""
    for node in reversed(order):
        for child in node.children():
            node.chars += child.chars
            node.tags += child.tags + 1
            node.link_chars += child.link_chars
            node.link_tags += child.link_tags
    body = order[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in order:
        if node.chars:
            chars, links = node.chars, max(node.link_chars, 1)
            tags = max(node.tags, 1)
            base = math.log(chars / max(chars - links, 1) * links + linked * chars + math.e)
            node.density = chars / tags * math.log(max(chars / links * tags / max(node.link_tags, 1), 1), base)


def main_element(order: list[Node]) -> Node:
    """The subtree with the article."""
    measure(order)
    best = max(order, key=lambda node: sum(child.density for child in node.children()))
    path = list(best.path())
    threshold = min(node.density for node in path)
    for node in path[1:-1]:
        if node.tag in ("article", "main") or node.density > threshold:
            best = node
    return best


def blocks(node: Node) -> Iterator[str]:
    """The texts of the blocks below ``node`` in page order, white space made single."""
    stack: list[Iterator[str | Node]] = [iter(node.content)]
    line: list[str] = []
    while stack:
        item = next(stack[-1], None)
        if isinstance(item, str):
            line.append(item)
            continue
        if text := " ".join("".join(line).split()):
            yield text
        line.clear()
        if item is None:
            stack.pop()
        else:
            stack.append(iter(item.content))


def main_text(html: str | None) -> str:
    """The article of a page without markup and page furniture; empty if there is none."""
    reader = PageReader()
    reader.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html or ""))  # a tag cut off at the end is no text
    reader.close()
    return " ".join(blocks(main_element(reader.order)))


def with_main_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with the HTML replaced by its main text.

    Null, empty and text-free pages have an empty text. Markup may be broken or
    cut off anywhere. Pages are read one by one and each as a whole; repeated
    rows stay. A column named as the added one is replaced.
    """
    source = pages if column == html else pages.drop(column)
    kept = [name for name in source.columns if name != html]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), texts], names=[*kept, column])

    return source.mapInArrow(read, widened(source.drop(html).schema, {column: "string"}))
