"""Main text of web pages by composite text density.

For every element of a page the density is its characters per tag, lowered by
the share of characters and tags that belong to links.  The element whose
children have the largest sum of densities holds the article.  Beside the path
from it up to ``body``, other subtrees are kept if they are at least as dense
as the sparsest element of that path, which brings back the further parts of a
split article.  Navigation, forms, adverts, comments and the like are cut
before the densities are computed, unless they turn out to wrap the article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|noscript|template|title|svg|iframe|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-zA-Z][^>]*+(?:>|\Z)",
    re.S | re.I,
)
HINTS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup td th time tt u var wbr".split()
)
#: Elements that rarely hold an article's text.
ASIDE = frozenset("nav footer aside form button menu dialog object head".split())
#: Words in class, id or role that mark such elements whatever their tag.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "discussion footer form menu modal nav navbar navigation newsletter notice popup promo promoted related replies share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: What marks an aside: its tag, a name of its own ("sidebar") or a part of a name ("has-sidebar"), which proves little.
#: With more than that share of the page's text, and ``LEAST`` characters, it is a wrapper.
BY_TAG, BY_NAME, BY_PART = 1.0, 0.9, 0.5
LEAST = 200
#: An open element on the left ends where one of those on the right begins.
ENDS = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
        "ol p pre section table ul li dt dd td th tr".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "tr": frozenset(["tr"]),
    "option": frozenset(["option"]),
}
SCOPES = frozenset("table ul ol dl article section div body html blockquote main".split())


class Node:
    """An element: its parts are texts and further elements in page order."""

    __slots__ = (
        "tag", "parts", "parent", "aside", "chars", "tags", "link_chars", "link_tags", "density", "total", "plain", "free", "story", "main", "remark"
    )

    def __init__(self, tag: str, parent: Node | None, aside: float = 0.0):
        self.tag, self.parent, self.aside, self.parts = tag, parent, aside, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.plain = self.free = self.story = 0  # characters outside links: all, those outside asides, those in articles
        self.main = tag == "main"
        self.remark = False  # an article element that holds a comment, a teaser or the like


def parse(html: str) -> tuple[Node, list[Node]]:
    """The root and all nodes, parents before their children; open elements end with the page."""
    root = Node("html", None)
    nodes, here, at = [root], root, 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            here.parts.append(unescape(html[at : m.start()]))
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        if m[2]:
            here = _closed(here, tag)
        elif tag == "br":
            here.parts.append(" ")
        elif tag not in VOID and tag != "html":
            here = _implied(here, tag)
            node = Node(tag, here, _aside(tag, m[4], here))
            node.remark = tag == "article" and _named(m[4]) == BY_NAME
            here.parts.append(node)
            nodes.append(node)
            if not m[4].endswith("/"):
                here = node
    if at < len(html):
        here.parts.append(unescape(html[at:]))
    _keep_wrappers(root, nodes)
    return root, nodes


def _closed(here: Node, tag: str) -> Node:
    node = here
    while node.parent is not None:
        if node.tag == tag:
            return node.parent
        if tag in INLINE and node.tag not in INLINE:
            break
        node = node.parent
    return here


def _implied(here: Node, tag: str) -> Node:
    """Where ``tag`` begins: outside a paragraph, list item or cell that it ends."""
    node, out = here, here
    while node.parent is not None and node.tag not in SCOPES:
        if tag in ENDS.get(node.tag, ()):
            out = node.parent
        node = node.parent
    return out


def _aside(tag: str, attributes: str, parent: Node) -> float:
    """How surely the element is an aside, 0 if nothing marks it as one."""
    if tag in ASIDE:
        return BY_PART if tag in ("form", "head") else BY_TAG  # both can span the page
    if tag == "header":  # a page's header; that of an article holds its title
        while parent is not None and parent.tag not in ("article", "main"):
            parent = parent.parent
        return BY_TAG if parent is None else 0.0
    return 0.0 if tag in ("body", "main", "article") else _named(attributes)


def _named(attributes: str) -> float:
    """How surely class, id or role name an aside."""
    if not attributes:
        return 0.0
    names = " ".join(m[1] or m[2] or m[3] or "" for m in HINTS.finditer(attributes))
    if ASIDE_WORDS.isdisjoint(w.lower() for w in WORD.findall(names)):
        return 0.0
    return BY_PART if ASIDE_WORDS.isdisjoint(names.lower().split()) else BY_NAME


def _keep_wrappers(root: Node, nodes: list[Node]) -> None:
    """Elements marked as asides are none if they hold the page's main element, its articles or most of its text."""
    for node in reversed(nodes):
        own = sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        node.plain += own
        node.free += own
        if node.tag == "article" and not node.remark:
            node.story = node.plain
        if (up := node.parent) is not None and node.tag != "a":
            up.plain += node.plain
            up.main |= node.main
            if not node.aside:
                up.free += node.free
            if node.aside < BY_NAME:  # comments and teasers can be articles too
                up.story += node.story
    free, hidden = root.free, set()
    for node in nodes:
        if node.parent in hidden:
            hidden.add(node)
        elif node.aside:
            articles = node.story > (root.story - node.story if node.aside < BY_NAME else root.story)
            if node.main or (articles and node.aside < BY_NAME):
                share = 0.0
            else:
                share = BY_PART if articles else node.aside
            if node.plain > share * (node.plain + free) and (node.main or articles or node.plain >= LEAST):
                node.aside = 0.0
                free += node.free
            else:
                hidden.add(node)


def measure(root: Node, nodes: list[Node]) -> None:
    """Densities and their sums, children before parents."""
    for node in reversed(nodes):
        if node.aside:
            continue
        node.chars += sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if (up := node.parent) is not None:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    share = root.link_chars / max(1, root.chars)
    for node in reversed(nodes):
        if node.aside or not node.chars:
            continue
        tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        base = math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars + share * node.chars + math.e)
        node.density = node.chars / tags * math.log(max(1.0, node.chars / links * tags / link_tags) + 1) / math.log(base + 1)
        if node.parent is not None:
            node.parent.total += node.density


def main_text(html: str | None) -> str:
    """The article's blocks, one a line, white space collapsed; empty if there is none."""
    if not html:
        return ""
    root, nodes = parse(html)
    measure(root, nodes)
    shown = [n for n in nodes if not _hidden(n)]
    best = max(shown, key=lambda n: n.total)
    if not best.total:
        best = max(shown, key=lambda n: n.density)
    while best.tag in INLINE or best.tag in ENDS:  # a paragraph is never the whole article
        if best.parent is None:
            break
        best = best.parent
    path, node = {best}, best.parent
    limit = best.density
    while node is not None:
        path.add(node)
        if node.tag != "html":
            limit = min(limit, node.density)
        node = node.parent
    blocks: list[list[str]] = [[]]
    _gather(root, best, path, limit, blocks)
    lines = (" ".join("".join(x).split()) for x in blocks)
    return "\n".join(x for x in lines if x)


def _hidden(node: Node | None) -> bool:
    while node is not None:
        if node.aside:
            return True
        node = node.parent
    return False


def _gather(root: Node, best: Node, path: set[Node], limit: float, blocks: list[list[str]]) -> None:
    """Texts of ``best`` and of dense subtrees beside its path; each block element starts a new list."""
    todo: list[tuple[Node | str | None, bool]] = [(root, False)]
    while todo:
        part, inside = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            if inside:
                blocks[-1].append(part)
        elif not part.aside:
            if not inside and part not in path:
                heading = re.fullmatch("h[1-6]", part.tag) and part.parent is not best and not part.link_chars
                if part.density < limit and not (heading and part.parent.tag != "body"):
                    continue
                inside = True
            inside = inside or part is best
            if part.tag in INLINE:
                if part.tag in ("td", "th"):
                    todo.append((" ", inside))
                todo.extend((x, inside) for x in reversed(part.parts))
            else:
                todo.append((None, inside))
                todo.extend((x, inside) for x in reversed(part.parts))
                blocks.append([])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Null or empty html gives an empty text; broken markup is read as far as it
    goes; repeated rows are treated alike and other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(x) for x in batch["html"]]})

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    out = pages.mapInPandas(run, "page_id long, url string, text string")
    return out.withColumn("n_chars", F.length("text").cast("long"))
