"""The main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of characters
and tags inside links. The element whose children's densities sum highest is the core of the
article, and all of it stays. The lowest density on the way from the core up to the body is the
threshold for what lies beside it: sections of the same article are dense, while a slogan, a
notice or a copyright line is not. Where an element on that way is marked as the article, all
of it stays but menus.

Elements that say themselves what they are (navigation, forms, adverts, reader comments and
the like) are taken out before anything is measured. A tag like nav is clear, if it is closed; a
form or a class name is not, so those elements stay if they hold most of the page's plain text
and no element beside them is marked as the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.tables import read_table, row_and, with_results

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_HREF = re.compile(r"\bhref\s*=\s*[\"']?\s*(?:[a-z]+:)?//", re.IGNORECASE)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var label wbr".split()
)
FURNITURE = frozenset("nav header footer aside button select dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu "
    "modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget complementary contentinfo search".split()
)
# Class names with one of these words tell how a page is set up (no-sidebar, comments-open), not what an element is.
STATES = frozenset("no not non has have with without open opened closed enabled disabled hide hidden".split())
# An id is often the address of a passage (related-work), so it counts only if all its words are of these or the names above.
PLACES = frozenset("area bar block bottom box container inner left list outer right section top wrap wrapper".split())
# Page builders call every block a widget, so this counts only as a whole name.
WHOLE_NAMES = frozenset(["widget"])
# Fewer links than this are part of a text, however short it is. Links to other sites are sources, not a menu.
LEAST_LINKS = 4
# What lies beside the core of an article that isn't marked stays from this share of the threshold on.
BESIDE = 0.1
# Tags that an opening tag of the same group ends, as browsers do.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


# What an element adds to the one around it; `site_chars` are those in links within the site.
SUMS = ("chars", "link_chars", "site_chars", "tags", "link_tags")


class Node:
    """An element with its own and its descendants' text lengths."""

    __slots__ = ("tag", "parent", "children", "chars", "link_chars", "site_chars", "tags", "link_tags", "first", "last", "density", "doubtful")

    def __init__(self, tag: str, parent: Node | None, first: int, doubtful: bool = False):
        self.tag, self.parent, self.children, self.doubtful = tag, parent, [], doubtful
        self.chars = self.link_chars = self.site_chars = self.tags = self.link_tags = 0
        self.first, self.last, self.density = first, first, 0.0


def _named_as_furniture(tag: str, attributes: str) -> bool:
    """Whether a class, id or role says that the element is no part of the article."""
    if tag in HEADINGS:
        return False
    for m in _NAMED.finditer(attributes):
        for name in (m[2] or m[3] or m[4] or "").lower().split():
            words = set(re.split(r"[_-]+", name))
            if m[1].lower() == "id" and (tag == "section" or words - FURNITURE_NAMES - PLACES):
                continue
            if STATES.isdisjoint(words) and (name in WHOLE_NAMES or not FURNITURE_NAMES.isdisjoint(words - WHOLE_NAMES)):
                return True
    return False


def _remove_doubtful(root: Node, pieces: list[tuple[int, str]]) -> None:
    """Takes out forms and elements named as furniture, but none that encloses the article."""
    page, found, clear = root.chars - root.link_chars, [], [root]
    for node in clear:
        clear.extend(child for child in node.children if not child.doubtful)
    marked = [n for n in clear if n.tag in ("article", "main") and n.chars]
    todo = [root]
    while todo:
        for child in todo.pop().children:
            small = 2 * (child.chars - child.link_chars) <= page
            if child.doubtful and (small or any(n.last <= child.first or n.first >= child.last for n in marked)):
                found.append(child)
            else:
                todo.append(child)
    if page and sum(n.chars - n.link_chars for n in found) == page:
        return  # Nothing else is there, so the names say nothing.
    for node in found:
        node.parent.children.remove(node)
        pieces[node.first : node.last] = [(block, "") for block, _ in pieces[node.first : node.last]]
        up = node.parent
        while up is not None:
            for name in SUMS:
                setattr(up, name, getattr(up, name) - getattr(node, name))
            up = up.parent


def parse(html: str) -> tuple[Node, list[tuple[int, str]]]:
    """The tree of elements, and the page's text pieces with the number of the block each is in."""
    root = node = Node("body", None, 0)
    pieces: list[tuple[int, str]] = []
    block, at, links, outward, forms, articles = 0, 0, 0, 0, 0, 0

    def close(upto: Node, by_tag: bool = False) -> None:
        nonlocal node, links, outward, forms, articles
        while True:
            node.last = len(pieces)
            links -= node.tag == "a"
            outward = outward if links else 0
            forms -= node.tag == "form"
            articles -= node.tag in ("article", "main")
            up = node.parent
            if node is upto and by_tag and node.tag in FURNITURE and not (node.tag == "header" and articles):
                del pieces[node.first :]
                up.children.remove(node)
            else:
                for name in SUMS:
                    setattr(up, name, getattr(up, name) + getattr(node, name))
            done, node = node, up
            if done is upto:
                return

    def nearest(tags: set[str], stop: frozenset[str]) -> Node | None:
        n = node
        while n.parent is not None:
            if n.tag in tags:
                return n
            if n.tag in stop:
                return None
            n = n.parent
        return None

    containers = FURNITURE | frozenset("ul ol dl table div section article main body".split())

    def text(piece: str) -> None:
        if piece:
            pieces.append((block, piece))
            n = len(_SPACE.sub(" ", piece).strip())
            node.chars += n
            node.link_chars += n if links else 0
            node.site_chars += n if links and not outward else 0

    for m in _TAG.finditer(html):
        text(html[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        closing, tag = m[2] == "/", m[3].lower()
        if tag not in INLINE and tag != "br":
            block += 1
        if tag in ("html", "head", "body"):
            continue
        if closing:
            found = nearest({tag}, frozenset() if tag in containers else containers)
            if found is not None:
                close(found, by_tag=True)
            continue
        if tag in VOID:
            node.tags += 1
            if tag == "br":
                text(" ")
            continue
        if tag not in INLINE:
            for ends in ({"p"}, _ENDS.get(tag, set())):
                open_one = nearest(ends, containers) if ends else None
                if open_one is not None:
                    close(open_one)
        if tag in FURNITURE and m[4].endswith("/"):
            continue
        # Furniture that is never closed ends with the element around it, and may hold the article.
        unclosed = tag in FURNITURE and not (tag == "header" and articles)
        doubtful = tag == "form" or (tag == "label" and forms > 0) or unclosed or _named_as_furniture(tag, m[4])
        child = Node(tag, node, len(pieces), doubtful)
        child.tags = 1
        links += tag == "a"
        outward += tag == "a" and _HREF.search(m[4]) is not None
        forms += tag == "form"
        child.link_tags = 1 if links else 0
        articles += tag in ("article", "main")
        node.children.append(child)
        node = child
    text(html[at:])
    if node is not root:
        while node.parent is not root:
            close(node)
        close(node)
    root.last = len(pieces)
    _remove_doubtful(root, pieces)
    return root, pieces


def _is_menu(node: Node) -> bool:
    """Several links within the site that hold most of the text; a heading that links to itself is none."""
    return node.link_tags >= LEAST_LINKS and 2 * node.site_chars > node.chars


def _article_spans(article: Node, way: list[Node]) -> Iterator[tuple[int, int]]:
    """Runs of text pieces in a marked article: its whole core, and all beside it but menus."""
    core, around, todo = way[0], set(way), [article]
    while todo:
        node = todo.pop()
        edge = node.first
        for child in node.children if node is not core else ():
            if child.tag not in INLINE or child in around:
                yield edge, child.first
                edge = child.last
                if child in around or not _is_menu(child):
                    todo.append(child)
        yield edge, node.last


def _parts(node: Node, pieces: list[tuple[int, str]]) -> Iterator[Node]:
    """The blocks in an element, in order; text and inline elements between two of them count as one."""
    run = Node("", node, node.first)
    for child in [*node.children, None]:
        if child is None or child.tag not in INLINE:
            run.last = child.first if child else node.last
            linked = sum(c.link_chars for c in node.children if run.first <= c.first < run.last)
            run.chars, run.link_chars = sum(len(p.strip()) for _, p in pieces[run.first : run.last]), linked
            if run.chars:
                yield run
            if child:
                yield child
                run = Node("", node, child.last)


def _beside(inner: Node, outer: Node, pieces: list[tuple[int, str]], page: Node, threshold: float) -> Iterator[tuple[int, int]]:
    """Runs of text pieces around `inner` that are dense enough, and the headings right before these and it."""
    follows = False
    for part in reversed(list(_parts(outer, pieces))):
        if part is inner:
            follows = True
        elif part.tag not in HEADINGS:
            follows = part.chars > 0 and not _is_menu(part) and composite_density(part, page) >= threshold
            if follows:
                yield part.first, part.last
        elif follows:
            yield part.first, part.last


def composite_density(node: Node, page: Node) -> float:
    """Characters per tag, adjusted by the text and tags in links."""
    chars, tags = node.chars, max(node.tags, 1)
    if not chars:
        return 0.0
    links, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
    plain = max(chars - node.link_chars, 1)
    base = log(chars / plain * node.link_chars + page.link_chars / max(page.chars, 1) * chars + e)
    return chars / tags * max(log(chars / links * tags / link_tags), 0.0) / log(max(base, 1.0) + e - 1)


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    root, pieces = parse(html or "")
    nodes, best, most = [root], root, -1.0
    for node in nodes:
        node.density = composite_density(node, root)
        nodes.extend(node.children)
    for node in nodes:
        total = sum(child.density for child in node.children if child.tag not in INLINE)
        if total > most:
            best, most = node, total
    way, node = [best], best
    while node.parent is not None:
        node = node.parent
        way.append(node)
    threshold = min(n.density for n in way)
    marked = [n for n in way if n.tag in ("article", "main")]
    article = marked[-1] if marked else best
    spans = list(_article_spans(article, way)) if marked else [(best.first, best.last)]
    outside = way[way.index(article) :]
    for inner, outer in zip(outside, outside[1:], strict=False):
        spans.extend(_beside(inner, outer, pieces, root, threshold if marked else BESIDE * threshold))
    lines: list[str] = []
    last = None
    for first, end in sorted(spans):
        for block, piece in pieces[first:end]:
            if block == last:
                lines[-1] += piece
            else:
                lines.append(piece)
                last = block
    cleaned = (_SPACE.sub(" ", unescape(line)).strip() for line in lines)
    return "\n".join(line for line in cleaned if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds `text` (STRING, the main text of the column `html`) and `n_chars` (BIGINT, its code points).

    White space inside a block becomes one space and blocks are joined by line feeds. Null,
    empty and malformed pages give the text they have, or an empty one. Repeated rows get
    equal results and input columns named text or n_chars are replaced.
    """

    @F.pandas_udf("string")
    def articles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    extracted = row_and(pages, text=articles(F.coalesce("html", F.lit(""))))
    return with_results(extracted.withColumn("n_chars", F.length("text").cast("long")), ["text", "n_chars"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's address and main text."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
