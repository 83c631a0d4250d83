"""Main text of raw web pages, by scoring the tree of elements.

Paragraphs pass points for their length and commas to their ancestors; an
element's points are discounted by the share of its text that lies in links.
The best element is kept, or the whole article around it, with what reads like
text beside it and beside its ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlferry.llm.columns import named, other_columns
from urlferry.session import ship_package
from urlferry.tables import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text earns points.
PARAGRAPHS = frozenset("p pre td blockquote li dd".split())
#: Parts of a table or list: their points go to the element around it.
STRUCTURE = frozenset("table thead tbody tfoot tr ul ol dl".split())
#: Elements whose content is never shown as text.
DROPPED = frozenset("title script style noscript template iframe object svg canvas select textarea input".split())
#: Elements that surround an article, unless they hold it.
BESIDE = frozenset("head nav footer aside button label dialog".split())
#: Words of a class, id or role that mark what surrounds an article.
AROUND = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs combx comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted promotion recommended related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Those of them that name a text of its own, however long it is, and never what wraps a page.
NOTICES = frozenset(
    "ad ads advert advertisement adverts advertising combx comment comments consent cookie cookies disqus gdpr newsletter "
    "notice notices promo promoted promotion recommended related replies reply respond sponsor sponsored".split())
#: Words that may stand beside them in a name; with any other, as in "related-work" or "no-sidebar", the name is in doubt.
PARTS = frozenset(
    "a area article articles bar block body bottom box btn button buttons c col column container content div el entry first "
    "global group icons id in inner item items js l last latest left link links list main media mobile module more news o "
    "outer page panel post posts primary reader recent right row secondary section site slot small stories story text thread "
    "title top u unit user users view wrap wrapper".split())
#: How sure it is that an element is no part of the article.
DOUBTFUL, LIKELY, SURE = 1, 2, 3
#: Elements that those words don't remove.
KEPT = frozenset("html body main article".split())
#: Start tags that end an open element of the same group.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
#: An open element of these keeps a start tag from ending elements outside it.
SCOPES = frozenset("ul ol dl table body article section div".split())


class Node:
    """An element: its tag, parent, children (nodes and texts), points and text lengths.

    ``mark`` says how sure it is that the element surrounds the article;
    ``aside`` is the length of such text below it, ``articles`` and ``mains``
    count elements.
    """

    __slots__ = ("tag", "parent", "children", "mark", "dropped", "points", "chars", "linked", "aside", "articles", "mains")

    def __init__(self, tag: str, parent: Node | None, mark: int = 0) -> None:
        self.tag, self.parent, self.mark, self.dropped = tag, parent, mark, tag in DROPPED
        self.children: list[Node | str] = []
        self.points, self.chars, self.linked = 0.0, 0, 0
        self.aside = self.articles = self.mains = 0


#: Comments, declarations and tags: slash, name, attributes. A quote opens a value only right after "=".
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+|[^>]*)>""",
    re.DOTALL)
#: What is markup after the page's last ">", with the groups of ``MARKUP``.
UNENDED = re.compile(r"<[!?]()()().*", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title".split())


class Open:
    """The elements that are open at a point of the page, outermost first, and the places of each tag among them."""

    def __init__(self, root: Node) -> None:
        self.nodes, self.places = [root], {}

    def add(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def close(self, tags: tuple[str, ...], scopes: frozenset[str] = frozenset()) -> None:
        """Ends the innermost element of ``tags``, with all inside it, unless a scope lies inside it."""
        found = self._innermost(tags)
        if found and found >= self._innermost(scopes):
            for node in reversed(self.nodes[found:]):
                self.places[node.tag].pop()
            del self.nodes[found:]

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)


def parse(html: str) -> Node:
    """The tree of a page's elements; what the page leaves open is closed."""
    root = Node("html", None)
    at = Open(root)
    done, last = 0, html.rfind(">") + 1
    while (m := (MARKUP if done < last else UNENDED).search(html, done)) is not None:
        if m.start() > done:
            at.nodes[-1].children.append(unescape(html[done:m.start()]))
        done = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            at.close((tag,))
            continue
        if tag in BLOCKS:
            at.close(("p", "head"), SCOPES)
        if tag in ENDS:
            at.close(ENDS[tag], SCOPES)
        node = Node(tag, at.nodes[-1], _mark(tag, m[3]))
        at.nodes[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}[^>]*>", re.IGNORECASE).search(html, done, max(done, last))
            done = end.end() if end else len(html)
        elif tag not in VOID:
            at.add(node)
    at.nodes[-1].children.append(unescape(html[done:]))
    return root


def _mark(tag: str, attributes: str) -> int:
    """How sure an element's tag and attributes make it that it's hidden or no part of the article."""
    mark = SURE if tag in BESIDE else LIKELY if tag in ("form", "header") else 0
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id", "role"):
            for words in (set(re.findall("[a-z]+", v)) for v in value.split()):
                if not AROUND.isdisjoint(words):
                    mark = max(mark, DOUBTFUL if words - AROUND - PARTS else LIKELY if NOTICES.isdisjoint(words) else SURE)
        elif name == "hidden" or name == "aria-hidden" and value == "true" or (
                name == "style" and re.search(r"display\s*:\s*none", value)):
            mark = max(mark, LIKELY)
    return mark


def _drop_surroundings(nodes: list[Node]) -> None:
    """Drops the marked elements, except those that hold the article; what is inside these is judged on its own."""
    root, noticed = nodes[0], set()
    for node in nodes:
        if node.mark == SURE and node.tag not in KEPT or node.parent in noticed:
            noticed.add(node)
    articles = {node for node in nodes if node.tag == "article" and node.mark < LIKELY}
    # Those in a notice, such as single comments, only count if there are no others and they hold much of the text.
    articles = articles - noticed or {a for a in articles if (a.chars - a.linked) * 4 >= root.chars - root.linked}
    for node in reversed(nodes):
        node.articles += node in articles
        node.mains += node.tag == "main"
        if (up := node.parent) is not None:
            up.articles += node.articles
            up.mains += node.mains
            up.aside += node.chars - node.linked if node.mark == SURE and not (node.articles or node.mains) else node.aside
    around = {root: 0}  # articles and mains around an element
    for node in nodes:
        if node is not root:
            around[node] = around[node.parent] + (node.parent.tag in ("article", "main"))
        node.dropped = node.mark > 0 and node.tag not in KEPT and not _holds_article(node, root, around[node])


def _holds_article(node: Node, root: Node, around: int) -> bool:
    """Whether a marked element holds a page's article: by its elements, or else by its share of the text."""
    text, total = node.chars - node.linked - node.aside, root.chars - root.linked - root.aside
    if node.mains or node.articles and text * 4 >= total:
        return True
    if node.mark == SURE or text <= 0:
        return False
    if node.mark == DOUBTFUL and node.linked < node.chars / 4:
        return True
    return text * 4 >= total * 3 and root.articles + root.mains <= around


def _nodes(root: Node) -> list[Node]:
    """Every kept node below ``root`` and itself, parents first."""
    found = [root]
    for node in found:
        found += [c for c in node.children if isinstance(c, Node) and not c.dropped]
    return found


def _measure(nodes: list[Node]) -> dict[Node, int]:
    """Sums text lengths upwards; returns the commas of each element's text outside blocks within it."""
    commas = dict.fromkeys(nodes, 0)
    for node in nodes:
        node.chars = node.linked = 0
    for node in reversed(nodes):
        for text in node.children:
            if isinstance(text, str):
                node.chars += len(text) - text.count(" ")
                commas[node] += text.count(",")
        if node.tag == "a":
            node.linked = node.chars
        if (up := node.parent) is not None:
            up.chars += node.chars
            up.linked += node.linked
            if node.tag not in BLOCKS:
                commas[up] += commas[node]
    return commas


def _score(nodes: list[Node]) -> None:
    """Hands the points of paragraphs to their ancestors."""
    commas, outer = _measure(nodes), {}  # the nearest element above each that is no part of a table or list
    for node in nodes:
        up = node.parent
        outer[node] = outer[up] if up is not None and up.tag in STRUCTURE and up.parent is not None else up
        if node.tag in PARAGRAPHS and node.chars:
            points = (1 + commas[node] + min(node.chars / 100, 3)) * (1 - node.linked / node.chars)
            up, share = outer[node], 1.0
            while up is not None and share > 0.01:
                up.points += points * share
                up, share = up.parent, share / 2


def _rating(node: Node) -> float:
    return node.points * (1 - node.linked / node.chars) if node.chars else 0.0


def _whole(best: Node) -> Node:
    """The element that holds the text around ``best``; what doesn't read like text on the way up to it is taken out.

    That is the outermost article with its siblings, and all of an enclosing
    ``main``. Elsewhere it grows until an element adds mostly links.
    """
    least = max(2.0, _rating(best) * 0.2)
    above = [best]
    while above[-1].parent is not None:
        above.append(above[-1].parent)
    inner = next((node for node in reversed(above) if node.tag == "article"), best)
    above = above[above.index(inner) + 1:]
    mains = sum(node.tag == "main" for node in above)
    for up in above:
        added, links = up.chars - inner.chars, up.linked - inner.linked
        _keep_texts(up, inner, least)
        in_article, inner = inner.tag == "article", up
        mains -= up.tag == "main"
        if not mains and (up.tag == "main" or in_article or links > added / 4):
            break
    return inner


def _keep_texts(parent: Node, inner: Node, least: float) -> None:
    """Leaves ``parent`` only ``inner`` and the blocks and stretches of direct text that aren't mostly links."""
    kept: list[Node | str] = []
    for is_block, group in groupby(parent.children, lambda c: isinstance(c, Node) and c.tag in BLOCKS):
        if is_block:
            kept += [c for c in group if c is inner or not c.dropped and c.chars and (_rating(c) >= least or c.linked / c.chars < 0.25)]
        else:
            stretch = [c for c in group if isinstance(c, str) or not c.dropped]
            chars = sum(len(c) - c.count(" ") if isinstance(c, str) else c.chars for c in stretch)
            linked = sum(c.linked for c in stretch if isinstance(c, Node))
            if inner in stretch or linked <= chars / 4:
                kept += stretch
    parent.children = kept


def _text(node: Node, out: list[str]) -> None:
    """Appends the texts below ``node``, with a separator around each block."""
    stack: list[Node | str] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        elif item.tag == "br":
            out.append(" ")
        elif not item.dropped:
            if item.tag in BLOCKS:
                out.append("\n")
                stack.append("\n")
            stack.extend(reversed(item.children))


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks in page order with one space between words."""
    if not html:
        return ""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"[a-zA-Z/!]", html[last + 1:last + 2] or "/"):
        html = html[:last]  # a page cut off inside a tag
    root = parse(html)
    nodes = _nodes(root)
    _measure(nodes)
    _drop_surroundings(nodes)
    nodes = _nodes(root)
    _score(nodes)
    best = max(nodes, key=_rating)
    out: list[str] = []
    _text(_whole(best) if best.points else root, out)
    return " ".join("".join(out).split())


def extract_text(df: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``df`` with ``text_col``, the main text of every page, instead of the markup.

    White space inside a block becomes one space, blocks are joined by one
    space, character references are decoded. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments are left out,
    but what wraps the article is no part of them.
    Null and empty pages have an empty text. A column of ``df`` named
    ``text_col`` is replaced.
    """
    ship_package(df.sparkSession)
    return df.select(*other_columns(df, html_col, text_col), _extracted(named(html_col)).alias(text_col))


def _extracted(html: Column) -> Column:
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return F.pandas_udf(texts, "string")(html)


def page_texts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
