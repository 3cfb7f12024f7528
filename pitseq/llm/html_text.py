"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered where
much of its text is link text. The element whose children's densities sum to
the most is where the article's blocks stand side by side. The lowest density
on the path from there up to the body is the threshold: the text is taken from
all of the highest elements below the body that reach it, with the headings that
lead to them, without inner containers that fall below the threshold and
consist mostly of links, unless the page marks them as part of its article.

Elements that are never part of an article (menus, footers, forms, adverts,
comments and the like, told by their tag, role, class or id) are left out
before densities are computed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quote opens a value only after an equals sign, so a stray one doesn't swallow the page.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NAMING = {"class", "id", "role"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Tags that an opening tag of the key closes, and the elements that such closing stays within.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "body", "html", "div", "article", "section", "main"}
NEVER_TEXT = {"nav", "footer", "aside", "head", "button", "select", "menu", "dialog"} | RAW
#: Whole names of classes, ids and roles, and compounds that name the same things; "no-sidebar" or "entry-header" are neither.
BOILERPLATE = re.compile(
    r"(?:ads?|adverts?|advertisement|advertising|banner|sponsored|promo|comments?|respond|disqus|reviews|replies|nav|navbar|navigation|menu|breadcrumbs?|footer"
    r"|header|masthead|sidebar|aside|widget|related|recommended|share|sharing|social|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|subscription|signup|login|search|pagination|complementary|contentinfo"
    r"|(?:site|global|main|primary|secondary|top|bottom|left|right|mobile)[-_](?:ads?|banner|nav|navbar|navigation|menu|footer|header|sidebar|search)"
    r"|(?:page|post|posts|article|entry|user|reader)[-_](?:comments?|footer|nav|navigation|pagination|reviews|share|sharing)"
    r"|(?:ads?|advert|banner|promo|comments?|disqus|nav|menu|breadcrumbs?|footer|sidebar|related|recommended|share|sharing|social|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|signup|login|search|pagination)"
    r"[-_](?:\d+\w*|area|articles|banner|bar|block|box|buttons?|consent|container|form|icons|items?|links|list|media|menu|message|nav|notice|overlay|popup|posts|section|slot|stories|thread|widgets?|wrapper|left|right|top|bottom)"
    r"|widget[-_][\w-]+)",
    re.I,
)
SPACE = re.compile(r"\s+")
HEADING = re.compile(r"h[1-6]")


class Node:
    """An element: its own text and children in page order, and the sums below it."""

    __slots__ = ("tag", "parts", "parent", "chars", "tags", "link_chars", "link_tags", "density", "sum", "left_out")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent, self.parts = tag, parent, []
        self.left_out = parent is not None and parent.left_out


def _named_boilerplate(tag: str, rest: str) -> bool:
    if "=" not in rest or tag in ("article", "main"):
        return False
    values = ("".join(filter(None, value)) for name, *value in ATTRIBUTE.findall(rest) if name.lower() in NAMING)
    return any(BOILERPLATE.fullmatch(name) for value in values for name in value.split())


def _next_token(html: str, at: int) -> re.Match | None:
    """The next tag or comment; where no closing bracket is ahead, only an open comment can follow."""
    if html.find(">", at) < 0:
        at = html.find("<!--", at)
    return TOKEN.search(html, at) if at >= 0 else None


def parse(html: str) -> Node:
    """The page's tree without boilerplate elements; unclosed and stray tags are tolerated."""
    root = node = Node("body", None)
    at, named, articles = 0, [], []
    while found := _next_token(html, at):
        if found.start() > at:
            node = _add_text(node, html[at : found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if found["close"]:
            if tag in ("body", "html"):
                while node.left_out:
                    node = node.parent
                continue
            if tag == "p" and _open(node, "p", SCOPES) is None:
                continue
            if (top := _open(node, tag, SCOPES if tag in INLINE or tag == "p" else ())) is not None and top.parent:
                node = top.parent
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            node.parts.append(Node(tag, node) if tag == "hr" else " ")
            continue
        if node.tag == "head":
            node = node.parent
        if tag in ("html", "body"):
            continue
        if tag not in INLINE and (top := _open(node, "p", SCOPES)) is not None:
            node = top.parent
        if tag in CLOSES:
            while (top := next((o for o in map(lambda t: _open(node, t, SCOPES), CLOSES[tag]) if o), None)) is not None:
                node = top.parent
        child = Node(tag, node)
        if tag in NEVER_TEXT or tag == "header" and _open(node, "article", ()) is None:
            child.left_out = True
        else:
            node.parts.append(child)
            if tag in ("article", "main"):
                articles.append(child)
            elif tag == "form" or _named_boilerplate(tag, found["rest"]):
                child.left_out = True
                named.append(child)
        node = child  # what stands in a boilerplate element is parsed too, as it tells where the element ends
    if at < len(html):
        _add_text(node, html[at:])
    _drop_named(root, named, articles)
    return root


def _drop_named(root: Node, named: list[Node], articles: list[Node]) -> None:
    """Take out forms and elements with names of boilerplate, except those that hold the page's article.

    That is an article or main element or, on pages without one, most of the text outside links.
    """
    if not named:
        return
    _measure(root)
    keep = set()
    for node in articles:
        while node is not None and node not in keep:
            keep.add(node)
            node = node.parent
    for node in named:
        if node not in keep and (articles or 2 * (node.chars - node.link_chars) <= root.chars - root.link_chars):
            node.parent.parts.remove(node)


def _add_text(node: Node, text: str) -> Node:
    """Add text to the open element, or to the one around it if that is the page's head, which text ends."""
    if node.tag == "head" and text.strip():
        node = node.parent
    node.parts.append(text)
    return node


def _open(node: Node | None, tag: str, within: set[str] | tuple) -> Node | None:
    """The innermost open element of this tag, not looking beyond elements of ``within``."""
    while node is not None and node.tag != tag:
        node = None if node.tag in within else node.parent
    return node


def _measure(root: Node) -> list[Node]:
    """Set the sums and densities of every element; returns them in page order."""
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        order.append(node)
        todo += [p for p in reversed(node.parts) if isinstance(p, Node)]
    for node in reversed(order):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for part in node.parts:
            if isinstance(part, Node):
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
            else:
                node.chars += len(part) if len(part) > 80 else len(part.strip())
        if node.tag == "a":
            node.link_chars = node.chars
    page = math.e + root.link_chars / max(root.chars, 1)
    for node in order:
        c, t, lc, lt = max(node.chars, 0), max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(c / plain * lc + page)
        node.density = c / t * (math.log(max(c * t / (lc * lt), 1)) + 1) / base if c else 0.0
    for node in order:
        node.sum = sum(p.density for p in node.parts if isinstance(p, Node))
    return order


def _in_article(node: Node | None) -> bool:
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    return node is not None


def _blocks(node: Node, least: float) -> Iterator[str]:
    """Text of each block below an element, in page order."""
    run: list[str] = []
    todo: list[Node | str | None] = [node]
    while todo:
        part = todo.pop()
        if part is None:
            yield "".join(run)
            run.clear()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag in INLINE:
            todo += reversed(part.parts)
        elif not (part is not node and part.tag != "p" and part.density < least and part.link_tags > 1 and part.link_chars > part.chars / 2) or _in_article(part):
            todo += [None, *reversed(part.parts), None]
    yield "".join(run)


def _wrap_loose_text(root: Node) -> None:
    """Make paragraphs of the text that stands between the body's blocks."""
    parts, run = [], None
    for part in root.parts:
        if isinstance(part, Node) and part.tag not in INLINE:
            run = None
        elif run or isinstance(part, Node) or part.strip():
            if run is None:
                run = Node("p", root)
                parts.append(run)
            run.parts.append(part)
            if isinstance(part, Node):
                part.parent = run
            continue
        parts.append(part)
    root.parts = parts


def _dense(root: Node, least: float) -> Iterator[Node]:
    """The highest elements below the body whose density reaches ``least``, in page order, each after the headings that lead to it."""
    headings: list[Node] = []
    todo = [root]
    while todo:
        node = todo.pop()
        if node is not root and node.density >= least:
            yield from headings
            yield node
            headings = []
        elif HEADING.fullmatch(node.tag):
            headings = [h for h in headings if h.tag < node.tag] + [node]
        else:
            blocks = [p for p in node.parts if isinstance(p, Node) and p.tag not in INLINE]
            if node.chars and not blocks:  # text that is left out; what it belongs to goes too, except the page's title
                headings = [h for h in headings if h.tag == "h1"]
            todo += reversed(blocks)


def main_text(html: str | None) -> str:
    """The page's article: blocks joined by two newlines; empty without any text."""
    root = parse(html or "")
    _wrap_loose_text(root)
    best = max(_measure(root), key=lambda n: n.sum)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    least = min(n.density for n in path)
    tops = [root] if best is root else _dense(root, least)
    blocks = (SPACE.sub(" ", unescape(b)).strip() for top in tops for b in _blocks(top, least))
    return "\n\n".join(filter(None, blocks))


def extract(html: Column) -> Column:
    """Main text of a column of whole pages; never null."""

    @F.arrow_udf("string")
    def of_batch(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return of_batch.asNondeterministic()(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; null or empty pages have empty text."""
    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
