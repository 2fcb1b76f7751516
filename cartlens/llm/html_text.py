"""The main text of web pages, found by scoring the containers of their paragraphs.

Every block of text earns points for its length and its commas and passes them up to the elements
around it, less with each step.  A container full of links loses most of its points.  The best
container and those of its siblings that also read like text are kept; menus, adverts, forms and
the like are cut out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose content is no text, up to their end tag.
RAW = frozenset("script style title textarea noscript template iframe noembed noframes xmp".split())
# Elements that never hold anything.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand in a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var".split()
)
# Elements and roles that are never part of an article's text.
ASIDE = frozenset("nav footer aside form button select option datalist dialog menu svg math canvas audio video object map".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
# The same as names in class and id: what a part is, with words for its place before and its shape after.
_IS = (
    r"(?:ads?|advert\w*|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notices?|notification|popup|modal|newsletter|"
    r"subscri(?:be|ption)|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|widgets?|toolbar|masthead|header|footer|"
    r"comments?|disqus|respond|repl(?:y|ies)|related|recommended|share|sharing|social|login|signup)"
)
_PLACE = r"(?:site|page|global|top|bottom|left|right|main|primary|secondary|post|article|entry|user|reader|side|google|js)"
_SHAPE = r"(?:list|box|area|section|wrapper|wrap|container|bar|block|inner|content|body|form|links|posts|articles|slot|unit|thread|\d+)"
ASIDE_NAME = re.compile(rf"(?:{_PLACE}[-_]?)*{_IS}(?:[-_]?(?:{_IS}|{_SHAPE}))*")
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Which open elements an opening tag ends, and the elements it doesn't look beyond for them.
ENDS = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)),
}

MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
LINKED = 0.5  # share of text in links from which a block is a list of links


class Element:
    """An element with its parts in page order, and what its text is worth."""

    __slots__ = ("name", "parent", "parts", "aside", "points", "chars", "linked")

    def __init__(self, name: str, parent: Element | None, aside: bool = False):
        self.name, self.parent, self.aside = name, parent, aside
        self.parts: list[Element | str] = []
        self.points, self.chars, self.linked = 0.0, 0, 0

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def parse(page: str) -> Element:
    """The page's element tree.  Missing, crossed and surplus end tags are put right."""
    root = at = Element("html", None)
    open_names: Counter[str] = Counter()
    done = 0

    def close(last: Element) -> Element:
        node = at
        while node is not last.parent:
            open_names[node.name] -= 1
            node = node.parent
        return node

    while found := MARKUP.search(page, done):
        if found.start() > done:
            at.parts.append(page[done : found.start()])
        done = found.end()
        name = (found["name"] or "").lower()
        if not name or name in ("html", "head", "body"):
            continue
        if found["end"]:
            node = at if open_names[name] else root
            # The end of an inline element never ends the block around it.
            while node.parent and node.name != name and (name not in INLINE or node.name in INLINE):
                node = node.parent
            if node.parent and node.name == name:
                at = close(node)
            continue
        if name in RAW:
            end = re.compile(rf"</{name}(?![^\s/>])[^>]*(?:>|\Z)", re.IGNORECASE).search(page, done)
            done = end.end() if end else len(page)
            continue
        if name not in INLINE and name not in VOID or name == "hr":
            ends, stops = ENDS.get(name, ((), ()))
            for ended in (*ends, "p"):  # a paragraph ends where the next block begins
                node = at if open_names[ended] else root
                while node.parent and node.name != ended and node.name not in stops and (ended != "p" or node.name in INLINE):
                    node = node.parent
                if node.parent and node.name == ended:
                    at = close(node)
        if name == "br":
            at.parts.append(" ")
        elif name == "hr" or name not in VOID:
            new = Element(name, at, _is_aside(name, found["attributes"], open_names))
            at.parts.append(new)
            if name != "hr":
                at = new
                open_names[name] += 1
    at.parts.append(page[done:])
    return root


def _is_aside(name: str, attributes: str, open_names: Counter[str]) -> bool:
    if name in ASIDE or name == "header" and not open_names["article"]:  # an article's own header holds its headline
        return True
    for kind, *values in ATTRIBUTE.findall(attributes) if len(attributes) > 5 else ():
        words = "".join(values).lower().split()
        if any(word in ASIDE_ROLES if kind.lower() == "role" else ASIDE_NAME.fullmatch(word) for word in words):
            return True
    return False


def blocks(element: Element) -> Iterator[tuple[Element, str, int]]:
    """Blocks of text in page order: the element around each, its text, and its characters in links.

    Inline elements don't end a block; asides are left out but do.
    """
    text: list[str] = []
    around, linked = element, 0
    # Depth-first without recursion, as broken pages can nest without end.
    stack = [(element, iter(element.parts), False)]
    while stack:
        node, parts, in_link = stack[-1]
        part = next(parts, None)
        ends = part is None and node.name not in INLINE or isinstance(part, Element) and part.name not in INLINE
        if ends and text:
            whole = " ".join("".join(text).split())
            if whole:
                yield around, whole, min(linked, len(whole))
            text, linked = [], 0
        if part is None:
            stack.pop()
        elif isinstance(part, str):
            part = html.unescape(part) if "&" in part else part
            if not text:
                around = next(n for n, _, _ in reversed(stack) if n.name not in INLINE or n is element)
            text.append(part)
            linked += len(part.strip()) * in_link
        elif not part.aside:
            stack.append((part, iter(part.parts), in_link or part.name == "a"))
    if text and (whole := " ".join("".join(text).split())):
        yield around, whole, min(linked, len(whole))


def article(root: Element) -> Element:
    """The element that holds the article; what else stands in it is marked as aside."""
    scored = [root]
    for block, text, linked in blocks(root):
        points = 1 + len(text) / 100 + sum(map(text.count, ",،、"))
        share, node = 1.0, block.parent if block.parent and (block.name == "p" or block.name in HEADINGS) else block
        while node and share > 1e-6:
            if not node.points:
                scored.append(node)
            node.points += points * share
            share, node = share / 2, node.parent
        while block:
            block.chars += len(text)
            block.linked += linked
            block = block.parent
    best = max(scored, key=lambda node: node.score)
    # An article is kept whole, however its text is spread over sections.
    around, node = {}, best
    while node:
        around[node.name], node = node, node.parent
    whole = around.get("article") or around.get("main")
    if whole:
        return whole
    if best.linked > LINKED * best.chars:
        return Element("none", None)
    if not best.parent:
        return best
    for part in best.parent.parts:
        if isinstance(part, Element) and part is not best and part.linked > LINKED * part.chars:
            part.aside = True
    return best.parent


def main_text(page: str | None) -> str:
    """The article of a page: its blocks of text, with an empty line between them."""
    return "\n\n".join(text for _, text, _ in blocks(article(parse(page or ""))))


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, in place of the page in ``column``.

    White space inside a block becomes one space, character references are decoded, and nothing
    is shortened.  A null or empty page, or one without an article, has an empty text.  Equal pages
    stay separate rows.  Other columns are kept, but one already named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (column, "text")]

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[kept].assign(text=[main_text(page) for page in frame[column]])

    source = pages.select([*kept, column])
    return source.mapInPandas(run, T.StructType([*(source.schema[c] for c in kept), T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
