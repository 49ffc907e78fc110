"""Extract the article from web pages.

A page is read into its containers (``div``, ``article``, lists and the like)
and its blocks of text.  Each block gives points for its length and its commas
to the containers around it, and a container loses points by the share of its
text that is linked.  The best container is the article; neighbours that read
like a part of it stay too.  Elements that name themselves as something else,
such as ``nav`` or ``class="cookie-notice"``, are left out from the start.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loomkit.llm.batches import byte_slices, freeing
from loomkit.sources.tables import read_table

# Bytes of pages that are read at a time.
BLOCK = 1 << 20
# Containers above a block that get points from it.
LEVELS = 5
# Share of the best container's points from which a neighbour stays.
NEIGHBOUR = 0.2
# Share of linked text from which a list or a neighbour is a menu.
LINKED = 0.5

# Elements that never hold article text.
LEFT_OUT = frozenset(
    "applet aside audio button canvas datalist dialog embed footer form frameset head header iframe input map math menu "
    "nav noembed noframes noscript object script select style svg template textarea title video".split()
)
# Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
EMPTY = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
# Elements that gather points.
CONTAINERS = frozenset(
    "article blockquote body center details div dl fieldset figure html main ol section table tbody td th tr ul".split()
)
# Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr li p pre summary tfoot thead xmp".split()
) | LEFT_OUT - frozenset("audio button canvas embed input map math object select svg video".split())
# Open elements that a new one ends, unless one of the last group lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
LIMITS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "tr": {"table"}}
P_LIMITS = frozenset("button caption table td th".split())

# Words in class, id or role that mark an element as no part of the article.
OTHER_PARTS = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs captcha comment comments commentlist "
    "consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice overlay pager pagination paywall popup promo promotion recommended related replies respond share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget".split()
)
# Words that speak for an element although one of the weaker words above stands beside them.
ARTICLE_PARTS = frozenset("article content entry main post story text".split())
WEAK = frozenset("banner header notice related tags widget".split())

_TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>?"
    r"|<[!?/][^>]*+>?"
    r"|(?P<text>[^<]++|<)",
    re.DOTALL,
)
_HINTS = re.compile(r"""(?<![^\s"'/])(class|id|role|style|aria-hidden|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?=[\s/]|$))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _is_other_part(name: str, attributes: str) -> bool:
    """Whether an element's attributes say that it is hidden or no part of the article."""
    words: set[str] = set()
    for key, value in _HINTS.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "style" and _INVISIBLE.search(value):
            return True
        if key in ("class", "id", "role"):
            words.update(w.lower() for w in _WORDS.findall(value))
    # An article may list its topics among its classes, but a reader's comment may be an article too.
    found = words & (OTHER_PARTS if name not in ("article", "main") else {"comment", "comments"})
    return bool(found - WEAK if words & ARTICLE_PARTS else found)


@dataclass
class Container:
    """An element that holds blocks, with the length of all text and of linked text inside it."""

    name: str
    parent: int
    points: float = 0.0
    length: int = 0
    linked: int = 0

    @property
    def worth(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0

    @property
    def is_menu(self) -> bool:
        return self.linked > LINKED * self.length


@dataclass
class Page:
    """The containers of a page, parents first, and its blocks: container, text and length of linked text."""

    containers: list[Container] = field(default_factory=lambda: [Container("page", -1)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def add(self, home: int, text: str, linked: int) -> None:
        text = " ".join(text.split())
        if text:
            self.blocks.append((home, text, min(linked, len(text))))


class _Reader:
    """Follows the open elements of a page."""

    def __init__(self) -> None:
        self.page = Page()
        # Name and container of each open element.
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.count: Counter[str] = Counter()
        # How many elements were open when one was left out.
        self.outside = 0
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.text:
            self.page.add(self.open[-1][1], "".join(self.text), self.linked)
            self.text, self.linked = [], 0

    def close_to(self, size: int) -> None:
        """Close the innermost elements until ``size`` are open."""
        for name, _ in self.open[size:]:
            self.count[name] -= 1
        del self.open[size:]
        if len(self.open) <= self.outside:
            self.outside = 0

    def close_before(self, names: frozenset[str] | set[str], limits: frozenset[str] | set[str]) -> None:
        """Close the innermost element with one of these names, if it is open and no limit lies between."""
        if any(self.count[n] for n in names):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in names:
                    self.close_to(at)
                    return
                if self.open[at][0] in limits:
                    return

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            if not self.outside:
                self.end_block()
            self.close_before({"p"}, P_LIMITS)
            if name in ENDS:
                self.close_before(ENDS[name], LIMITS[name])
        elif name == "br" and not self.outside:
            self.text.append(" ")
        if name in EMPTY:
            return
        home = self.open[-1][1]
        if not self.outside:
            # The headline of an article may stand in a header of its own.
            own_header = name == "header" and self.count["article"]
            if name in LEFT_OUT and not own_header or name not in ("html", "body") and _is_other_part(name, attributes):
                self.outside = len(self.open)
            elif name in CONTAINERS:
                self.page.containers.append(Container(name, home))
                home = len(self.page.containers) - 1
        self.open.append((name, home))
        self.count[name] += 1

    def end(self, name: str) -> None:
        if not self.count[name]:
            return
        if name in BLOCKS and not self.outside:
            self.end_block()
        at = len(self.open) - 1
        while self.open[at][0] != name:
            at -= 1
        if self.outside and at < self.outside:
            self.outside = 0
        self.close_to(at)

    def add_text(self, text: str) -> None:
        if not self.outside:
            text = unescape(text) if "&" in text else text
            self.text.append(text)
            if self.count["a"]:
                self.linked += len(text.strip())


def read_page(html: str) -> Page:
    """Containers and blocks of a page, without the elements that are no part of an article."""
    reader, at = _Reader(), 0
    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        if token["text"]:
            reader.add_text(token["text"])
        elif token["name"]:
            name = token["name"].lower()
            if token["end"]:
                reader.end(name)
            else:
                reader.start(name, token["rest"])
                if name in RAW:
                    close = re.compile(f"</{name}(?=[\\s/>]|$)", re.I).search(html, at)
                    until = close.start() if close else len(html)
                    reader.add_text(html[at:until])
                    at = until
    reader.end_block()
    return reader.page


def _give_points(page: Page) -> None:
    for home, text, linked in page.blocks:
        points = 1 + text.count(",") + len(text) / 100
        page.containers[home].length += len(text)
        page.containers[home].linked += linked
        for level in range(LEVELS):
            if home < 0:
                break
            page.containers[home].points += points / (1, 2, 6, 9, 12)[level]
            home = page.containers[home].parent
    for container in reversed(page.containers[1:]):
        page.containers[container.parent].length += container.length
        page.containers[container.parent].linked += container.linked


def main_text(html: str | None) -> str:
    """Text of the article, with an empty line between blocks; empty if the page has none."""
    page = read_page(html or "")
    _give_points(page)
    containers = page.containers
    best = max(range(len(containers)), key=lambda n: (containers[n].worth, -n))
    # A part of an article stands for the whole article.
    above = best
    while above > 0:
        if containers[above].name in ("article", "main"):
            best = above
        above = containers[above].parent
    chosen = containers[best]
    named = chosen.name in ("article", "main")
    # Whether the text of each container belongs to the article; parents come first.
    kept = [False] * len(containers)
    for n, one in enumerate(containers):
        menu = one.is_menu and (one.name in ("ul", "ol", "dl", "table") or n != best and not kept[one.parent])
        beside = n > 0 and one.parent == chosen.parent and (one.name == chosen.name or not named)
        near = beside and one.worth >= NEIGHBOUR * chosen.worth
        kept[n] = n == best or not menu and (near or one.parent >= 0 and kept[one.parent])
    # Text directly beside the best container stays if it is a sentence of its own.
    return "\n\n".join(
        text
        for home, text, linked in page.blocks
        if kept[home] or home == chosen.parent and not named and not linked and len(text) > 80
    )


@freeing
def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in byte_slices(batch, "html", BLOCK):
            texts = [main_text(html) for html in block.column("html").to_pylist()]
            columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), *columns], names=["page_id", "url", "text", "n_chars"]
            )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` of its article and ``n_chars``, the number of code points.

    Character references are decoded and white space inside a block becomes one
    space; blocks are joined in page order by an empty line.  A null or empty
    page has an empty text, and text without any markup is returned as it is,
    but for its white space.  Repeated rows are read one by one; other columns
    are ignored.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, f"page_id {id_type}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
