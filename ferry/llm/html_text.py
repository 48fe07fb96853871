"""The main text of web pages.

A page is read as a flat row of text blocks, cut wherever an element starts or ends a
line. Each block is described by its words and link density and those of the blocks beside
it, and by what the page itself says: whether it lies in an article, and whether in an
element named as a menu, advert, form or the like. A decision tree, grown from a small table
of labelled blocks, tells the main text from the rest.

A null or empty page, or one without main text, gives an empty text. Unclosed and stray
tags do no harm. Repeated rows give repeated results.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ferry.llm.batches import portions, strings

# A head holds only comments, data elements and white space; anything else ends it, as its end tag may be left out.
# An element left open in a head ends with the head, and so does a quote.
QUOTED = r"(?:[^{0}<]++|<(?!/?(?:base|body|head|link|meta|script|style|title)\b))*+"
HEAD = (r"<head(?=[\s>])[^>]*+>(?:\s++|<!--.*?(?:-->|(?=</head\s*>)|\Z)"
        r"|<title\b.*?(?:</title\s*>|(?=</head\s*>|<body[\s>])|\Z)"
        r"|<(?P<data>script|style|template|noscript)\b.*?(?:</(?P=data)\s*>|(?=</head\s*>)|\Z)"
        r"|<(?:base|link|meta)\b(?:(?:[^>\"']++|\"" + QUOTED.format('\\"') + r"\"|'" + QUOTED.format("'") + r"')*+>|[^>]*+>))*+")
# What is no text at all, or a tag with its name and attributes. A tag that never ends has an empty `open`.
MARKUP, LOOSE_MARKUP = (re.compile(
    HEAD + r"|<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^<>]*+(?<=/)>"
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|textarea|select|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9-]*+)(?P<rest>" + attributes + r")(?:>|(?P<open>\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I) for attributes in (r"(?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+", r"[^>]*+"))
# Elements within a line; every other one ends the block before it.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# Elements that hold others, and so say where a block lies.
HOLDERS = frozenset("article aside body div dl fieldset footer form header li main menu nav ol section table ul".split())
# Elements without an end tag, and those that end where the next of their kind starts.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
SIDE_ELEMENTS = frozenset("aside footer form menu nav".split())
# A name such as has-sidebar tells of a side element elsewhere, and category-social of a topic.
SIDE_NAMES = re.compile(
    r"(?:^|[\s\"'_=-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bcategory[_-])(?<!\btag[_-])(?!(?<=\bno[_-])sidebar)(?:ad|ads|advert\w*|banner|breadcrumbs?|byline|captcha|comments?|consent|cookies?|copyright|disclaimer|"
    r"footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|"
    r"replies|share|sharing|sidebar|signup|site-header|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s\"'_-])", re.I)
# A text block of so many words outside articles can be a page's main text.
RUNNING_WORDS = 40
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Block(NamedTuple):
    text: str
    words: int
    links: float
    article: int
    side: int


class Element(NamedTuple):
    """An open element: whether it lies in an article and in a side element, and how many elements around are named as one."""

    name: str
    article: int
    side: int
    named: int


def tags(page: str) -> Iterator[re.Match]:
    """The markup of a page. Once a quote or tag is left open to the end of the page, quotes are no longer minded."""
    for tag in MARKUP.finditer(page):
        if tag["open"] is not None:
            yield from LOOSE_MARKUP.finditer(page, tag.start())
            return
        yield tag


def blocks(page: str) -> list[Block]:
    """The text blocks of a page from top to bottom.

    Names can mark a wrapper of the whole page, so an article lies aside by name only if
    more such names stand around it than around other main text of the page.
    """
    found: list[Block] = []
    names: list[int] = []
    parts: list[str] = []
    linked: list[str] = []
    open_elements = [Element("", 0, 0, 0)]
    still_open: Counter[str] = Counter()
    in_link, at = False, 0
    aside, depth = "", 0  # an element within a line that is named as a side element, and how many of its kind are open

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            inside = " ".join(html.unescape("".join(linked)).split())
            found.append(Block(text, len(text.split()), len(inside) / len(text), *open_elements[-1][1:3]))
            names.append(open_elements[-1].named)
        parts.clear()
        linked.clear()

    def end_from(level: int) -> None:
        still_open.subtract(e.name for e in open_elements[level:])
        del open_elements[level:]

    def add(text: str) -> None:
        if aside:
            return
        parts.append(text)
        if in_link:
            linked.append(text)

    for tag in tags(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            add(" ")
        elif name in INLINE:
            if name == aside:
                depth += -1 if tag["end"] else 1
                aside = aside if depth else ""
            elif not aside and not tag["end"] and name not in VOID and named_aside(tag["rest"]):
                aside, depth = name, 1
            elif name == "a":
                in_link = not tag["end"]
        elif name:
            close()
            in_link, aside = False, ""
            if tag["end"]:
                if still_open[name]:
                    end_from(next(i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].name == name))
            else:
                if open_elements[-1].name == "p" or open_elements[-1].name == name in ENDED_BY_NEXT:
                    end_from(len(open_elements) - 1)
                if name in HOLDERS or name not in VOID and named_aside(tag["rest"]):
                    open_elements.append(_inside(open_elements[-1], name, tag["rest"]))
                    still_open[name] += 1
    add(page[at:])
    close()
    fewest = min((n for b, n in zip(found, names) if not b.side and (b.article or b.words >= RUNNING_WORDS and b.links < 0.5)),
                 default=0)
    return [b._replace(side=int(b.side or n > (fewest if b.article else 0))) for b, n in zip(found, names)]


def named_aside(attributes: str) -> bool:
    return any(SIDE_NAMES.search(m.strip("\"'")) for m in NAMING.findall(attributes))


def _inside(holder: Element, name: str, attributes: str) -> Element:
    """The element within another; a header counts as part of an article that it stands in.

    The main element holds what the page is about, whatever the names around it.
    """
    named = name != "body" and named_aside(attributes)
    side = name in SIDE_ELEMENTS or name == "header" and not holder.article
    return Element(name, int(holder.article or name in ("article", "main")), int(holder.side or side),
                   0 if name == "main" else holder.named + named)


FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "side")

# Labelled blocks: FEATURES, then 1 for main text.
LABELLED = (
    # Articles marked as such: headings, short and long paragraphs, lists with links.
    (8, 0.0, 9, 0.0, 60, 0.0, 1, 0, 1), (3, 0.0, 6, 0.0, 80, 0.0, 1, 0, 1), (75, 0.0, 5, 0.0, 2, 0.0, 1, 0, 1),
    (2, 0.0, 90, 0.0, 40, 0.0, 1, 0, 1), (120, 0.1, 40, 0.0, 12, 0.0, 1, 0, 1), (1, 0.0, 30, 0.0, 10, 0.3, 1, 0, 1),
    (6, 1.0, 50, 0.0, 44, 0.0, 1, 0, 1), (12, 0.4, 70, 0.0, 9, 0.6, 1, 0, 1), (4, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    (4, 0.0, 10, 0.0, 4, 0.0, 1, 0, 1), (4, 0.0, 4, 0.0, 3, 0.0, 1, 0, 1), (1, 0.0, 2, 0.0, 1, 0.0, 1, 0, 1),
    (2, 0.0, 1, 1.0, 2, 0.0, 1, 0, 1), (5, 0.0, 3, 1.0, 0, 0.0, 1, 0, 1), (3, 1.0, 2, 1.0, 2, 1.0, 1, 0, 1),
    (9, 0.0, 2, 0.0, 6, 0.0, 1, 0, 1), (2, 1.0, 7, 0.0, 3, 1.0, 1, 0, 1), (11, 0.0, 1, 0.0, 2, 0.0, 1, 0, 1),
    (1, 0.0, 8, 0.0, 12, 0.0, 1, 0, 1), (3, 0.0, 14, 0.0, 1, 1.0, 1, 0, 1), (14, 0.9, 20, 0.0, 3, 0.0, 1, 0, 1),
    # Side elements, within articles and outside: menus, adverts, footers, forms, comments.
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (9, 0.0, 1, 1.0, 8, 0.0, 0, 1, 0),
    (10, 0.0, 45, 0.0, 0, 0.0, 0, 1, 0), (30, 0.0, 60, 0.0, 0, 0.0, 0, 1, 0), (80, 0.0, 12, 0.1, 30, 0.0, 0, 1, 0),
    (7, 0.0, 55, 0.0, 62, 0.0, 1, 1, 0), (40, 0.0, 35, 0.0, 28, 0.0, 1, 1, 0), (3, 0.7, 90, 0.0, 5, 0.9, 1, 1, 0),
    (60, 0.0, 4, 0.0, 70, 0.0, 1, 1, 0), (2, 0.0, 3, 0.0, 2, 0.0, 0, 1, 0), (25, 0.2, 2, 1.0, 3, 1.0, 0, 1, 0),
    # Pages without such elements: running text and what stands between it.
    (65, 0.0, 7, 0.0, 48, 0.0, 0, 0, 1), (48, 0.05, 65, 0.0, 5, 0.0, 0, 0, 1), (30, 0.0, 25, 0.0, 33, 0.0, 0, 0, 1),
    (22, 0.0, 40, 0.0, 3, 1.0, 0, 0, 1), (6, 0.0, 50, 0.0, 45, 0.0, 0, 0, 1), (110, 0.2, 2, 1.0, 30, 0.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 65, 0.0, 0, 0, 1), (5, 0.0, 3, 1.0, 40, 0.0, 0, 0, 1), (18, 0.0, 35, 0.0, 20, 0.0, 0, 0, 1),
    # The same pages' menus, link lists and small print.
    (2, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (1, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 1, 1.0, 7, 0.0, 0, 0, 0),
    (4, 0.9, 48, 0.0, 3, 1.0, 0, 0, 0), (12, 0.8, 5, 1.0, 6, 0.9, 0, 0, 0), (25, 0.7, 30, 0.0, 4, 1.0, 0, 0, 0),
    (2, 1.0, 1, 1.0, 60, 0.0, 0, 0, 0), (4, 1.0, 70, 0.0, 35, 0.0, 0, 0, 0), (9, 0.7, 3, 1.0, 45, 0.0, 0, 0, 0),
    (40, 0.8, 20, 0.9, 50, 0.0, 0, 0, 0), (15, 0.9, 2, 1.0, 28, 0.0, 0, 0, 0), (3, 0.8, 2, 1.0, 12, 0.0, 0, 0, 0),
    (5, 0.0, 4, 1.0, 3, 1.0, 0, 0, 0), (6, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0), (4, 0.0, 2, 0.0, 3, 0.0, 0, 0, 0),
)


class Split(NamedTuple):
    feature: int
    bound: float
    low: Split | int
    high: Split | int


def grow(rows: tuple[tuple, ...]) -> Split | int:
    """A decision tree that parts labelled rows by the split with the least Gini impurity, until each part is pure."""
    positive = sum(r[-1] for r in rows)
    if positive in (0, len(rows)):
        return int(positive > 0)

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for feature in range(len(FEATURES)):
        values = sorted({r[feature] for r in rows})
        for bound in ((a + b) / 2 for a, b in zip(values, values[1:])):
            low, high = [r for r in rows if r[feature] <= bound], [r for r in rows if r[feature] > bound]
            cost = impurity(low) + impurity(high)
            if best is None or cost < best[0] - 1e-9:
                best = cost, feature, bound, tuple(low), tuple(high)
    if best is None:
        return int(2 * positive >= len(rows))
    return Split(best[1], best[2], grow(best[3]), grow(best[4]))


@lru_cache(maxsize=1)
def tree() -> Split | int:
    return grow(LABELLED)


def main_text(page: str) -> str:
    """The blocks of main text, with an empty line between them."""
    none = Block("", 0, 0.0, 0, 0)
    row = [none, *blocks(page), none]
    kept = []
    for before, block, after in zip(row, row[1:], row[2:]):
        values = (*block[1:3], *before[1:3], *after[1:3], *block[3:])
        node = tree()
        while isinstance(node, Split):
            node = node.low if values[node.feature] <= node.bound else node.high
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page, with its length in ``n_chars``."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [main_text(page) for page in strings(batch["html"])]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("CAST(page_id AS BIGINT) page_id", "url", "html").mapInArrow(
        extracted, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT")
