"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element becomes a line.  Lines of page
furniture (navigation, notices, adverts, forms, comments) keep their place but
lose their length.  The text length summed over a sliding window of lines, where
text in article elements counts more, then shows where a region of text begins,
at a surge, and where it ends, at a dive to nothing.  Regions nearly as dense as
the densest are the article, with the rest of the elements that hold them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Lines of a window.
BLOCK_LINES = 3

#: Elements that begin a new line of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead title tr ul""".split())
#: Those that don't end an open paragraph.
PHRASE_TAGS = frozenset("html title option td th caption".split())
LIST_ITEMS, LISTS = frozenset("li dt dd".split()), frozenset("ul ol dl menu table".split())
#: Elements that hold text of one kind.
BOX_TAGS = frozenset("article main section div td".split())
#: Elements that never hold article text, unless an article element lies inside.
FURNITURE_TAGS = frozenset("nav footer aside menu dialog head title button select label".split())
#: Elements that are furniture on most pages and hold the whole page on others.
FORM_TAGS = frozenset("form fieldset".split())
#: Elements whose content is no markup and no text.
RAW_TAGS = "script|style|noscript|template|textarea|iframe|object|svg|canvas"
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark page furniture.
_WORDS = (r"ads?|adverts?|advertisements?|advertising|sponsor(?:ed|s)?|promo(?:tion)?s?|banner|nav|navbar|navigation|menu|menubar|breadcrumbs?"
          r"|sidebar|footer|masthead|site-header|page-header|cookies?|consent|notice|gdpr|newsletter|subscribe|popup|modal|comments?"
          r"|comment-list|disqus|replies|related|share|social|widget|login|search|complementary|contentinfo|alert")
FURNITURE_WORDS = re.compile(
    rf"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?<!without-)(?:{_WORDS})(?![a-z])""", re.IGNORECASE)

#: What may follow such a word in a name that still means furniture: a "share-box" does, a "share-price" doesn't.
_PARTS = (r"ads?|areas?|articles?|bars?|blocks?|body|bottom|box|buttons?|containers?|content|forms?|heading|icons?|inner|items?|left"
          r"|links?|lists?|media|news|now|posts?|right|sections?|signup|slots?|stories|text|title|top|units?|widgets?|wrap|wrapper|[0-9]+")
_NAMED = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_FURNITURE_NAME = re.compile(rf"(?:.*[-_])?(?:{_WORDS})(?:[-_](?:{_PARTS}))*", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_RAW = rf"<!--.*?(?:-->|\Z)|<({RAW_TAGS})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
_MARKUP, _LOOSE_MARKUP = (re.compile(rf"{_RAW}|<(/?)([a-zA-Z][^\s/>]*+)({attributes})>|<[!?][^>]*+>", re.IGNORECASE | re.DOTALL)
                          for attributes in (r"""(?:"[^"]*"|'[^']*'|[^'">])*+""", "[^>]*+"))
_TAG_START = re.compile("<(?:[!?]|/?[a-zA-Z])")


def markup(html: str) -> Iterator[re.Match]:
    """All tags and comments of a page, each part of which is read a bounded number of times.

    A tag whose quotes don't end is one that the page's author broke; from there on tags end at the next ">"."""
    pattern, at = _MARKUP, html.find("<")
    while at >= 0:
        match = pattern.match(html, at)
        if match:
            yield match
            at = html.find("<", match.end())
        elif not _TAG_START.match(html, at):
            at = html.find("<", at + 1)
        elif pattern is _MARKUP and html.find(">", at) >= 0:
            pattern = _LOOSE_MARKUP
        else:
            return


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's names mark it as page furniture.

    Headings never are.  In articles and for paragraphs a whole name must say so, and
    the id of a section is its topic."""
    if tag in HEADINGS or "=" not in attributes or not FURNITURE_WORDS.search(attributes):
        return False
    if not in_article and tag != "p":
        return True
    return any(_FURNITURE_NAME.fullmatch(name) for kind, *values in _NAMED.findall(attributes)
               if not (tag == "section" and kind.lower() == "id") for name in "".join(values).split())


#: Places of a line: in the open, inside furniture, or (from 0) in a wrapper that only looks like furniture.
OPEN, FURNITURE = -1, -2
#: Characters of text from which a wrapper may be the page's article, and the part of
#: the densest window's text that text of the same article has in its own densest window.
LARGE_WRAPPER, FITTING = 200, 1 / 3
#: What characters in the page's only article element count in addition.
ARTICLE_BONUS = 2
#: Part of a region's text that its box holds; text next to the article may belong to the region.
MOST = 0.8


@dataclass
class Box:
    """An element of ``BOX_TAGS``: the one around it, the article element it belongs to, itself included, the place
    it was found in, and its lines."""

    parent: int
    article: int
    place: int
    first: int
    end: int = -1


@dataclass
class Line:
    text: str
    place: int
    box: int
    article: int


class Element(NamedTuple):
    tag: str
    place: int
    box: int
    article: int
    paragraph: int  # depth of the paragraph that the next block ends, and of the item that the next item ends
    item: int


def page_lines(html: str) -> tuple[list[Line], list[Box]]:
    """The page's blocks of text in order, white space and character references resolved, and its boxes."""
    lines: list[Line] = []
    boxes: list[Box] = []
    parts: list[str] = []
    root = Element("", OPEN, -1, -1, -1, -1)
    opened, depths = [root], Counter()
    wrappers = at = 0

    def close_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, opened[-1].place, opened[-1].box, opened[-1].article))
        parts.clear()

    def close_element() -> None:
        element = opened[-1]
        if element.place != opened[-2].place:
            close_line()
        opened.pop()
        depths[element.tag] -= 1
        if element.box != opened[-1].box:
            boxes[element.box].end = len(lines)

    for match in markup(html):
        parts.append(html[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        closing, attributes = match[2], match[4]
        if tag == "br":
            parts.append(" ")
        if tag in BLOCK_TAGS:
            close_line()
        if closing:
            if depths[tag]:
                while opened[-1].tag != tag:  # elements left open inside
                    close_element()
                close_element()
            continue
        if tag in BLOCK_TAGS and tag not in PHRASE_TAGS:
            ended = opened[-1].paragraph
            if tag in LIST_ITEMS and opened[-1].item > 0:
                ended = opened[-1].item
            while 0 < ended < len(opened):
                close_element()
        if tag in VOID_TAGS or attributes.endswith("/"):
            continue

        around = opened[-1]
        place, box, article = around.place, around.box, around.article
        named = tag not in ("html", "body") and is_furniture(tag, attributes, article >= 0)
        # Article elements inside another one are parts of it or comments.
        own_article = tag in ("article", "main") and not depths["article"]
        if own_article and not (named and place >= 0):
            place = OPEN
        elif place != FURNITURE:
            if tag in FURNITURE_TAGS or (tag == "header" and article < 0):
                place = FURNITURE
            elif (named and tag not in ("article", "main")) or tag in FORM_TAGS:
                place, wrappers = wrappers, wrappers + 1
        if place != around.place:
            close_line()
        if tag in BOX_TAGS:
            box = len(boxes)
            article = box if own_article else article
            boxes.append(Box(around.box, article, around.place, len(lines)))
        depth = len(opened)
        paragraph = depth if tag in ("p", "head") else -1 if tag in BLOCK_TAGS else around.paragraph
        item = depth if tag in LIST_ITEMS else -1 if tag in LISTS else around.item
        opened.append(Element(tag, place, box, article, paragraph, item))
        depths[tag] += 1
    parts.append(html[at:])
    close_line()
    while len(opened) > 1:
        close_element()
    return lines, boxes


def window_sums(lengths: np.ndarray, block_lines: int) -> np.ndarray:
    """Of each line and those after it in its window."""
    return np.convolve(lengths, np.ones(block_lines, lengths.dtype))[block_lines - 1:]


def outer_article(article: int, boxes: list[Box]) -> int:
    """The article element around one, such as main around its articles; -1 if there is none."""
    parent = boxes[article].parent
    return boxes[parent].article if parent >= 0 else -1


def article_weights(articles: np.ndarray, boxes: list[Box]) -> np.ndarray:
    """What a character of each line counts: more in an article element, the more so the fewer there are beside it."""
    outer = {a: outer_article(a, boxes) for a in set(articles.tolist()) if a >= 0}
    beside = Counter(outer.values())
    return np.array([1 + ARTICLE_BONUS / beside[outer[a]] if a >= 0 else 1.0 for a in articles.tolist()])


def open_wrappers(lines: list[Line], lengths: np.ndarray, block_lines: int) -> np.ndarray:
    """Whether each line lies in the open, or in a large wrapper next to which the text in the open is too thin for the article."""
    places = np.array([line.place for line in lines], dtype=np.int64)
    shown = places == OPEN
    inside = np.flatnonzero(places >= 0)
    if not len(inside):
        return shown
    densest = window_sums(np.where(shown, lengths, 0), block_lines).max()
    inside = inside[np.argsort(places[inside], kind="stable")]
    for rows in np.split(inside, np.flatnonzero(np.diff(places[inside])) + 1):
        own = lengths[rows]
        if own.sum() >= LARGE_WRAPPER and densest < FITTING * window_sums(own, block_lines).max():
            shown[rows] = True
    return shown


def content_box(region: tuple[int, int], boxes: list[Box], box: int, total: np.ndarray) -> tuple[int, int]:
    """Lines of the smallest box around ``box`` with most of the region's text; the region itself if there is none."""
    first, end = region
    while box >= 0:
        low, high = max(first, boxes[box].first), min(end, boxes[box].end)
        if low < high and total[high] - total[low] >= MOST * (total[end] - total[first]):
            return boxes[box].first, boxes[box].end
        box = boxes[box].parent
    return region


def main_text(html: str, block_lines: int = BLOCK_LINES) -> str:
    """Blocks of the article joined by line breaks; empty if the page has none."""
    lines, boxes = page_lines(html)
    if not lines:
        return ""
    articles = np.array([line.article for line in lines], dtype=np.int64)
    lengths = np.array([len(line.text) for line in lines]) * article_weights(articles, boxes)
    shown = open_wrappers(lines, lengths, block_lines)
    lengths[~shown] = 0
    if not lengths.any():
        return ""
    # No window reaches from one article element into another.
    at = np.arange(len(lines)) + block_lines * np.cumsum(np.diff(articles, prepend=articles[0]) != 0)
    spread = np.zeros(at[-1] + 1)
    spread[at] = lengths
    sums = window_sums(spread, block_lines)
    total = np.concatenate(([0], np.cumsum(lengths)))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], sums > 0, [0]))))  # surges and dives in turn
    peaks = np.maximum.reduceat(sums, edges[::2])
    kept = np.zeros(len(lines), dtype=bool)
    whole: set[int] = set()  # article elements
    densest = -1
    for peak, (first, end) in zip(peaks, np.searchsorted(at, edges).reshape(-1, 2).tolist(), strict=True):
        if peak < FITTING * peaks.max():
            continue
        longest = first + int(lengths[first:end].argmax())
        article = lines[longest].article
        if article < 0:
            low, high = content_box((first, end), boxes, lines[longest].box, total)
            kept[min(first, low):max(end, high)] |= articles[min(first, low):max(end, high)] < 0
            continue
        if peak == peaks.max():
            densest = article
        while article >= 0 and article not in whole:
            whole.add(article)
            article = outer_article(article, boxes)
    if densest >= 0:  # articles beside the densest one, of the same list
        level = outer_article(densest, boxes), boxes[densest].place
        whole.update(a for a in set(articles.tolist()) if a >= 0 and (outer_article(a, boxes), boxes[a].place) == level)
    kept |= np.isin(articles, list(whole))
    return "\n".join(lines[i].text for i in np.flatnonzero(kept & shown))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    A NULL or empty page, and one without an article, gives an empty text.
    The whole page is read, however long.  Markup may be unclosed.  Repeated
    rows give repeated results; columns other than those named are ignored."""
    kinds = [pages.schema[c].dataType.simpleString() for c in (id_column, url_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(id_column, url_column, html_column).mapInArrow(
        run, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars bigint")
