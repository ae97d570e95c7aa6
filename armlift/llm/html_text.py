"""Main text of web pages from flat blocks of text.

A page is cut into blocks at its block-level tags. Each block is described by
its word count and link density, those of its neighbours in the same part of the
page, where it stands, and whether names around it hint at something else. A small
decision tree, trained on the labelled table below, tells article text from menus,
adverts, notices and the like: a run of short links is a menu even inside an article,
and a wordy section is text even if its name sounds like a search box.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that do not end a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements whose content is no text of the page: drawings, controls, stand-ins and the source of formulas.
HIDDEN = frozenset("annotation annotation-xml button object select svg".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that end an open one of the same kind, and the element in which they look for it.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}
#: Elements that hold the main text, and elements that hold anything but.
ARTICLE = frozenset(("article", "main"))
SURROUNDINGS = frozenset("aside dialog fieldset footer form header menu nav".split())
_WORD = r"(?:^|[\s_-])(?<!has-)(?<!no-)(?<!with-)(?:%s)(?=$|[\s_-])"
#: Words in a class, id or role that are hardly ever found on an article's own text.
STRONG_HINTS = re.compile(
    _WORD % r"ad|ads|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|gdpr|newsletter|outbrain|pager|pagination|"
    r"promo\w*|replies|respond|sidebar|signup|sponsor\w*|subscribe|taboola",
    re.I,
)
#: Words that stand on menus and notices, but on some articles' sections too.
WEAK_HINTS = re.compile(
    _WORD % r"alert|banner|complementary|contentinfo|dialog|disclaimer|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|notices?|notification|popup|recommend\w*|related|search|share|sharing|skip|social|toolbar|widgets?",
    re.I,
)
#: The same for elements that otherwise hold articles.
REPLY = re.compile(r"(?:^|\s)(?:comment|reply|respond)", re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[/!?a-z][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)

#: Where a block stands.
SURROUNDED, BESIDE_ARTICLE, NO_ARTICLE, IN_ARTICLE = -1, 0, 1, 2
#: Labelled blocks by place and hint (0 none, 1 weak, 2 strong): words and link density of the
#: block, of the one before and of the one after it in the same part of the page; 1 for main text.
LABELLED = {
    (IN_ARTICLE, 0): (
        # paragraphs, headings and short lines, whatever stands beside them
        (12, 0.0, 0, 0.0, 80, 0.0, 1), (80, 0.0, 12, 0.0, 60, 0.0, 1), (1, 0.0, 60, 0.0, 4, 0.0, 1),
        (2, 0.0, 0, 0.0, 0, 0.0, 1), (200, 0.0, 5, 0.0, 6, 1.0, 1), (3, 0.0, 2, 1.0, 2, 1.0, 1), (1, 0.0, 1, 1.0, 1, 1.0, 1),
        (400, 0.1, 0, 0.0, 0, 0.0, 1), (35, 0.2, 40, 0.0, 3, 1.0, 1), (6, 0.4, 30, 0.0, 50, 0.0, 1), (4, 0.5, 3, 0.0, 9, 0.0, 1),
        (25, 0.6, 30, 0.2, 41, 0.1, 1),
        # a link on its own between paragraphs, and linked titles of works
        (3, 1.0, 2, 0.0, 0, 0.0, 1), (4, 1.0, 50, 0.0, 40, 0.0, 1), (2, 1.0, 0, 0.0, 70, 0.0, 1), (9, 1.0, 50, 0.0, 40, 0.0, 1),
        (14, 1.0, 15, 1.0, 13, 1.0, 1), (12, 0.9, 3, 0.0, 16, 0.9, 1), (18, 1.0, 16, 1.0, 0, 0.0, 1), (30, 0.9, 14, 1.0, 14, 1.0, 1),
        # lists of short links: contents, tags, pages, more to read
        (1, 1.0, 1, 1.0, 1, 1.0, 0), (3, 1.0, 3, 1.0, 3, 1.0, 0), (2, 1.0, 60, 0.0, 2, 1.0, 0), (2, 1.0, 2, 1.0, 0, 0.0, 0),
        (5, 1.0, 4, 1.0, 50, 0.0, 0), (7, 1.0, 6, 1.0, 8, 1.0, 0), (8, 0.9, 30, 0.0, 7, 1.0, 0), (4, 1.0, 0, 0.0, 5, 1.0, 0),
        (8, 1.0, 8, 0.9, 8, 1.0, 0), (1, 1.0, 2, 1.0, 0, 0.0, 0),
    ),
    (IN_ARTICLE, 1): (
        # sections of text, with their headings
        (60, 0.0, 2, 0.0, 40, 0.0, 1), (25, 0.1, 0, 0.0, 0, 0.0, 1), (15, 0.0, 3, 0.0, 0, 0.0, 1), (2, 0.0, 0, 0.0, 60, 0.0, 1),
        (3, 0.0, 0, 0.0, 15, 0.0, 1), (12, 0.0, 0, 0.0, 0, 0.0, 1), (4, 0.0, 40, 0.0, 30, 0.0, 1), (120, 0.2, 80, 0.0, 0, 0.0, 1),
        # buttons, boxes and their links
        (1, 0.0, 0, 0.0, 0, 0.0, 0), (3, 0.0, 0, 0.0, 0, 0.0, 0), (6, 0.0, 0, 0.0, 0, 0.0, 0), (2, 0.0, 0, 0.0, 3, 1.0, 0),
        (4, 1.0, 2, 0.0, 5, 1.0, 0), (10, 1.0, 2, 0.0, 9, 1.0, 0), (16, 1.0, 14, 1.0, 12, 1.0, 0), (1, 1.0, 0, 0.0, 1, 1.0, 0),
        (2, 0.0, 1, 0.0, 3, 0.0, 0), (30, 0.9, 0, 0.0, 0, 0.0, 0), (3, 1.0, 2, 0.0, 40, 0.0, 0), (5, 1.0, 0, 0.0, 14, 0.0, 0),
    ),
    (NO_ARTICLE, 0): (
        (60, 0.0, 8, 0.0, 45, 0.0, 1), (25, 0.05, 60, 0.0, 30, 0.1, 1), (14, 0.0, 40, 0.0, 55, 0.0, 1), (90, 0.1, 0, 0.0, 0, 0.0, 1),
        (16, 0.0, 35, 0.0, 2, 0.5, 1), (22, 0.2, 3, 1.0, 50, 0.0, 1), (6, 0.0, 2, 1.0, 70, 0.0, 1), (5, 0.0, 50, 0.0, 45, 0.0, 1),
        (3, 0.0, 30, 0.0, 80, 0.0, 1), (5, 0.0, 1, 1.0, 24, 0.0, 1), (9, 0.0, 0, 0.0, 30, 0.0, 1), (6, 0.0, 25, 0.0, 28, 0.0, 1),
        (11, 0.0, 18, 0.0, 16, 0.0, 1),
        (2, 1.0, 2, 1.0, 2, 1.0, 0), (12, 0.9, 10, 0.8, 11, 0.9, 0), (30, 0.8, 5, 1.0, 5, 1.0, 0), (4, 0.0, 3, 1.0, 3, 1.0, 0),
        (5, 0.0, 2, 0.5, 0, 0.0, 0), (7, 0.5, 40, 0.0, 4, 1.0, 0), (3, 0.0, 5, 0.6, 4, 0.0, 0), (2, 0.0, 60, 0.0, 0, 0.0, 0),
        (6, 0.6, 60, 0.0, 30, 0.0, 0), (3, 1.0, 3, 1.0, 70, 0.0, 0), (1, 1.0, 1, 1.0, 25, 0.0, 0), (20, 0.9, 40, 0.0, 40, 0.0, 0),
        (4, 0.0, 0, 0.0, 2, 1.0, 0), (3, 0.0, 1, 1.0, 4, 0.2, 0),
    ),
    (NO_ARTICLE, 1): (
        (60, 0.0, 5, 0.0, 40, 0.0, 1), (90, 0.1, 0, 0.0, 0, 0.0, 1), (40, 0.0, 50, 0.0, 0, 0.0, 1), (4, 0.0, 0, 0.0, 60, 0.0, 1),
        (2, 0.0, 0, 0.0, 0, 0.0, 0), (12, 0.0, 0, 0.0, 0, 0.0, 0), (18, 0.1, 3, 0.0, 0, 0.0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0),
        (25, 0.8, 0, 0.0, 0, 0.0, 0), (5, 0.0, 0, 0.0, 3, 0.0, 0), (50, 0.9, 40, 0.9, 45, 0.9, 0), (3, 1.0, 0, 0.0, 60, 0.0, 0),
    ),
    # adverts, notices and readers' comments may be as wordy as the article
    **{
        (place, 2): ((3, 0.0, 0, 0.0, 0, 0.0, 0), (15, 0.0, 0, 0.0, 30, 0.0, 0), (60, 0.0, 40, 0.0, 50, 0.0, 0), (4, 1.0, 4, 1.0, 0, 0.0, 0), (200, 0.0, 0, 0.0, 0, 0.0, 0))
        for place in (NO_ARTICLE, IN_ARTICLE)
    },
    # and so may what stands beside an article, or in menus, forms, asides and footers
    **{
        (place, hint): ((1, 1.0, 1, 1.0, 1, 1.0, 0), (12, 0.0, 0, 0.0, 0, 0.0, 0), (40, 0.0, 90, 0.0, 30, 0.0, 0), (3, 0.0, 0, 0.0, 60, 0.0, 0), (200, 0.1, 0, 0.0, 80, 0.0, 0))
        for place in (SURROUNDED, BESIDE_ARTICLE)
        for hint in (0, 1, 2)
    },
}
LEAF_ROWS = 1


def grow(rows: np.ndarray, labels: np.ndarray):
    """A decision tree: a label, or (feature, limit, tree up to the limit, tree above it)."""
    if len(labels) <= LEAF_ROWS or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return feature, float(limit), grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's label for every row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    return np.where(rows[:, feature] <= limit, classify(low, rows), classify(high, rows))


@lru_cache(maxsize=1)
def block_trees() -> dict:
    """The decision tree of each place and hint, grown on its labelled blocks."""
    tables = {part: np.array(rows, float) for part, rows in LABELLED.items()}
    return {part: grow(table[:, :-1], table[:, -1]) for part, table in tables.items()}


def main_blocks(parts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each block is main text, from its (place, hint) and the six sizes of itself and its neighbours."""
    found = np.zeros(len(parts), bool)
    for part, tree in block_trees().items():
        own = (parts == part).all(axis=1)
        found[own] = classify(tree, sizes[own])
    return found


class OpenElements:
    """The elements open at some point of a page, each with the place and hint that held around it.

    Elements are counted by name, so that end tags without a start cost nothing, and a
    search looks only at elements it is about to end: a page takes time in proportion to
    its length, however many of its elements are never closed.
    """

    def __init__(self):
        self.stack: list[tuple[str, int, int]] = []
        self.counts: Counter[str] = Counter()

    def push(self, name: str, place: int, hint: int) -> None:
        self.stack.append((name, place, hint))
        self.counts[name] += 1

    def depth(self, names: tuple[str, ...], within: tuple[str, ...] = ()) -> int:
        """Place of the innermost open element of these names, -1 if there is none or one of ``within`` is nearer."""
        if any(self.counts[name] for name in names):
            for depth in range(len(self.stack) - 1, -1, -1):
                if self.stack[depth][0] in names:
                    return depth
                if self.stack[depth][0] in within:
                    break
        return -1

    def cut(self, depth: int) -> tuple[int, int]:
        """Ends the element at this place and all inside it; returns the place and hint around it."""
        while len(self.stack) > depth:
            name, place, hint = self.stack.pop()
            self.counts[name] -= 1
        return place, hint


def page_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, link density, place, hint) for every block of a page that holds words."""
    blocks: list[tuple[str, int, float, int, int]] = []
    parts: list[tuple[str, bool]] = []
    elements = OpenElements()
    place, hint, has_article, links = BESIDE_ARTICLE, 0, False, 0
    hidden = None  # number of elements around an open hidden one

    def close() -> None:
        text = " ".join(html.unescape("".join(part for part, _ in parts)).split())
        if text:
            words = text.count(" ") + 1
            linked = sum(len(html.unescape(part).split()) for part, in_link in parts if in_link)
            blocks.append((text, words, min(linked / words, 1.0), place, hint))
        parts.clear()

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at and hidden is None:
            parts.append((page[at : tag.start()], links > 0))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if hidden is not None or name in HIDDEN:
            if not tag[2]:
                if name not in INLINE and name not in VOID and not tag[4].endswith("/"):
                    hidden = len(elements.stack) if hidden is None else hidden
                    elements.push(name, place, hint)
                continue
            depth = elements.depth((name,))
            if hidden is None or depth < 0:
                continue
            if depth >= hidden:
                elements.cut(depth)
                hidden = None if depth == hidden else hidden
                continue
            hidden = None  # left open, it ends with the element around it
        if name in INLINE or name == "br":
            if name == "br":
                parts.append((" ", False))
            elif name == "a":
                links = 0 if tag[2] else 1
            continue
        close()
        links = 0
        ended = [elements.depth((name,))] if tag[2] else []
        if not tag[2] and name in ENDS_PARAGRAPH:
            ended.append(elements.depth(("p",)))
        for depth in ended:
            if depth >= 0:
                place, hint = elements.cut(depth)
        if tag[2]:
            continue
        if name in SIBLINGS and (depth := elements.depth(*SIBLINGS[name])) >= 0:
            place, hint = elements.cut(depth)
        if name not in VOID:
            elements.push(name, place, hint)
            marks = " ".join(a or b or c for a, b, c in _MARKS.findall(tag[4]))
            if name in ARTICLE:
                place = SURROUNDED if place == SURROUNDED or hint == 2 or REPLY.search(marks) else IN_ARTICLE
                has_article |= place == IN_ARTICLE
            elif name in SURROUNDINGS and not (name == "header" and place == IN_ARTICLE):
                place = SURROUNDED
            elif marks and name not in ("html", "body"):
                hint = max(hint, 2 if STRONG_HINTS.search(marks) else 1 if WEAK_HINTS.search(marks) else 0)
    if hidden is None:
        parts.append((page[at:], links > 0))
    close()
    if has_article:
        return blocks
    return [(*block, NO_ARTICLE if where == BESIDE_ARTICLE else where, hint) for *block, where, hint in blocks]


def main_text(pages: list[str | None]) -> list[str]:
    """The main text of each page, its blocks joined by blank lines."""
    found = [page_blocks(page or "") for page in pages]
    parts, sizes = [], []
    for blocks in found:
        for i, (_, words, density, *part) in enumerate(blocks):
            beside = [blocks[j] if 0 <= j < len(blocks) and [*blocks[j][3:]] == part else (0, 0, 0.0) for j in (i - 1, i + 1)]
            parts.append(part)
            sizes.append((words, density, *(value for block in beside for value in block[1:3])))
    keep = iter(main_blocks(np.array(parts, int).reshape(-1, 2), np.array(sizes, float).reshape(-1, 6)).tolist())
    return ["\n\n".join([block[0] for block in blocks if next(keep)]) for blocks in found]


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The id, main ``text`` and its length ``n_chars`` for every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by two line feeds in page order. Null, empty
    and purely decorative pages have an empty text. Every input row gives one
    row; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                yield pa.record_batch([part.column(0), pa.array(main_text(part.column(1).to_pylist()))], ["id", "text"])

    kind = dict(pages.select(id_col).dtypes)[id_col]
    found = pages.select(id_col, html_col).mapInArrow(run, f"id {kind}, text string")
    return found.select(F.col("id").alias(id_col), "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its address and main text."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages.withColumn("page", F.struct("page_id", "url")), "page").select("page.*", "text", "n_chars")
