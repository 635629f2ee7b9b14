"""Main text of web pages: the contiguous region of words and tags with the highest score.

A page is read as one sequence of words and tags. Words score positive where content
usually stands, tags score negative, and one linear scan finds the region with the
highest total. Blocks inside it that score negative themselves, such as an advert
between paragraphs, are left out. Paragraphs that such a block cuts off join the region
if they share an element with it.

What a word is worth depends on the elements around it and on their class names. The
weights are log odds, counted over pages that mark their content with an ``article`` or
``main`` element, on top of prior counts for common names of page parts. The marking
elements themselves are no feature, so pages without them are treated alike. Inside a
named page part such as a menu only that name is counted, so its lists and links say
nothing about lists and links of an article.

Null pages count as empty, and pages without content get an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.llm.common import map_texts, read, slices

# At most so many pages teach the weights.
LABELLED_PAGES = 2000

# Elements whose inside is never text of the page.
SILENT = "head script style title noscript template textarea select option button svg iframe object canvas".split()
# Elements of a line of text, and elements that say nothing about their content.
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
             "sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
PLAIN = INLINE - {"a"} | set("html body div section article main table tbody tr td th".split())
LABELS = ("article", "main")
# Names of page parts that hold no content, as elements, classes or ids.
OUTSIDE = set("nav header footer aside form menu dialog ad ads advert advertisement banner breadcrumb breadcrumbs comment "
              "comments consent cookie cookies disclaimer login menubar modal navbar navigation newsletter notice pager "
              "pagination popup promo promoted related replies reply respond share sharing sidebar signup social sponsor "
              "sponsored subscribe subscription tags toolbar widget".split())
# Elements that hold one block of text each.
TEXT = INLINE | set("p li dt dd h1 h2 h3 h4 h5 h6 pre figcaption".split())
WHOLE_PAGE = ("html", "body")
# An element with more than this share of the page's text is no part of the page, whatever its class says.
MOST = 0.9
PRIOR_WORDS = 1000
BASE = 1.0
TAG = -0.3
STEEPEST = 6.0

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<({'|'.join(SILENT)})(?=[\s/>])[^<>]*>.*?(?:</\1\s*>|\Z)"
    # A tag that never closes ends before the next one, so no part of the page is read again for each tag.
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


@dataclass
class Element:
    """An element, the page parts that its class names, and what holds it.

    ``begin`` and ``end`` count the characters of text before its start and its end.
    """

    tag: str
    classes: frozenset[str]
    above: Element | None
    number: int
    begin: int
    end: int = 0
    names: frozenset[str] = frozenset()
    inside: bool = False
    holder: int = 0

    def __post_init__(self) -> None:
        if self.above:
            self.inside = self.above.inside or self.tag in LABELS
            self.holder = self.above.holder if self.tag in TEXT or self.tag in WHOLE_PAGE else self.number


@dataclass
class Block:
    """A run of text between block elements, in the innermost element ``within``, and the tags before it."""

    within: Element
    tags: int
    pieces: list[str] = field(default_factory=list)

    @property
    def names(self) -> frozenset[str]:
        """The names of the elements around the block."""
        return self.within.names

    @property
    def inside(self) -> bool:
        """Whether a marking element holds the block."""
        return self.within.inside

    @property
    def element(self) -> int:
        """The number of the element that holds the block's paragraph, 0 for the whole page."""
        return self.within.holder

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order."""
    page = page or ""
    out: list[Block] = []
    elements = [Element("", frozenset(), None, 0, 0)]
    open_elements, open_tags = elements[:], Counter()
    tags, fresh, at, seen = 0, True, 0, 0

    def text(piece: str) -> None:
        nonlocal tags, fresh, seen
        if fresh and piece.strip():
            out.append(Block(open_elements[-1], tags))
            tags, fresh = 0, False
        if not fresh:
            out[-1].pieces.append(piece)
            seen += len(piece)

    def close() -> None:
        last = open_elements.pop()
        last.end = seen
        open_tags[last.tag] -= 1

    for m in PIECE.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        closing, tag, attributes = m[2], (m[3] or "").lower(), m[4]
        if not tag:
            continue
        tags += 1
        if tag == "br":
            text(" ")
            continue
        if tag not in INLINE:
            fresh = True
        if closing:
            if open_tags[tag]:
                while open_elements[-1].tag != tag:
                    close()
                close()
        elif tag not in EMPTY and not attributes.endswith("/"):
            if tag not in INLINE:
                # A block ends what was left open in the paragraph before.
                while open_elements[-1].tag in INLINE or open_elements[-1].tag == "p" or tag == "li" == open_elements[-1].tag:
                    close()
            named = {w.lower() for n in NAMES.findall(attributes) for w in NAME.findall(max(n))} if attributes else ()
            elements.append(Element(tag, frozenset(named), open_elements[-1], m.end(), seen))
            open_elements.append(elements[-1])
            open_tags[tag] += 1
    text(page[at:])
    while open_elements:
        close()
    for e in elements[1:]:
        classes = e.classes - OUTSIDE if e.end - e.begin > MOST * seen else e.classes
        own = (classes | {e.tag}) - PLAIN
        e.names = e.above.names if own <= e.above.names else e.above.names | own
    return out


@dataclass
class Weights:
    """What the names around a word add to its score."""

    of_name: dict[str, float]

    def word(self, names: frozenset[str]) -> float:
        return max(-STEEPEST, BASE + sum(self.of_name.get(n, 0.0) for n in names))


def weights(counts: dict[str, tuple[int, int]]) -> Weights:
    """Log odds from ``(words in content, other words)`` for each name; the name "" has the totals."""
    inside, outside = (n + 1 for n in counts.get("", (0, 0)))
    out = {}
    for name in counts.keys() | OUTSIDE:
        a, b = counts.get(name, (0, 0))
        lean = 0.02 if name in OUTSIDE else 0.5
        odds = ((a / inside + lean * PRIOR_WORDS / (inside + outside))
                / (b / outside + (1 - lean) * PRIOR_WORDS / (inside + outside)))
        # Content often shares its elements with other parts, so only names of other parts count in full.
        out[name] = min(1.0, math.log(odds))
    out.pop("", None)
    return Weights(out)


def learn(pages: DataFrame) -> Weights:
    """Weights from the pages (``html``) that mark their content, whose number the caller bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for part in slices(batches):
            for found in map(blocks, part["html"]):
                if any(b.inside for b in found):
                    for b in found:
                        n = len(b.text().split())
                        for name in ("", *(b.names & OUTSIDE or b.names)):
                            seen[name, b.inside] += n
        yield pa.RecordBatch.from_pydict({"name": pa.array([n for n, _ in seen], pa.string()),
                                          "inside": pa.array([i for _, i in seen], pa.bool_()),
                                          "n": pa.array(seen.values(), pa.int64())})

    rows = (pages.select("html").mapInArrow(run, "name string, inside boolean, n long").groupBy("name")
            .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("a"),
                 F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("b")).collect())
    return weights({r.name: (r.a, r.b) for r in rows})


def best_region(scores: list[tuple[float, float]]) -> tuple[int, int]:
    """``(begin, end)`` of the highest-scoring run of blocks, from the scores of the tags before each and of its words."""
    best, region, total, begin = 0.0, (0, 0), 0.0, 0
    for i, (tags, words) in enumerate(scores):
        # Tags before the first block of a region are not part of it.
        total, begin = (total + tags + words, begin) if total + tags > 0 else (words, i)
        if total > best:
            best, region = total, (begin, i + 1)
    return region


def main_text(page: str | None, known: Weights) -> str:
    """The blocks of the page's best region, a line each."""
    found = [(b, b.text()) for b in blocks(page)]
    found = [(b, t, known.word(b.names)) for b, t in found if t]
    begin, end = best_region([(TAG * b.tags, w * len(t.split())) for b, t, w in found])
    elements = {b.element for b, _, w in found[begin:end] if w > 0} - {0}
    return "\n".join(t for i, (b, t, w) in enumerate(found) if w > 0 and (begin <= i < end or b.element in elements))


def extract(pages: DataFrame, known: Weights) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_pydict({
                "page_id": pa.array(part["page_id"], pa.int64()), "url": pa.array(part["url"], pa.string()),
                "text": pa.array([main_text(p, known) for p in part["html"]], pa.string())})

    return map_texts(pages.select(F.col("page_id").cast("long"), "url", "html"), run,
                     "page_id long, url string, text string")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all ``pages``: ``page_id, url, text, n_chars``."""
    pages = read(spark, tables_dir, "pages")
    sample = pages.orderBy(F.xxhash64("page_id"), "page_id").select("page_id").limit(LABELLED_PAGES)
    known = learn(pages.join(F.broadcast(sample), "page_id", "left_semi"))
    return extract(pages, known).withColumn("n_chars", F.length("text").cast("long"))
