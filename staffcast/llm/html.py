"""Main text of web pages: the best contiguous run of words over tags.

A page is a sequence of text blocks and tags.  Words score by the elements that
hold them, tags score negative, and one scan finds the contiguous run with the
greatest sum.  Blocks in that run whose own words score negative (an advert
between paragraphs) are left out.

The weights come from labelled pages: pages that mark their article with an
``article`` or ``main`` element.  For every element name, class and id, the words
inside and outside the marked part are counted over all of them.  Names that
these pages lack start from what site builders commonly call such parts.
"""

from __future__ import annotations

import html
import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TAG_SCORE = -0.5
# Words that a common name counts for before any page was read.
PRIOR_WORDS = 1000.0
# A name is learned if it is on one labelled page in this many.
RARE_NAME = 1000
# Names less telling than this (log of the odds) are left out.
MOST_SCORE = 4.0

COMMENT_OR_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMING_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line; all others start a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that a following one of the same group closes.
SIBLINGS = {name: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}
# Elements that hold any kind of content and so tell nothing.
NEUTRAL = INLINE - {"a"} | frozenset("html body div section table tbody tr td th center".split())

MAIN_NAMES = "article main articlebody content post entry story".split()
OTHER_NAMES = (
    "nav navigation menu navbar breadcrumb breadcrumbs header masthead footer aside sidebar complementary "
    "ad ads advert adverts advertisement sponsored promo banner notice alert cookie cookies consent popup modal "
    "form search login subscribe newsletter comment comments reply discussion disqus respond "
    "related recommended share social widget select button dialog contentinfo head"
).split()


def _names(name: str, attributes: str) -> list[str]:
    """An element's name and the words of its class, id, role and property."""
    found = [] if name in NEUTRAL else [name]
    if attributes and "=" in attributes:
        for values in NAMING_ATTRIBUTE.findall(attributes):
            for value in "".join(values).lower().split():
                found.append(value)
                found += [part for part in re.split(r"[-_]+", value) if part != value]
    return found


def read_blocks(page: str) -> Iterator[tuple[str, frozenset[str], int]]:
    """Text, names of the enclosing elements, and preceding tags of each block.

    Character references are decoded and white space is one space.  Unclosed
    elements end with the one around them.
    """
    open_elements: list[tuple[str, frozenset[str]]] = []
    words: list[str] = []
    tags = at = 0
    around: frozenset[str] = frozenset()

    for match in COMMENT_OR_TAG.finditer(page):
        if match.start() > at:
            words.append(page[at : match.start()])
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            words.append(" ")
        if name not in INLINE:
            text = " ".join(html.unescape("".join(words)).split())
            if text:
                yield text, around, tags
                tags = 0
            words = []
        tags += 1
        if match["close"]:
            depth = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
            # A stray inline end tag must not end the blocks around it.
            if depth is not None and (name not in INLINE or depth == len(open_elements) - 1):
                del open_elements[depth:]
        elif name not in VOID:
            if name in SIBLINGS:
                last = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] not in INLINE), -1)
                if last >= 0 and open_elements[last][0] in SIBLINGS[name]:
                    del open_elements[last:]
            outer = open_elements[-1][1] if open_elements else frozenset()
            open_elements.append((name, outer.union(_names(name, match["attributes"]))))
        if name not in INLINE:
            around = open_elements[-1][1] if open_elements else frozenset()
    text = " ".join(html.unescape("".join([*words, page[at:]])).split())
    if text:
        yield text, around, tags


def _prior(name: str) -> tuple[float, float]:
    inside = PRIOR_WORDS if name in MAIN_NAMES or name == "p" else 1.0
    return inside, PRIOR_WORDS if name in OTHER_NAMES else 1.0


def _weight(name: str, inside: float, outside: float) -> float:
    more, less = _prior(name)
    return max(-MOST_SCORE, min(MOST_SCORE, math.log((inside + more) / (outside + less))))


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """The score of a word for each name of an element around it.

    Reads column ``html`` of all ``pages`` that mark their article.  Only names
    found on a fixed share of these pages are returned, so their number is
    bounded by the names on a page and not by the number of pages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside, on_pages = Counter(), Counter(), Counter()
        for batch in batches:
            for page in batch.column("html"):
                blocks = list(read_blocks(page.as_py() or ""))
                if not any("article" in names or "main" in names for _, names, _ in blocks):
                    continue
                on_pages.update({""}.union(*(names for _, names, _ in blocks)))
                for text, names, _ in blocks:
                    marked = ("article" in names or "main" in names) and names.isdisjoint(OTHER_NAMES)
                    for name in names:
                        (inside if marked else outside)[name] += text.count(" ") + 1
        names = list(on_pages)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.string()),
                *(pa.array([c[n] for n in names], pa.int64()) for c in (inside, outside, on_pages)),
            ],
            names=["name", "inside", "outside", "pages"],
        )

    counts = (
        pages.select("html")
        .mapInArrow(count, "name string, inside long, outside long, pages long")
        .groupBy("name")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"), F.sum("pages").alias("pages"))
    )
    weights = {name: _weight(name, 0, 0) for name in [*MAIN_NAMES, *OTHER_NAMES, "p"]}
    labelled = counts.filter("name = ''").first()
    if labelled is not None:
        common = counts.filter((F.col("name") != "") & (F.col("pages") * RARE_NAME >= labelled.pages))
        for r in common.collect():
            # Lists and links make menus, but an article can hold them too.
            least = -MOST_SCORE if r.name in OTHER_NAMES else -MOST_SCORE / 2
            weights[r.name] = max(least, _weight(r.name, r.inside, r.outside))
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best run of a page, each on a line of its own."""
    best = total = 0.0
    start = first = last = 0
    kept: list[tuple[str, float]] = []
    for at, (text, names, tags) in enumerate(read_blocks(page or "")):
        # The most telling name on either side counts; nested repeats add nothing.
        scores = [weights.get(name, 0.0) for name in names]
        word = 0.5 + max(scores, default=0.0) + 2 * min([0.0, *scores])
        kept.append((text, word))
        total += tags * TAG_SCORE
        if total <= 0:
            total, start = 0.0, at
        total += word * (text.count(" ") + 1)
        if total > best:
            best, first, last = total, start, at + 1
    return "\n".join(text for text, word in kept[first:last] if word > 0)


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Add ``text``, the main text of ``html``, to all rows of ``pages``.

    Keeps all other columns but a former ``text``.  A null or empty page, or one
    without an article, has an empty text.  ``weights`` default to those learned
    from ``pages``.
    """
    weights = learn_weights(pages) if weights is None else weights
    pages = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(page.as_py(), weights) for page in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"]
                )

    return pages.mapInArrow(extract, StructType(list(pages.schema.fields)).add("text", "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url", "html")
    found = extract_main_text(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
