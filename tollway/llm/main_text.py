"""Extracting the main text of web pages.

A page is a sequence of words and tags. Elements such as menus and forms are
passed over. Other words score one, or nothing in a link; tags score nothing or
less, and the contiguous run with the highest total, found in one pass, is the
article. A tag's score comes from pages whose markup says where the article is:
the more a tag is found outside of articles only, the lower it scores. Tags that
any article may have, such as links and lists, never count against it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollway.llm.batches import add_columns, utf8_bytes
from tollway.llm.tables import read_table
from tollway.session import ship_package

#: Labelled pages that the scores are learned from, at most.
TRAINING_PAGES = 1_000
#: Words that outweigh a tag found e times as often outside as inside.
WORDS_PER_LOG_ODDS = 60.0
#: A tag found less often in labelled pages is judged by its name.
LEAST_SEEN = 5
#: An element whose tag scores this or less is left out inside the article too.
FOREIGN = -120.0
#: The least score of a tag that may hold an article or anything else, and of
#: each end of an element that is left out.
LEAST_BOX = -20.0

#: The rest of a tag, which ends at the next angle bracket outside quotes.
_REST = """(?:[^<>"']|"[^"]*+"|'[^']*+')*+"""
_TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|button)\b{_REST}>.*?(?:</(?P=raw)\s*+>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>{_REST})>
    |<[!?][^<>]*+>""",
    re.I | re.S | re.X,
)
#: The value of an attribute that says what an element is for, and its words.
_KIND = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++))""", re.I)
_KIND_WORD = re.compile("[a-z]+")
_LABEL = re.compile(r"<(article|main)\b", re.I)
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that articles are written with, wherever else they are found.
WRITING = INLINE | frozenset(
    "blockquote caption col colgroup dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold articles, parts of them or anything else.
BOXES = frozenset("article body center div html main section".split())
#: Elements of which a form has one only if it spans the page.
PAGE_PARTS = frozenset("article footer h1 header main nav".split())
#: Elements of which one that is named for a sidebar or the like has one only if
#: it is the frame around the article.
ARTICLE_PARTS = frozenset("article h1 main".split())
#: Elements that hold no article text, for tags that labelled pages don't show.
OUTSIDE = frozenset("aside dialog footer form head header menu nav".split())
_OUTSIDE_KIND = re.compile(r"ad|ads|advert\w*|banner|breadcrumb\w*|comments?|cookie\w*|footer|menu|nav\w*|newsletter|notice|popup|promo\w*|related|share\w*|sidebar|social|sponsor\w*", re.I)


class Tag(NamedTuple):
    """A tag with the words between it and the next one.

    ``named`` says that its class, id or role names something outside articles.
    """

    key: str
    name: str
    closes: bool
    named: bool
    text: str
    n_words: int


def kind(rest: str) -> tuple[str, bool]:
    """The word of a tag's class, id or role that tells most, and whether it
    names something outside articles. Hyphens and underscores part words."""
    words = [w for m in _KIND.finditer(rest) for w in _KIND_WORD.findall((m[1] or m[2] or m[3] or "").lower())]
    named = next((w for w in words if _OUTSIDE_KIND.fullmatch(w)), None)
    return named or (words[0] if words else ""), named is not None


def parse(page: str) -> Iterator[Tag]:
    """The page's tags in order; scripts, styles and comments are passed over."""
    key, name, closes, named, at = "", "", False, False, 0
    for m in _TAG.finditer(page):
        text = page[at : m.start()]
        yield Tag(key, name, closes, named, text, len(text.split()))
        key, name, closes, named, at = "", "", False, False, m.end()
        if m["name"]:
            name, closes = m["name"].lower(), bool(m["close"])
            word, named = kind(m["rest"]) if m["rest"] else ("", False)
            key = f"{m['close']}{name}" + (f".{word}" if word else "")
    text = page[at:]
    yield Tag(key, name, closes, named, text, len(text.split()))


def count_tags(pages: Iterable[str]) -> tuple[Counter, Counter]:
    """How often each tag stands inside and outside of marked articles."""
    inside, outside = Counter(), Counter()
    for page in pages:
        label = _LABEL.search(page)
        if not label:
            continue
        depth, name = 0, label[1].lower()
        for tag in parse(page):
            if tag.name == name:
                depth = max(0, depth + (-1 if tag.closes else 1))
            elif tag.key:
                (inside if depth else outside)[tag.key] += 1
    return inside, outside


def learn_scores(pages: Iterable[str]) -> dict[str, float]:
    """Scores of tags from pages that mark their article."""
    return tag_scores(*count_tags(pages))


def tag_scores(inside: dict[str, int], outside: dict[str, int]) -> dict[str, float]:
    """Scores of tags from how often each is found inside and outside."""
    found = {key: (inside.get(key, 0), outside.get(key, 0)) for key in inside.keys() | outside.keys()}
    return {key: WORDS_PER_LOG_ODDS * min(0.0, math.log((i + 1) / (o + 1))) for key, (i, o) in found.items() if i + o >= LEAST_SEEN}


def score(tag: Tag, scores: dict[str, float]) -> float:
    """A tag's learned score; one not seen before is judged by its name.

    An element that is named for something outside articles is foreign wherever it
    stands. Of others that articles have as well, only names make one foreign.
    """
    if tag.named and tag.name not in ("html", "body"):
        return 2 * FOREIGN
    outside = tag.name in OUTSIDE
    if not outside and tag.name in WRITING:
        return 0.0
    known = scores.get(tag.key, 2 * FOREIGN if outside else 0.0)
    return max(known, LEAST_BOX) if not outside and tag.name in BOXES else known


def foreign_elements(tags: list[Tag], scores: dict[str, float]) -> dict[int, int]:
    """The outermost elements without article text, from opening to closing tag."""
    opened, ends = defaultdict(list), {}
    page_parts = list(accumulate((tag.name in PAGE_PARTS for tag in tags), initial=0))
    article_parts = list(accumulate((tag.name in ARTICLE_PARTS and not tag.named and not tag.closes for tag in tags), initial=0))
    for i, tag in enumerate(tags):
        if not tag.closes:
            opened[tag.name].append(i)
        elif opened[tag.name]:
            first = opened[tag.name].pop()
            spans_page = tag.name == "form" and page_parts[i] > page_parts[first]
            frames = tags[first].named and article_parts[i] > article_parts[first]
            if not spans_page and not frames and score(tags[first], scores) <= FOREIGN:
                ends[first] = i
    outermost, last = {}, -1
    for first in sorted(ends):
        if first > last:
            last = outermost[first] = ends[first]
    return outermost


def best_run(tags: list[Tag], scores: dict[str, float], foreign: dict[int, int], links: bool = False) -> tuple[int, int]:
    """The run [first, end) of tags whose words and scores add up to the most.

    Words in links count only with ``links``. Of equal runs the first wins;
    without words the run is empty. Links, lists and other writing next to the
    run belong to it, up to the next box.
    """
    best, first, end = 0.0, 0, 0
    total, start, i, in_link = 0.0, 0, 0, False
    while i < len(tags):
        own = 2 * LEAST_BOX if i in foreign else score(tags[i], scores)
        i = foreign.get(i, i)
        tag = tags[i]
        total += own
        if total <= 0:
            total, start = 0.0, i
        if tag.name and (tag.name == "a" or tag.name not in INLINE):
            in_link = tag.name == "a" and not tag.closes
        if links or not in_link:
            total += tag.n_words
        i += 1
        if total > best:
            best, first, end = total, start, i
    if not best:
        return 0, 0
    opening = {last: i for i, last in foreign.items()}
    while first > 0 and (first in opening or not tags[first].name or tags[first].name in WRITING):
        first = opening.get(first, first) - 1
    while end < len(tags) and (end in foreign or not tags[end].name or tags[end].name in WRITING):
        end = foreign.get(end, end) + 1
    return first, end


def main_text(page: str, scores: dict[str, float]) -> str:
    """The text of the best run: its blocks, joined by an empty line.

    Links alone are the text of a page that has nothing else, and so is what
    foreign elements hold.
    """
    tags = list(parse(page))
    foreign = foreign_elements(tags, scores)
    for foreign, links in ((foreign, False), (foreign, True), ({}, True)):
        first, end = best_run(tags, scores, foreign, links)
        if end:
            break
    blocks, parts, i = [], [], first
    while i < end:
        i = foreign.get(i, i) if i > first else i
        tag = tags[i]
        if tag.name and tag.name not in INLINE:
            blocks.append("".join(parts))
            parts = []
        elif tag.name == "br":
            parts.append(" ")
        parts.append(tag.text)
        i += 1
    blocks.append("".join(parts))
    return "\n\n".join(text for block in blocks if (text := " ".join(html.unescape(block).split())))


def extract(pages: DataFrame, source: str = "html", drop_source: bool = True) -> DataFrame:
    """``pages`` with ``text``, the main text of each page.

    A null or empty page, or one without words, has an empty text. Scores are
    learned from at most ``TRAINING_PAGES`` pages with an article or main
    element; where there are none, tags are judged by their names.
    """
    ship_package(pages.sparkSession)
    labelled = pages.select(F.col(source).alias("page")).where(F.col(source).rlike("(?i)<(article|main)\\b")).limit(TRAINING_PAGES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 50):
                inside, outside = count_tags(raw.decode() for raw in utf8_bytes(batch.column("page").slice(k, 50)))
                keys = list(inside.keys() | outside.keys())
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array([c[n] for n in keys], pa.int64()) for c in (inside, outside))], ["tag", "inside", "outside"])

    counts = labelled.mapInArrow(count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside"))
    rows = counts.where(F.col("sum(inside)") + F.col("sum(outside)") >= LEAST_SEEN).collect()
    scores = tag_scores({row[0]: row[1] for row in rows}, {row[0]: row[2] for row in rows})

    def make():
        def compute(column: pa.Array) -> list:
            texts = []
            for k in range(0, len(column), 500):
                texts += [main_text(raw.decode(), scores) for raw in utf8_bytes(column.slice(k, 500))]
            return [texts]

        return compute

    return add_columns(pages, source, make, [T.StructField("text", T.StringType())], drop_source)


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
