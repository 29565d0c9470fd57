"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score positive and tags
negative; the run with the highest sum is the content, found in one scan. The
weights come from pages that mark their article in the HTML, and then serve all
pages. Menus, adverts and other parts that say what they are by their element or
class are left out before the scan, wherever they stand. An element around the
article stays, whatever it says it is.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|svg|math|iframe|object|textarea|title|select|canvas|video|audio"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_RAW})\b[^>]*/>|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>""", re.S | re.I)
#: Elements that hold something other than the article.
ASIDE = frozenset("nav footer aside form button dialog menu".split())
#: Those of them that are never put around a whole page.
NEVER_AROUND = ASIDE - {"form"}
#: Words in a class, id or role that say so of any element.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "cookie cookies footer menu modal nav navbar navigation newsletter notice popup promo promotion related share "
    "sharing sidebar signup social sponsor sponsored subscribe widget".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: In these, a new element or the parent's end closes an open one.
_LOOSE = frozenset("p li dt dd tr td th".split())


@dataclass(frozen=True)
class Weights:
    """Score of a word, and of each tag by name (end tags with a slash)."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    unknown: float = -1.0


def tokens(page: str) -> list[tuple[str, str, str]]:
    """The page as (tag name or empty, attributes, text) in order; names of end tags begin with a slash."""
    out, at = [], 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            out.append(("", "", page[at:match.start()]))
        at = match.end()
        if match[3]:
            out.append((match[2] + match[3].lower(), match[4], ""))
    if at < len(page):
        out.append(("", "", page[at:]))
    return out


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    for found in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        words = re.split("[_-]+", found)
        # Within an article only whole names count, so that "ad-hoc" is no advert; elsewhere also clear words and last ones.
        if found in ASIDE_NAMES or not in_article and any(
                w in ASIDE_NAMES and (len(w) > 3 or i == len(words) - 1) for i, w in enumerate(words)):
            return True
    return False


def _end_of(parts: list[tuple[str, str, str]], begin: int) -> int:
    """Where the element that begins at ``begin`` ends. One that is never closed ends at the next block."""
    name, depth = parts[begin][0], 0
    for i in range(begin, len(parts)):
        tag = parts[i][0]
        if tag == name:
            if i > begin and name in _LOOSE:
                return i
            depth += 1
        elif tag == f"/{name}":
            depth -= 1
            if not depth:
                return i + 1
    return next((i for i in range(begin + 1, len(parts)) if parts[i][0].lstrip("/") in BLOCKS), len(parts))


def without_asides(parts: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """The tokens that are not in a menu, advert or the like; each of those leaves a block boundary.

    An element that holds an article or main element is none of those. On pages
    without either, nor is a form or an element named by its class that holds most
    of the words. Of these only the parts within are judged.
    """
    out, i, articles = [], 0, 0
    marks = list(accumulate((name in ("article", "main") for name, _, _ in parts), initial=0))
    words = list(accumulate((len(text.split()) for _, _, text in parts), initial=0))
    while i < len(parts):
        name, attributes, _ = parts[i]
        articles += (name == "article") - (name == "/article")
        if name and name[0] != "/" and name not in _VOID and _is_aside(name, attributes, articles > 0):
            end = _end_of(parts, i)
            most = not marks[-1] and name not in NEVER_AROUND and 2 * (words[end] - words[i]) > words[-1]
            if marks[end] > marks[i] or most:
                out.append(parts[i])
                i += 1
                continue
            i = end
            if name in BLOCKS:
                out.append(("hr", "", ""))
        else:
            out.append(parts[i])
            i += 1
    return out


def best_run(parts: list[tuple[str, str, str]], weights: Weights) -> tuple[int, int]:
    """Begin and end of the run of tokens with the highest sum; the first of equal ones."""
    total = best = 0.0
    begin = first = last = 0
    for i, (name, _, text) in enumerate(parts):
        total += weights.tags.get(name, weights.unknown) if name else weights.word * len(text.split())
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, first, last = total, begin, i + 1
    return first, last


def text_of(parts: list[tuple[str, str, str]]) -> str:
    """The text of the tokens: one line per block, white space as one space."""
    blocks, current = [], []
    for name, _, text in [*parts, ("hr", "", "")]:
        if not name:
            current.append(html.unescape(text))
        elif name.lstrip("/") in BLOCKS:
            if block := " ".join("".join(current).split()):
                blocks.append(block)
            current = []
        elif name.lstrip("/") in ("br", "td", "th"):
            current.append(" ")
    return "\n".join(blocks)


def extract(page: str, weights: Weights) -> str:
    """The main text of a page, or nothing if it has none."""
    parts = without_asides(tokens(page))
    begin, end = best_run(parts, weights)
    return text_of(parts[begin:end])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and tags inside and outside of the marked article; the article's own tags are outside."""
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column(0).to_pylist():
            parts = without_asides(tokens(page))
            names = [name for name, _, _ in parts]
            if names.count("article") == 1 and "/article" in names:
                a, b = names.index("article"), names.index("/article")
                for i, (name, _, text) in enumerate(parts):
                    (inside if a < i < b else outside)[name] += 1 if name else len(text.split())
                    (inside if a < i < b else outside)["#texts"] += not name
    for counts in (inside, outside):
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array([counts is inside] * len(counts), pa.bool_()),
             pa.array(list(counts.values()), pa.int64())], ["token", "inside", "n"])


def learn_weights(pages: DataFrame, most_pages: int = 1000) -> Weights:
    """Weights from up to ``most_pages`` pages that mark one article, those with the smallest hash of their id.

    A word or tag weighs the logarithm of how much more of the article's tokens
    it makes up than of the others. A tag of a block speaks for the words up to
    the next one, so it counts for as many words as a text has on average.
    """
    marked = (pages.where("html like '%<article%' and page_id is not null").select("page_id")
              .orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages))
    sample = pages.select("page_id", "html").join(F.broadcast(marked.distinct()), "page_id").where("html is not null")
    rows = sample.select("html").mapInArrow(_count, "token string, inside boolean, n long").groupBy("token", "inside").agg(
        F.sum("n").alias("n")).collect()
    counts = {True: Counter(), False: Counter()}
    for row in rows:
        counts[row.inside][row.token] = row.n
    texts = counts[True].pop("#texts", 0)
    counts[False].pop("#texts", 0)
    if not texts:
        return Weights()
    within, beyond = sum(counts[True].values()) + 1, sum(counts[False].values()) + 1
    odds = lambda t: math.log((counts[True][t] + 0.5) / within) - math.log((counts[False][t] + 0.5) / beyond)
    block = max(1.0, counts[True][""] / texts)
    tags = {t: min(-0.1, odds(t) * (block if t.lstrip("/") in BLOCKS else 1))
            for t in {*counts[True], *counts[False]} - {""}}
    return Weights(max(0.5, odds("")), tags | {"hr": -0.1})


def main_texts(pages: DataFrame, weights: Weights) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``.

    Null, empty and unreadable html gives an empty text. Repeated rows are read each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [extract(page or "", weights) for page in batch.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def main_text_report(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page in a folder of tables."""
    pages = spark.read.parquet(f"{location}/pages.parquet")
    return main_texts(pages, learn_weights(pages))
