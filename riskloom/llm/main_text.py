"""The main text of web pages by a maximum-scoring region.

A page is a row of tags and words. Tags score negative. Words score positive,
unless the elements they stand in hold no main text on labelled pages, as
menus and footers do. One linear scan finds the contiguous region with the
highest total; its positive words are the article.

Labelled pages are those that mark their text with a single ``<article>`` or
``<main>`` element. All weights are log-odds counted there, for element
names, classes, ids and roles. They also apply to pages without such an element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import prepare_session


_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:\s(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)?/>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|select|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|</?([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements that flow within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that an opening tag of the same name closes.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
# Elements whose standard meaning is that they are not part of the text around them.
SURROUNDING = frozenset("nav header footer aside form menu dialog button".split())
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# Elements that menus and articles alike are made of: only their names and classes tell something.
NEUTRAL = frozenset("html body div section center ul ol li dl dt dd table caption thead tbody tfoot tr th td".split())
_LABELS = {name: re.compile(rf"<{name}(?=[\s>])", re.IGNORECASE) for name in ("article", "main")}
#: What stands outside the one article of a page that has one.
BESIDE = "beside the article"
#: As much evidence as so many words is added for what the standard says of an element ...
_STANDARD_WORDS = 50
#: ... and so many words of no leaning to everything.
_NEUTRAL_WORDS = 10


class Run(NamedTuple):
    """Words between two tags, the signs that the elements around them give, and those of the tag before."""
    text: str
    within: tuple[str, ...]
    tag: tuple[str, ...]
    block: int
    inside: bool        # in the page's one article or main element


def label_of(page: str) -> str | None:
    """The element that marks the text of this page, if it has just one."""
    return next((name for name, tag in _LABELS.items() if len(tag.findall(page)) == 1), None)


def parse(page: str) -> list[Run]:
    """The text runs of a page. ``block`` changes at every tag that is not inline."""
    runs, open_, block, at, tag, label = [], [], 0, 0, (), label_of(page)

    def add(text: str) -> None:
        inside = any(name == label for name, _ in open_)
        around = tuple(sign for _, signs in open_ for sign in signs)
        runs.append(Run(text, around if inside or not label else (*around, BESIDE), tag, block, inside))

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        closing = page[found.start() + 1] == "/"
        if name in INLINE:
            if name == "br":
                add("\n")
            continue
        block += 1
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])) if found[3] else ""
        signs = (*([] if name in NEUTRAL else [name]), *("." + n for n in names.lower().split()))
        same = next((i for i in reversed(range(len(open_))) if open_[i][0] == name), None)
        tag = open_[same][1] if closing and same is not None else signs
        if closing and same is not None:
            del open_[same:]
        elif not closing:
            if name in SIBLINGS and same == len(open_) - 1:
                open_.pop()
            if name not in VOID and not found[3].endswith("/"):
                open_.append((name, signs))
    if at < len(page):
        add(page[at:])
    return runs


def count_places(page: str) -> Iterator[tuple[str, int, int]]:
    """Of a labelled page: for each sign, the words in and outside the main text
    that stand in elements with it. The empty sign counts all words."""
    if label_of(page):
        for run in parse(page):
            main, words = run.inside and SURROUNDING.isdisjoint(run.within), len(run.text.split())
            if words:
                for sign in {"", *run.within}:
                    yield sign, words * main, words * (not main)


class Weights:
    """How much signs speak for main text, from their counts on labelled pages."""

    def __init__(self, counts: dict[str, tuple[int, int]]):
        self._counts = counts
        inside, outside = counts.get("", (0, 0))
        self._share = (inside + 1) / (inside + outside + 2)
        self._known: dict[tuple[str, ...], tuple[float, bool]] = {}

    def evidence(self, sign: str) -> float:
        """Log-odds that words with this sign are main text, against those of any word; 0 if nothing is known."""
        inside, outside = self._counts.get(sign, (0, 0))
        inside += _NEUTRAL_WORDS * self._share + _STANDARD_WORDS * (sign in TEXT_ELEMENTS)
        outside += _NEUTRAL_WORDS * (1 - self._share) + _STANDARD_WORDS * (sign in SURROUNDING)
        return math.log(inside / outside) - math.log(self._share / (1 - self._share))

    def _interrupts(self, sign: str) -> bool:
        inside, outside = self._counts.get(sign, (0, 0))
        return inside * 20 > outside

    def judge(self, signs: tuple[str, ...]) -> tuple[float, bool]:
        """The score of a word with these signs, at most 1, and whether such words
        interrupt articles at times. What speaks for main text can't outweigh clear
        signs against it, however deep it is nested."""
        value = self._known.get(signs)
        if value is None:
            found = {sign: self.evidence(sign) for sign in signs}
            against = [sign for sign, e in found.items() if e < -0.5]
            value = (min(1.0, 0.5 + min(1.0, sum(e for e in found.values() if e > 0)) + sum(found[sign] for sign in against)),
                     all(map(self._interrupts, against)))
            if len(self._known) < 100_000:
                self._known[signs] = value
        return value

    def scores(self, run: Run) -> tuple[float, float]:
        """Of the tag before a run and of its words. An advert or a form within
        an article costs little, as the text goes on behind it."""
        (tag, tag_interrupts), (word, interrupts) = self.judge(run.tag), self.judge(run.within)
        cost = lambda score, cheap: score * (0.02 if cheap or run.inside else 1.0)
        return (cost(min(-0.1, max(-3.0, tag - 1.5)), tag_interrupts),
                len(run.text.split()) * (word if word > 0 else cost(max(-1.0, word), interrupts)))


def best_region(scores: list[tuple[float, float]]) -> tuple[int, int]:
    """Start and end of the runs whose tags and words have the highest sum.
    Each entry is the score of the tag before a run and of the run's words."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (tag, words) in enumerate(scores):
        if total + tag <= 0:
            total, start = 0.0, i
        else:
            total += tag
        total += words
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str, weights: Weights) -> str:
    runs = parse(page)
    first, end = best_region([weights.scores(run) for run in runs])
    blocks: dict[int, list[str]] = {}
    for run in runs[first:end]:
        if weights.judge(run.within)[0] > 0:
            blocks.setdefault(run.block, []).append(run.text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def learn_weights(pages: DataFrame, id_col: str, html_col: str, fit_pages: int) -> dict[str, tuple[int, int]]:
    """Counts from at most ``fit_pages`` pages, those with the smallest hashes of their ids."""
    chosen = pages.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(fit_pages)
    sample = pages.join(F.broadcast(chosen.distinct()), F.col(id_col) == F.col("id"), "left_semi").select(html_col).limit(fit_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for name, a, b in count_places(page or ""):
                    inside[name] += a
                    outside[name] += b
        yield pa.record_batch([pa.array(list(inside), pa.string()), pa.array(list(inside.values()), pa.int64()),
                               pa.array([outside[n] for n in inside], pa.int64())], ["name", "inside", "outside"])

    counts = sample.mapInArrow(run, "name string, inside long, outside long").groupBy("name").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    return {r.name: (r.inside, r.outside) for r in counts.collect()}


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      fit_pages: int = 1000) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line. A null, empty or wordless page
    has an empty text. Repeated rows each get theirs; a null id or url stays
    null; an empty table gives no rows; other columns are ignored.
    """
    prepare_session(pages.sparkSession)
    counts = learn_weights(pages, id_col, html_col, fit_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Weights(counts)
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, f"page_id {dict(rows.dtypes)['page_id']}, url string, text string")
