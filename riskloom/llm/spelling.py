"""Groups of words that differ by a single edit.

A word is a point whose coordinates count its letters. One edit adds one
letter, takes one away or does both, so words near each other lie within an
L1 distance of two. A k-d tree over these points answers which boxes such a
neighbour can lie in; only there is the order of the letters compared. There
is one tree for the words of each length, searched with the words of the same
length and with those one letter shorter.

The trees have two levels. The upper one, cut by a sample of the words, deals
all words out to tasks by box, and sends a word to the other boxes that its
neighbours can lie in. In each task a lower tree over the words of its box
does the rest.
"""

from __future__ import annotations

import zlib
from collections import Counter
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import prepare_session, write_once
from riskloom.llm.terms import letter_table, runs

_LETTERS = letter_table(0xC0)
_ENTRIES_IN_TASK = 400_000
#: Letters are counted in this many classes: an edit changes no more counts of classes than of letters.
_CLASSES = 32
_LEAF_WORDS = 64
_PAIRS_AT_ONCE = 1 << 20


def count_runs(docs: DataFrame, typo_every: int = 0, min_letters: int = 1) -> DataFrame:
    """``word``, ``n``: how often each run of Latin letters occurs in ``docs(doc_id, text)``, A-Z lower-cased.

    With ``typo_every``, about one in so many pairs of document and run gets a
    made-up typing error: where it divides the CRC-32 of ``<doc_id>:<run>``, the
    letter at that number modulo the length is missing. A row without an id gets no
    errors, a null text has no words, and words below ``min_letters`` are not returned."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        table = lambda: pa.RecordBatch.from_arrays([
            pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                own: Counter = Counter()
                for words in runs(text.encode("latin-1", "replace"), _LETTERS):
                    own.update(words)
                start = zlib.crc32(f"{doc_id}:".encode())
                for word, n in own.items():
                    if len(word) < min_letters:
                        continue
                    if typo_every and doc_id is not None:
                        crc = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                        if crc % typo_every == 0:
                            gone = crc % len(word)
                            word = word[:gone] + word[gone + 1:]
                            if len(word) < min_letters:
                                continue
                    found[word] += n
                if len(found) >= _ENTRIES_IN_TASK:
                    yield table()
                    found.clear()
        if found:
            yield table()

    prepare_session(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("string"), "text").filter("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: np.ndarray) -> np.ndarray:
    """Words of one length, held as bytes, as a matrix of letters."""
    return words.view(np.uint8).reshape(len(words), words.itemsize)


def class_counts(letters: np.ndarray) -> np.ndarray:
    counts, rows = np.zeros((len(letters), _CLASSES), np.int16), np.arange(len(letters))
    for column in letters.T:
        counts[rows, column % _CLASSES] += 1
    return counts


class LetterTree:
    """A k-d tree over letter counts. ``boxes`` holds the rows of each leaf."""

    def __init__(self, counts: np.ndarray, leaf_size: int):
        self.nodes: list[tuple[int, int, int, int]] = []      # letter class, highest count on the left, left, right
        self.boxes: list[np.ndarray] = []
        self._grow(counts, np.arange(len(counts)), leaf_size)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_size: int) -> int:
        """The number of a new node, or -1 - the number of a new leaf."""
        if len(rows) > leaf_size:
            own = counts[rows]
            above = np.array([(own > cut).sum(0) for cut in range(4)])
            cut, letter = np.unravel_index(np.abs(2 * above - len(rows)).argmin(), above.shape)
            right = own[:, letter] > cut
            if 0 < right.sum() < len(rows):
                node = len(self.nodes)
                self.nodes.append((0, 0, 0, 0))
                self.nodes[node] = (int(letter), int(cut), self._grow(counts, rows[~right], leaf_size),
                                    self._grow(counts, rows[right], leaf_size))
                return node
        self.boxes.append(rows)
        return -len(self.boxes)

    def search(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``counts`` that can become a point of its box
        by adding at most ``more`` letters and taking away at most ``fewer``."""
        n = len(counts)
        stack = [(0 if self.nodes else -1, np.arange(n), np.zeros(n, np.int16), np.zeros(n, np.int16),
                  np.zeros(_CLASSES, np.int16), np.full(_CLASSES, 1 << 14, np.int16))]
        while stack:
            node, rows, missing, extra, low, high = stack.pop()
            if not len(rows):
                continue
            if node < 0:
                yield -1 - node, rows
                continue
            letter, cut, left, right = self.nodes[node]
            own = counts[rows, letter]
            lower, upper = high.copy(), low.copy()
            lower[letter], upper[letter] = min(high[letter], cut), max(low[letter], cut + 1)
            too_many = extra + np.maximum(own - lower[letter], 0) - np.maximum(own - high[letter], 0)
            too_few = missing + np.maximum(upper[letter] - own, 0) - np.maximum(low[letter] - own, 0)
            for child, fits, gaps, rest, bounds in (
                    (left, too_many <= fewer, missing, too_many, (low, lower)), (right, too_few <= more, too_few, extra, (upper, high))):
                stack.append((child, rows[fits], gaps[fits], rest[fits], *bounds))

    def home(self, counts: np.ndarray) -> np.ndarray:
        """The leaf whose box holds each row of ``counts``."""
        out = np.zeros(len(counts), np.int64)
        for leaf, rows in self.search(counts, 0, 0):
            out[rows] = leaf
        return out


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is that of ``short`` with one letter replaced, or one inserted if it is longer."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(1) == 1
    ahead, behind = short != long[:, :width], (short != long[:, 1:])[:, ::-1]
    same = lambda differs: np.where(differs.any(1), differs.argmax(1), width)
    return same(ahead) + same(behind) >= width


def near_pairs(asked: np.ndarray, words: np.ndarray, tree: LetterTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``asked`` and of ``words`` (the tree's) that are one edit apart, some pairs at a time."""
    mine, theirs = letters_of(asked), letters_of(words)
    counts, odd = class_counts(mine), lambda c: ((c & 1).astype(np.uint32) << np.arange(_CLASSES, dtype=np.uint32)).sum(1, dtype=np.uint32)
    my_odd, their_odd = odd(counts), odd(class_counts(theirs))
    for leaf, rows in tree.search(counts, 1, int(asked.itemsize == words.itemsize)):
        box = tree.boxes[leaf]
        step = max(1, _PAIRS_AT_ONCE // len(box))
        for part in (rows[i:i + step] for i in range(0, len(rows), step)):
            # One edit turns at most two counts from odd to even or back.
            i, j = np.nonzero(np.bitwise_count(my_odd[part, None] ^ their_odd[box]) <= 2)
            i, j = part[i], box[j]
            right = one_edit(mine[i], theirs[j])
            yield i[right], j[right]


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", pa.string()), ("best_n", pa.int64())])


def _best(words: np.ndarray, i: np.ndarray, others: np.ndarray, n: np.ndarray, j: np.ndarray) -> pa.Table:
    """For each word ``i`` with pairs: how many others ``j``, and the one with the largest ``n``, of equals the first."""
    order = np.lexsort((np.argsort(np.argsort(others))[j], -n[j], i))
    word, first, near = np.unique(i[order], return_index=True, return_counts=True)
    best = j[order][first]
    text = lambda column: [w.decode("latin-1") for w in column.tolist()]
    return pa.table([text(words[word]), near, text(others[best]), n[best]], schema=_FOUND)


def _packed(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words as bytes, one for each letter, and their lengths."""
    packed = np.array([w.encode("latin-1") for w in words.to_pylist()])
    return packed, np.strings.str_len(packed)


def _search_box(box: pa.Table) -> pa.Table:
    """Near words within one box: of the words at home there, and of those sent from elsewhere."""
    size = box["length"][0].as_py()
    (word, length), n, home = _packed(box["word"]), box["n"].to_numpy(), box["home"].to_numpy()
    words, words_n, out = word[home].astype(f"S{size}"), n[home], [_FOUND.empty_table()]
    if len(words):
        tree = LetterTree(class_counts(letters_of(words)), _LEAF_WORDS)
        for width in (size, size - 1):
            asked, asked_n = word[length == width].astype(f"S{width}"), n[length == width]
            pairs = list(near_pairs(asked, words, tree)) if len(asked) else []
            if pairs:
                i, j = map(np.concatenate, zip(*pairs))
                out.append(_best(asked, i, words, words_n, j))
                if width < size:
                    out.append(_best(words, j, asked, asked_n, i))
    return pa.concat_tables(out)


def near_words(words: DataFrame, box_words: int = 20_000, sample_words: int = 200_000) -> DataFrame:
    """``word``, ``n_near``, ``best`` and ``best_n`` for the words of ``words(word, n)`` that have near ones.

    The upper trees are cut by at most about ``sample_words`` words, chosen by
    hash; they decide only which task gets a word, not what is found."""
    lengths = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    rate = min(1.0, sample_words / max(1, sum(lengths.values())))
    chosen = words.filter(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(rate * 1_000_000)) if rate < 1 else words
    trees = {}
    if max(lengths.values(), default=0) > box_words:
        sample = chosen.select("word").toPandas()["word"]
        for length, own in sample.groupby(sample.str.len()):
            if lengths[length] > box_words:
                matrix = letters_of(np.array([w.encode("latin-1") for w in own], f"S{length}"))
                trees[length] = LetterTree(class_counts(matrix), max(1, int(box_words * len(own) / lengths[length])))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, width = _packed(batch["word"])
            for length in np.unique(width).tolist():
                own = np.flatnonzero(width == length)
                counts = class_counts(letters_of(packed[own].astype(f"S{length}")))
                for size in (s for s in (length, length + 1) if s in lengths):
                    tree = trees.get(size)
                    at = tree.home(counts) if tree and size == length else np.zeros(len(own), int)
                    visits = tree.search(counts, 1, int(size == length)) if tree else [(0, np.arange(len(own)))]
                    for box, rows in visits:
                        same = [np.full(len(rows), value, np.int32) for value in (size, box)]
                        yield pa.RecordBatch.from_arrays(
                            [*batch.take(own[rows]).columns, *same, pa.array((at[rows] == box) & (size == length))],
                            names=["word", "n", "length", "box", "home"])

    sent = words.select("word", "n").mapInArrow(send, "word string, n long, length int, box int, home boolean")
    found = sent.groupBy("length", "box").applyInArrow(_search_box, "word string, n_near long, best string, best_n long")
    first = F.min(F.struct((-F.col("best_n")).alias("order"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", "first.best", (-F.col("first.order")).alias("best_n"))


def group_spellings(words: DataFrame, times: int = 2, box_words: int = 20_000) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each row of ``words(word, n)``.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. A word's form is its near word with the largest ``n``, ties
    by code point, if that is at least ``times`` (2 or more) as frequent, else null; ``n_near``
    counts the near words. The root is where following the forms ends, the word
    itself if it has none. Words must be distinct runs of Latin letters, as from
    ``count_runs``; an empty table gives no rows.
    """
    prepare_session(words.sparkSession, 10_000)
    words = write_once(words.select("word", "n"), "words")
    near = near_words(words, box_words)
    is_form = F.col("best_n") >= times * F.col("n")
    forms = write_once(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n")), "forms")
    # Each form is twice as frequent, so chains are short; every step doubles what a word has followed.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = write_once(roots.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
