"""Score documents with a class-based bigram language model.

Words belong to classes; a text's probability is the product of class-to-class
transitions and of each word's share of its class. An exchange clustering
finds the classes: each round moves every word to the class that makes the
corpus likeliest, given the classes of its neighbours.

All words of all training documents are counted and get a class. The words that
make up at least ``OWN_SHARE`` of the corpus, at most 1 / OWN_SHARE, are clustered
first, while all others stand in groups by their endings. Then each other word
moves to the class that suits its own neighbours best. Only words that the
training documents don't hold are classed by their endings.

The classes of rarer words are too many to have in every task. They are kept in
buckets by hash, where blocks of texts look up the words they hold.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import prepare_session, write_once
from riskloom.llm.words import mix, slice_words, text_slices

ENDINGS = 4096
OWN_SHARE = 2e-5
#: Words above this share of the corpus have their counts and classes at hand in every task.
COMMON_SHARE = 5e-7
END = np.uint64(0x5EED_0E4D)
_CHUNKS = 64
_HELD_WORDS = 2_000_000
_BUCKET_WORDS = 1_000_000
_BLOCK_WORDS = 500_000


def text_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts, each text closed by ``END``; the class of ending of
    each (from its last three bytes); and where each text's words begin."""
    words, first, end, rows = slice_words(data, bounds)
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    tail = np.zeros(len(words), np.uint64)
    for back in (1, 2, 3):
        there = end - back >= first
        tail[there] = tail[there] * np.uint64(256) + folded[end[there] - back]
    ending = (mix(tail) % np.uint64(ENDINGS)).astype(np.int64)
    return np.insert(words, rows[1:], END), np.insert(ending, rows[1:], 0), rows + np.arange(len(rows))


@dataclass(frozen=True)
class Lexicon:
    """Counts of the common words, by ascending hash, and the own unit of those that have one."""
    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    total: int
    distinct: int

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where each word stands here, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def own_units(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The unit of each word: its own, or that of its ending."""
        units = np.append(self.units, -1)[self.places(words)]
        return np.where(units >= 0, units, endings)


@dataclass(frozen=True)
class ClassModel:
    lexicon: Lexicon
    classes: np.ndarray       # of each unit: the endings, then the classes themselves
    transitions: np.ndarray   # log10 of a class after a class
    seen: np.ndarray          # log10 of a class's mass for seen words, over its tokens
    unseen: np.ndarray        # log10 of its mass for all unseen words
    vocabulary: DataFrame     # bucket, words, n, classes: of all words that had no unit of their own
    buckets: int


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``ending``, ``n`` over all of ``texts(text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        def counted():
            words, first, n = np.unique(np.concatenate([w for w, _ in held]), return_index=True, return_counts=True)
            endings = np.concatenate([e for _, e in held])[first]
            return pa.record_batch([pa.array(words.view(np.int64)), pa.array(endings), pa.array(n)], ["word", "ending", "n"])
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                words, endings, _ = text_words(data, bounds)
                held.append((words, endings))
                size += len(words)
                if size >= _HELD_WORDS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()
    return texts.mapInArrow(run, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _unit_texts(texts: DataFrame, lexicon) -> DataFrame:
    """The texts as rows of 16-bit units, many texts in a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                words, endings, _ = text_words(data, bounds)
                units = lexicon.value.own_units(words, endings)
                yield pa.record_batch([pa.array([units.astype(np.uint16).tobytes()])], ["units"])
    return texts.mapInArrow(run, "units binary")


def neighbour_counts(texts: DataFrame, classes: np.ndarray, n_classes: int, end_unit: int) -> np.ndarray:
    """How often each unit follows and precedes each class: units x (2 * classes)."""
    width = 2 * n_classes
    cells = len(classes) * width
    chunk = -(-cells // _CHUNKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int32)
        for batch in batches:
            for value in batch.column(0):
                units = np.frombuffer(value.as_py(), np.uint16).astype(np.int64)
                around = classes[np.concatenate([[end_unit], units])]
                keys = np.concatenate([units * width + around[:-1], np.concatenate([[end_unit], units[:-1]]) * width
                                       + n_classes + around[1:]])
                places, n = np.unique(keys, return_counts=True)
                total[places] += n.astype(np.int32)
        full = np.flatnonzero(total)
        bounds = np.searchsorted(full, np.arange(_CHUNKS + 1) * chunk)
        parts = [full[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.record_batch([pa.array(range(_CHUNKS), pa.int32()),
                               pa.array([(p - i * chunk).astype(np.int32).tobytes() for i, p in enumerate(parts)]),
                               pa.array([total[p].tobytes() for p in parts])], ["chunk", "places", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, places, n in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(number, np.zeros(chunk, np.int64))
                total[np.frombuffer(places, np.int32)] += np.frombuffer(n, np.int32)
        for number, total in sums.items():
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([total.tobytes()])], ["chunk", "n"])

    rows = texts.mapInArrow(run, "chunk int, places binary, n binary").repartition(_CHUNKS, "chunk").mapInArrow(
        add, "chunk int, n binary").toPandas()
    out = np.zeros(chunk * _CHUNKS, np.int64)
    for number, values in zip(rows["chunk"], rows["n"]):
        out[number * chunk:(number + 1) * chunk] = np.frombuffer(values, np.int64)
    return out[:cells].reshape(len(classes), width)


def transition_logs(pairs: np.ndarray) -> np.ndarray:
    """log10 P(class | class before), smoothed by the classes' own shares."""
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + len(pairs))
    return np.log10((pairs + share) / (pairs.sum(axis=1, keepdims=True) + 1))


def class_gains(around: np.ndarray, counts: np.ndarray, logs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How likely each class makes each unit and its neighbours: units x classes."""
    n_classes = len(logs)
    return around[:, :n_classes] @ logs + around[:, n_classes:] @ logs.T - counts[:, None] * np.log10(sizes + 1)


def class_pairs(around: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class follows each class."""
    pairs = np.zeros((n_classes, n_classes))
    np.add.at(pairs.T, classes, around[:, :n_classes])
    return pairs


def exchange(around: np.ndarray, classes: np.ndarray, counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Move each unit to the class under which its neighbours and itself are likeliest."""
    logs = transition_logs(class_pairs(around, classes, n_classes))
    gains = class_gains(around, counts, logs, np.bincount(classes, counts, n_classes))
    return np.where(counts > 0, gains.argmax(axis=1), classes)


def _deal(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of some ascending words, and where each begins and the last ends."""
    found, first = np.unique(((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32), return_index=True)
    return found, np.append(first, len(words))


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def place_words(texts: DataFrame, lexicon, classes: np.ndarray, logs: np.ndarray, sizes: np.ndarray,
                end_unit: int, buckets: int) -> DataFrame:
    """``bucket``, ``words``, ``n``, ``classes``: every word without a unit of its own,
    in the class that suits its neighbours best."""
    n_classes = len(logs)
    pair = np.min_scalar_type(n_classes ** 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        def dealt():
            words, around = (np.concatenate(x) for x in zip(*held))
            around = around[np.argsort(words)]
            words, times = np.unique(words, return_counts=True)
            found, bounds = _deal(words, buckets)
            return pa.record_batch([pa.array(found), _packed(words, bounds), _packed(times.astype(np.int32), bounds),
                                    _packed(around, np.append(0, np.cumsum(times))[bounds])], ["bucket", "words", "times", "around"])
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                words, endings, _ = text_words(data, bounds)
                units = lexicon.value.own_units(words, endings)
                own = classes[np.concatenate([[end_unit], units])]
                others = np.flatnonzero(units < ENDINGS)      # never the last, which is END
                held.append((words[others], (own[others] * n_classes + own[others + 2]).astype(pair)))
                size += len(others)
                if size >= _HELD_WORDS:
                    yield dealt()
                    held, size = [], 0
        if held:
            yield dealt()

    def place(table: pa.Table) -> pa.Table:
        words, around = np.repeat(_joined(table["words"], np.uint64), _joined(table["times"], np.int32)), _joined(table["around"], pair)
        order = np.argsort(words)
        before, after = np.divmod(around[order].astype(np.int64), n_classes)
        words, first, n = np.unique(words[order], return_index=True, return_counts=True)
        first, best = np.append(first, len(order)), []
        for at in range(0, len(words), 8192):  # bounds the matrix
            some = n[at:at + 8192]
            part = slice(first[at], first[at + len(some)])
            row = np.repeat(np.arange(len(some)) * 2 * n_classes, some)
            counts = np.bincount(np.concatenate([row + before[part], row + n_classes + after[part]]),
                                 minlength=len(some) * 2 * n_classes).reshape(len(some), -1)
            best.append(class_gains(counts.astype(float), some, logs, sizes).argmax(axis=1).astype(np.uint16))
        return pa.table({"bucket": table["bucket"][:1], "words": [words.tobytes()], "n": [n.astype(np.int64).tobytes()],
                         "classes": [np.concatenate(best).tobytes()]})

    return texts.mapInArrow(run, "bucket int, words binary, times binary, around binary").groupBy("bucket").applyInArrow(
        place, "bucket int, words binary, n binary, classes binary")


def _common_classes(vocabulary: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The words of the vocabulary that occur ``least`` times or more, and their classes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, n, classes in zip(*(c.to_pylist() for c in batch.columns)):
                often = np.frombuffer(n, np.int64) >= least
                yield pa.record_batch([pa.array(np.frombuffer(words, np.int64)[often]),
                                       pa.array(np.frombuffer(classes, np.uint16)[often].astype(np.int32))], ["word", "class"])
    rows = vocabulary.select("words", "n", "classes").mapInArrow(run, "word long, class int").toPandas()
    return rows["word"].to_numpy().view(np.uint64), rows["class"].to_numpy()


def _with_classes(rows: DataFrame, lexicon, classes: np.ndarray, vocabulary: DataFrame, buckets: int, finish, schema: str) -> DataFrame:
    """Apply ``finish`` to blocks of ``rows(doc_id, text)`` in which each word has its class.

    It receives the documents' ids, where their words begin, the class of each word
    and whether it is unseen, and for each document the sums of log10(n + 1) over
    its words and of log10(n) over the seen ones. It returns a table.
    """
    asks = int(classes.max()) + 1      # stands for the class of a word that is looked up
    kind = np.min_scalar_type(asks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 33, [], 0
        own_classes, counts = np.append(classes[lexicon.value.units], asks).astype(kind), np.append(lexicon.value.counts, 0)
        def packed():
            ids, rare, endings, *others = zip(*held)
            ids = pa.concat_arrays(ids)
            rare, first, which = np.unique(np.concatenate(rare), return_index=True, return_inverse=True)
            values = [rare, classes[np.concatenate(endings)[first]].astype(kind), which.astype(np.int32), *map(np.concatenate, others)]
            return pa.record_batch([pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                                    *(pa.array([x.tobytes()], pa.binary()) for x in values)],
                                   ["block", "ids", "rare", "endings", "which", "lengths", "classes", "plus", "logs"])
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                words, endings, starts = text_words(data, bounds)
                places = lexicon.value.places(words)
                n, rare = counts[places], places < 0
                held.append((batch.column(0).slice(row, len(starts) - 1), words[rare], endings[rare], np.diff(starts), own_classes[places],
                             np.add.reduceat(np.log10(n + 1), starts[:-1]), np.add.reduceat(np.log10(np.maximum(n, 1)), starts[:-1])))
                size += len(words)
                if size >= _BLOCK_WORDS:
                    yield packed()
                    block, held, size = block + 1, [], 0
        if held:
            yield packed()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rare in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = np.frombuffer(rare.as_py(), np.uint64)
                found, bounds = _deal(words, buckets)
                yield pa.record_batch([pa.array(found), pa.array(np.full(len(found), block)), _packed(words, bounds)],
                                      ["bucket", "block", "words"])

    answer_fields = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("n", pa.binary()), ("classes", pa.binary())])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        """The count and class of each word asked for; a count of 0 if it is unseen."""
        words, n, own = (_joined(known[c], k) for c, k in (("words", np.uint64), ("n", np.int64), ("classes", np.uint16)))
        size, out = len(words), []
        words, n, own = np.append(words, np.uint64(0)), np.append(n, 0), np.append(own, np.uint16(0))   # the last is for unseen words
        for block, bucket, value in zip(*(asked[c].to_pylist() for c in ("block", "bucket", "words"))):
            wanted = np.frombuffer(value, np.uint64)
            at = np.searchsorted(words[:size], wanted)
            at[words[at] != wanted] = size
            out.append({"block": block, "bucket": bucket, "n": n[at].tobytes(), "classes": own[at].tobytes()})
        return pa.Table.from_pylist(out, answer_fields)

    def fill(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        endings, which, lengths, own, plus, logs = (_joined(blocks[c], k) for c, k in (
            ("endings", kind), ("which", np.int32), ("lengths", np.int64), ("classes", kind), ("plus", float), ("logs", float)))
        answers = answers.sort_by("bucket")      # the order of the block's rare words
        n, found = _joined(answers["n"], np.int64), _joined(answers["classes"], np.uint16)
        starts, own = np.append(0, np.cumsum(lengths)), own.astype(np.int64)
        at = np.flatnonzero(own == asks)
        own[at] = np.where(n > 0, found, endings)[which]
        unseen = np.zeros(len(own), bool)
        unseen[at] = n[which] == 0
        doc = np.searchsorted(starts, at, "right") - 1
        add = lambda values: np.bincount(doc, values[which], len(lengths))
        return finish(blocks["ids"].combine_chunks().flatten(), starts, own, unseen,
                      plus + add(np.log10(n + 1)), logs + add(np.log10(np.maximum(n, 1))))

    blocks = write_once(rows.mapInArrow(encode, f"block long, ids array<{dict(rows.dtypes)['doc_id']}>, rare binary, endings binary, "
                                        "which binary, lengths binary, classes binary, plus binary, logs binary"), "blocks")
    asked = blocks.select("block", "rare").mapInArrow(ask, "bucket int, block long, words binary")
    answers = asked.groupBy("bucket").cogroup(vocabulary.groupBy("bucket")).applyInArrow(
        answer, "block long, bucket int, n binary, classes binary")
    return blocks.drop("rare").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(fill, schema)


def _count_pairs(n_classes: int, end_class: int):
    def run(ids: pa.Array, starts: np.ndarray, own: np.ndarray, *_) -> pa.Table:
        pairs = np.bincount(np.append(end_class, own[:-1]) * n_classes + own, minlength=n_classes ** 2)
        found = np.flatnonzero(pairs)
        return pa.table({"pair": found, "n": pairs[found]})
    return run


def fit_classes(docs: DataFrame, text_col: str = "text", n_classes: int = 64, rounds: int = 5) -> ClassModel:
    """Count the words of ``docs`` and cluster them. What reaches the driver is
    bounded by the shares above, not by the corpus."""
    spark = docs.sparkSession
    prepare_session(spark)
    texts = docs.select(F.col(text_col).alias("text"))
    vocabulary = write_once(count_words(texts), "vocabulary")
    total, distinct = vocabulary.agg(F.sum("n"), F.count("n")).first()
    total = total or 0
    common = vocabulary.filter(F.col("n") >= COMMON_SHARE * total).toPandas()
    words, counts = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    own = np.flatnonzero((counts >= OWN_SHARE * total) | (words == END))
    own = own[np.lexsort((words[own], -counts[own]))]
    units = np.full(len(words), -1)
    units[own] = ENDINGS + np.arange(len(own))
    lexicon = Lexicon(words, counts, units, total, distinct)
    shared = spark.sparkContext.broadcast(lexicon)

    by_ending = {r.ending: r for r in vocabulary.groupBy("ending").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).alias("once")).collect()}
    sizes, once = np.zeros(ENDINGS + len(own)), np.zeros(ENDINGS)
    for ending, row in by_ending.items():
        sizes[ending], once[ending] = row.n, row.once
    endings = common["ending"].to_numpy()[order][own]
    np.subtract.at(sizes, endings, counts[own])
    sizes[ENDINGS:] = counts[own]

    end_unit = int(units[words == END][0]) if total else 0
    classes = np.full(len(sizes), n_classes - 1)
    classes[ENDINGS:ENDINGS + n_classes - 1] = np.arange(min(n_classes - 1, len(own)))   # the most frequent words stand alone at first
    encoded = write_once(_unit_texts(texts, shared), "units")
    for _ in range(rounds):
        around = neighbour_counts(encoded, classes, n_classes, end_unit)
        classes = exchange(around, classes, sizes, n_classes)
    around = neighbour_counts(encoded, classes, n_classes, end_unit)
    logs = transition_logs(class_pairs(around, classes, n_classes))
    buckets = max(_CHUNKS, int(sizes[:ENDINGS].sum()) // _BUCKET_WORDS)
    placed = write_once(place_words(texts, shared, classes, logs, np.bincount(classes, sizes, n_classes), end_unit, buckets), "classes")

    # From here on a common word's unit is its class.
    found = np.where(units >= 0, classes[units], 0)
    others, their = _common_classes(placed, COMMON_SHARE * total)
    found[np.searchsorted(words, others)] = their
    lexicon = Lexicon(words, counts, ENDINGS + found, total, distinct)
    end_class, classes = int(classes[end_unit]), np.concatenate([classes[:ENDINGS], np.arange(n_classes)])
    rows = _with_classes(texts.select(F.lit(0).alias("doc_id"), "text"), spark.sparkContext.broadcast(lexicon), classes, placed, buckets,
                         _count_pairs(n_classes, end_class), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    pairs = np.zeros(n_classes ** 2)
    pairs[[r.pair for r in rows]] = [r.n for r in rows]
    pairs = pairs.reshape(n_classes, n_classes)
    # Words seen once show how often a new word comes, and its ending is all that tells its class.
    tokens, rare = pairs.sum(axis=0), np.bincount(classes[:ENDINGS], once, n_classes)
    unseen = (rare + 1) / (tokens + rare + 2)
    return ClassModel(lexicon, classes, transition_logs(pairs), np.log10((1 - unseen) / np.maximum(tokens, 1)),
                      np.log10(unseen), placed, buckets)


def score_documents(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    ``score`` is the text's log10 probability, its end included; all unseen words
    of a class share one outcome. ``base_score`` is that of an add-one unigram
    model of the same counts. A null or empty text is its end alone. Repeated rows
    are scored each; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    total, classes, transitions, seen, unseen = model.lexicon.total, model.classes, model.transitions, model.seen, model.unseen
    end_class = int(classes[model.lexicon.units[model.lexicon.words == END][0]]) if total else 0
    floor = float(np.log10(total + model.lexicon.distinct + 1))

    def score(ids: pa.Array, starts: np.ndarray, own: np.ndarray, new: np.ndarray, plus: np.ndarray, logs: np.ndarray) -> pa.Table:
        before = np.append(end_class, own[:-1])
        before[starts[:-1]] = end_class
        likely = transitions[before, own] + np.where(new, unseen[own], seen[own])
        add = lambda values: np.add.reduceat(values, starts[:-1])
        return pa.table({"doc_id": ids, "n_tokens": np.diff(starts), "n_known": add((~new).astype(np.int64)),
                         "train_tokens": np.full(len(ids), total, np.int64),
                         "base_score": plus - np.diff(starts) * floor, "score": add(likely) + logs})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _with_classes(rows, spark.sparkContext.broadcast(model.lexicon), classes, model.vocabulary, model.buckets, score,
                         f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, n_known long, train_tokens long, "
                         "base_score double, score double")
