"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded from its letters,
signs and repeated words; a gated attention layer learns from document labels
alone which passages tell, and the document's score comes from the weighted
mean of their encodings. Every word of a text is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from riskloom.llm.storage import prepare_session
from riskloom.llm.words import slice_words, text_slices

PASSAGE_WORDS = 64
FEATURES = 256 + 4


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the passages of some texts (see ``text_slices``), and where
    each text's begin. A text has at least one passage, if need be without words.

    Features: the square roots of the shares of the 256 byte values, the
    shares of words that repeat the word one, two or three places before, and
    the share of a full passage that is filled.
    """
    words, first, end, rows = slice_words(data, bounds)
    per_row = np.diff(rows)
    counts = np.maximum(1, -(-per_row // PASSAGE_WORDS))
    starts = np.concatenate([[0], np.cumsum(counts)])
    of_word = np.repeat(starts[:-1], per_row) + (np.arange(len(words)) - np.repeat(rows[:-1], per_row)) // PASSAGE_WORDS
    total = int(starts[-1])
    filled = np.bincount(of_word, minlength=total)
    lengths = end - first
    inside = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    letters = np.bincount(np.repeat(of_word, lengths) * 256 + data[inside], minlength=total * 256).reshape(total, 256)
    out = np.zeros((total, FEATURES), np.float32)
    out[:, :256] = np.sqrt(letters / np.maximum(1, letters.sum(axis=1, keepdims=True)))
    for back in (1, 2, 3):
        same = (words[back:] == words[:-back]) & (of_word[back:] == of_word[:-back])
        out[:, 255 + back] = np.bincount(of_word[back:][same], minlength=total) / np.maximum(1, filled)
    out[:, 259] = filled / PASSAGE_WORDS
    return out, starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class AttentionModel:
    encode: np.ndarray      # features and a constant to hidden units
    tanh: np.ndarray        # hidden units to the two halves of the attention gate
    gate: np.ndarray
    attend: np.ndarray
    out: np.ndarray         # hidden units and a constant to the log-odds

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        hidden = np.tanh(x @ self.encode[:-1] + self.encode[-1])
        a, g = np.tanh(hidden @ self.tanh), _sigmoid(hidden @ self.gate)
        weight = np.exp(np.clip((a * g) @ self.attend, -30, 30))
        sizes = np.diff(starts)
        weight /= np.repeat(np.add.reduceat(weight, starts[:-1]), sizes)
        pooled = np.add.reduceat(hidden * weight[:, None], starts[:-1])
        return hidden, a, g, weight, pooled, _sigmoid(pooled @ self.out[:-1] + self.out[-1])

    def gradient(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> "AttentionModel":
        """Of the mean log loss."""
        hidden, a, g, weight, pooled, score = self.forward(x, starts)
        sizes = np.diff(starts)
        error = (score - labels) / len(labels)
        to_pooled = np.repeat(error, sizes)[:, None] * self.out[:-1]
        gain = (hidden * to_pooled).sum(axis=1)
        to_weight = weight * (gain - np.repeat(np.add.reduceat(weight * gain, starts[:-1]), sizes))
        to_gated = to_weight[:, None] * self.attend
        to_a, to_g = to_gated * g * (1 - a * a), to_gated * a * g * (1 - g)
        to_hidden = (weight[:, None] * to_pooled + to_a @ self.tanh.T + to_g @ self.gate.T) * (1 - hidden * hidden)
        return AttentionModel(np.vstack([x.T @ to_hidden, to_hidden.sum(axis=0)]), hidden.T @ to_a, hidden.T @ to_g,
                              (a * g).T @ to_weight, np.append(pooled.T @ error, error.sum()))

    def parts(self) -> list[np.ndarray]:
        return [self.encode, self.tanh, self.gate, self.attend, self.out]


def train(x: np.ndarray, starts: np.ndarray, labels: np.ndarray, hidden: int = 32, attention: int = 16,
          steps: int = 1250, batch: int = 64, rate: float = 0.005, decay: float = 1e-4, seed: int = 11) -> AttentionModel:
    """Fit by Adam on batches of documents in a fixed random order."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    model = AttentionModel(draw(x.shape[1] + 1, hidden), draw(hidden, attention), draw(hidden, attention),
                           draw(attention), draw(hidden + 1))
    mean, square, step = [0.0] * 5, [0.0] * 5, 0
    while step < steps:
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            docs = order[at:at + batch]
            rows = np.concatenate([np.arange(starts[d], starts[d + 1]) for d in docs])
            bounds = np.concatenate([[0], np.cumsum(starts[docs + 1] - starts[docs])])
            step += 1
            new = []
            for i, (value, slope) in enumerate(zip(model.parts(), model.gradient(x[rows], bounds, labels[docs]).parts())):
                slope = slope + decay * value
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope * slope
                pace = rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
                new.append((value - pace).astype(np.float32))
            model = AttentionModel(*new)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality", fit_docs: int = 4000) -> AttentionModel:
    """Learn from at most ``fit_docs`` labelled documents, those with the
    smallest hashes of their ids. ``may_learn`` is a condition on ``doc_id`` that
    keeps documents out. Null labels and ids are left out; an id labelled twice
    counts once, with the higher label."""
    prepare_session(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = (known if may_learn is None else known.filter(may_learn)).groupBy("doc_id").agg(
        F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_docs)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                x, starts = passages(data, bounds)
                found = [x[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
                yield pa.record_batch([batch.column(0).slice(row, len(found)), batch.column(2).slice(row, len(found)),
                                       pa.array(found, pa.binary())], ["doc_id", "label", "x"])

    kind = dict(texts.dtypes)["doc_id"]
    rows = texts.select("doc_id", "text", "label").mapInArrow(run, f"doc_id {kind}, label int, x binary").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    if not len(rows):   # nothing to learn from: every document scores a half
        return AttentionModel(*[np.zeros(s, np.float32) for s in ((FEATURES + 1, 1), (1, 1), (1, 1), 1, 2)])
    parts = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["x"]]
    return train(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]),
                 rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for texts like those labelled 1.

    A null or empty text is scored as one passage without words. Rows with
    equal texts score alike; an empty table gives no rows; a column that already
    has the score's name is replaced.
    """
    prepare_session(docs.sparkSession)
    kept = docs.drop(score_col)
    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.forward(*passages(data, bounds))[-1] for _, data, bounds in text_slices(batch.column(at))]
            scores = np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)
            yield pa.record_batch([*batch.columns, pa.array(scores)], [*batch.schema.names, score_col])

    return kept.mapInArrow(run, StructType(list(kept.schema.fields)).add(score_col, DoubleType()))
