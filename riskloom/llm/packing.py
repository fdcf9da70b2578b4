"""Pack documents into training sequences of a fixed token length.

Documents are laid end to end in the order in which they are stored, each
closed by an end token, and the stream is cut into windows. Dynamic
programming over the places where a cut does little harm (document ends,
sentence ends) picks the cuts with the least total of padding and
truncation penalties. The best predecessor of a place is the minimum over a
sliding range of earlier places, which a monotone queue keeps at hand.

Every task packs the rows it scans, so no text moves between executors, and
only the tokens of one block are held at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import prepare_session
from riskloom.llm.words import BYTE_VALUE, range_hashes, text_slices

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_FIELDS = ("start long, length long, doc_tokens long, sequence_id long, offset long, "
                "ids binary, sentence_cut boolean")
_TABLE_BITS = 20
_KEPT_IDS = 3_000_000


@dataclass(frozen=True)
class Costs:
    """Penalties in tokens: what a cut may cost before padding is cheaper."""
    sentence: int = 2
    word: int = 16


def printable_bytes() -> dict[str, int]:
    """The character by which a byte-level vocabulary file writes each byte:
    printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on, in order."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Byte-level BPE ids with a memory of stretches already encoded.

    Reads a ``tokenizers`` vocabulary file. Its ids rank the merges, which is
    all that a ``tiktoken`` encoder needs. The split pattern always starts a new
    piece at a space that follows no other white space, so texts are cut
    there; each stretch is looked up by its hash in a table of fixed size, and
    those not found are encoded together. Where a text has one of the
    vocabulary's added tokens written out, it is split and takes that token's id.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {x["content"]: x["id"] for x in spec.get("added_tokens", ())}
        self._added = {token.encode(): i for token, i in special.items()}
        self._find_added = re.compile(b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or rb"(?!)")
        letters = printable_bytes()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoder = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ends_sentence = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
        self._bytes = np.zeros(len(self.ends_sentence), np.int64)
        for token, i in ranks.items():
            self.ends_sentence[i] = token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")
            self._bytes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self._hash = np.zeros(1 << _TABLE_BITS, np.uint64)
        self._place = np.zeros((1 << _TABLE_BITS, 2), np.int32)
        self._ids = np.zeros(_KEPT_IDS + (1 << 18), np.uint32)
        self._used = 0

    def _encode_new(self, data: np.ndarray, first: np.ndarray, end: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Encode the given stretches and return where their ids are kept.
        Those at the edge of a text are encoded alone, as they need not begin
        with a space or end without one."""
        text = data.tobytes()
        places = np.empty((len(first), 2), np.int64)
        parts = [(np.array([i]), text[first[i]:end[i]]) for i in np.flatnonzero(edge)]
        inner = np.flatnonzero(~edge)
        parts.append((inner, b"".join(text[a:b] for a, b in zip(first[inner], end[inner]))))
        for which, joined in parts:
            ids = np.asarray(self._encoder.encode_ordinary(joined.decode("utf-8", "replace")), np.uint32)
            if self._used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids[:self._used], np.zeros(len(ids) + (1 << 18), np.uint32)])
            self._ids[self._used:self._used + len(ids)] = ids
            bounds = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(end[which] - first[which])) + 1
            starts = np.concatenate([[0], bounds[:-1]])
            places[which, 0], places[which, 1] = starts + self._used, bounds - starts
            self._used += len(ids)
        return places

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts end to end, and how many each has. ``data``
        holds their UTF-8 bytes and ``rows`` where each begins and the last ends."""
        text, added = data.tobytes(), []
        if self._find_added.search(text):
            added = [m for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()) for m in self._find_added.finditer(text, a, b)]
        if not added:
            return self._encode_texts(data, rows)
        starts = np.array([m.start() for m in added])
        edges = np.sort(np.concatenate([rows, starts, [m.end() for m in added]]))
        ids, lengths = self._encode_texts(data, edges)
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        for part, m in zip(np.searchsorted(edges, starts, "right") - 1, added):
            parts[part] = np.array([self._added[m[0]]], np.uint32)
        ends = np.cumsum([0, *map(len, parts)])
        return np.concatenate(parts), np.diff(ends[np.searchsorted(edges, rows)])

    def _encode_texts(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without added tokens."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(rows) - 1, np.int64)
        space = np.flatnonzero(data == 0x20)
        space = space[space > 2]
        one, two, three = data[space - 1], data[space - 2], data[space - 3]
        # Other white space of Unicode ends in C2 xx, E1 9A xx, E2 80 xx, E2 81 xx or E3 80 xx.
        joined = (one == 0x20) | (one >= 0x09) & (one <= 0x0D) | (one >= 0x1C) & (one <= 0x1F) | (two == 0xC2) | (
            three >= 0xE1) & (three <= 0xE3) & np.isin(two, (0x80, 0x81, 0x9A))
        texts = rows[:-1][np.diff(rows) > 0]
        opens = np.zeros(len(data), bool)
        opens[space[~joined]] = True
        opens[texts] = True
        first = np.flatnonzero(opens)
        end = np.append(first[1:], len(data))
        hashes = range_hashes(data, first, end, BYTE_VALUE)
        slots = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        if self._used > _KEPT_IDS:
            self._forget()
        places = self._place[slots].astype(np.int64)
        new = np.flatnonzero(self._hash[slots] != hashes)
        if len(new):
            _, kept, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            kept = new[kept]
            edge = np.isin(first[kept], texts) | np.isin(end[kept], np.append(texts, len(data)))
            found = self._encode_new(data, first[kept], end[kept], edge)
            places[new] = found[back]
            self._hash[slots[kept]], self._place[slots[kept]] = hashes[kept], found
        lengths = places[:, 1]
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(places[:, 0] - ends + lengths, lengths) + np.arange(ends[-1])]
        return ids, np.diff(np.append(0, ends)[np.searchsorted(first, rows)])


def tail_lengths(length: int, window: int, cost: int) -> list[int]:
    """A last stretch shorter than the window: one padded sequence, or the
    powers of two that add up to it, which need no padding, whichever is cheaper."""
    powers = [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]
    return [length] if (len(powers) - 1) * cost >= window - length else powers


def choose_cuts(places: np.ndarray, fees: np.ndarray, window: int) -> np.ndarray:
    """The cheapest increasing cut positions from 0 to the last of ``places``,
    which lie at most ``window`` apart.

    A cut costs its entry of ``fees``, and a window from place i to place j
    costs its padding, window - (j - i). So the best i for a given j is the one
    with the least cost(i) + i that is at most a window away: the head of a
    queue whose entries rise.
    """
    queue = deque([(0, 0, 0)])              # cost + position, position, index
    back = [0]
    for j, (here, fee) in enumerate(zip(places.tolist(), fees.tolist()), 1):
        while here - queue[0][1] > window:
            queue.popleft()
        key, _, source = queue[0]
        back.append(source)
        key += window + fee                 # cost(j) + j
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    cuts, j = [], len(places)
    while j:
        cuts.append(j - 1)
        j = back[j]
    return places[cuts[::-1]]


def pack_block(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, window: int,
               costs: Costs, last: bool) -> np.ndarray:
    """End positions of the sequences of one block of tokens. Unless it is
    the ``last``, what follows the final cut is left for the next block."""
    stops = ends_sentence[ids]
    stops[doc_ends - 1] = True
    sentences = np.flatnonzero(stops) + 1
    gaps = np.diff(sentences, prepend=0)
    inside = (gaps - 1) // max(1, window // 64)     # a long sentence may also be cut within
    steps = np.arange(1, inside.sum() + 1) - np.repeat(np.cumsum(inside) - inside, inside)
    places = np.sort(np.concatenate([sentences, np.repeat(sentences - gaps, inside) + steps * max(1, window // 64)]))
    fees = np.full(len(places), costs.word)
    fees[np.searchsorted(places, sentences)] = costs.sentence
    fees[np.searchsorted(places, doc_ends)] = 0
    cuts = choose_cuts(places, fees, window)
    if not last:
        return cuts[:-1]
    start = int(cuts[-2]) if len(cuts) > 1 else 0
    return np.concatenate([cuts[:-1], start + np.cumsum(tail_lengths(int(cuts[-1]) - start, window, costs.word))])


_tokenizers: dict[str, WordTokenizer] = {}


def _packer(tokenizer_file: str, window: int, end_id: int, costs: Costs, block_tokens: int, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
        if path not in _tokenizers:
            _tokenizers[path] = WordTokenizer(path)
        encoder = _tokenizers[path]
        sentence = np.append(encoder.ends_sentence, False)
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[pa.RecordBatch, int, np.ndarray, int]] = []   # row, its ids, tokens already placed
        size = 0

        def place(last: bool) -> pa.RecordBatch | None:
            """Pack what is held and keep what follows the final cut."""
            nonlocal held, size, sequence
            if not held:
                return None
            ids = np.concatenate([x[2][x[3]:] for x in held])
            lengths = np.array([len(x[2]) - x[3] for x in held], np.int64)
            doc_ends = np.cumsum(lengths)
            cuts = pack_block(ids, doc_ends, sentence, window, costs, last)
            edges = np.sort(np.concatenate([[0], cuts, doc_ends[doc_ends <= (cuts[-1] if len(cuts) else 0)]]))
            edges = edges[np.diff(edges, prepend=-1) > 0]
            first, end = edges[:-1], edges[1:]
            doc = np.searchsorted(doc_ends, first, "right")
            at = np.searchsorted(cuts, first, "right")
            opens = np.concatenate([[0], cuts])[at]
            begin = first - (doc_ends - lengths)[doc] + np.array([x[3] for x in held], np.int64)[doc]
            rows = [held[i] for i in doc]
            out = _take_rows(rows) + [pa.array(x) for x in (
                begin, end - first, np.array([len(x[2]) for x in rows], np.int64), sequence + at, first - opens)]
            out.append(pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(first, end)], pa.binary()))
            out.append(pa.array(sentence[ids[end - 1]] | np.isin(end, doc_ends)))
            sequence += len(cuts)
            done = int(cuts[-1]) if len(cuts) else 0
            keep = int(np.searchsorted(doc_ends, done, "right"))
            left = held[keep:]
            if left:
                batch, row, tokens, used = left[0]
                left[0] = (batch, row, tokens, used + done - int(doc_ends[keep] - lengths[keep]))
            held, size = left, int(doc_ends[-1]) - done
            names = [*rows[0][0].schema.names] if rows else []
            return pa.record_batch(out, [*names, "start", "length", "doc_tokens", "sequence_id", "offset",
                                         "ids", "sentence_cut"]) if rows else None

        for batch in batches:
            others = batch.select([i for i in range(batch.num_columns) if i != text_at])
            for row, data, bounds in text_slices(batch.column(text_at)):
                ids, lengths = encoder.encode(data, bounds)
                for tokens in np.split(ids, np.cumsum(lengths)[:-1]):
                    held.append((others, row, np.append(tokens, np.uint32(end_id)), 0))
                    size += len(tokens) + 1
                    row += 1
                if size >= block_tokens and (packed := place(False)) is not None:
                    yield packed
        if (packed := place(True)) is not None:
            yield packed
    return run


def _take_rows(rows: list) -> list[pa.Array]:
    """The other columns of the documents, one entry per piece."""
    parts, first = [], 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or rows[i][0] is not rows[first][0]:
            parts.append(rows[first][0].take(pa.array([x[1] for x in rows[first:i]])))
            first = i
    table = pa.Table.from_batches(parts)
    return [column.combine_chunks() if column.num_chunks != 1 else column.chunk(0) for column in table.columns]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_file: str = "byte_bpe_50k.json", window: int = 1024, end_id: int = 0,
                   costs: Costs = Costs(), block_tokens: int = 250_000) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, ``ids`` (little-endian 32-bit) and ``sentence_cut``
    (whether it ends with a sentence or the document).

    ``tokenizer_file`` is a path, or a name in the folder ``TOKENIZER_DIR``.
    Every token of every document is in exactly one piece, the end token
    ``end_id`` included. A null or empty text is that token alone; repeated
    rows are packed each time; a null id stays null; an empty table gives no
    rows; other columns are ignored.
    """
    prepare_session(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, {PIECE_FIELDS}"
    return texts.mapInArrow(_packer(tokenizer_file, window, end_id, costs, block_tokens, 1), schema)
