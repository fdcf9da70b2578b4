"""Near-duplicate documents: an exact Jaccard join on word shingles.

Texts are compared as sets of word shingles. Copies of one set are handled
once. Sets that may be similar meet in tiles; a tile holds sets of similar
size. Inside a tile a hashed bitmap per set bounds every overlap from above
by bit counts, and only pairs that the bound lets through have their sorted
shingle arrays intersected.

Sets reach a common tile through min-hash keys: two sets above the threshold
share none of the keys with a probability below ``miss`` (1e-9), which is of
the order of the chance that two shingles share a 64-bit hash.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.storage import prepare_session, write_once
from riskloom.llm.words import hash_words, mix

BITMAP_BITS = 1024
_KEY_ROWS = 4
_UNNAMED = 1 << 62
_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer than
    ``width`` words has its whole word sequence as its only shingle; one
    without words, or a null, has none."""
    words, starts = hash_words(column)
    scattered = [words * _MULTIPLIERS[i] for i in range(width)]
    count = max(0, len(words) - width + 1)
    joined = np.zeros(count, np.uint64)
    for i in range(width):
        joined += scattered[i][i:i + count]
    joined = mix(joined)
    sets = []
    for first, end in zip(starts[:-1], starts[1:]):
        if end - first >= width:
            values = np.sort(joined[first:end - width + 1])
            keep = np.ones(len(values), bool)
            np.not_equal(values[1:], values[:-1], out=keep[1:])
            sets.append(values[keep])
        elif end > first:
            whole = np.sum([scattered[i][first + i] for i in range(end - first)], dtype=np.uint64)
            sets.append(mix(np.array([whole + np.uint64(end - first)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _set_ids(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set, equal exactly for equal sets."""
    return mix(np.add.reduceat(mix(values + np.uint64(1)), starts))


def tile_keys(values: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """``bands`` min-hash keys for each of the non-empty sets in ``values``."""
    keys = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for i in range(band * _KEY_ROWS, (band + 1) * _KEY_ROWS):
            key = mix(key * np.uint64(31) + np.minimum.reduceat(values * _MULTIPLIERS[i], starts))
        keys[:, band] = key
    return keys


def _signatures(width: int, bands: int, with_sets: bool):
    """Arrow batches of (key, text) to one row per document: the size and id
    of its set, with its tile keys or with the set itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 250):
                batch = whole.slice(at, 250)
                sets = shingle_sets(batch.column(1), width)
                sizes = np.array([len(s) for s in sets], np.int64)
                filled = np.flatnonzero(sizes)
                ids = np.zeros(len(sets), np.int64)
                extra = [None] * len(sets)
                if len(filled):
                    values = np.concatenate([sets[i] for i in filled])
                    starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
                    ids[filled] = _set_ids(values, starts).view(np.int64)
                    found = [s.tobytes() for s in sets] if with_sets else tile_keys(values, starts, bands).view(np.int64)
                    for at_row, i in enumerate(filled):
                        extra[i] = found[i] if with_sets else found[at_row]
                kind = pa.binary() if with_sets else pa.list_(pa.int64())
                yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(ids), pa.array(extra, kind)],
                                      ["doc_id", "n_shingles", "set_id", "found"])
    return run


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BITMAP_BITS`` bits per set; bit ``h mod BITMAP_BITS`` is on for each shingle."""
    on = np.zeros((len(sets), BITMAP_BITS), bool)
    for row, values in zip(on, sets):
        row[(values & np.uint64(BITMAP_BITS - 1)).astype(np.int64)] = True
    return np.packbits(on, axis=1).view(np.uint64)


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all pairs with
    ``100 * intersection >= percent * union`` would: a spanning forest.

    Each set reached is compared with those not yet reached, so a group of
    near copies costs about one comparison per set, not one per pair.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets], np.int64)
    bits = bitmaps(sets)
    waiting = np.ones(len(sets), bool)
    links = []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            at = reached.pop()
            low = np.searchsorted(sizes, -(-percent * sizes[at] // 100))
            high = np.searchsorted(sizes, 100 * sizes[at] // percent, "right")
            near = low + np.flatnonzero(waiting[low:high])
            if not len(near):
                continue
            differing = np.bitwise_count(bits[near] ^ bits[at]).sum(axis=1, dtype=np.int64)
            both = sizes[near] + sizes[at]
            near = near[(100 + percent) * ((both - differing) // 2) >= percent * both]
            for first in range(0, len(near), 256):  # bounds the copied arrays
                some = near[first:first + 256]
                values = np.concatenate([sets[i] for i in some]) if len(some) else sets[at]
                place = np.minimum(np.searchsorted(sets[at], values), sizes[at] - 1)
                common = np.add.reduceat((sets[at][place] == values).astype(np.int64),
                                         np.concatenate([[0], np.cumsum(sizes[some])[:-1]]))
                for other in some[(100 + percent) * common >= percent * (sizes[some] + sizes[at])]:
                    waiting[other] = False
                    reached.append(other)
                    links.append((int(order[at]), int(order[other])))
    return links


def _tile_links(percent: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile["set_id"].to_numpy()
        links = linked_sets([np.frombuffer(x, np.uint64) for x in tile["found"]], percent)
        return pd.DataFrame({"a": ids[[a for a, _ in links]], "b": ids[[b for _, b in links]]}, dtype="int64")
    return run


def _tiles(members: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """Give each set of ``members(set_id, n_shingles, component, found)`` the
    tiles it belongs to.

    A candidate group within ``tile_shingles`` is one tile. A larger one is
    cut into bands of similar size, bands into parts by hash, and any two
    parts that can hold a link meet in a tile; a band's sets can only link
    within it or to the next one.
    """
    step = 1.001 * math.log(100 / percent) if percent < 100 else 1e-9  # rounding never skips a band
    banded = members.withColumn("band", F.floor(F.log("n_shingles") / F.lit(step)))
    loads = banded.groupBy("component", "band").agg(F.sum("n_shingles").alias("load"))
    groups = loads.groupBy("component").agg(F.sum("load").alias("total"))
    # Written, so that its size is known and the sets need not be sorted by group when it is small.
    large = write_once(loads.join(groups.filter(F.col("total") > tile_shingles), "component").select(
        "component", "band", F.ceil(F.col("load") / F.lit(tile_shingles // 2)).cast("int").alias("parts")), "bands")
    out = banded
    for name, shift in (("own", 0), ("above", -1), ("below", 1)):
        out = out.join(large.select("component", (F.col("band") + shift).alias("band"),
                                    F.col("parts").alias(name)), ["component", "band"], "left")
    part = F.pmod(F.xxhash64("set_id"), F.col("own")).cast("int")
    def pair(other: str, lower, higher, shift: int):
        numbers = F.when(F.col(other).isNull(), F.array().cast("array<int>")).otherwise(
            F.sequence(F.lit(0), F.col(other) - 1))
        return F.transform(numbers, lambda x: F.concat_ws(
            ":", F.col("band") + shift, lower(x), F.lit(str(abs(shift) if shift else int(other == "above"))), higher(x)))
    tiles = F.when(F.col("own").isNull(), F.array(F.lit(""))).otherwise(F.concat(
        pair("own", lambda x: F.least(part, x), lambda x: F.greatest(part, x), 0),
        pair("above", lambda x: part, lambda x: x, 0),
        pair("below", lambda x: x, lambda x: part, -1)))
    return out.select("component", F.explode(tiles).alias("tile"), "set_id", "found")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, miss: float = 1e-9, tile_shingles: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for every row of ``docs``.

    Two documents link when ``100 * intersection >= percent * union`` of
    their shingle sets; ``component_id`` is the smallest id reachable by
    links, the document's own included.

    A null or blank text has no shingles and stands alone. Repeated rows each
    get their row; repeated ids with different texts are treated as different
    texts. A row with a null id keeps it, and links others like any row; a component of
    such rows alone has no id. Ids must be below 2^62. An empty table gives no rows. Other columns are ignored.
    """
    prepare_session(docs.sparkSession)
    bands = math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** _KEY_ROWS)) if percent < 100 else 1
    # A row without an id needs one to be found by; it depends on the text alone and comes after all others.
    unnamed = F.lit(_UNNAMED).bitwiseOR(F.shiftrightunsigned(F.xxhash64(text_col), 2))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), unnamed).alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, n_shingles long, set_id long, found "
    signed = write_once(texts.mapInArrow(_signatures(width, bands, False), schema + "array<long>"), "signatures")

    sets = write_once(signed.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles")), "sets")
    once = signed.join(sets.select("first_id", F.col("set_id").alias("of")),
                       (F.col("doc_id") == F.col("first_id")) & (F.col("set_id") == F.col("of")), "left_semi")
    keys = once.select("set_id", F.explode("found").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).filter("hub < last")
    meets = keys.join(hubs, "key").filter("set_id <> hub").select(
        F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()
    members = write_once(connected_components(meets), "candidates")

    chosen = members.join(sets, F.col("node") == F.col("set_id")).select("set_id", "component", "first_id")
    found = (texts.join(chosen.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
             .mapInArrow(_signatures(width, bands, True), schema + "binary")
             .dropDuplicates(["set_id"]).join(chosen.select("set_id", "component"), "set_id"))
    tiles = _tiles(write_once(found, "candidate-sets"), percent, tile_shingles)
    links = tiles.groupBy("component", "tile").applyInPandas(_tile_links(percent), "a long, b long")
    linked = connected_components(links)

    grouped = sets.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("lowest"))
    classes = grouped.join(lowest, "component").select("set_id", "lowest")
    named = lambda number: F.when(number < _UNNAMED, number)
    return signed.select("doc_id", "n_shingles", "set_id").join(
        classes, (F.col("n_shingles") > 0) & (signed["set_id"] == classes["set_id"]), "left").select(
        named(F.col("doc_id")).alias("doc_id"), "n_shingles", named(F.coalesce("lowest", "doc_id")).alias("component_id"))
