"""Mix documents of several sources to target weights.

The mix is a sequence of blocks with equal numbers of words. A golden-ratio
sequence spreads evenly over the unit interval; mapped through the sources'
cumulative shares, it says which source supplies each slot, so every stretch
of the mix is close to the target weights. Each source's documents are
shuffled and laid end to end, again and again if it must repeat, and its n-th
slot takes the n-th block of that stream.
"""

from __future__ import annotations

from itertools import cycle
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import write_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_GOLDEN = (5 ** 0.5 - 1) / 2
_ROWS_PER_RANGE = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Divide the sum of ``sizes`` by ``weights``. No part exceeds ``most``
    times its own size; what is over goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_, left = list(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def running_start(df: DataFrame, group: str, order: Sequence[str], part: Column, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``group``.

    ``part`` cuts a group into ranges that follow ``order``. Rows are summed
    within their range, on top of the totals of the ranges before it, so a
    large group is spread over many tasks.
    """
    df = df.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = df.groupBy(group, "_part").agg(F.sum(value).alias("_sum")).select(
        F.col(group).alias("_group"), F.col("_part").alias("_range"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inner", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(bases, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_range")))
            .withColumn(name, F.col("_base") + F.col("_inner")).drop("_part", "_group", "_range", "_base", "_inner"))


def _slots(spark, blocks: Sequence[int]) -> DataFrame:
    """``slot``, ``source_no`` and ``block`` (the slot's number within its source)."""
    count = int(sum(blocks))
    bounds = np.cumsum(blocks) / max(count, 1)

    @F.pandas_udf("int")
    def source_of(slot: pd.Series) -> pd.Series:
        point = (slot.to_numpy() + 0.5) * _GOLDEN % 1.0
        return pd.Series(np.minimum(np.searchsorted(bounds, point, "right"), len(bounds) - 1).astype("int32"))

    slots = spark.range(count).select(F.col("id").alias("slot"), source_of("id").alias("source_no"), F.lit(1).alias("one"))
    return running_start(slots, "source_no", ["slot"], F.floor(F.col("slot") / _ROWS_PER_RANGE), "one", "block").drop("one")


def schedule(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, block_words: int = 2048,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             row_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the pieces of the mix.

    Documents: ``row`` (``row_col``, or its place in the scan; the key of this table),
    ``doc_id``, ``size`` in words, ``source_size`` and ``target`` of its source.
    Pieces: ``row``, ``copy`` (0 for the first use), ``slot``, ``words``.

    Sources are taken in code-point order, null last, and get ``weights`` in
    turn as shares of all words; none is used more than ``most`` times over.
    Null or blank texts have size 0 and no pieces. Repeated rows count each
    time. An empty table gives no rows. There is one line per source on the
    driver; all else is distributed.
    """
    spark = docs.sparkSession
    sized = write_once(docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), F.xxhash64(F.col(id_col), F.lit("mix")).alias("shuffled")), "sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).collect(),
                     key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.words for r in sources]
    turns = [w for w, _ in zip(cycle(weights), sources)]
    targets = share_out(sizes, turns, most)
    takes = [min(round(t), int(most * s)) for t, s in zip(targets, sizes)]
    blocks = [-(-t // block_words) for t in takes]
    catalog = spark.createDataFrame(
        [(i, r.source, s, t, k, int(first)) for i, (r, s, t, k, first) in
         enumerate(zip(sources, sizes, targets, takes, np.cumsum([0, *blocks])))],
        "source_no int, name string, source_size long, target double, take long, first_block long")
    bits = max(0, (sum(r.rows for r in sources) // _ROWS_PER_RANGE).bit_length())
    placed = write_once(running_start(
        sized.join(catalog, F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        "source_no", ["shuffled", "row"], F.shiftright("shuffled", 64 - bits) if bits else F.lit(0), "size", "start"), "places")

    copies = placed.filter("size > 0 and take > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("take") / F.col("source_size")).cast("int") - 1)))
    spans = copies.withColumn("from", F.col("copy") * F.col("source_size") + F.col("start")).withColumn(
        "to", F.least(F.col("from") + F.col("size"), "take")).filter("from < to")
    block = F.explode(F.expr(f"sequence(from div {block_words}, (to - 1) div {block_words})"))
    cut = spans.withColumn("block", block).withColumn(
        "words", F.least("to", (F.col("block") + 1) * block_words) - F.greatest("from", F.col("block") * block_words))
    # A source may lack a slot or two at the end; its last blocks then close the mix.
    pieces = cut.join(_slots(spark, blocks), ["source_no", "block"], "left").select(
        "row", "copy", F.coalesce("slot", F.lit(int(sum(blocks))) + F.col("first_block") + F.col("block")).alias("slot"), "words")
    return placed.select("row", "doc_id", "size", "source_size", "target"), pieces


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is used, in the
    order of the schedule. A document used for half of its words or more at
    the end of its source's share comes whole, one used for less is left out.
    """
    numbered = write_once(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    sizes, pieces = schedule(numbered, row_col="_row", **options)
    uses = pieces.groupBy("row", "copy").agg(F.min("slot").alias("_slot"), F.sum("words").alias("words")).join(
        sizes.select("row", "size"), "row").filter("2 * words >= size").select(F.col("row").alias("_used"), "_slot")
    return (numbered.join(uses, F.col("_row") == F.col("_used"))
            .repartitionByRange("_slot").sortWithinPartitions("_slot", "_row").select(*docs.columns))
