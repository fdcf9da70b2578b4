"""Cut a table into shards below a byte limit by extendible hashing.

Rows are addressed by the leading bits of a hash. All rows start in one
bucket; a bucket over the limit is split on its next bit, and only such a
bucket, so a shard is a hash prefix of just the length it needs. The
directory of prefixes is worked out from byte totals per slot, not by moving
rows. Everything is a DataFrame operation.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import write_once

HASH_BITS = 62
_STEP_BITS = 16
#: Every round reads this many bits past the expected depth.
_SPARE_BITS = 4


def row_hash(keys: Sequence[str]) -> Column:
    """``HASH_BITS`` bits: 32 from the keys, then 30 that also differ between
    rows with equal keys, so that even one key's rows can be split."""
    own = F.xxhash64(*keys)
    row = F.xxhash64(*keys, F.monotonically_increasing_id())
    return F.shiftleft(F.shiftrightunsigned(own, 32), 30).bitwiseOR(F.shiftrightunsigned(row, 34))


def _directory(rows: DataFrame, done: int, bits: int, limit: int) -> DataFrame:
    """``slot``, ``depth`` and ``shard_bytes`` for each used hash prefix of
    ``done + bits`` bits: the first of its buckets that fits the limit. A slot
    that is still too large has a null depth."""
    width = done + bits
    slots = rows.groupBy(F.shiftright("hash", HASH_BITS - width).alias("slot")).agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(done), F.lit(width)))).withColumn(
        "prefix", F.expr(f"shiftright(slot, {width} - depth)"))
    fitting = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("n")).filter(
        (F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("depth") == HASH_BITS))
    best = levels.join(fitting, ["depth", "prefix"]).groupBy("slot").agg(
        F.min(F.struct("depth", "shard_bytes")).alias("best"))
    return slots.select("slot").join(best, "slot", "left").select("slot", "best.depth", "best.shard_bytes")


def assign_shards(df: DataFrame, limit_bytes: int, keys: Sequence[str] = ("doc_id",),
                  text_col: str = "text") -> DataFrame:
    """``df`` with ``shard_id``, ``shard_depth`` (hash bits that address the
    shard) and ``shard_bytes``; a shard's texts have at most ``limit_bytes``
    UTF-8 bytes together.

    ``shard_id`` is a leading 1 followed by the shard's hash bits, so shard 1 is
    the undivided table. A single text over the limit has a shard of its own.
    A null text has no bytes, null keys hash as a value of their own, and an
    empty table gives no rows. Columns of ``df`` that already have one of the
    three names are replaced. Rows with equal keys share a shard unless these
    rows alone exceed the limit; then they are divided by their place in the
    scan, which must be the same each time the table is read.
    """
    kept = [c for c in df.columns if c not in ("shard_id", "shard_depth", "shard_bytes")]
    hashed = df.select(*kept, row_hash(keys).alias("_hash"))
    rows = write_once(hashed.select(F.col("_hash").alias("hash"),
                                    F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")), "shard-sizes")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    bits, done, directories = min(_STEP_BITS, (total // limit_bytes).bit_length() + _SPARE_BITS), 0, []
    while True:
        found = write_once(_directory(rows, done, bits, limit_bytes), "shard-directory")
        shift = HASH_BITS - done - bits
        directories.append((found.filter("depth is not null"), shift))
        over = found.filter("depth is null").select("slot")
        if over.isEmpty():
            break
        rows = rows.join(over, F.shiftright("hash", shift) == F.col("slot"), "left_semi")
        done, bits = done + bits, min(_STEP_BITS, HASH_BITS - done - bits)
    out = hashed
    for i, (directory, shift) in enumerate(directories):
        names = directory.select(*[F.col(c).alias(f"_{c}_{i}") for c in ("slot", "depth", "shard_bytes")])
        out = out.join(names, F.shiftright("_hash", shift) == F.col(f"_slot_{i}"), "left")
    chosen = lambda c: reduce(F.coalesce, [F.col(f"_{c}_{i}") for i in range(len(directories))])
    return out.select(*kept, chosen("depth").alias("shard_depth"), chosen("shard_bytes").alias("shard_bytes"), "_hash").select(
        *kept, F.expr(f"shiftleft(1L, shard_depth) + shiftright(_hash, {HASH_BITS} - shard_depth)").alias("shard_id"),
        "shard_depth", "shard_bytes")


def write_shards(df: DataFrame, path: str, limit_bytes: int, **options) -> None:
    """Write ``df`` as one Parquet folder per shard below ``path``."""
    assign_shards(df, limit_bytes, **options).repartition("shard_id").write.partitionBy("shard_id").parquet(path)
