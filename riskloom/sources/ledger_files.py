"""Ledger exports delivered as whole CSV files in a table of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import materialize
from riskloom.sources.tables import LEDGER_CSV_COLUMNS, SCHEMAS

_NUMBER = {T.IntegerType(): r"^[+-]?\d+$", T.DoubleType(): r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"}


def _data_lines() -> Column:
    """The lines of a file after its header; blank lines don't count."""
    lines = F.filter(F.split(F.col("content").cast("string"), r"\r?\n"), lambda x: F.trim(x) != "")
    return F.coalesce(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), F.array().cast("array<string>"))


def file_starts(files: DataFrame) -> DataFrame:
    """``path``, ``file_id`` and ``start``: the number of data lines in the
    files before this one, by path and then file id. Counts are summed within
    sorted partitions and on top of the partitions before them."""
    counts = materialize(files.select("path", "file_id", F.size(_data_lines()).cast("long").alias("n"))
                         .orderBy("path", "file_id").withColumn("part", F.spark_partition_id()))
    inside = Window.partitionBy("part").orderBy("path", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    bases = counts.groupBy("part").agg(F.sum("n").alias("sum")).select(
        "part", F.coalesce(F.sum("sum").over(parts), F.lit(0)).alias("base"))
    return counts.withColumn("inner", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(bases, "part").select(
        "path", "file_id", (F.col("base") + F.col("inner")).alias("start"))


def parse_ledger_files(files: DataFrame) -> DataFrame:
    """A row per data line: its position over all files as ``txn_id``, the
    ledger's columns, ``path``, ``line`` and ``status``.

    A line is in ``quarantine`` if it has another number of fields than the
    ledger, or something other than a number, NaN or nothing in a numeric
    column; then its columns are null. Empty fields and NaN are null.
    """
    return typed_lines(files.join(file_starts(files), ["path", "file_id"])).drop("file_id")


def typed_lines(files: DataFrame) -> DataFrame:
    """The rows of ``parse_ledger_files`` with their ``file_id``, for files whose first line has the position ``start``."""
    lines = files.select("path", "file_id", "start", F.posexplode(_data_lines()).alias("at", "line"))
    raw = ", ".join(f"{c} string" for c in LEDGER_CSV_COLUMNS) + ", malformed string"
    fields = F.from_csv("line", raw, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed", "escape": '"'})
    # As generators' output: otherwise every use of a column, also in later filters, would hold the parsing of the whole line.
    parsed = lines.withColumn("f", F.explode(F.array(fields)))
    bad, values = F.col("f.malformed").isNotNull(), {}
    for name in LEDGER_CSV_COLUMNS:
        kind = SCHEMAS["bank_txns"][name].dataType
        text = F.col("f")[name]
        if kind in _NUMBER:
            values[name] = F.when(text.rlike(_NUMBER[kind]), text.try_cast(kind))
            bad = bad | (~text.isin("", "NaN") & values[name].isNull())
        else:
            values[name] = F.nullif(text, F.lit(""))
    typed = parsed.select("path", "file_id", "start", "at", "line", F.inline(F.array(
        F.struct(F.coalesce(bad, F.lit(False)).alias("bad"), *[v.alias(c) for c, v in values.items()]))))
    return typed.select(
        (F.col("start") + F.col("at")).alias("txn_id"), *[F.when(~F.col("bad"), F.col(c)).alias(c) for c in values],
        "path", "file_id", "line", F.when(F.col("bad"), "quarantine").otherwise("valid").alias("status"))
