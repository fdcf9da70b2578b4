"""Tables that are kept up to date from what is new."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.customer_totals import TOTALS, features_from_totals, payer_totals, running_totals
from riskloom.operators.daily_payers import summarise_days, trailing_payers
from riskloom.session import workspace
from riskloom.sources.ledger_files import typed_lines
from riskloom.sources.sinks import finished_writes, path_exists
from riskloom.sources.tables import is_valid_row, read_ledger, read_table


ARRIVALS = "path string, file_id long, arrival long"


def add_ledger_files(files: DataFrame, target: str, at_once: int = 10_000) -> DataFrame:
    """Add the files not seen before to the customer table in ``target`` and return it.

    Files are known by path and id and arrive in that order. A step takes up to
    ``at_once`` of them: it reads the last table of totals and the new files, writes the
    totals as they stand after each of these files (see ``customers_after``), and last
    the list of files: a step without that list never happened."""
    spark = files.sparkSession
    while True:
        steps = finished_writes(spark, os.path.join(target, "*", "files"))
        seen = spark.read.schema(ARRIVALS).parquet(*steps) if steps else spark.createDataFrame([], ARRIVALS)
        pending = files.select("path", "file_id").join(seen, ["path", "file_id"], "left_anti").distinct()
        chosen = pending.orderBy("path", "file_id").limit(at_once).collect()
        old = (spark.read.parquet(os.path.join(os.path.dirname(steps[-1]), "totals")).filter("until is null").drop("until")
               if steps else spark.createDataFrame([], TOTALS + ", since long"))
        if not chosen:
            return features_from_totals(old)
        first = seen.count()
        arrivals = spark.createDataFrame([(*name, first + i) for i, name in enumerate(chosen)], ARRIVALS)
        new = files.join(F.broadcast(arrivals), ["path", "file_id"]).dropDuplicates(["path", "file_id"])
        rows = typed_lines(new.withColumn("start", F.lit(0))).filter(is_valid_row()).join(F.broadcast(arrivals), ["path", "file_id"])
        step = os.path.join(target, f"{len(steps):08d}-{uuid.uuid4().hex}")
        parts = payer_totals(rows, ["arrival"]).withColumnRenamed("arrival", "since")
        running_totals(old.unionByName(parts)).write.parquet(os.path.join(step, "totals"))
        arrivals.write.parquet(os.path.join(step, "files"))


def customers_after(spark: SparkSession, target: str, arrival: int) -> DataFrame:
    """The customer table in ``target`` as it stood after the file with the number ``arrival``, from 0."""
    for files in finished_writes(spark, os.path.join(target, "*", "files")):
        if spark.read.schema(ARRIVALS).parquet(files).filter(F.col("arrival") == arrival).count():
            totals = spark.read.parquet(os.path.join(os.path.dirname(files), "totals"))
            return features_from_totals(totals.filter((F.col("since") <= arrival) & (F.col("until").isNull() | (F.col("until") > arrival))))
    raise ValueError(f"no file has the number {arrival}")


def refresh_customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Every payer's credit inputs over all ledger files, with the table as it stood after each of them."""
    # Folders of the former layout, which kept only the last table of a step, are not read.
    return add_ledger_files(read_table(spark, root, "ledger_files"), workspace(spark, "refresh_customer_features", root, "every table"))


def add_days(ledger: DataFrame, target: str) -> DataFrame:
    """Store a summary of the payers of each day that ``target`` doesn't have yet, and return all summaries.

    The last stored day is summarised again, as it may have been incomplete: two summaries of a day count as one."""
    spark, table = ledger.sparkSession, os.path.join(target, "days")
    last = spark.read.parquet(table).agg(F.max("day")).first()[0] if path_exists(spark, os.path.join(table, "_SUCCESS")) else None
    summarise_days(ledger if last is None else ledger.filter(F.col("step") >= 24 * last)).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def active_payers(spark: SparkSession, root: str) -> DataFrame:
    """Payers active in the 7 and the 30 days up to each day, within 2%, from stored daily summaries."""
    summaries = add_days(read_ledger(spark, root), workspace(spark, "active_payers", root))
    return trailing_payers(summaries, {"weekly": 7, "monthly": 30})
