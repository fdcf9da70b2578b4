"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes ``(spark, docs, root)``, works on
all rows its predecessor kept and returns a DataFrame that is written before
the next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.jobs import GOOD_SCORE, read
from riskloom.llm.mixture import mix_documents
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import fit_quality, score_quality
from riskloom.llm.shingle_join import near_duplicates
from riskloom.llm.storage import write_once


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    model = fit_quality(docs, read(spark, root, "labels"))
    return score_quality(docs, model, score_col="_score").filter(F.col("_score") >= GOOD_SCORE).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group linked by a similarity of 0.8 over five-word shingles."""
    # Written with its numbers: they must be the same each time the rows are read.
    rows = write_once(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, id_col="_row", width=5, percent=80)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    return rows.join(first, F.col("_row") == F.col("_first"), "left_semi").drop("_row")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's weight asks for, in the order of the mix."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents placed in sequences of 1024 tokens, with their ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` below ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
