"""The training-data operators applied to the tables of a folder.

Each job reads ``documents``, ``labels``, ``embeddings`` or ``pages`` below
``root``, applies one operator to the whole table and returns a row per
document, page, piece or search result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (class_lm, cover_tree, divergence, main_text, mixture, multi_index, packing, quality, sharding,
                          shingle_join, spelling, url_filter, warc)

#: Documents scored from here on count as good.
GOOD_SCORE = 0.3
SHARD_BYTES = 64 << 20
#: Sites and folders whose pages are wanted or not.
URL_RULES = [url_filter.Rule.parse(allow, text) for allow, text in (
    (True, "org/"), (False, "example.org/es/"), (False, "example.org/en/1"), (True, "com/fr/"), (False, "com/de/"))]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def id_remainder(divisor: int) -> Column:
    """A fixed split of documents: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens: where each piece lies, and a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, root, "documents"), window=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sentence_cut")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every 50th vector with all others."""
    return cover_tree.top_inner_products(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a web archive, found in its index and read back."""
    return warc.archive_pages(read(spark, root, "pages")).drop("payload")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels; the rest is held out."""
    docs, held_out = read(spark, root, "documents"), id_remainder(5) == 0
    model = quality.fit_quality(docs, read(spark, root, "labels"), may_learn=~held_out)
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every 100th vector."""
    return multi_index.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 over three-word shingles."""
    return shingle_join.near_duplicates(read(spark, root, "documents"), width=3, percent=90)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text."""
    docs = read(spark, root, "documents")
    return sharding.assign_shards(docs, SHARD_BYTES).select(
        "doc_id", "shard_id", "shard_depth", "shard_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).alias("text_bytes"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weights 1, 2, 3 takes."""
    sizes, pieces = mixture.schedule(read(spark, root, "documents"), weights=(1, 2, 3), most=3)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a class-based model learned from six sevenths of the documents."""
    docs, held_out = read(spark, root, "documents"), id_remainder(7) == 2
    scores = class_lm.score_documents(docs, class_lm.fit_classes(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words of at least five letters that occur three times or more, with the more frequent word each may be a
    variant of. Some made-up typing errors are added to the texts."""
    words = spelling.count_runs(read(spark, root, "documents"), typo_every=97, min_letters=5)
    return spelling.group_spellings(words.filter("n >= 3"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by what it looks like."""
    return url_filter.judge_urls(read(spark, root, "pages"), URL_RULES)


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return divergence.source_divergence(read(spark, root, "documents"))
