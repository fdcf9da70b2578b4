"""Connected components of a large graph of 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node in ``links(a, b)``, where a
    component's id is its smallest node. A link of a node to itself is ignored.

    Every round each node joins its smallest neighbour, if that is smaller,
    and through it the top of that one's chain; then the links are rewritten
    between the nodes that are left. At least
    half of the linked nodes go each time, so later rounds are short. All
    tables stay distributed; each round's are written, so a lost executor
    repeats one round at most.
    """
    edges = write_once(_between(links.select("a", "b")), "links")
    labels = None
    while True:
        parents = _to_the_top(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")))
        found = parents.withColumnRenamed("parent", "component")
        # A node that joins another now has led its own group until now.
        labels = write_once(found if labels is None else _follow(labels, "component", parents).union(found), "labels")
        edges = write_once(_between(_follow(_follow(edges, "a", parents), "b", parents)), "links")
        if edges.isEmpty():
            return labels.union(labels.select("component", "component").distinct())


def _to_the_top(parents: DataFrame) -> DataFrame:
    """Replace each node's parent by the last one of its chain, in steps that double."""
    while True:
        up = parents.select(F.col("node").alias("_key"), F.col("parent").alias("_up"))
        parents = write_once(parents.join(up, F.col("parent") == F.col("_key"), "left").select(
            "node", F.coalesce("_up", "parent").alias("parent"), F.col("_up").isNotNull().alias("moved")), "parents")
        if parents.filter("moved").isEmpty():
            return parents.drop("moved")
        parents = parents.drop("moved")


def _between(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` that have a parent by it."""
    up = parents.select(F.col("node").alias("_key"), F.col("parent").alias("_up"))
    return df.join(up, F.col(column) == F.col("_key"), "left").withColumn(
        column, F.coalesce("_up", column)).drop("_key", "_up")
