"""How far the sources of each language differ in their use of words.

Every pair of sources is compared over all terms of their language. The work
is a cube of (source block, source block, term block): a task owns one cell,
receives the two blocks' slices of the term counts and sums what its terms add
to each pair's divergence; the parts of a pair are then added up along the term
axis. A slice is sent once for each block it meets, and no task sees more than
two blocks of sources and one block of terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import prepare_session, write_once
from riskloom.llm.terms import letter_table, runs

#: A term's share of a source's terms is a whole number of parts in this many.
SHARE_PARTS = 1_000_000_000
_TERM_LETTERS = letter_table(0x80)
_ENTRIES_IN_TASK = 400_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``source``, ``term``, ``n``, ``docs`` of the texts seen so far, whenever many have gathered."""
    uses, docs, size = defaultdict(Counter), defaultdict(Counter), 0

    def table() -> pa.RecordBatch:
        keys = [(lang, source, len(terms)) for (lang, source), terms in docs.items()]
        repeated = lambda i: pa.array(np.repeat(np.array([k[i] for k in keys], object), [k[2] for k in keys]), pa.string())
        terms = pa.array([t for found in docs.values() for t in found], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([
            repeated(0), repeated(1), terms,
            pa.array([uses[key][t] for key, found in docs.items() for t in found], pa.int64()),
            pa.array([n for found in docs.values() for n in found.values()], pa.int64())],
            names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            own, distinct = uses[lang, source], set()
            for terms in runs(text, _TERM_LETTERS):
                own.update(terms)
                distinct.update(terms)
            before = len(docs[lang, source])
            docs[lang, source].update(distinct)
            size += len(docs[lang, source]) - before
            if size >= _ENTRIES_IN_TASK:
                yield table()
                uses.clear(), docs.clear()
                size = 0
    if size:
        yield table()


def term_counts(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n``, ``lang_n`` and ``leads`` (true in one row of each ``lang`` and
    ``term``) for terms in at least ``min_docs`` documents of their language."""
    prepare_session(docs.sparkSession)
    found = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long")
    # Dealt out by term at once: the tasks above have summed up already, and both steps below can use it.
    counts = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same_term = Window.partitionBy("lang", "term")
    return counts.select(
        "lang", "source", "term", "n", F.sum("n").over(same_term).alias("lang_n"),
        F.sum("docs").over(same_term).alias("lang_docs"), (F.min("source").over(same_term) == F.col("source")).alias("leads")
    ).filter(F.col("lang_docs") >= min_docs).drop("lang_docs")


def share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + the whole part of ``SHARE_PARTS`` * (count + 1) / (total + terms)."""
    wide = lambda c: F.col(c) if isinstance(c, str) else c
    scaled = (wide(count) + 1).cast("decimal(20,0)") * F.lit(SHARE_PARTS)
    return F.call_function("div", scaled, (wide(total) + wide(terms)).cast("decimal(20,0)")) + 1


def excess(p: str, q: str) -> Column:
    """The whole part of (p - q)^2 / q."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _cell(cell: pa.Table) -> pa.Table:
    """What the terms of one cell add to the divergence of each pair of its sources.

    A row without a term stands for a source and holds its share of an absent
    term. Pairs start from the sum over all terms as if each were absent from
    both (added in the first term block), so only terms that occur here count.
    """
    heads = cell.filter(pc.is_null(cell["term"])).to_pandas()
    here = cell.filter(pc.is_valid(cell["term"]))
    names, absent, block = heads["source"].tolist(), heads["p"].to_numpy(), heads["block"].to_numpy()
    terms = here["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    rows = pc.index_in(here["source"], pa.array(names, pa.string())).to_numpy()
    shares[rows, terms.indices.to_numpy()] = here["p"].to_numpy()
    first, other = cell["a"][0].as_py(), cell["b"][0].as_py()
    unseen = cell["n_terms"][0].as_py() * (cell["term_block"][0].as_py() == 0) - shares.shape[1]
    out = []
    for i in np.flatnonzero(block == first):
        js = np.flatnonzero((block == other) & ((np.arange(len(names)) > i) | (first != other)))
        apart, apart_absent = (shares[i] - shares[js]) ** 2, (absent[i] - absent[js]) ** 2
        there = (apart // shares[js]).sum(1) + unseen * (apart_absent // absent[js])
        back = (apart // shares[i]).sum(1) + unseen * (apart_absent // absent[i])
        for j, x, y in zip(js, there.tolist(), back.tolist()):
            out += [(names[i], names[j], x), (names[j], names[i], y)]
    source, item, value = zip(*out) if out else ((), (), ())
    return pa.table({"lang": pa.array([cell["lang"][0].as_py()] * len(out), pa.string()), "source": pa.array(source, pa.string()),
                     "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, block_sources: int = 32,
                      block_terms: int = 16384) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` for every source of ``docs(lang, source, text)``.

    A term is a run of letters, where every character beyond ASCII is a
    letter, with A-Z lower-cased; a language keeps those in at least
    ``min_docs`` of its documents. p is a source's smoothed share of a term (see
    ``share``), q that of another source or of the whole language, and
    (p - q)^2 / q, rounded down, how far the source departs there.

    * part ``pair``: the sum over all terms of the language, for each other source (``item``) of it;
    * part ``term``: the ``top_terms`` terms (``item``) that the source uses most beyond its language's share.

    Ranks start at 1 for each source and part, the largest value first, ties
    by ``item``. A null language, source or text counts as an empty one; a source
    without any terms is compared too; where a language keeps no term its pairs
    have the value 0. Repeated rows count as documents of their own, an empty
    table gives no rows, and other columns are ignored.
    """
    counts = write_once(term_counts(docs, min_docs), "term-counts")
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    langs = named.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources")).join(counts.groupBy("lang").agg(
        F.count_if("leads").alias("n_terms"), F.sum("n").alias("lang_total")), "lang", "left").fillna(0)
    sources = write_once(named.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                         .fillna(0, ["total"]).join(langs, "lang"), "source-totals")
    known = counts.join(sources, ["lang", "source"]).withColumn("p", share("n", "total", "n_terms"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                        F.row_number().over(order).alias("rank"))
    terms = known.withColumn("q", share("lang_n", "lang_total", "n_terms")).filter("p > q").select(
        "lang", "source", F.col("term").alias("item"), excess("p", "q").alias("value"))

    parts = lambda column, size: F.greatest(F.lit(1), F.ceil(F.col(column) / size)).cast("int")
    dealt = lambda column, n: F.pmod(F.xxhash64(column), n).cast("int")
    absent = F.when(F.col("n_terms") > 0, share(F.lit(0), "total", F.greatest("n_terms", F.lit(1)))).otherwise(1)
    columns = ["lang", "source", "term", "p", "n_terms", "n_sources", "term_block"]
    slices = known.withColumn("term_block", dealt("term", parts("n_terms", block_terms))).select(*columns).union(
        sources.withColumn("term", F.lit(None).cast("string")).withColumn("p", absent).withColumn(
            "term_block", F.explode(F.sequence(F.lit(0), parts("n_terms", block_terms) - 1))).select(*columns))
    blocks = parts("n_sources", block_sources)
    cells = slices.withColumn("block", dealt("source", blocks)).withColumn(
        "_met", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn("a", F.least("block", "_met")).withColumn(
        "b", F.greatest("block", "_met")).drop("_met", "n_sources")
    pairs = cells.groupBy("lang", "a", "b", "term_block").applyInArrow(
        _cell, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    return ranked(pairs, "pair").union(ranked(terms, "term").filter(F.col("rank") <= top_terms))
