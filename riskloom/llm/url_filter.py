"""Allow or block web pages by their address.

Rules for hosts and paths decide where one fits. Every other address is judged
by gradient-boosted trees over what the address looks like, learned from
the addresses that the rules decide. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import write_once

#: Shares of blocked addresses are kept for this many buckets of suffixes, so their table stays small.
SUFFIX_BUCKETS = 1 << 16
#: So many addresses with an even share of blocked ones are added to each bucket.
_PRIOR = 4.0
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """A verdict for ``host`` and its subdomains, where the path starts with ``path``."""

    allow: bool
    host: str
    path: str = ""

    @classmethod
    def parse(cls, allow: bool, text: str) -> "Rule":
        """The rule written as ``host/path``."""
        host, slash, path = text.partition("/")
        return cls(allow, host.translate(_LOWER), slash + path)

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and query of an address; all are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", ""))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return (F.translate(part("^([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase),
            part("^[^/?#]*([^?#]*)"), part(r"^[^?#]*\?([^#]*)"))


def _entropy(text: Column) -> Column:
    """Bits per character of ``text``, by how often each of its characters occurs."""
    size = F.greatest(F.length(text), F.lit(1))
    uses = F.transform(F.array_distinct(F.split(text, "")), lambda c: size - F.length(F.replace(text, c, F.lit(""))))
    return F.aggregate(F.filter(uses, lambda n: n > 0), F.lit(0.0), lambda total, n: total - n / size * F.log2(n / size))


def lexical_features(url: Column, host: Column, path: Column, query: Column) -> dict[str, Column]:
    """What an address looks like, as numbers."""
    size = F.greatest(F.length(url), F.lit(1))
    return {name: value.cast("double") for name, value in {
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_labels": F.size(F.split(host, r"\.")), "depth": F.size(F.filter(F.split(path, "/"), lambda s: s != "")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "symbol_ratio": F.length(F.regexp_replace(url, "[A-Za-z0-9]", "")) / size,
        "entropy": _entropy(url),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "[&;]")))}.items()}


def suffixes(host: Column, path: Column) -> dict[str, Column]:
    """The parts of an address whose share of blocked addresses is learned: its
    last one and two host labels, the first folder, and the ending of the last name."""
    return {"top_domain": F.substring_index(host, ".", -1), "domain": F.substring_index(host, ".", -2),
            "folder": F.regexp_extract(path, "^/([^/]*)/", 1), "file_type": F.regexp_extract(path, r"\.([^./]*)$", 1)}


def _described(urls: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """``id``, ``host`` and ``path`` of each address, its features and the buckets of its suffixes."""
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    parts = urls.select(F.col(id_col).alias("id"), url.alias("url"), *[
        column.alias(name) for name, column in zip(("host", "path", "query"), split_url(url))])
    host, path = F.col("host"), F.col("path")
    buckets = {f"{name}_bucket": F.pmod(F.xxhash64(F.lit(name), part), F.lit(SUFFIX_BUCKETS))
               for name, part in suffixes(host, path).items()}
    return parts.withColumns(lexical_features(F.col("url"), host, path, F.col("query")) | buckets)


@dataclass
class UrlModel:
    """Shares of blocked addresses by suffix bucket, and the trees; no trees if nothing was labelled."""

    shares: DataFrame | None
    trees: PipelineModel | None

    def with_shares(self, described: DataFrame) -> DataFrame:
        for name in suffixes(F.lit(""), F.lit("")):
            own = self.shares.select(F.col("bucket").alias(f"{name}_bucket"), F.col("share").alias(f"{name}_share"))
            described = described.join(F.broadcast(own), f"{name}_bucket", "left").fillna(0.5, [f"{name}_share"])
        return described


def _fit(labelled: DataFrame, max_rows: int, trees: int) -> UrlModel:
    """Learn from described addresses with a column ``blocked`` (0 or 1).

    One half of them, by hash, gives the shares of blocked addresses by
    suffix, the other half the trees, which so meet the shares as they are for
    new addresses. The trees see about ``max_rows`` addresses at most."""
    labelled = write_once(labelled.withColumn("_half", F.pmod(F.xxhash64("url"), F.lit(2))), "labelled-urls")
    rows = labelled.filter("_half = 1").count()
    if not rows:
        return UrlModel(None, None)
    names = list(suffixes(F.lit(""), F.lit("")))
    buckets = labelled.filter("_half = 0").select(
        F.explode(F.array(*[f"{name}_bucket" for name in names])).alias("bucket"), "blocked")
    shares = write_once(buckets.groupBy("bucket").agg(
        ((F.sum("blocked") + _PRIOR / 2) / (F.count(F.lit(1)) + _PRIOR)).alias("share")), "url-suffixes")
    model = UrlModel(shares, None)
    seen = F.pmod(F.xxhash64("url", F.lit("trees")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / rows))
    inputs = [*lexical_features(*[F.lit("")] * 4), *[f"{name}_share" for name in names]]
    train = write_once(model.with_shares(labelled.filter("_half = 1").filter(seen)).select(*inputs, "blocked"), "url-features")
    if train.isEmpty():
        return UrlModel(None, None)
    boosted = GBTClassifier(labelCol="blocked", featuresCol="features", maxIter=trees, maxDepth=4, stepSize=0.3, seed=7)
    model.trees = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), boosted]).fit(train)
    return model


def judge_urls(urls: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
               max_rows: int = 200_000, trees: int = 20) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score`` for each row of ``urls``.

    Of the rules that fit an address the longest gives the verdict, ``allow`` or
    ``block``, and is named in ``rule``; a null ``rule`` means that the trees decided.
    ``blocked_score`` is their probability of ``block``, also where a rule decides.
    Rules are part of the query's expressions: give hundreds at most.

    A null address, or one without ``://``, has an empty host and path. If no
    address fits a rule, nothing can be learned: the rest is allowed and
    scores 0. Repeated rows are judged alike, an empty table gives no rows, and
    other columns are ignored.
    """
    described = _described(urls, id_col, url_col)
    longest = sorted(rules, key=lambda r: (-len(r.text), r.text))
    decided = F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"), *[
        F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.text).alias("rule"), F.lit("allow" if r.allow else "block").alias("verdict")))
        for r in longest])
    ruled = described.withColumn("_decided", decided)
    model = _fit(ruled.filter("_decided is not null").withColumn(
        "blocked", (F.col("_decided.verdict") == "block").cast("double")), max_rows, trees)
    if model.trees is None:
        scored = ruled.withColumn("blocked_score", F.lit(0.0))
    else:
        scored = model.trees.transform(model.with_shares(ruled)).withColumn(
            "blocked_score", vector_to_array("probability")[1])
    return scored.select(
        F.col("id").alias(id_col), "host", "path", "_decided.rule",
        F.coalesce("_decided.verdict", F.when(F.col("blocked_score") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "blocked_score")
