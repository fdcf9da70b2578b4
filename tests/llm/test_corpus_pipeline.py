"""The stages from raw documents to packed sequences, each on what its predecessor kept."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm.storage import write_once


@pytest.fixture(scope="module")
def stages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = [docs]
    for name, stage in corpus_pipeline.STAGES:
        out.append(write_once(stage(spark, out[-1], root), "test-stage"))
    return root, out


def test_only_the_last_stage_changes_the_columns(stages):
    _, (docs, *kept, packed) = stages
    assert all(df.columns == docs.columns for df in kept) and "sequence_id" in packed.columns


def test_bad_documents_and_copies_go(spark, stages):
    root, (docs, good, distinct, mixed, _) = stages
    labels = spark.read.parquet(f"{root}/labels.parquet").toPandas().set_index("doc_id").quality
    left = {r.doc_id for r in good.select("doc_id").collect()}
    assert np.mean([(i in left) == bool(q) for i, q in labels.items()]) > 0.95
    texts = distinct.filter(F.size(F.split(F.trim("text"), r"\s+")) >= 5)
    assert texts.count() == texts.select("text").distinct().count() and good.join(distinct, "text", "left_anti").count() < good.count() / 2
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= {r.doc_id for r in distinct.select("doc_id").collect()} <= left


def test_pieces_hold_all_tokens_of_the_mix(stages):
    mixed, packed = stages[1][-2:]
    rows = packed.toPandas()
    starts = rows.sort_values(["sequence_id", "offset"])
    ends = starts.groupby("sequence_id").agg(first=("offset", "first"), total=("length", "sum"), last=("offset", "last"), size=("length", "last"))
    assert (ends["first"] == 0).all() and (ends.total == ends["last"] + ends["size"]).all() and (ends.total <= 1024).all()
    assert (rows.start == 0).sum() == mixed.count()
