"""The credit model's jobs over one trained model."""

import os

import pytest
from riskloom.sources.sinks import input_version


def test_input_version_changes_when_a_table_grows(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(5).write.parquet(path)
    before = input_version(spark, path)
    assert input_version(spark, path) == before
    spark.range(5).write.mode("append").parquet(path)
    assert input_version(spark, path) != before
