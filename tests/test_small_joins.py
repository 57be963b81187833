"""Tables as small as an axis or a catalog join the cells without shuffling them, whatever sizes the planner expects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mantlegrid import VARIABLES
from mantlegrid.sources.text import text_file_lines


@pytest.fixture
def plan(spark):
    """Physical plan of a DataFrame as for tables too large to be broadcast unasked."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(key, old)


@pytest.fixture
def cells(spark):
    values = [F.rand(i).alias(v) for i, v in enumerate(VARIABLES)]
    return spark.range(60).select(F.lit(1).cast("long").alias("model_id"), (F.col("id") % 3 * 100.0).alias("depth_km"), (F.col("id") % 4 * 10.0).alias("lat"), (F.col("id") % 5 * 20.0).alias("lon"), *values)


def test_lines_of_text_files_are_not_shuffled(spark, plan, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    found = text_file_lines(spark, str(tmp_path))
    assert "SortMergeJoin" not in plan(found)
    assert {(r.line_no, r.line) for r in found.collect()} == {(1, "one"), (2, "two")}
