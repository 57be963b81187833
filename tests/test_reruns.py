"""Jobs run again on changed input give what a first run on that input gives."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F

from mantlegrid.functions.coords import haversine_distance
from mantlegrid.operators.cells import merge_revisions
from mantlegrid.operators.interp import count_at_most
from mantlegrid.plans import grids
from mantlegrid.sources import snapshots


@pytest.fixture
def folder(spark, sf001, tmp_path):
    """A scratch copy of the tables whose deliveries a test may replace."""
    for name in ("earth_models", "sections"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def deliver(spark, sf001, folder, version, condition):
    cells = spark.read.parquet(f"{sf001}/grid_cells.parquet").where("model_id <= 4").where(condition)
    cells.write.mode("overwrite").parquet(str(folder / "grid_cells.parquet"))


def test_withdrawn_layer_leaves_the_stored_grid(spark, sf001, folder):
    deliver(spark, sf001, folder, 1, "true")
    everything = grids.write_canonical_grid(spark, str(folder)).count()
    top = spark.read.parquet(str(folder / "grid_cells.parquet")).where("model_id = 1").agg(F.min("depth_km")).first()[0]
    assert grids.load_canonical_grid(spark, str(folder)).where(F.col("depth_km") == top).count() > 0
    deliver(spark, sf001, folder, 2, f"not (model_id = 1 and depth_km = {top})")
    assert grids.load_canonical_grid(spark, str(folder)).where(F.col("depth_km") == top).count() == 0
    assert grids.write_canonical_grid(spark, str(folder)).count() < everything


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_whole_tables_are_replaced(spark, tmp_path, mode):
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for rows in (4, 2):
            written = snapshots.write_table(spark.range(rows).withColumn("part", F.col("id")), str(tmp_path / "t"), ["part"])
            assert written.count() == rows
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)


def test_distance_from_the_origin_is_unknown(spark):
    rows = [(1.0, 0.0, None, 0.0, 1.0), (1.0, 0.0, 0.0, 0.0, math.pi)]
    frame = spark.createDataFrame(rows, "r double, a1 double, p1 double, a2 double, p2 double")
    found = [r[0] for r in frame.select(haversine_distance(*map(F.col, frame.columns))).collect()]
    assert found[0] is None
    assert found[1] == pytest.approx(math.pi)


def test_axis_search_covers_every_size(spark):
    for size in (0, 1, 2, 3, 7, 8, 100):
        axis = F.array(*(F.lit(float(i)) for i in range(size))).cast("array<double>")
        found = [r[0] for r in spark.range(-1, size + 1).select(count_at_most(axis, F.col("id").cast("double"))).collect()]
        assert sorted(found) == sorted(min(max(i + 1, 0), size) for i in range(-1, size + 1))
