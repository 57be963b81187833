"""Tables that jobs keep: upserted cells, rows that pass the checks, model attributes, lines of text files."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import PySparkException

from mantlegrid.operators.cells import latest_deliveries, merge_revisions
from mantlegrid.plans import cells
from mantlegrid.session import output_path
from mantlegrid.sources import snapshots
from mantlegrid.sources.text import text_file_lines


@pytest.fixture
def folder(sf001, tmp_path):
    """A scratch copy of the model catalog; tests add the deliveries."""
    shutil.copy(f"{sf001}/earth_models.parquet", tmp_path / "earth_models.parquet")
    return tmp_path


def some_cells(spark, sf001):
    return spark.read.parquet(f"{sf001}/grid_cells.parquet").where("model_id <= 3")


def rows(df):
    return sorted(map(str, df.collect()))


def test_changes_cover_every_run_once():
    for last in range(2100):
        found = snapshots.changes_between(0, last)
        sizes = [max(32**k for k in range(4) if (n + 1) % 32**k == 0) for n in found]
        assert sum(sizes) == last + 1
        assert len(found) == sum((last + 1) // 32**k % 32 for k in range(4))


def test_rows_are_rewritten_once_in_a_thousand_runs():
    assert sum(snapshots.runs_held(n) - 1 for n in range(1000)) < 1000


def test_merged_changes_hold_the_latest_rows(spark, tmp_path):
    """70 runs that each correct one cell and add another."""
    def run(n):
        return spark.range(2).selectExpr("1L model_id", "1D depth_km", f"0D + id * {n + 1} lat", "0D lon", f"{n}L batch_id", f"timestamp_seconds({n}) loaded_at", f"0D + {n} vsv")

    for n in range(70):
        snapshots.write_change(run(n), str(tmp_path), n, latest_deliveries, "model_id")
    found = snapshots.read_changes(spark, str(tmp_path), run(0).schema, latest_deliveries).collect()
    assert {r.lat: r.vsv for r in found} == {0.0: 69.0} | {n + 1.0: float(n) for n in range(70)} and len(found) == 71
    assert spark.read.parquet(f"{tmp_path}/v=63").count() == 33


def test_merge_writes_only_cells_that_changed(spark, sf001, folder):
    source = str(folder / "grid_cells.parquet")
    some_cells(spark, sf001).where("lat < 80").write.parquet(source)
    first = cells.merge_cell_revisions(spark, str(folder)).count()
    some_cells(spark, sf001).where("lat >= 80").write.mode("append").parquet(source)
    cells.merge_cell_revisions(spark, str(folder))
    found = cells.merge_cell_revisions(spark, str(folder))
    assert found.count() > first
    assert rows(found) == rows(merge_revisions(some_cells(spark, sf001)))
    table = output_path(spark, "cell_changes", str(folder))
    assert spark.read.schema(found.schema).parquet(f"{table}/v=2").count() == 0


def test_rows_are_either_quarantined_or_passed_on(spark, odd):
    rejected = cells.quarantine_invalid_cells(spark, odd).count()
    passed = spark.read.parquet(output_path(spark, "cells_passed", odd))
    delivered = spark.read.parquet(f"{odd}/grid_cells.parquet")
    assert passed.columns and set(passed.columns) == set(delivered.columns)
    assert rejected > 0
    assert passed.count() + rejected == delivered.count()
    assert passed.exceptAll(delivered.select(passed.columns)).count() == 0


def test_strict_completeness_fails_on_a_hole(spark, sf001, folder):
    whole = some_cells(spark, sf001).where("model_id = 1")
    hole = whole.select("depth_km", "lat", "lon").where("abs(lat) < 80").orderBy("depth_km", "lat", "lon").limit(1)
    whole.join(hole, ["depth_km", "lat", "lon"], "left_anti").write.parquet(str(folder / "grid_cells.parquet"))
    assert not cells.validate_grid_completeness(spark, str(folder)).first()["complete"]
    with pytest.raises(PySparkException):
        cells.validate_grid_completeness(spark, str(folder), strict=True).collect()


def test_lines_keep_their_numbers_across_splits(spark, tmp_path):
    texts = {f"{name}.txt": [f"{name} {i} {'x' * (i % 37)}" for i in range(n)] for name, n in (("a", 3000), ("b", 1), ("c", 700))}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        found = text_file_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        numbered = {(r["file_name"], r["line_no"]): r["line"] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert numbered == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}
