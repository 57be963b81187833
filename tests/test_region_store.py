"""Regional reads against a plain filter, and how few files they open."""

from __future__ import annotations

import numpy as np
import pytest

from mantlegrid import VARIABLES
from mantlegrid.operators.cells import current_cells
from mantlegrid.plans.regional import regional_read_store
from mantlegrid.session import output_path


@pytest.mark.parametrize(("source", "cells_per_file"), [("sf0.01", 50), ("odd", 100_000)])
def test_regions_equal_a_plain_filter(spark, data_dir, source, cells_per_file):
    root = f"{data_dir}/{source}"
    found = {r.section_id: r for r in regional_read_store(spark, root, cells_per_file).collect()}
    cells = current_cells(spark.read.parquet(f"{root}/grid_cells.parquet")).toPandas()
    requests = spark.read.parquet(f"{root}/sections.parquet").toPandas()
    requests = requests[requests["variable"].isin(VARIABLES)]
    assert set(found) == set(requests["section_id"])
    for q in requests.itertuples():
        mine = cells[cells["model_id"] == q.model_id]
        turn = (q.lon1 - q.lon0) % 360
        west, width = (q.lon0, turn) if turn <= 180 else (q.lon1, 360 - turn)
        r = 6371 - mine["depth_km"]
        inside = mine["lat"].between(min(q.lat0, q.lat1) - 1e-6, max(q.lat0, q.lat1) + 1e-6) & r.between(q.r_bottom_km - 1e-6, q.r_top_km + 1e-6)
        values = mine[inside & ((mine["lon"] - west + 1e-6) % 360 <= width + 2e-6)][q.variable]
        row = found[q.section_id]
        assert (row.n_cells, row.n_values) == (len(values), values.count())
        assert row.mean == (pytest.approx(values.mean()) if values.count() else None)
    index = spark.read.parquet(output_path(spark, "region_store/index", root))
    assert index.agg({"n_cells": "max"}).first()[0] <= cells_per_file
    large = [r.files_read / r.files_total for r in found.values() if r.files_total >= 64]
    if cells_per_file == 50:
        assert large and np.mean(large) <= 0.2
