"""Exported text files against the cells that they were written from."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from mantlegrid import VARIABLES
from mantlegrid.operators.cells import current_cells
from mantlegrid.plans.exports import export_layer_files


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_files_read_back_exactly(spark, data_dir, source):
    root = f"{data_dir}/{source}"
    found = export_layer_files(spark, root).toPandas()
    cells = current_cells(spark.read.parquet(f"{root}/grid_cells.parquet")).toPandas()
    wanted = []
    for model, mine in cells.groupby("model_id"):
        if (mine["lon"] == -180).any():
            mine = mine[mine["lon"] != 180]
        mine = mine.assign(own=mine["lon"] < 180, lon=np.where(mine["lon"] >= 180, mine["lon"] - 360, mine["lon"]))
        mine = mine.sort_values("own").drop_duplicates(["depth_km", "lat", "lon"], keep="last")
        frame = pd.MultiIndex.from_product([sorted(mine[c].unique()) for c in ("depth_km", "lon", "lat")], names=["depth_km", "lon", "lat"]).to_frame(index=False)
        frame["line_no"] = frame.groupby("depth_km").cumcount() + 2
        wanted.append(frame.merge(mine, how="left").assign(model_id=model))
    keys = ["model_id", "depth_km", "line_no"]
    wanted = pd.concat(wanted)[found.columns].sort_values(keys, ignore_index=True)
    pd.testing.assert_frame_equal(found.sort_values(keys, ignore_index=True), wanted, check_dtype=False, check_exact=True)
    assert found[list(VARIABLES)].notna().any(axis=None)
