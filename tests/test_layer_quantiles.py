"""Approximate layer quantiles stay within 1% of n in rank of the exact ones and come from the data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from mantlegrid import FILL_VALUE, VARIABLES
from mantlegrid.plans.layers import approx_layer_quantiles

KEYS = ["model_id", "depth_km", "lat", "lon"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_ranks_within_tolerance(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    cells = pd.read_parquet(f"{root}/grid_cells.parquet")
    cells = cells[(cells.lat.abs() <= 90) & (cells.lon >= -180) & (cells.lon <= 360)].copy()
    for v in VARIABLES:
        cells.loc[cells[v] == FILL_VALUE, v] = np.nan
    cells = cells.sort_values(["loaded_at", "batch_id", *VARIABLES], na_position="first")
    cells = cells.drop_duplicates(KEYS, keep="last")
    long = cells.melt(id_vars=["model_id", "depth_km"], value_vars=list(VARIABLES), var_name="variable").dropna()
    groups = {k: np.sort(g.value.to_numpy()) for k, g in long.groupby(["model_id", "depth_km", "variable"])}
    got = approx_layer_quantiles(spark, root).toPandas()
    assert len(got) == len(groups)
    for row in got.itertuples():
        vals = groups[(row.model_id, row.depth_km, row.variable)]
        n = len(vals)
        assert row.n == n
        for q, est in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            exact_rank = max(math.ceil(q * n), 1)
            lo = np.searchsorted(vals, est, side="left") + 1
            hi = np.searchsorted(vals, est, side="right")
            assert hi >= lo, (row, q, est)  # the estimate is one of the values
            nearest = min(abs(r - exact_rank) for r in (lo, hi)) if not lo <= exact_rank <= hi else 0
            assert nearest <= 0.01 * n + 1e-9, (row, q, est, lo, hi, exact_rank)
