"""Model comparison agrees with statistics computed directly from the regridded values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from mantlegrid.plans.grids import compare_models, regrid_model


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compare_models_from_regridded_values(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    grid = regrid_model(spark, root).where("variable = 'vsv' AND value IS NOT NULL").toPandas()
    units = pd.read_parquet(f"{root}/earth_models.parquet").set_index("model_id").velocity_unit
    grid["value"] = grid.value * grid.model_id.map(lambda m: 1000.0 if units[m].strip().lower() == "km/s" else 1.0)
    base = grid[grid.model_id == 1][["depth_km", "lat", "lon", "value"]].rename(columns={"value": "v1"})
    pairs = grid[grid.model_id != 1].merge(base, on=["depth_km", "lat", "lon"])
    got = compare_models(spark, root).toPandas().set_index(["model_id", "depth_km"]).sort_index()
    groups = pairs.groupby(["model_id", "depth_km"])
    assert len(got) == groups.ngroups
    for key, g in groups:
        row = got.loc[key]
        d = g.value - g.v1
        assert row.n == len(g)
        assert row.mean_diff == pytest.approx(d.mean(), rel=1e-9, abs=1e-9)
        assert row.rms_diff == pytest.approx(np.sqrt((d * d).mean()), rel=1e-9, abs=1e-9)
        if len(g) < 2 or g.value.std(ddof=0) == 0 or g.v1.std(ddof=0) == 0:
            assert pd.isna(row["corr"])
        else:
            assert row["corr"] == pytest.approx(np.corrcoef(g.value, g.v1)[0, 1], rel=1e-6, abs=1e-9)
