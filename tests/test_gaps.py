"""Filled gaps against a search among all values of the layer."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from mantlegrid import VARIABLES
from mantlegrid.operators.gaps import fill_gaps
from mantlegrid.plans.grids import fill_model_gaps
from mantlegrid.session import output_path


def unit(frame: pd.DataFrame) -> np.ndarray:
    lon, lat = np.radians(frame["lon"].to_numpy()), np.radians(frame["lat"].to_numpy())
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def expected(dense: pd.DataFrame) -> dict[tuple, tuple]:
    """All gaps of a grid, each held against every value of its layer."""
    out = {}
    for (model, depth), layer in dense.groupby(["model_id", "depth_km"]):
        for v in VARIABLES:
            known, missing = layer[layer[v].notna()], layer[layer[v].isna()]
            for (_, gap), place in zip(missing.iterrows() if len(known) else (), unit(missing), strict=False):
                angle = np.degrees(2 * np.arcsin(np.minimum(np.linalg.norm(unit(known) - place, axis=1) / 2, 1)))
                near = angle <= angle.min() + 0.001
                out[model, depth, gap["lat"], gap["lon"], v] = (known[v][near].mean(), near.sum(), angle.min())
    return out


def assert_filled(rows, wanted):
    found = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(rows) == len(found) and found.keys() == wanted.keys()
    for gap, (value, used, distance) in wanted.items():
        assert found[gap] == (pytest.approx(value), used, pytest.approx(distance, abs=1e-4)), gap


def test_gaps_far_and_near(spark, tmp_path):
    """A made-up grid with single holes, a large one, holes at a pole and the date line, and a layer with one value."""
    lat, lon = np.arange(-90, 91, 15.0), np.arange(-180, 180, 20.0)
    rng = np.random.default_rng(7)
    rows = pd.DataFrame([(1, d, a, b) for d in (10.0, 20.0, 30.0) for a in lat for b in lon], columns=["model_id", "depth_km", "lat", "lon"])
    rows = rows.assign(**{v: np.nan for v in VARIABLES})
    rows["vsv"] = rng.normal(size=len(rows))
    rows["rho"] = np.where(rng.random(len(rows)) < 0.1, np.nan, 5.0 + rng.random(len(rows)))
    rows.loc[(rows.depth_km == 10) & (rows.lat > 20) & (rows.lon.abs() > 60), "vsv"] = np.nan
    rows.loc[(rows.depth_km == 20) & ((rows.lat != 0) | (rows.lon != 40)), "vsv"] = np.nan
    rows.loc[rows.depth_km == 30, "vsv"] = np.nan
    schema = "model_id long, depth_km double, lat double, lon double, " + ", ".join(f"{v} double" for v in VARIABLES)
    values = [tuple(None if x != x else x for x in r) for r in rows.itertuples(index=False)]
    dense = spark.createDataFrame(values, schema)
    dense.write.parquet(str(tmp_path / "dense"))
    assert_filled(fill_gaps(spark.read.parquet(str(tmp_path / "dense")), str(tmp_path)).collect(), expected(rows))
    assert fill_gaps(dense.fillna(1.0), str(tmp_path)).collect() == []


def test_complete_grid_of_the_delivered_models(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = fill_model_gaps(spark, root).collect()
    complete = spark.read.parquet(output_path(spark, "complete_grid", root)).toPandas()
    gaps = {tuple(r)[:5]: r.value for r in found}
    dense = complete.copy()
    at = dense.set_index(["model_id", "depth_km", "lat", "lon"])
    for (*cell, v), value in gaps.items():
        assert at.at[tuple(cell), v] == value
        at.at[tuple(cell), v] = np.nan
    assert_filled(found, expected(at.reset_index()))
    filled = complete.groupby(["model_id", "depth_km"])[list(VARIABLES)].agg(lambda x: x.notna().mean())
    assert filled.isin([0.0, 1.0]).all(axis=None)
