"""Tables derived from sections, regridded models and ingested grids."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from mantlegrid.plans import grids


def test_votes_count_every_model_once(spark):
    nan = None
    values = [
        # model 1 has speeds with mean 100, so its dvs_pct does not count
        (1, 100.0, 0.0, 0.0, 102.0, -9.0),
        (1, 100.0, 0.0, 5.0, 98.0, 9.0),
        (1, 100.0, 0.0, 9.0, nan, 9.0),
        # model 2 has perturbations only
        (2, 100.0, 0.0, 0.0, nan, 1.0),
        (2, 100.0, 0.0, 5.0, nan, -3.0),
    ]
    frame = spark.createDataFrame(values, "model_id long, depth_km double, lat double, lon double, vsv double, dvs_pct double")
    found = {r["lon"]: tuple(r)[3:] for r in grids.count_votes(frame).collect()}
    assert found == {0.0: (2, 1, 0, pytest.approx(1.5)), 5.0: (2, 0, 2, pytest.approx(-2.5))}


def test_votes_of_regridded_models(spark, sf001):
    rows = grids.anomaly_vote_map(spark, sf001).toPandas()
    assert len(rows) and not rows.duplicated(["depth_km", "lat", "lon"]).any()
    assert (rows["n_fast"] + rows["n_slow"] <= rows["n_models"]).all()
