"""Interpolation operators against numpy brute force on small grids built here.

Each grid has odd rows: a missing cell, a NULL value, axes given out of
order, and targets beyond every end of every axis (extrapolation).
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import types as T

from mantlegrid import EARTH_RADIUS_M, VARIABLES
from mantlegrid.operators.interp import spline_weights
from mantlegrid.plans.grids import depth_slice_map

DEPTHS = [1200.0, 50.0, 600.0, 200.0]
LATS = [-60.0, -20.0, 10.0, 45.0, 80.0]
LONS = [-180.0, -120.0, -30.0, 0.0, 90.0, 150.0]

CELL_SCHEMA = T.StructType(
    [T.StructField("model_id", T.LongType()), T.StructField("depth_km", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in ("lat", "lon")]
    + [T.StructField(v, T.DoubleType()) for v in VARIABLES]
)


def linear(r, lat, lon):
    return 2.0e-4 * r - 0.7 * lat + 0.05 * lon + 3.0


def make_cells(spark, holes=()):
    """Model 7: vsv linear in (r, lat, lon); model 8: vsv random with holes and a NULL."""
    rng = np.random.default_rng(5)
    rows = []
    for d in DEPTHS:
        r = EARTH_RADIUS_M - 1000.0 * d
        for la in LATS:
            for lo in LONS:
                base = dict.fromkeys(VARIABLES)
                lin = dict(base, vsv=linear(r, la, lo))
                rows.append((7, d, la, lo, *[lin[v] for v in VARIABLES]))
                if (d, la, lo) in holes:
                    continue
                val = float(rng.normal(4.5, 0.3))
                if (d, la, lo) == (600.0, 10.0, 90.0):
                    val = None
                rnd = dict(base, vsv=val)
                rows.append((8, d, la, lo, *[rnd[v] for v in VARIABLES]))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def brute_trilinear(table, r_axis, lat_axis, lon_axis, r, lat, lon):
    """8-corner trilinear value from table[(r, lat, lon)] (NaN for absent or NULL)."""
    def bracket(axis, x):
        axis = np.asarray(axis)
        j = int(np.clip(np.searchsorted(axis, x, side="right") - 1, 0, len(axis) - 2))
        return j, (x - axis[j]) / (axis[j + 1] - axis[j])

    jr, tr = bracket(r_axis, r)
    ja, ta = bracket(lat_axis, lat)
    jo, to = bracket(lon_axis, lon)
    total = 0.0
    for dr, wr in ((0, 1 - tr), (1, tr)):
        for da, wa in ((0, 1 - ta), (1, ta)):
            for do, wo in ((0, 1 - to), (1, to)):
                v = table.get((r_axis[jr + dr], lat_axis[ja + da], lon_axis[jo + do]))
                if v is None or math.isnan(v):
                    return None
                total += wr * wa * wo * v
    return total


def grid_table(model_id, cells_pdf):
    sub = cells_pdf[cells_pdf.model_id == model_id]
    return {
        (EARTH_RADIUS_M - 1000.0 * d, la, lo): (np.nan if v is None or v != v else v)
        for d, la, lo, v in zip(sub.depth_km, sub.lat, sub.lon, sub.vsv)
    }


def axes_of():
    r_axis = sorted(EARTH_RADIUS_M - 1000.0 * d for d in DEPTHS)
    return r_axis, sorted(LATS), sorted(LONS)


def slerp_points(lon0, lat0, lon1, lat1, res):
    def unit(lon, lat):
        lo, la = math.radians(lon), math.radians(lat)
        return np.array([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)])

    c0, c1 = unit(lon0, lat0), unit(lon1, lat1)
    angle = math.degrees(math.acos(max(-1.0, min(1.0, float(c0 @ c1)))))
    n = math.ceil(angle / res)
    w = math.radians(angle)
    pts = []
    for i in range(n):
        s = 0.0 if n == 1 else i / (n - 1)
        p = (math.sin((1 - s) * w) * c0 + math.sin(s * w) * c1) / math.sin(w)
        pts.append((math.degrees(math.atan2(p[1], p[0])), math.degrees(math.asin(max(-1.0, min(1.0, p[2]))))))
    lons = np.unwrap(np.radians([p[0] for p in pts]))
    return [(math.degrees(lo), la) for lo, (_, la) in zip(lons, pts)], angle


REQUEST_SCHEMA = (
    "section_id long, model_id long, variable string, lon0 double, lat0 double, lon1 double, "
    "lat1 double, res_deg double, r_top_km double, r_bottom_km double, n_radii int"
)


def cubic(z):
    return 0.3 * z**3 - 1.2 * z**2 + 0.5 * z - 2.0


def quad(z):
    return z * z - z


@pytest.mark.parametrize("xt", [-0.5, 0.3, 2.0, 7.5])
def test_spline_weights_reproduce_cubics_and_sum_to_one(xt):
    x = np.array([0.0, 0.7, 1.5, 2.2, 3.0, 4.1])
    w = spline_weights(x, xt)
    assert w.sum() == pytest.approx(1.0, abs=1e-12)
    assert w @ cubic(x) == pytest.approx(cubic(xt), rel=1e-10, abs=1e-10)


def test_spline_weights_with_few_knots_are_polynomial():
    assert spline_weights(np.array([1.0, 3.0]), 4.0) @ np.array([2.0, 6.0]) == pytest.approx(8.0)
    x = np.array([0.0, 1.0, 3.0])
    assert spline_weights(x, 5.0) @ quad(x) == pytest.approx(quad(5.0))


def test_slices_shuffle_no_interpolated_values(spark, tmp_path):
    """Columns of cells are brought together once; what they give at the map's depths stays where it is."""
    places = "1L model_id, 1L batch_id, timestamp_ntz'2020-01-01' loaded_at, id % 3 * 300D depth_km, id div 3 % 2 * 10D lat, id div 6 * 20D lon"
    cells = spark.range(11).selectExpr(*places.split(", "), *[f"if(id = 4, null, id * 1D) {v}" for v in VARIABLES])
    cells.write.parquet(str(tmp_path / "grid_cells.parquet"))
    maps = depth_slice_map(spark, str(tmp_path))
    found = {(r.lat, r.lon): r.value for r in maps.where("variable = 'rho' and depth_km = 400").collect()}
    assert found == {(0.0, 0.0): pytest.approx(4 / 3), (10.0, 0.0): None, (0.0, 20.0): pytest.approx(22 / 3), (10.0, 20.0): None}
    plan = maps._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("lon#" in line for line in shuffles) and not any("target_depth_km#" in line for line in shuffles)
