"""Regional maps, travel times and nearest columns against brute force and laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mantlegrid.operators.directions import directions, nearest_columns


def unit(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def field(depth, lat, lon):
    """Linear between grid values, also over the date line."""
    return 4.0 + 0.0001 * depth + 0.01 * lat + 0.001 * abs((lon + 180) % 360 - 180)


def inside(lon0, lat0, lon1, lat1, res) -> set[tuple[int, int]]:
    """Every map point of the globe put to the test."""
    a, b, c, d = unit(np.array([lon0, lon1, lon1, lon0]), np.array([lat0, lat0, lat1, lat1]))
    volume = c @ np.cross(a, b)
    if abs(volume) <= 1e-9:
        return set()
    i = np.arange(-round(90 / res) if 90 % res == 0 else -int(90 // res), int(90 // res) + 1)
    j = np.arange(-int(180 // res), int(np.ceil(180 / res)))
    i, j = (x.ravel() for x in np.meshgrid(i, j, indexing="ij"))
    p = unit(j * res, i * res)
    keep = np.all([np.sign(volume) * (p @ np.cross(*side)) >= -1e-9 for side in ((a, b), (b, c), (c, d), (d, a))], axis=0)
    return set(zip(i[keep].tolist(), j[keep].tolist(), strict=True))


REGIONS = [
    (10.0, 20.0, 40.0, 50.0, 2.5),
    (170.0, -30.0, -160.0, 30.0, 2.0),  # over the date line
    (350.0, 10.0, 20.0, -5.0, 1.0),
    (-170.0, 60.0, 5.0, 80.0, 5.0),  # nearly half way round
    (0.0, 50.0, 90.0, 90.0, 10.0),  # with a pole as corner
    (0.0, -90.0, 60.0, -60.0, 7.0),  # the pole lies on the first side, which leaves no area
    (20.0, -60.0, 130.0, -90.0, 7.0),
    (5.0, 5.0, 5.0, 40.0, 1.0),  # no area
    (0.0, 10.0, 180.0, 20.0, 5.0),
    (-3.3, -88.0, 171.2, -70.0, 1.5),
    (10.0, 20.0, 40.0, 50.0, 0.0),
    (0.0, 0.0, 170.0, 60.0, 45.0),
]


@pytest.fixture(scope="module")
def even_world(spark, tmp_path_factory):
    """A made-up model with requests, points and pairs: even shear speed but for one hole, and vpv linear in every direction."""
    root = str(tmp_path_factory.mktemp("world"))
    lat, lon = np.arange(-87.5, 90, 5.0), np.arange(0, 360, 7.5)
    cells = [(1, 1, d, float(a), float(b), field(d, float(a), float(b)), None if (a, b) == (2.5, 90.0) else 4.5) for d in (50.0, 150.0, 500.0, 1200.0) for a in lat for b in lon]
    cells = spark.createDataFrame(cells, "model_id long, batch_id long, depth_km double, lat double, lon double, vpv double, vsv double")
    others = [F.lit(None).cast("double").alias(v) for v in ("vph", "vsh", "rho", "eta", "dvp_pct", "dvs_pct")]
    tables = {
        "grid_cells": cells.select("*", F.lit("2026-01-01").cast("timestamp").alias("loaded_at"), *others),
        "earth_models": spark.createDataFrame([(1, "km/s")], "model_id long, velocity_unit string"),
        "sections": spark.createDataFrame(
            [(k, 1, v, *map(float, r)) for k, (r, v) in enumerate(zip(REGIONS, ["vpv", "rho", "vpv", "none"] + ["vpv"] * 8, strict=True))],
            "section_id long, model_id long, variable string, lon0 double, lat0 double, lon1 double, lat1 double, res_deg double",
        ),
    }
    rng = np.random.default_rng(2)
    found = [(i, "geographic", True, float(rng.uniform(-400, 400)), float(rng.uniform(-90, 90)), None) for i in range(60)]
    found += [(60, " Cartesian", False, 0.0, 0.0, 9.0), (61, "cartesian", False, 0.0, 0.0, 0.0), (62, "cartesian", True, 1.0, 2.0, None)]
    found += [(63, "spherical", False, 5.0, 0.3, 0.0), (64, "polar", True, 1.0, 2.0, 3.0), (65, "geographic", True, 0.0, 10.0, 20.0)]
    found += [(66, "geographic", True, 1.0, 20.0, 0.0), (67, "geographic", True, 160.0, 0.0, None), (68, "spherical", True, 7.0, 180.0, 90.0)]
    tables["points"] = spark.createDataFrame(found, "point_id long, coord_system string, in_degrees boolean, c1 double, c2 double, c3 double")
    pairs = [(i, i, 59 - i) for i in range(60)] + [(60, 0, 60), (61, 0, 61), (62, 62, 0), (63, 60, 63), (64, 64, 1), (65, 65, 1), (66, 66, 67), (67, 0, 999), (68, 68, 67)]
    tables["point_pairs"] = spark.createDataFrame(pairs, "pair_id long, point_a long, point_b long")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("n", [3, 500])
def test_nearest_columns_equal_all_pairs(spark, even_world, tmp_path, n):
    places = directions(spark.read.parquet(f"{even_world}/points.parquet"))
    lat, lon = (x.ravel()[:n] for x in np.meshgrid([90, -90, 88, 40, 0, -60], np.arange(-180, 180, 4.0), indexing="ij"))
    lat, lon = lat[: n], np.where(np.abs(lat[: n]) == 90, lon[: n] / 1000, lon[: n])
    columns = spark.createDataFrame(list(zip(lat.astype(float).tolist(), lon.astype(float).tolist(), strict=True)), "lat double, lon double")
    found = {}
    for r in nearest_columns(places, columns, 4, str(tmp_path)).orderBy("point_id", "rank").collect():
        found.setdefault(r.point_id, []).append(r.distance_deg)
    assert len(found) == places.count()
    for r in places.collect():
        every = np.degrees(2 * np.arcsin(np.linalg.norm(unit(lon, lat) - np.array([r.x, r.y, r.z]), axis=1) / 2))
        assert found[r.point_id] == pytest.approx(np.sort(every)[:4], abs=1e-6)
