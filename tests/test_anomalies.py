"""Bodies against a flood fill, spectra and smoothed maps against laws and direct sums."""

from __future__ import annotations

import numpy as np
import pytest

from mantlegrid.operators import harmonics
from mantlegrid.operators.anomalies import anomalies
from mantlegrid.operators.bodies import label_bodies, united
from mantlegrid.plans import anomalies as plans

FIELD = "model_id long, depth_km double, lat double, lon double, variable string, pct double"


def flood(marks: np.ndarray) -> dict[tuple, tuple]:
    """First cell of the body of every marked cell; longitudes (last axis) close."""
    first = {}
    for start in zip(*np.nonzero(marks), strict=True):
        if start in first:
            continue
        todo = [start]
        first[start] = start
        while todo:
            r, i, j = todo.pop()
            for near in ((r + 1, i, j), (r - 1, i, j), (r, i + 1, j), (r, i - 1, j), (r, i, (j + 1) % marks.shape[2]), (r, i, (j - 1) % marks.shape[2])):
                inside = 0 <= near[0] < marks.shape[0] and 0 <= near[1] < marks.shape[1]
                if inside and near not in first and marks[near] == marks[start]:
                    first[near] = start
                    todo.append(near)
    return {tuple(map(int, k)): tuple(map(int, v)) for k, v in first.items()}


def snake(shape) -> np.ndarray:
    """One body that winds through every other latitude from one end of the grid to the other."""
    marks = np.zeros(shape, int)
    marks[0, ::2, 1:-1] = 1
    for k, lat in enumerate(range(1, shape[1] - 1, 2)):
        marks[0, lat, -2 if k % 2 else 1] = 1
    marks[1, 2, 0] = marks[1, 2, -1] = -1  # a slow body across the seam
    return marks


@pytest.mark.parametrize("kind", ["random", "snake"])
def test_bodies_equal_a_flood_fill(spark, tmp_path, kind):
    shape = (3, 70, 300) if kind == "snake" else (4, 40, 67)
    marks = snake(shape) if kind == "snake" else np.random.default_rng(3).choice([-1, 0, 1], shape, p=[0.3, 0.35, 0.35])
    r, i, j = np.indices(shape).reshape(3, -1)
    rows = spark.createDataFrame(
        list(zip(*(x.tolist() for x in (np.full(r.size, 7), -100.0 * r, 1.0 * i, 1.0 * j, marks.ravel())), strict=True)),
        "model_id long, depth_km double, lat double, lon double, mark int",
    )
    marked = rows.where("mark != 0").selectExpr("model_id", "depth_km", "lat", "lon", "'v' as variable", "cast(mark as string) as sign")
    found = label_bodies(marked, rows, str(tmp_path)).collect()
    bodies = {(c.r_idx, c.lat_idx, c.lon_idx): (c.first_r_idx, c.first_lat_idx, c.first_lon_idx) for c in found}
    assert bodies == flood(marks) and len(found) == len(bodies)
    if kind == "snake":
        assert len(set(bodies.values())) == 2


def test_links_are_followed_to_their_end():
    rng = np.random.default_rng(1)
    chain = rng.permutation(5000)
    first = united(5002, chain[:-1], chain[1:])
    assert (first[:5000] == 0).all() and first[5000:].tolist() == [5000, 5001]


def test_body_summary(spark, sf001):
    found = plans.anomaly_bodies(spark, sf001).toPandas()
    cells = anomalies(plans.stored_cells(spark, sf001, plans.ANOMALY_VARIABLES)).where("abs(pct) >= 1")
    assert found["n_cells"].sum() == cells.count()
    assert not found.duplicated(list(found.columns[:6])).any()
    assert (found["mean_pct"].abs() >= 1).all() and (found["mean_pct"] > 0).equals(found["sign"] == "fast")
    assert (found["depth_top_km"] <= found["depth_bottom_km"]).all()


def layer(spark, lat, lon, pct):
    rows = [(1, 100.0, float(a), float(b), "dvs_pct", float(p)) for a, b, p in zip(lat, lon, pct, strict=True)]
    return spark.createDataFrame(rows, FIELD)


def powers(spark, lat, lon, pct) -> np.ndarray:
    found = harmonics.power_by_degree(harmonics.coefficients(layer(spark, lat, lon, pct), 20), 20)
    return np.array([r.power for r in found.orderBy("degree").collect()])


def test_one_harmonic_in_gives_one_degree_out(spark):
    lat, lon = (x.ravel() for x in np.meshgrid(np.arange(-89.5, 90), np.arange(0, 360, 6.0), indexing="ij"))
    values = harmonics.harmonics(20, lat, lon)
    area = np.cos(np.radians(lat))
    assert np.allclose((values**2 * area[:, None]).sum(axis=0) / area.sum(), 1, atol=2e-3)
    for l, m in ((0, 0), (3, -2), (20, 7)):
        found = powers(spark, lat, lon, 2 * values[:, l * l + l + m])
        assert found[l] == pytest.approx(4, rel=5e-3) and np.delete(found, l).max() < 1e-3


def test_turned_and_doubled_anomalies(spark):
    rng = np.random.default_rng(5)
    lat, lon, pct = rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300), rng.normal(size=300)
    lat[:3] = 90, -90, 90
    plain = powers(spark, lat, lon, pct)
    area = np.where(np.abs(lat) == 90, 0, np.cos(np.radians(lat)))
    a = (harmonics.harmonics(20, lat, lon) * (area * pct)[:, None]).sum(axis=0) / area.sum()
    assert np.allclose(plain, [np.sum(a[l * l : (l + 1) ** 2] ** 2) for l in range(21)])
    assert np.allclose(powers(spark, lat, lon + 77.7, 2 * pct), 4 * plain)
    assert harmonics.coefficients(layer(spark, [90, -90], [0, 5], [1, 1]), 3).count() == 0


def test_smoothed_maps_turn_with_the_model(spark, sf001):
    found = plans.common_scale_models(spark, sf001)
    assert found.count() % (36 * 72) == 0 and found.count() > 0
    lat, lon = (x.ravel() for x in np.meshgrid(np.arange(-85, 90, 10.0), np.arange(-180, 180, 10.0), indexing="ij"))
    pct = harmonics.harmonics(8, lat, lon)[:, 40]

    def smoothed(turn):
        rows = harmonics.on_grid(harmonics.coefficients(layer(spark, lat, lon + turn, pct), 8), 8, [2.5], [2.5 + 5 * k for k in range(72)])
        return np.array([r.pct for r in rows.orderBy("lon").collect()])

    assert np.allclose(np.roll(smoothed(0), 3), smoothed(15), atol=1e-12)
