"""Spherical-harmonic coefficients of layers.

A harmonic is a function of latitude times a sine or cosine of the longitude.
So the cells of a layer are first summed along each latitude, one plain
aggregate per sine and cosine, and only these short rows meet the Legendre
functions. A layer of any size reaches a task as one row per latitude.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAYER = ["model_id", "depth_km", "variable"]


def legendre(degree: int, lat_deg: np.ndarray) -> np.ndarray:
    """Latitude part of the harmonics, as (latitude, l, m), scaled so that each harmonic has a mean square of 1."""
    x, y = np.sin(np.radians(lat_deg)), np.cos(np.radians(lat_deg))
    p = np.zeros((len(x), degree + 1, degree + 1))
    p[:, 0, 0] = 1
    for m in range(1, degree + 1):
        p[:, m, m] = np.sqrt(3.0 if m == 1 else (2 * m + 1) / (2 * m)) * y * p[:, m - 1, m - 1]
    for m in range(degree + 1):
        for l in range(m + 1, degree + 1):
            scale = (2 * l + 1) / ((l - m) * (l + m))
            p[:, l, m] = np.sqrt(scale * (2 * l - 1)) * x * p[:, l - 1, m]
            if l > m + 1:
                p[:, l, m] -= np.sqrt(scale * (l + m - 1) * (l - m - 1) / (2 * l - 3)) * p[:, l - 2, m]
    return p


def harmonics(degree: int, lat_deg: np.ndarray, lon_deg: np.ndarray) -> np.ndarray:
    """Values (point, l^2 + l + m) of all harmonics up to ``degree``; sines have negative m."""
    p, lon = legendre(degree, lat_deg), np.radians(lon_deg)
    out = np.empty((len(lon), (degree + 1) ** 2))
    for l in range(degree + 1):
        for m in range(l + 1):
            out[:, l * l + l + m] = p[:, l, m] * np.cos(m * lon)
            if m:
                out[:, l * l + l - m] = p[:, l, m] * np.sin(m * lon)
    return out


def coefficients(anomalies: DataFrame, degree: int) -> DataFrame:
    """(model_id, depth_km, variable, n, a): area-weighted means of pct times each harmonic, a[l^2 + l + m].

    ``anomalies``: (model_id, depth_km, lat, lon, variable, pct) with values
    only. Cells at the poles weigh 0; layers with no others give no row.
    """
    lon = F.radians("lon")
    waves = [F.sum(F.col("pct") * F.cos(m * lon)).alias(f"c{m}") for m in range(degree + 1)]
    waves += [F.sum(F.col("pct") * F.sin(m * lon)).alias(f"s{m}") for m in range(1, degree + 1)]
    rows = anomalies.groupBy(*LAYER, "lat").agg(F.count("pct").alias("n"), *waves)

    def solve(layer: pa.Table) -> pa.Table:
        lat, n = layer["lat"].to_numpy(), layer["n"].to_numpy()
        area = np.where(np.abs(lat) == 90, 0.0, np.cos(np.radians(lat)))
        total = float(area @ n)
        p = legendre(degree, lat) * area[:, None, None]
        a = np.zeros((degree + 1) ** 2)
        for m in range(degree + 1):
            l = np.arange(m, degree + 1)
            a[l * l + l + m] = layer[f"c{m}"].to_numpy() @ p[:, m:, m]
            if m:
                a[l * l + l - m] = layer[f"s{m}"].to_numpy() @ p[:, m:, m]
        kept = 1 if total > 0 else 0
        found = {k: pa.repeat(layer[k][0], kept) for k in LAYER}
        values = [a / total] if kept else []
        return pa.table(found | {"n": pa.array([int(n.sum())] * kept, pa.int64()), "a": pa.array(values, pa.list_(pa.float64()))})

    return rows.groupBy(*LAYER).applyInArrow(solve, "model_id long, depth_km double, variable string, n long, a array<double>")


def power_by_degree(found: DataFrame, degree: int) -> DataFrame:
    """(model_id, depth_km, variable, degree, power, n): squares of ``coefficients`` summed over each degree."""
    powers = [F.aggregate(F.slice("a", l * l + 1, 2 * l + 1), F.lit(0.0), lambda s, x: s + x * x) for l in range(degree + 1)]
    return found.select(*LAYER, F.posexplode(F.array(*powers)).alias("degree", "power"), "n").select(*LAYER, "degree", "power", "n")


def on_grid(found: DataFrame, degree: int, lats: list[float], lons: list[float]) -> DataFrame:
    """(model_id, depth_km, lat, lon, variable, pct): the field of the coefficients at every lat x lon."""
    lat, lon = (x.ravel() for x in np.meshgrid(lats, lons, indexing="ij"))

    def evaluate(batches):
        values = harmonics(degree, lat, lon).T
        for batch in batches:
            for i in range(batch.num_rows):
                keys = {k: pa.repeat(batch[k][i], len(lat)) for k in LAYER}
                pct = np.array(batch["a"][i].as_py()) @ values
                yield pa.RecordBatch.from_pydict(keys | {"lat": pa.array(lat), "lon": pa.array(lon), "pct": pa.array(pct)})

    rows = found.select(*LAYER, "a").mapInArrow(evaluate, "model_id long, depth_km double, variable string, lat double, lon double, pct double")
    return rows.select("model_id", "depth_km", "lat", "lon", "variable", "pct")
