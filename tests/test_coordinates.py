"""Coordinate transforms: exact round trips and the haversine law on points built here.

Odd points: the poles, the seam at lon +-180, the origin and a point on the z axis.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mantlegrid.functions.coords import arc_angle_deg, cart_to_sph, haversine_distance, sph_to_cart

GEO = [(6371.0, 0.0, 0.0), (5000.0, 179.9, 45.0), (3480.0, -180.0, -30.0), (6000.0, 12.5, 89.0), (4000.0, -75.0, -89.5)]


def test_geographic_spherical_cartesian_round_trip(spark):
    df = spark.createDataFrame(GEO, "r double, lon double, lat double")
    pole = F.radians(F.lit(90.0) - F.col("lat"))
    az = F.radians("lon")
    cart = sph_to_cart(F.col("r"), az, pole)
    df = df.select("r", "lon", "lat", *[c.alias(k) for k, c in cart.items()])
    back = cart_to_sph(F.col("x"), F.col("y"), F.col("z"))
    out = df.select(
        "r", "lon", "lat",
        back["r"].alias("r2"),
        F.degrees(back["azimuth"]).alias("lon2"),
        (F.lit(90.0) - F.degrees(back["pole"])).alias("lat2"),
    ).collect()
    for row in out:
        assert row.r2 == pytest.approx(row.r, rel=1e-12)
        assert row.lat2 == pytest.approx(row.lat, abs=1e-9)
        # atan2 returns (-180, 180]: the seam point comes back as +180
        assert math.isclose((row.lon2 - row.lon) % 360.0, 0.0, abs_tol=1e-9) or math.isclose(
            (row.lon2 - row.lon) % 360.0, 360.0, abs_tol=1e-9
        )


def test_origin_and_z_axis(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (0.0, 0.0, 2.0), (0.0, 0.0, -3.0)], "x double, y double, z double")
    sph = cart_to_sph(F.col("x"), F.col("y"), F.col("z"))
    rows = df.select(*[c.alias(k) for k, c in sph.items()]).collect()
    assert rows[0].r == 0.0 and rows[0].pole is None
    assert rows[1].pole == 0.0 and rows[1].r == 2.0
    assert rows[2].pole == pytest.approx(math.pi)


def test_haversine_is_radius_times_arc_angle(spark):
    rng = np.random.default_rng(11)
    pairs = [
        (float(a), float(b), float(c), float(d))
        for a, b, c, d in zip(rng.uniform(-180, 180, 40), rng.uniform(-89, 89, 40), rng.uniform(-180, 180, 40), rng.uniform(-89, 89, 40))
    ]
    pairs += [(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 180.0, 0.0), (-179.0, 0.0, 179.0, 0.0)]
    df = spark.createDataFrame(pairs, "lon0 double, lat0 double, lon1 double, lat1 double")
    dist = haversine_distance(
        F.lit(6371.0),
        F.radians("lon0"), F.radians(F.lit(90.0) - F.col("lat0")),
        F.radians("lon1"), F.radians(F.lit(90.0) - F.col("lat1")),
    )
    angle = arc_angle_deg(F.col("lon0"), F.col("lat0"), F.col("lon1"), F.col("lat1"))
    for row in df.select(dist.alias("d"), angle.alias("a")).collect():
        assert row.d == pytest.approx(6371.0 * math.radians(row.a), rel=1e-7, abs=1e-6)
