"""Coordinate transforms and great-circle distances over the point tables.

Every transform is a projection of native column expressions over the
whole point table; the distance job joins each pair with its two points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mantlegrid.functions import coords as geo
from mantlegrid.sources.tables import point_pairs, points


def _of_system(df: DataFrame, name: str) -> DataFrame:
    """Points whose trimmed, lower-cased system name is ``name``."""
    return df.where(F.lower(F.trim("coord_system")) == name)


def cart_to_sph(spark: SparkSession, root: str) -> DataFrame:
    """Spherical coordinates of every three-component Cartesian point."""
    pts = _of_system(points(spark, root), "cartesian").where(F.col("c3").isNotNull())
    s = geo.cart_to_sph(F.col("c1"), F.col("c2"), F.col("c3"))
    return pts.select(
        "point_id",
        s["r"].alias("r"),
        geo.angle_out(s["azimuth"], "in_degrees").alias("azimuth"),
        geo.angle_out(s["pole"], "in_degrees").alias("pole"),
    )


def sph_to_cart(spark: SparkSession, root: str) -> DataFrame:
    """Cartesian coordinates of every three-component spherical point."""
    pts = _of_system(points(spark, root), "spherical").where(F.col("c3").isNotNull())
    c = geo.sph_to_cart(
        F.col("c1"), geo.angle_in_radians("c2", "in_degrees"), geo.angle_in_radians("c3", "in_degrees")
    )
    return pts.select("point_id", c["x"].alias("x"), c["y"].alias("y"), c["z"].alias("z"))


def _components() -> tuple[F.Column, F.Column, F.Column]:
    """(r, first angle, second angle) for points with two or three components."""
    has3 = F.col("c3").isNotNull()
    r = F.when(has3, F.col("c1"))
    a = F.when(has3, F.col("c2")).otherwise(F.col("c1"))
    b = F.when(has3, F.col("c3")).otherwise(F.col("c2"))
    return r, a, b


def geo_to_sph(spark: SparkSession, root: str) -> DataFrame:
    """Spherical coordinates (radians) of every geographic point; pole = 90 degrees - latitude."""
    pts = _of_system(points(spark, root), "geographic")
    r, lon, lat = _components()
    lon_rad = geo.angle_in_radians(lon, "in_degrees")
    lat_rad = geo.angle_in_radians(lat, "in_degrees")
    return pts.select(
        "point_id", r.alias("r"), lon_rad.alias("azimuth"), (F.lit(geo.HALF_PI) - lat_rad).alias("pole")
    )


def sph_to_geo(spark: SparkSession, root: str) -> DataFrame:
    """Geographic coordinates in degrees of every spherical point."""
    pts = _of_system(points(spark, root), "spherical")
    r, az, pole = _components()
    az_deg = F.when(F.col("in_degrees"), az).otherwise(F.degrees(az))
    pole_deg = F.when(F.col("in_degrees"), pole).otherwise(F.degrees(pole))
    return pts.select("point_id", r.alias("r"), az_deg.alias("lon"), (F.lit(90.0) - pole_deg).alias("lat"))


def cart_to_polar(spark: SparkSession, root: str) -> DataFrame:
    """Plane polar coordinates of every two-component Cartesian point."""
    pts = _of_system(points(spark, root), "cartesian").where(F.col("c3").isNull())
    p = geo.cart_to_polar(F.col("c1"), F.col("c2"))
    return pts.select("point_id", p["rho"].alias("rho"), geo.angle_out(p["phi"], "in_degrees").alias("phi"))


def validate_coordinate_system(spark: SparkSession, root: str) -> DataFrame:
    """Points whose coordinate-system name is not accepted as stored, with its normalized form."""
    pts = points(spark, root).where(~F.col("coord_system").isin(*geo.COORDINATE_SYSTEMS))
    return pts.select("point_id", "coord_system", geo.normalized_system("coord_system").alias("normalized"))


def great_circle_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance of every pair on the first point's sphere unless a radius is given.

    Points become (r, azimuth, pole) in radians once; each pair then joins
    its two points on point_id. A handful of busy points start many pairs,
    so the point side is the one that is broadcast when its size allows,
    and otherwise adaptive skew handling splits the hot keys.
    """
    pts = points(spark, root).where(F.col("c3").isNotNull())
    system = F.lower(F.trim("coord_system"))
    s = geo.cart_to_sph(F.col("c1"), F.col("c2"), F.col("c3"))
    is_cart = system == "cartesian"
    sph = pts.select(
        "point_id",
        system.alias("system"),
        F.when(is_cart, s["r"]).otherwise(F.col("c1")).alias("r"),
        F.when(is_cart, s["azimuth"]).otherwise(geo.angle_in_radians("c2", "in_degrees")).alias("az"),
        F.when(is_cart, s["pole"]).otherwise(geo.angle_in_radians("c3", "in_degrees")).alias("pole"),
    )
    a = sph.select(*[F.col(c).alias(f"a_{c}") for c in sph.columns])
    b = sph.select(*[F.col(c).alias(f"b_{c}") for c in sph.columns])
    pairs = point_pairs(spark, root)
    joined = pairs.join(a, pairs.point_a == a.a_point_id, "left").join(b, pairs.point_b == b.b_point_id, "left")
    wanted = F.col("coordinate_system")
    valid = (
        wanted.isin("spherical", "cartesian")
        & F.col("a_point_id").isNotNull()
        & F.col("b_point_id").isNotNull()
        & (F.col("a_system") == wanted)
        & (F.col("b_system") == wanted)
    )
    valid = F.coalesce(valid, F.lit(False))
    radius = F.when(
        F.col("sphere_radius").isNull() | (F.col("sphere_radius") == 0), F.col("a_r")
    ).otherwise(F.col("sphere_radius"))
    dist = geo.haversine_distance(radius, F.col("a_az"), F.col("a_pole"), F.col("b_az"), F.col("b_pole"))
    return joined.select("pair_id", valid.alias("valid"), F.when(valid, dist).alias("distance"))
