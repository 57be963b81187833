"""Coordinate transforms as native column expressions.

Spherical coordinates are (radius, azimuth, pole angle from +z); azimuth is
measured in the x-y plane from +x. Geographic coordinates are (radius,
longitude, latitude) in degrees, with pole = 90 degrees - latitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from mantlegrid.functions.values import as_col

COORDINATE_SYSTEMS = ("cartesian", "spherical", "geographic")
"""Names the transforms accept."""


def normalized_system(name: Column | str) -> Column:
    """Trimmed, lower-cased system name if it is an accepted one, else NULL."""
    n = F.lower(F.trim(as_col(name)))
    return F.when(n.isin(*COORDINATE_SYSTEMS), n)


def angle_in_radians(angle: Column | str, in_degrees: Column | str) -> Column:
    angle = as_col(angle)
    return F.when(as_col(in_degrees), F.radians(angle)).otherwise(angle)


def angle_out(angle_rad: Column, in_degrees: Column | str) -> Column:
    return F.when(as_col(in_degrees), F.degrees(angle_rad)).otherwise(angle_rad)


def cart_to_sph(x: Column, y: Column, z: Column) -> dict[str, Column]:
    """(r, azimuth, pole) in radians; pole is NULL at the origin."""
    r = F.sqrt(x * x + y * y + z * z)
    azimuth = F.atan2(y, x)
    pole = F.when(r != 0, F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), z / r))))
    return {"r": r, "azimuth": azimuth, "pole": pole}


def sph_to_cart(r: Column, azimuth_rad: Column, pole_rad: Column) -> dict[str, Column]:
    return {
        "x": r * F.cos(azimuth_rad) * F.sin(pole_rad),
        "y": r * F.sin(azimuth_rad) * F.sin(pole_rad),
        "z": r * F.cos(pole_rad),
    }


def cart_to_polar(x: Column, y: Column) -> dict[str, Column]:
    """(rho, phi) with phi in (-pi, pi] radians; atan2(0, 0) = 0."""
    return {"rho": F.sqrt(x * x + y * y), "phi": F.atan2(y, x)}


def unit_vector(lon_deg: Column, lat_deg: Column) -> tuple[Column, Column, Column]:
    lon, lat = F.radians(lon_deg), F.radians(lat_deg)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def clamp(c: Column, lo: float, hi: float) -> Column:
    """``c`` limited to [lo, hi]; NULL and NaN stay as they are."""
    return F.when(c < lo, F.lit(lo)).when((c > hi) & ~F.isnan(c), F.lit(hi)).otherwise(c)


def arc_angle_deg(lon0: Column, lat0: Column, lon1: Column, lat1: Column) -> Column:
    """Angle in degrees between two geographic directions (shorter arc)."""
    x0, y0, z0 = unit_vector(lon0, lat0)
    x1, y1, z1 = unit_vector(lon1, lat1)
    return F.degrees(F.acos(clamp(x0 * x1 + y0 * y1 + z0 * z1, -1.0, 1.0)))


def haversine_distance(
    radius: Column, az1: Column, pole1: Column, az2: Column, pole2: Column
) -> Column:
    """2R asin(sqrt(hav)) in the pole-angle form; the root's argument is clamped to [0, 1]."""
    hav = (F.lit(1.0) - F.cos(pole2 - pole1)) / 2 + F.sin(pole1) * F.sin(pole2) * (
        (F.lit(1.0) - F.cos(az2 - az1)) / 2
    )
    return F.lit(2.0) * radius * F.asin(F.sqrt(clamp(hav, 0.0, 1.0)))


HALF_PI = math.pi / 2
