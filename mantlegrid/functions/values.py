"""Column expressions for cell values: missing-value rules, units, averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mantlegrid import EARTH_RADIUS_M, FILL_VALUE


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_missing(c: Column | str) -> Column:
    """NaN and the fill value become NULL, so averages skip them."""
    c = as_col(c)
    return F.when(F.isnan(c) | (c == F.lit(FILL_VALUE)), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    c = as_col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def radius_from_depth(depth_km: Column | str) -> Column:
    """Radius in metres of a depth in km below the reference sphere."""
    return F.lit(EARTH_RADIUS_M) - F.lit(1000.0) * as_col(depth_km)


def depth_from_radius(r_m: Column | str) -> Column:
    """Depth in km of a radius in metres."""
    return (F.lit(EARTH_RADIUS_M) - as_col(r_m)) / F.lit(1000.0)


def wrap_lon(lon: Column | str) -> Column:
    """Longitude mapped into [-180, 180) with a non-negative modulus."""
    return F.pmod(as_col(lon) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def to_positive_lon(lon: Column | str) -> Column:
    """Bipolar to positive convention: negative longitudes gain 360."""
    lon = as_col(lon)
    return F.when(lon < 0, lon + F.lit(360.0)).otherwise(lon)


def to_bipolar_lon(lon: Column | str) -> Column:
    """Positive to bipolar convention: longitudes above 180 lose 360 (180 stays)."""
    lon = as_col(lon)
    return F.when(lon > 180, lon - F.lit(360.0)).otherwise(lon)


def harmonic_mean(a: Column | str, b: Column | str) -> Column:
    """2ab/(a+b): 0 when either input is 0, NULL when either is NULL."""
    a, b = as_col(a), as_col(b)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when((a == 0) | (b == 0), F.lit(0.0))
        .otherwise(F.try_divide(F.lit(2.0) * a * b, a + b))
    )


def voigt_shear(vsv: Column | str, vsh: Column | str) -> Column:
    """Voigt-type isotropic S speed sqrt(2/3 vsv^2 + 1/3 vsh^2)."""
    vsv, vsh = as_col(vsv), as_col(vsh)
    return F.sqrt(F.lit(2.0 / 3.0) * vsv * vsv + F.lit(1.0 / 3.0) * vsh * vsh)


def pct_difference(value: Column | str, ref: Column | str) -> Column:
    """100*(value-ref)/ref, NULL when ref is 0 or anything is NULL."""
    value, ref = as_col(value), as_col(ref)
    return F.when(ref == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.lit(100.0) * (value - ref), ref)
    )


def velocity_factor(unit: Column | str) -> Column:
    """Factor that turns speeds in the given unit into metres per second."""
    unit = F.lower(F.trim(as_col(unit)))
    return F.when(unit == "km/s", F.lit(1000.0)).otherwise(F.lit(1.0))
