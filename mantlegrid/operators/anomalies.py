"""Percent anomalies of gridded models, the common ground of maps, bodies and spectra."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.functions.values import pct_difference
from mantlegrid.operators.grid import drop_repeated_meridian
from mantlegrid.operators.layers import layer_means

SPEEDS = ("vpv", "vsv")
PERTURBATIONS = ("dvp_pct", "dvs_pct")
ANOMALY_VARIABLES = SPEEDS + PERTURBATIONS
"""Speeds count by their difference from the layer's mean, perturbations as delivered."""

PLACE = ["model_id", "depth_km", "lat", "lon"]


def anomalies(cells: DataFrame, variables=ANOMALY_VARIABLES) -> DataFrame:
    """(model_id, depth_km, lat, lon, variable, pct) of every merged cell that has an anomaly.

    Layer means count both seam meridians, of which the anomalies keep one.
    The means are a small table joined back, so no layer is gathered in a task.
    """
    means = layer_means(cells, SPEEDS).select("model_id", "depth_km", "variable", "mean")
    long = drop_repeated_meridian(cells.select(*PLACE, *variables)).unpivot(PLACE, list(variables), "variable", "value")
    known = long.where(F.col("value").isNotNull()).join(means, ["model_id", "depth_km", "variable"], "left")
    pct = F.when(F.col("variable").isin(*SPEEDS), pct_difference("value", "mean")).otherwise(F.col("value"))
    return known.select(*PLACE, "variable", pct.alias("pct")).where(F.col("pct").isNotNull())
