"""Per-layer jobs: plain and area-weighted means, perturbations, statistics, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mantlegrid import VARIABLES
from mantlegrid.operators import layers as layerops
from mantlegrid.operators.cells import filled_variables
from mantlegrid.operators.grid import drop_repeated_meridian
from mantlegrid.plans.cells import merged_cells

PERTURBED = ("vpv", "vph", "vsv", "vsh", "rho")
"""Variables whose percent perturbation from the layer mean is reported."""


def layer_mean(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of every filled variable per model depth layer, both seam meridians counted."""
    return layerops.layer_means(merged_cells(spark, root)).select(
        "model_id", "depth_km", "variable", "mean", "n"
    )


def weighted_layer_mean(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted (cos latitude) mean per model depth layer, the seam meridian counted once."""
    cells = drop_repeated_meridian(merged_cells(spark, root))
    return layerops.weighted_layer_means(cells).select("model_id", "depth_km", "variable", "mean", "n")


def layer_mean_perturbation(spark: SparkSession, root: str) -> DataFrame:
    """Percent perturbation of every speed and density value from its layer's plain mean."""
    return layerops.layer_mean_perturbations(merged_cells(spark, root), PERTURBED)


def layer_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Count, NULL count, min, max, mean and deviation per layer and filled variable."""
    cells = merged_cells(spark, root)
    return layerops.layer_statistics(cells, filled_variables(cells, VARIABLES))


def model_vertical_gradient(spark: SparkSession, root: str) -> DataFrame:
    """Radial gradient of every variable between neighbouring layers, for spotting discontinuities."""
    return layerops.vertical_gradients(merged_cells(spark, root))


def approx_layer_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per layer and variable."""
    return layerops.layer_quantiles(merged_cells(spark, root))
