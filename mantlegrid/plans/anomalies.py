"""Jobs over the anomalies of every model: bodies, spectra and maps at a common scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mantlegrid.operators import harmonics
from mantlegrid.operators.anomalies import ANOMALY_VARIABLES, anomalies
from mantlegrid.operators.bodies import label_bodies
from mantlegrid.operators.grid import drop_repeated_meridian
from mantlegrid.plans.cells import stored_cells
from mantlegrid.plans.grids import common_grid_axes
from mantlegrid.session import output_path
from mantlegrid.sources import snapshots

BODY_PCT = 1.0
"""Cells at least this many percent above (fast) or below (slow) belong to a body."""

SPECTRUM_DEGREE = 20

COMMON_DEGREE = 8
"""Degree up to which models are compared; finer structure is left out."""

COMMON_AXES = (12, 17)
"""Fewest latitudes and longitudes of a grid that can show this degree."""


def anomaly_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Connected fast and slow bodies, such as slabs and plumes, of every model.

    The body of every cell is written as table ``body_cells``, from which the
    summary is taken.
    """
    cells = stored_cells(spark, root, ANOMALY_VARIABLES)
    sign = F.when(F.col("pct") >= BODY_PCT, F.lit("fast")).when(F.col("pct") <= -BODY_PCT, F.lit("slow"))
    marked = anomalies(cells).withColumn("sign", sign).where(F.col("sign").isNotNull())
    found = label_bodies(marked, drop_repeated_meridian(cells), output_path(spark, "staging/bodies", root))
    found = snapshots.write_table(found.hint("rebalance", "model_id"), output_path(spark, "body_cells", root), partition_by=["model_id"])
    keys = ["model_id", "variable", "sign", "first_r_idx", "first_lat_idx", "first_lon_idx"]
    return found.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.min("depth_km").alias("depth_top_km"),
        F.max("depth_km").alias("depth_bottom_km"),
        F.avg("pct").alias("mean_pct"),
    )


def anomaly_power_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Strength of every model's anomalies by spherical-harmonic degree, per layer."""
    found = harmonics.coefficients(anomalies(stored_cells(spark, root, ANOMALY_VARIABLES)), SPECTRUM_DEGREE)
    return harmonics.power_by_degree(found, SPECTRUM_DEGREE)


def common_scale_models(spark: SparkSession, root: str) -> DataFrame:
    """Every layer's anomalies up to the same degree on the common grid, so that fine and coarse models compare.

    Written partitioned by model. Models too coarse for the degree are left out.
    """
    cells = stored_cells(spark, root, ANOMALY_VARIABLES)
    axes = drop_repeated_meridian(cells).groupBy("model_id").agg(F.countDistinct("lat").alias("n_lat"), F.countDistinct("lon").alias("n_lon"))
    fine = axes.where((F.col("n_lat") >= COMMON_AXES[0]) & (F.col("n_lon") >= COMMON_AXES[1])).select("model_id")
    found = harmonics.coefficients(anomalies(cells).join(fine, "model_id", "left_semi"), COMMON_DEGREE)
    maps = harmonics.on_grid(found, COMMON_DEGREE, *common_grid_axes())
    return snapshots.write_table(maps.hint("rebalance", "model_id"), output_path(spark, "common_scale_models", root), partition_by=["model_id"])
