"""Jobs over the shear-speed profile beneath every map column of every model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mantlegrid.operators import columns as cols
from mantlegrid.operators.anomalies import ANOMALY_VARIABLES, anomalies
from mantlegrid.operators.grid import drop_repeated_meridian
from mantlegrid.plans.cells import stored_cells
from mantlegrid.session import output_path
from mantlegrid.sources import snapshots

REGIONS = 6


def shear_profiles(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Profiles of vsv anomalies and their layers, both stored."""
    cells = stored_cells(spark, root, ANOMALY_VARIABLES)
    found = snapshots.stage(spark, anomalies(cells, ["vsv"]), output_path(spark, "staging/shear_anomalies", root))
    profiles, layers = cols.column_profiles(found, drop_repeated_meridian(cells))
    return tuple(snapshots.stage(spark, df, output_path(spark, f"staging/{name}", root)) for name, df in (("profiles", profiles), ("profile_layers", layers)))


def _by_depth(rows: DataFrame, layers: DataFrame, **arrays: str) -> DataFrame:
    """One row per layer, with the entry of each named array in a column of its own."""
    zipped = F.arrays_zip(F.col("depths").alias("depth_km"), *[F.col(a).alias(name) for name, a in arrays.items()])
    return rows.join(layers.select("model_id", "depths"), "model_id").select("*", F.inline(zipped)).drop("depths", *arrays.values())


def mantle_regions(spark: SparkSession, root: str) -> DataFrame:
    """Divide each model's map into six regions of similar shear-speed profiles.

    The mean profile of every region is written as table ``region_profiles``.
    """
    profiles, layers = shear_profiles(spark, root)
    members, means = cols.profile_regions(profiles, REGIONS, output_path(spark, "staging/mantle_regions", root))
    snapshots.write_table(_by_depth(means, layers, mean_pct="profile"), output_path(spark, "region_profiles", root))
    return members


def profile_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Main vertical patterns of each model's shear speeds, by layer.

    How strong each pattern is under every column is written as table ``pattern_strengths``.
    """
    profiles, layers = shear_profiles(spark, root)
    patterns = snapshots.stage(spark, cols.profile_patterns(profiles), output_path(spark, "staging/patterns", root))
    snapshots.write_table(cols.pattern_strengths(profiles, patterns), output_path(spark, "pattern_strengths", root), partition_by=["model_id"])
    return _by_depth(patterns.drop("means"), layers, loading="loadings").select("model_id", "pattern", "depth_km", "variance", "share", "loading")
