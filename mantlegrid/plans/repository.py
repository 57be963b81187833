"""One table of every three-dimensional model, whatever form its source has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mantlegrid.operators.canonical import GRID_KEYS, variable_units
from mantlegrid.operators.cells import filled_variables
from mantlegrid.plans import ingest
from mantlegrid.plans.cells import stored_cells
from mantlegrid.session import output_path
from mantlegrid.sources import snapshots
from mantlegrid.sources.tables import earth_models

GRIDDED = (ingest.ingest_layer_mean_model, ingest.ingest_gridded_model, ingest.ingest_anisotropic_model)
TEXTS = (ingest.ingest_flat_cube_model, ingest.ingest_keyed_text_model, ingest.ingest_layer_files_model)
INGESTS = GRIDDED + TEXTS


def long_grid(grid: DataFrame, speed_unit: F.Column) -> DataFrame:
    """One row per cell and variable, for the variables that a model has any value of.

    Each variable is read by tasks of its own, so that rows stay together by
    model and layer as they are stored.
    """
    variables = [c for c in grid.columns if c not in GRID_KEYS]
    each = [grid.select(*GRID_KEYS, F.lit(v).alias("variable"), F.col(v).alias("value"), variable_units(v, speed_unit).alias("unit")) for v in variables]
    return reduce(DataFrame.unionByName, each).join(F.broadcast(filled_variables(grid, variables)), ["model_id", "variable"], "left_semi")


def build_model_repository(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every model and publish all of them in one table partitioned by model.

    The ingests write the models' attributes and the names and units of
    their dimensions and variables. Catalogued models that gave no rows
    are listed in table ``models_without_rows``.
    """
    models = earth_models(spark, root).where(F.col("layout") != "profile")
    units = models.select("model_id", "velocity_unit")
    merged = stored_cells(spark, root)
    parts = []
    for job in INGESTS:
        grid = job(spark, root, merged) if job in GRIDDED else job(spark, root)
        if job is ingest.ingest_anisotropic_model:  # its speeds are converted
            parts.append(long_grid(grid, F.lit("m/s")))
        else:
            known = long_grid(grid, F.lit("speed")).join(F.broadcast(units), "model_id")
            unit = F.when(F.col("unit") == "speed", F.col("velocity_unit")).otherwise(F.col("unit"))
            parts.append(known.withColumn("unit", unit).drop("velocity_unit"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.select("model_id", "r_idx", "lat_idx", "lon_idx", "variable", "unit", "r", "depth_km", "lat", "lon", "value")
    clustered = rows.sortWithinPartitions("model_id", "variable", "r_idx")
    stored = snapshots.write_table(clustered, output_path(spark, "model_repository", root), partition_by=["model_id"])
    absent = models.join(stored.select("model_id").distinct(), "model_id", "left_anti").select("model_id", "code", "layout")
    snapshots.write_table(absent, output_path(spark, "models_without_rows", root))
    return stored
