"""Jobs over delivered cells: merge, quality reports, axes and unit views.

Each job is a function of (spark, tables_dir) returning a DataFrame. Jobs
that must persist a table write it under the session's output folder (see
``mantlegrid.session.output_root``) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mantlegrid import VARIABLES, VELOCITIES
from mantlegrid.functions.values import (
    harmonic_mean,
    radius_from_depth,
    depth_from_radius,
    to_bipolar_lon,
    to_positive_lon,
    velocity_factor,
    voigt_shear,
    wrap_lon,
)
from mantlegrid.operators import cells as cellops
from mantlegrid.operators.grid import axis_arrays, densify, depth_axis_with_boundaries, axis_table
from mantlegrid.operators.joins import broadcast_if_small
from mantlegrid.session import output_path
from mantlegrid.sources import snapshots
from mantlegrid.sources.tables import earth_models, grid_cells


def merged_cells(spark: SparkSession, root: str) -> DataFrame:
    """Current cells of every model (latest delivery per cell, cleaned)."""
    return cellops.current_cells(grid_cells(spark, root))


def stored_cells(spark: SparkSession, root: str, variables=VARIABLES) -> DataFrame:
    """Merged cells, written once for jobs that read them several times (for values, axes, means)."""
    cells = merged_cells(spark, root).select("model_id", "depth_km", "lat", "lon", *variables)
    return snapshots.stage(spark, cells, output_path(spark, "staging/merged_cells", root))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The model catalog, broadcast when its estimated size allows."""
    return broadcast_if_small(earth_models(spark, root))


def merge_cell_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Upsert all deliveries into the persistent cell table.

    Per cell the later delivery wins, so re-running on the same input leaves
    the table as it was. Only cells that differ from the stored ones are
    written, as one atomic change; the whole table is returned.
    """
    fresh = cellops.merge_revisions(grid_cells(spark, root))
    path = output_path(spark, "cell_changes", root)
    committed = snapshots.committed_versions(spark, path)
    changed = fresh
    if committed:
        changed = fresh.subtract(snapshots.read_changes(spark, path, fresh.schema, cellops.latest_deliveries))
    number = committed[-1] + 1 if committed else 0
    snapshots.write_change(changed, path, number, cellops.latest_deliveries, cluster_by="model_id")
    return snapshots.read_changes(spark, path, fresh.schema, cellops.latest_deliveries)


def cell_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write and return every past and present state of each cell, to reproduce results of an earlier date."""
    versions = cellops.cell_versions(grid_cells(spark, root))
    clustered = versions.hint("rebalance", "model_id").sortWithinPartitions("model_id", "depth_km")
    return snapshots.write_table(clustered, output_path(spark, "cell_versions", root), partition_by=["model_id"]).select(
        versions.columns
    )


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Release notes: values that each quarterly release adds, removes or corrects."""
    return cellops.release_changes(grid_cells(spark, root))


def quarantine_invalid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the delivered rows that fail a validity rule, with the reason.

    The rows that pass go on unchanged, as table ``cells_passed``.
    """
    rejected, passed = cellops.quarantine_split(grid_cells(spark, root), earth_models(spark, root))
    snapshots.write_table(passed, output_path(spark, "cells_passed", root))
    return snapshots.write_table(rejected, output_path(spark, "cells_quarantine", root))


def dedupe_cell_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated delivery rows per model and batch."""
    return cellops.repeated_delivery_counts(grid_cells(spark, root))


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived more than a day after the start of their batch."""
    return cellops.late_deliveries(grid_cells(spark, root), lag_seconds=86400)


def null_fill_normalize(spark: SparkSession, root: str) -> DataFrame:
    """How many values of each variable are NaN, the fill value, NULL or usable, per model."""
    return cellops.missing_value_counts(grid_cells(spark, root))


def validate_grid_completeness(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Per model: axis sizes, cells, missing cells, all-NULL cells and completeness.

    With ``strict`` the job fails (through ``raise_error`` on the
    executors) as soon as a model's grid is incomplete.
    """
    cells = merged_cells(spark, root)
    axes = axis_arrays(cells)
    filled = cells.groupBy("model_id").agg(
        *[F.max(F.col(v).isNotNull().cast("int")).alias(f"_f_{v}") for v in VARIABLES]
    )
    all_null = None
    for v in VARIABLES:
        cond = (F.col(f"_f_{v}") == 0) | F.col(v).isNull()
        all_null = cond if all_null is None else (all_null & cond)
    counts = cells.join(filled, "model_id").groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(all_null.cast("long")).alias("n_null_cells"),
    )
    out = counts.join(axes, "model_id").select(
        "model_id",
        F.size("depth_km_axis").cast("long").alias("n_depth"),
        F.size("lat_axis").cast("long").alias("n_lat"),
        F.size("lon_axis").cast("long").alias("n_lon"),
        "n_cells",
        "n_null_cells",
    )
    out = out.withColumn("n_missing", F.col("n_depth") * F.col("n_lat") * F.col("n_lon") - F.col("n_cells"))
    out = out.withColumn("complete", F.col("n_missing") == 0)
    if strict:
        out = out.withColumn(
            "complete",
            F.when(
                F.col("complete"), F.col("complete")
            ).otherwise(F.raise_error(F.concat(F.lit("incomplete grid for model "), F.col("model_id").cast("string")))),
        )
    return out.select(
        "model_id", "n_depth", "n_lat", "n_lon", "n_cells", "n_missing", "n_null_cells", "complete"
    )


def seam_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare the lon -180 and +180 meridians cell by cell, per model carrying both."""
    cells = merged_cells(spark, root)
    cols = ["model_id", "depth_km", "lat", *VARIABLES]
    west = cells.where(F.col("lon") == -180).select(*cols)
    east = cells.where(F.col("lon") == 180).select(
        "model_id", "depth_km", "lat", *[F.col(v).alias(f"e_{v}") for v in VARIABLES]
    )
    both_models = (
        cells.where(F.col("lon").isin(-180.0, 180.0))
        .groupBy("model_id")
        .agg(F.countDistinct("lon").alias("_n"))
        .where(F.col("_n") == 2)
        .select("model_id")
    )
    pairs = west.join(east, ["model_id", "depth_km", "lat"])
    differ = None
    diffs = []
    for v in VARIABLES:
        d = ~F.col(v).eqNullSafe(F.col(f"e_{v}"))
        differ = d if differ is None else (differ | d)
        diffs.append(F.abs(F.col(v) - F.col(f"e_{v}")))
    per_pair = pairs.select("model_id", differ.alias("_differ"), F.greatest(*diffs).alias("_diff"))
    stats = per_pair.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(F.col("_differ").cast("long")).alias("n_differ"),
        F.max("_diff").alias("max_abs_diff"),
    )
    return both_models.join(stats, "model_id", "left").select(
        "model_id",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce("n_differ", F.lit(0)).cast("long").alias("n_differ"),
        "max_abs_diff",
    )


def drop_seam_meridian(spark: SparkSession, root: str) -> DataFrame:
    """Per model: whether it has a seam (lon range exactly 360) and the cells left after dropping it."""
    cells = merged_cells(spark, root)
    per_lon = cells.groupBy("model_id", "lon").agg(F.count(F.lit(1)).alias("_n"))
    per_model = per_lon.groupBy("model_id").agg(
        F.min("lon").alias("_lo"),
        F.max_by("_n", "lon").alias("_n_at_max"),
        F.max("lon").alias("_hi"),
        F.sum("_n").alias("n_before"),
    )
    has_seam = (F.col("_hi") - F.col("_lo")) == 360
    dropped = F.when(has_seam, F.col("_n_at_max")).otherwise(F.lit(0))
    return per_model.select(
        "model_id",
        has_seam.alias("has_seam"),
        F.col("n_before").cast("long").alias("n_before"),
        (F.col("n_before") - dropped).cast("long").alias("n_after"),
        dropped.cast("long").alias("n_dropped"),
    )


def axis_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per model: range and number of distinct radii, latitudes and longitudes."""
    axes = axis_arrays(merged_cells(spark, root))
    r_axis = F.transform("depth_km_axis", lambda d: F.lit(6371000.0) - F.lit(1000.0) * d)
    return axes.select(
        "model_id",
        F.array_min(r_axis).alias("r_min"),
        F.array_max(r_axis).alias("r_max"),
        F.size("depth_km_axis").cast("long").alias("n_r"),
        F.array_min("lat_axis").alias("lat_min"),
        F.array_max("lat_axis").alias("lat_max"),
        F.size("lat_axis").cast("long").alias("n_lat"),
        F.array_min("lon_axis").alias("lon_min"),
        F.array_max("lon_axis").alias("lon_max"),
        F.size("lon_axis").cast("long").alias("n_lon"),
    )


def radius_depth_convert(spark: SparkSession, root: str) -> DataFrame:
    """Radius of every model depth and the depth recovered from it."""
    depths = grid_cells(spark, root).select("model_id", "depth_km").distinct()
    r = radius_from_depth("depth_km")
    return depths.select("model_id", "depth_km", r.alias("r"), depth_from_radius(r).alias("depth_back_km"))


def radial_axis_index(spark: SparkSession, root: str) -> DataFrame:
    """Per model layer: rank by depth and the radial index that grows with radius."""
    valid = grid_cells(spark, root).where(F.abs(F.col("lat")) <= 90)
    axis = axis_table(valid, "depth_km", "depth_idx")
    n = F.count(F.lit(1)).over(Window.partitionBy("model_id"))
    return axis.select(
        "model_id",
        "depth_km",
        radius_from_depth("depth_km").alias("r"),
        "depth_idx",
        (n - 1 - F.col("depth_idx")).cast("int").alias("r_idx"),
    )


def wrap_longitude(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct delivered longitude of each model mapped into [-180, 180)."""
    rows = grid_cells(spark, root).select("model_id", "lon").distinct()
    return rows.select("model_id", "lon", wrap_lon("lon").alias("lon_wrapped"))


def convert_lon_convention(spark: SparkSession, root: str) -> DataFrame:
    """Toggle each model between bipolar and positive longitudes and re-index the lon axis."""
    cells = merged_cells(spark, root).select("model_id", "depth_km", "lat", F.col("lon").alias("lon_orig"))
    conv = catalog(spark, root).select("model_id", "lon_convention")
    joined = cells.join(conv, "model_id")
    is_bipolar = F.col("lon_convention") == "bipolar"
    out = joined.select(
        "model_id",
        "depth_km",
        "lat",
        "lon_orig",
        F.when(is_bipolar, to_positive_lon("lon_orig")).otherwise(to_bipolar_lon("lon_orig")).alias("lon"),
        F.when(is_bipolar, F.lit("positive")).otherwise(F.lit("bipolar")).alias("convention"),
    )
    idx = axis_table(out, "lon", "lon_idx")
    return out.join(idx, ["model_id", "lon"]).select(
        "model_id", "depth_km", "lat", "lon_orig", "lon", "lon_idx", "convention"
    )


def scale_velocity_units(spark: SparkSession, root: str) -> DataFrame:
    """Every cell's wave speeds in m/s, from the model's declared unit."""
    cells = merged_cells(spark, root)
    units = catalog(spark, root).select("model_id", velocity_factor("velocity_unit").alias("_f"))
    joined = cells.join(units, "model_id")
    return joined.select(
        "model_id", "depth_km", "lat", "lon", *[(F.col(v) * F.col("_f")).alias(v) for v in VELOCITIES]
    )


def _models_filling(cells: DataFrame, variables) -> DataFrame:
    flags = cells.groupBy("model_id").agg(
        *[F.max(F.col(v).isNotNull().cast("int")).alias(v) for v in variables]
    )
    cond = None
    for v in variables:
        c = F.col(v) == 1
        cond = c if cond is None else (cond & c)
    return flags.where(cond).select("model_id")


def harmonic_isotropic_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Harmonic-mean isotropic P and S speeds of every cell of anisotropic models."""
    cells = merged_cells(spark, root)
    cells = cells.join(_models_filling(cells, ["vph"]), "model_id", "left_semi")
    return cells.select(
        "model_id",
        "depth_km",
        "lat",
        "lon",
        harmonic_mean("vpv", "vph").alias("vp"),
        harmonic_mean("vsv", "vsh").alias("vs"),
    )


def voigt_isotropic_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Voigt-type isotropic S speed (and vp = vpv) of models with both S polarisations."""
    cells = merged_cells(spark, root)
    cells = cells.join(_models_filling(cells, ["vsv", "vsh"]), "model_id", "left_semi")
    return cells.select(
        "model_id", "depth_km", "lat", "lon", F.col("vpv").alias("vp"), voigt_shear("vsv", "vsh").alias("vs")
    )


def densify_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every depth x lat x lon of each model; absent cells flagged and empty."""
    cells = merged_cells(spark, root).select("model_id", "depth_km", "lat", "lon", *VARIABLES)
    dense = densify(cells)
    return dense.select("model_id", "depth_km", "lat", "lon", "present", *VARIABLES)


def extend_axis_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Each model's depth axis with the surface and its CMB added where absent."""
    valid = grid_cells(spark, root).where(F.abs(F.col("lat")) <= 90)
    return depth_axis_with_boundaries(valid, earth_models(spark, root)).select(
        "model_id", "depth_km", "r", "r_idx", "added"
    )
