"""Interpolation jobs: reference profiles, radial extension, slices, point sampling, regridding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mantlegrid import VARIABLES
from mantlegrid.functions.values import pct_difference, radius_from_depth, velocity_factor, voigt_shear, wrap_lon
from mantlegrid.operators import canonical as canon
from mantlegrid.operators.cells import current_cells, filled_variables, valid_coordinates
from mantlegrid.operators.gaps import fill_gaps, with_filled
from mantlegrid.operators.grid import attach_indices, densify, drop_repeated_meridian, to_bipolar_grid
from mantlegrid.operators.interp import cubic_layer_weights, nearest_layer_pairs
from mantlegrid.operators.sampling import (
    horizontal_corners,
    model_axes,
    radial_corners,
    trilinear,
    trilinear_on_grid,
)
from mantlegrid.plans.cells import stored_cells
from mantlegrid.plans.ingest import reference_at_depths
from mantlegrid.session import output_path
from mantlegrid.sources import snapshots
from mantlegrid.sources.tables import earth_models, grid_cells, points, table_path

STANDARD_DEPTHS_KM = (100.0, 400.0, 700.0, 1000.0, 1500.0, 2000.0, 2500.0, 2800.0)
"""Depths (km) of the standard maps and of the common regridding target."""

COMMON_GRID_STEP_DEG = 5.0
"""Spacing of the common latitude-longitude grid; cell centres from -87.5 and -177.5."""

MANTLE_TOP_KM = 6371.0
MANTLE_BOTTOM_KM = 3480.0


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return current_cells(grid_cells(spark, root))


def interp_profile_to_radii(spark: SparkSession, root: str) -> DataFrame:
    """Reference-profile vp, vs and rho at every depth of each model that names a reference."""
    depths = _merged(spark, root).select("model_id", "depth_km").distinct()
    return reference_at_depths(spark, root, depths)


def reference_perturbation(spark: SparkSession, root: str) -> DataFrame:
    """Percent difference of each cell's isotropic speeds from its reference profile."""
    cells = _merged(spark, root)
    models = earth_models(spark, root).where(F.col("reference_model_id").isNotNull()).select(
        "model_id", velocity_factor("velocity_unit").alias("_f")
    )
    iso = cells.join(models, "model_id").select(
        "model_id",
        "depth_km",
        "lat",
        "lon",
        (F.col("vpv") * F.col("_f")).alias("vp"),
        voigt_shear(F.col("vsv") * F.col("_f"), F.col("vsh") * F.col("_f")).alias("vs"),
    )
    ref = reference_at_depths(spark, root, iso.select("model_id", "depth_km").distinct())
    joined = iso.join(ref.select("model_id", "depth_km", "vp_ref", "vs_ref"), ["model_id", "depth_km"], "left")
    return joined.select(
        "model_id",
        "depth_km",
        "lat",
        "lon",
        "vp",
        "vs",
        "vp_ref",
        "vs_ref",
        pct_difference("vp", "vp_ref").alias("dlnvp_pct"),
        pct_difference("vs", "vs_ref").alias("dlnvs_pct"),
    )


def _boundary_rows(cells: DataFrame, weights: DataFrame, **need) -> DataFrame:
    """New layers from weighted source layers, one row per target and delivered (lat, lon) column.

    The weights join the merged cells on the exact source depth, so only
    the layers that feed a boundary are read; a column missing a source
    cell (or with a NULL there) gets NULL, and a column with none of them
    still gets its row from the frame of targets x delivered columns.
    """
    values = canon.apply_layer_weights(cells, weights, list(VARIABLES), **need)
    targets = weights.select("model_id", F.col("target_depth_km").alias("depth_km")).distinct()
    columns = cells.select("model_id", "lat", "lon").distinct()
    frame = columns.join(targets, "model_id")
    out = frame.join(values, ["model_id", "depth_km", "lat", "lon"], "left")
    return out.select("model_id", "depth_km", "lat", "lon", *VARIABLES)


def extend_linear_radial(spark: SparkSession, root: str) -> DataFrame:
    """Values at the surface and the CMB of every model, linear in r from its two outermost layers."""
    cells = _merged(spark, root).select("model_id", "depth_km", "lat", "lon", *VARIABLES)
    axis = canon.layer_axis(cells)
    targets = canon.boundary_targets(axis, earth_models(spark, root))
    weights = nearest_layer_pairs(axis, targets, rule="ends")
    return _boundary_rows(cells, weights, needed=2)


def extend_cubic_radial(spark: SparkSession, root: str) -> DataFrame:
    """Values at the surface of every model from a not-a-knot cubic spline through all its layers."""
    cells = _merged(spark, root).select("model_id", "depth_km", "lat", "lon", *VARIABLES)
    axis = canon.layer_axis(cells)
    targets = canon.boundary_targets(axis, earth_models(spark, root), surface=True, cmb=False)
    layered = axis.groupBy("model_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    weights = cubic_layer_weights(axis, targets.join(layered.select("model_id"), "model_id", "left_semi"))
    return _boundary_rows(cells, weights, n_col="n_layers")


def _long(df: DataFrame, keys, filled: DataFrame) -> DataFrame:
    """One row per key and variable the model fills, keys first."""
    long = df.unpivot(list(keys), list(VARIABLES), "variable", "value")
    return long.join(filled, ["model_id", "variable"], "left_semi").select(*keys, "variable", "value")


def depth_slice_map(spark: SparkSession, root: str) -> DataFrame:
    """Maps of every model at the standard depths, linear in r between the enclosing layers.

    The radial weights (two layers per target depth, one when the depth is
    a layer) come from the per-model axes, which are small. The deliveries
    are shuffled once, by model, latitude and longitude: merging a cell's
    deliveries and interpolating between its column's layers then need no
    further exchange. Every latitude x longitude of the model travels along
    as a row without a depth, so places that no layer provides come out NULL.
    """
    cells = grid_cells(spark, root)
    axes = model_axes(cells.where(valid_coordinates())).where(F.size("r_axis") >= 2)
    axes = snapshots.stage(spark, axes, output_path(spark, "staging/slice_axes", root))
    depths = F.array(*[F.lit(d) for d in STANDARD_DEPTHS_KM])
    targets = axes.select("model_id", "r_axis", F.explode(depths).alias("target_depth_km"))
    targets = targets.withColumn("r", radius_from_depth("target_depth_km"))
    corners = radial_corners(targets, exact_at_knots=True)
    weights = corners.select(
        "model_id", "target_depth_km", F.element_at("r_axis", F.col("r_idx") + 1).alias("r"), "w_r"
    )
    need = weights.groupBy("model_id", "target_depth_km").agg(F.count(F.lit(1)).alias("_need"))
    everywhere = need.select("model_id", "target_depth_km", F.lit(None).cast("double").alias("r"), F.lit(None).cast("double").alias("w_r"))
    weights = weights.unionByName(everywhere).join(need, ["model_id", "target_depth_km"])
    weights = snapshots.stage(spark, weights, output_path(spark, "staging/slice_weights", root)).withColumnsRenamed({"model_id": "_model", "r": "_r"})

    rows = axes.select("model_id", F.explode("lat_axis").alias("lat"), "lon_axis").repartition("model_id", "lat")
    places = rows.select("model_id", "lat", F.explode("lon_axis").alias("lon"))
    known = cells.unionByName(places, allowMissingColumns=True).repartition("model_id", "lat", "lon")
    merged = current_cells(known).withColumn("r", radius_from_depth("depth_km"))
    joined = merged.join(weights, (F.col("model_id") == F.col("_model")) & F.col("r").eqNullSafe(F.col("_r")))
    parts = {v: F.col("w_r") * F.col(v) for v in VARIABLES}
    aggs = [F.when(F.count(part) == F.first("_need"), F.sum(part)).alias(v) for v, part in parts.items()]
    maps = joined.groupBy("model_id", F.col("target_depth_km").alias("depth_km"), "lat", "lon").agg(*aggs)
    return _long(maps, ["model_id", "depth_km", "lat", "lon"], filled_variables(merged))


def sampling_grid(spark: SparkSession, root: str, model_ids=None) -> tuple[DataFrame, DataFrame]:
    """(indexed dense grid, axes) of models for point sampling.

    The repeated +180 meridian is dropped; other longitudes stay as
    delivered, so a target never wraps around the seam and beyond the
    axis ends values are extrapolated from the end pair.
    """
    cells = _merged(spark, root)
    if model_ids is not None:
        cells = cells.where(F.col("model_id").isin(*model_ids))
    bip = drop_repeated_meridian(cells.select("model_id", "depth_km", "lat", "lon", *VARIABLES))
    name = "all" if model_ids is None else "_".join(str(m) for m in model_ids)
    cube = snapshots.stage(spark, densify(bip).drop("present"), output_path(spark, f"staging/sampling_{name}", root))
    return attach_indices(cube), model_axes(cube)


def _geographic_points(spark: SparkSession, root: str, three: bool) -> DataFrame:
    pts = points(spark, root).where(F.lower(F.trim("coord_system")) == "geographic")
    pts = pts.where(F.col("c3").isNotNull() if three else F.col("c3").isNull())
    if three:
        lon, lat = F.col("c2"), F.col("c3")
    else:
        lon, lat = F.col("c1"), F.col("c2")
    deg = F.col("in_degrees")
    lon = F.when(deg, lon).otherwise(F.degrees(lon))
    lat = F.when(deg, lat).otherwise(F.degrees(lat))
    return pts.select("point_id", F.col("c1").alias("r_km"), wrap_lon(lon).alias("lon"), lat.alias("lat"))


def trilinear_point_sample(spark: SparkSession, root: str) -> DataFrame:
    """Model 1's vsv and vsh at every three-component geographic point inside the mantle."""
    grid, axes = sampling_grid(spark, root, [1])
    pts = _geographic_points(spark, root, three=True)
    pts = pts.where((F.col("r_km") >= MANTLE_BOTTOM_KM) & (F.col("r_km") <= MANTLE_TOP_KM))
    targets = pts.select("point_id", F.lit(1).cast("long").alias("model_id"), (F.col("r_km") * 1000.0).alias("r"), "lat", "lon")
    values = trilinear(grid, axes, targets, ["point_id"], ["vsv", "vsh"])
    return targets.join(values, "point_id", "left").select("point_id", "r", "lon", "lat", "vsv", "vsh")


def radial_profile_at_point(spark: SparkSession, root: str) -> DataFrame:
    """Model 1's vsv and vsh beneath every two-component geographic point, one value per layer."""
    grid, axes = sampling_grid(spark, root, [1])
    pts = _geographic_points(spark, root, three=False)
    targets = pts.select("point_id", F.lit(1).cast("long").alias("model_id"), "lat", "lon").join(axes, "model_id")
    corners = horizontal_corners(targets).select("point_id", "model_id", "lat_idx", "lon_idx", "w_h")
    cells = grid.select("model_id", "lat_idx", "lon_idx", "r_idx", "depth_km", "vsv", "vsh")
    joined = corners.join(cells, ["model_id", "lat_idx", "lon_idx"])
    aggs = [F.when(F.count(v) == 4, F.sum(F.col("w_h") * F.col(v))).alias(v) for v in ("vsv", "vsh")]
    prof = joined.groupBy("point_id", "depth_km").agg(*aggs)
    return prof.join(pts.select("point_id", "lon", "lat"), "point_id").select(
        "point_id", "depth_km", "lon", "lat", "vsv", "vsh"
    )


def common_grid_axes() -> tuple[list[float], list[float]]:
    """Latitude and longitude cell centres of the common regular grid."""
    step = COMMON_GRID_STEP_DEG
    lats = [-90.0 + step / 2 + i * step for i in range(int(180 / step))]
    lons = [-180.0 + step / 2 + i * step for i in range(int(360 / step))]
    return lats, lons


def regridded(cells: DataFrame, variables=VARIABLES) -> DataFrame:
    """Merged cells of every model on the common grid at the standard depths, one column per variable."""
    grid = to_bipolar_grid(cells.select("model_id", "depth_km", "lat", "lon", *variables))
    lats, lons = common_grid_axes()
    return trilinear_on_grid(grid, model_axes(grid), STANDARD_DEPTHS_KM, lats, lons, list(variables))


def regrid_model(spark: SparkSession, root: str) -> DataFrame:
    """Every model resampled onto the common 5-degree grid at the standard depths (trilinear)."""
    cells = stored_cells(spark, root)
    return _long(regridded(cells), ["model_id", "depth_km", "lat", "lon"], filled_variables(cells))


FAST_PCT = 1.0
"""Anomalies above this are fast, below its negative slow."""


def count_votes(values: DataFrame) -> DataFrame:
    """Per place and depth, how many models have fast or slow shear speed there.

    ``values``: model_id, depth_km, lat, lon, vsv and dvs_pct on a common
    grid. A model with any vsv takes part with its percent difference from
    the model's mean at that depth, others with dvs_pct.
    """
    means = values.groupBy("model_id", "depth_km").agg(F.avg("vsv").alias("mean"))
    speeds = means.groupBy("model_id").agg((F.count("mean") > 0).alias("has_speed"))
    known = values.join(means, ["model_id", "depth_km"]).join(speeds, "model_id")
    anomaly = F.when(F.col("has_speed"), pct_difference("vsv", "mean")).otherwise(F.col("dvs_pct"))
    known = known.withColumn("anomaly", anomaly).where(F.col("anomaly").isNotNull())
    return known.groupBy("depth_km", "lat", "lon").agg(
        F.count(F.lit(1)).alias("n_models"),
        F.count_if(F.col("anomaly") > FAST_PCT).alias("n_fast"),
        F.count_if(F.col("anomaly") < -FAST_PCT).alias("n_slow"),
        F.avg("anomaly").alias("mean_pct"),
    )


def anomaly_vote_map(spark: SparkSession, root: str) -> DataFrame:
    """Where models agree: votes for fast and slow shear speed per place and standard depth."""
    values = regridded(stored_cells(spark, root, ["vsv", "dvs_pct"]), ["vsv", "dvs_pct"])
    return count_votes(snapshots.stage(spark, values, output_path(spark, "staging/regridded", root)))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of every model's shear speed (vsv, m/s) with model 1 on the common grid, per depth."""
    vsv = regridded(stored_cells(spark, root, ["vsv"]), ["vsv"]).where(F.col("vsv").isNotNull())
    units = earth_models(spark, root).select("model_id", velocity_factor("velocity_unit").alias("_f"))
    vsv = vsv.join(units, "model_id").select("model_id", "depth_km", "lat", "lon", (F.col("vsv") * F.col("_f")).alias("value"))
    base = vsv.where(F.col("model_id") == 1).select("depth_km", "lat", "lon", F.col("value").alias("v1"))
    other = vsv.where(F.col("model_id") != 1)
    pairs = other.join(base, ["depth_km", "lat", "lon"])
    d = F.col("value") - F.col("v1")
    stats = pairs.groupBy("model_id", "depth_km").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(d).alias("mean_diff"),
        F.sqrt(F.avg(d * d)).alias("rms_diff"),
        F.corr("value", "v1").alias("_corr"),
        F.stddev_pop("value").alias("_sa"),
        F.stddev_pop("v1").alias("_sb"),
    )
    corr = F.when((F.col("n") >= 2) & (F.col("_sa") > 0) & (F.col("_sb") > 0), F.col("_corr"))
    return stats.select("model_id", "depth_km", "n", "mean_diff", "rms_diff", corr.alias("corr"))


def fill_model_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fill every missing value of every model from its nearest neighbours, so that maps and sections have no holes.

    The complete grid, delivered and filled values together, is written as table ``complete_grid``.
    """
    dense = densify(drop_repeated_meridian(stored_cells(spark, root))).drop("present")
    dense = snapshots.stage(spark, dense, output_path(spark, "staging/dense_cells", root))
    filled = snapshots.stage(spark, fill_gaps(dense, output_path(spark, "staging/gaps", root)), output_path(spark, "staging/filled", root))
    complete = with_filled(dense, filled).hint("rebalance", "model_id", "depth_km")
    snapshots.write_table(complete, output_path(spark, "complete_grid", root), partition_by=["model_id"])
    return filled


def write_canonical_grid(spark: SparkSession, root: str) -> DataFrame:
    """Persist the cleaned cells of every model with their indices, partitioned by model and layer.

    Content is the merged cells unchanged (no seam removal, no densifying).
    The rebalance hint hash-partitions by (model, layer) and lets adaptive
    execution split a layer too large for one task, so no task holds a
    whole layer of the largest model.
    """
    cells = _merged(spark, root).select("model_id", "depth_km", "lat", "lon", *VARIABLES)
    indexed = attach_indices(cells)
    out = indexed.select(*canon.GRID_KEYS, *VARIABLES)
    path = output_path(spark, "canonical_cells", root)
    clustered = out.hint("rebalance", "model_id", "r_idx").sortWithinPartitions(
        "model_id", "r_idx", "lat_idx", "lon_idx"
    )
    source = snapshots.fingerprint(spark, table_path(root, "grid_cells"))
    writer = clustered.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("model_id", "r_idx").parquet(path)
    snapshots.mark_committed(spark, path)
    snapshots.write_table(spark.createDataFrame([(source,)], "source string"), f"{path}_source")
    return snapshots.read_back(spark, out, path)


def _built_from(spark: SparkSession, path: str, root: str) -> bool:
    """Whether the stored grid was built from the deliveries as they are now."""
    if not snapshots.is_committed(spark, f"{path}_source"):
        return False
    stored = spark.read.schema("source string").parquet(f"{path}_source").first()
    return stored["source"] == snapshots.fingerprint(spark, table_path(root, "grid_cells"))


def load_canonical_grid(
    spark: SparkSession,
    root: str,
    model_id: int = 1,
    depth_range: tuple[float, float] = (0.0, 700.0),
    variables=("vsv", "vsh"),
) -> DataFrame:
    """One model's stored cells within a depth range, with the requested variables.

    The model filter prunes partitions and the depth filter is pushed to
    the Parquet reader. The table is written first if it is not there yet, and again
    if the deliveries have changed since.
    """
    path = output_path(spark, "canonical_cells", root)
    if not snapshots.is_committed(spark, path) or not _built_from(spark, path, root):
        write_canonical_grid(spark, root)
    stored = spark.read.parquet(path)
    lo, hi = depth_range
    rows = stored.where((F.col("model_id") == model_id) & F.col("depth_km").between(lo, hi))
    return rows.select(F.col("model_id").cast("long").alias("model_id"), *canon.GRID_KEYS[1:], *variables)

