"""Axes, seams, densification and indices of gridded models.

A model's axes (its distinct depths, latitudes and longitudes) are tiny
next to its cells, so everything here first reduces the cells to axis
tables or per-model axis arrays and joins those back. They are broadcast
explicitly: adaptive execution would find out that they are small only
after shuffling the cube by model, which puts a hot model into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mantlegrid import VARIABLES
from mantlegrid.functions.values import radius_from_depth


def seam_flags(cells: DataFrame) -> DataFrame:
    """Per model: whether it carries lon -180, lon +180, and its lon range."""
    return cells.groupBy("model_id").agg(
        F.max((F.col("lon") == -180).cast("int")).cast("boolean").alias("has_west_seam"),
        F.max((F.col("lon") == 180).cast("int")).cast("boolean").alias("has_east_seam"),
        F.min("lon").alias("lon_min"),
        F.max("lon").alias("lon_max"),
    )


def drop_repeated_meridian(cells: DataFrame) -> DataFrame:
    """Drop lon = +180 rows of models that also carry lon = -180."""
    flags = seam_flags(cells).select("model_id", "has_west_seam")
    return (
        cells.join(F.broadcast(flags), "model_id")
        .where(~((F.col("lon") == 180) & F.col("has_west_seam")))
        .drop("has_west_seam")
    )


def to_bipolar_grid(cells: DataFrame) -> DataFrame:
    """Seam dropped, then every lon >= 180 moved to lon - 360, so lon lies in [-180, 180)."""
    dropped = drop_repeated_meridian(cells)
    return dropped.withColumn(
        "lon", F.when(F.col("lon") >= 180, F.col("lon") - F.lit(360.0)).otherwise(F.col("lon"))
    )


def axis_arrays(cells: DataFrame, dims=("depth_km", "lat", "lon")) -> DataFrame:
    """One row per model with each dimension's distinct values as a sorted array.

    ``collect_set`` aggregates partially on every executor, and each set is
    bounded by the axis length, never by the number of cells.
    """
    return cells.groupBy("model_id").agg(
        *[F.array_sort(F.collect_set(d)).alias(f"{d}_axis") for d in dims]
    )


def axis_table(cells: DataFrame, dim: str, idx_name: str, descending: bool = False) -> DataFrame:
    """(model_id, value, 0-based rank) for one dimension, from its distinct values."""
    distinct = cells.select("model_id", dim).distinct()
    order = F.col(dim).desc() if descending else F.col(dim).asc()
    w = Window.partitionBy("model_id").orderBy(order)
    return distinct.withColumn(idx_name, (F.row_number().over(w) - 1).cast("int"))


def axis_index_tables(src: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(depth, lat, lon) lookup tables (model_id, value, 0-based index) from one pass over ``src``.

    One aggregation collects each model's distinct depths, latitudes and
    longitudes (bounded by the axis lengths); the three tables are
    exploded from it, so the cells are scanned once for all three. r_idx
    ranks radius ascending, i.e. depth descending.
    """
    axes = axis_arrays(src)
    depth = axes.select(
        "model_id", F.posexplode("depth_km_axis").alias("_p", "depth_km"), F.size("depth_km_axis").alias("_n")
    ).select("model_id", "depth_km", (F.col("_n") - 1 - F.col("_p")).cast("int").alias("r_idx"))
    lat = axes.select("model_id", F.posexplode("lat_axis").alias("lat_idx", "lat")).select(
        "model_id", "lat", F.col("lat_idx").cast("int").alias("lat_idx")
    )
    lon = axes.select("model_id", F.posexplode("lon_axis").alias("lon_idx", "lon")).select(
        "model_id", "lon", F.col("lon_idx").cast("int").alias("lon_idx")
    )
    return depth, lat, lon


def attach_indices(cells: DataFrame, axes_from: DataFrame | None = None) -> DataFrame:
    """Add r, r_idx (rank of r ascending), lat_idx and lon_idx per model.

    Ranks come from the distinct values of ``axes_from`` (default: the
    cells themselves) and are joined back on the exact coordinate value,
    which is the same double on both sides.
    """
    return join_indices(cells, cells if axes_from is None else axes_from).withColumn("r", radius_from_depth("depth_km"))


def join_indices(cells: DataFrame, axes_from: DataFrame) -> DataFrame:
    """Add r_idx, lat_idx and lon_idx from the axes of ``axes_from``; the cells are not shuffled."""
    depth, lat, lon = map(F.broadcast, axis_index_tables(axes_from))
    return cells.join(depth, ["model_id", "depth_km"]).join(lat, ["model_id", "lat"]).join(lon, ["model_id", "lon"])


def densify(cells: DataFrame, variables=VARIABLES) -> DataFrame:
    """Every depth x lat x lon of each model; absent cells get NULL values.

    Present cells pass through untouched (``present`` = true). The missing
    keys are found per (model, depth, lat) row by comparing the lon values
    present there with the model's lon axis, so no full product is joined
    against the cube. Sets held per group are bounded by the axis length.
    """
    axes = axis_arrays(cells)
    rows = axes.select(
        "model_id",
        F.explode("depth_km_axis").alias("depth_km"),
        "lat_axis",
        "lon_axis",
    ).select("model_id", "depth_km", F.explode("lat_axis").alias("lat"), "lon_axis")
    have = cells.groupBy("model_id", "depth_km", "lat").agg(F.collect_set("lon").alias("_have"))
    missing = (
        rows.join(have, ["model_id", "depth_km", "lat"], "left")
        .select(
            "model_id",
            "depth_km",
            "lat",
            F.explode(
                F.array_except("lon_axis", F.coalesce("_have", F.array().cast("array<double>")))
            ).alias("lon"),
        )
    )
    keep = [c for c in cells.columns if c not in ("model_id", "depth_km", "lat", "lon")]
    filler = missing
    for c, dtype in cells.select(*keep).dtypes:
        filler = filler.withColumn(c, F.lit(None).cast(dtype))
    present = cells.withColumn("present", F.lit(True))
    absent = filler.withColumn("present", F.lit(False))
    return present.unionByName(absent)


def depth_axis_with_boundaries(cells: DataFrame, models: DataFrame, add_cmb: bool = True) -> DataFrame:
    """Each model's depths united with 0 km and (optionally) its CMB depth.

    Columns: model_id, depth_km, r, r_idx (rank of r ascending), added.
    A boundary already among the depths is not repeated.
    """
    depths = cells.select("model_id", "depth_km").distinct().withColumn("added", F.lit(False))
    meta = models.select("model_id", "cmb_depth_km")
    bounds = depths.select("model_id").distinct().join(meta, "model_id")
    cand = bounds.select("model_id", F.lit(0.0).alias("depth_km"))
    if add_cmb:
        cand = cand.unionByName(bounds.select("model_id", F.col("cmb_depth_km").alias("depth_km")))
    new = cand.distinct().join(depths, ["model_id", "depth_km"], "left_anti").withColumn("added", F.lit(True))
    axis = depths.unionByName(new)
    w = Window.partitionBy("model_id").orderBy(F.col("depth_km").desc())
    return axis.select(
        "model_id",
        "depth_km",
        radius_from_depth("depth_km").alias("r"),
        (F.row_number().over(w) - 1).cast("int").alias("r_idx"),
        "added",
    )
