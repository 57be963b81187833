"""1-D reference profiles and the layer files of layered models.

A profile repeats a radius on the two sides of each discontinuity; layered
models can have neighbouring layers with the same mean radius. Both are
made distinct here so that radii can serve as interpolation knots. Profile
and layer-level tables are small (one row per profile line or per layer),
so ordered windows over them are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mantlegrid.functions.values import depth_from_radius, harmonic_mean

SEPARATION_M = 0.1
"""Metres by which the two sides of a repeated profile radius are pulled apart."""

LAYER_SHIFT_M = 100.0
"""Metres by which a layer sharing the previous layer's mean radius is raised, per step in the run."""


def separate_repeated_radii(rows: DataFrame, by: str = "file_id", order: str = "line_no") -> DataFrame:
    """Add ``r_sep``: in each run of k >= 2 adjacent equal radii the first loses 0.1 m, the last gains 0.1 m."""
    w = Window.partitionBy(by).orderBy(order)
    prev, nxt = F.lag("r").over(w), F.lead("r").over(w)
    same_prev = F.coalesce(prev == F.col("r"), F.lit(False))
    same_next = F.coalesce(nxt == F.col("r"), F.lit(False))
    shift = (
        F.when(same_next & ~same_prev, F.lit(-SEPARATION_M))
        .when(same_prev & ~same_next, F.lit(SEPARATION_M))
        .otherwise(F.lit(0.0))
    )
    return rows.withColumn("r_sep", F.col("r") + shift)


def radius_multiplicity(rows: DataFrame) -> DataFrame:
    """(file_id, r, n, first_line) of every distinct profile radius."""
    return rows.where(F.col("r").isNotNull()).groupBy("file_id", "r").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line")
    )


def reference_profile(rows: DataFrame) -> DataFrame:
    """Canonical profile table: separated radii, depth, harmonic-mean isotropic speeds, r_idx."""
    sep = separate_repeated_radii(rows).drop("r").withColumnRenamed("r_sep", "r")
    w = Window.partitionBy("model_id").orderBy("r", "line_no")
    return sep.select(
        "model_id",
        (F.row_number().over(w) - 1).cast("int").alias("r_idx"),
        "r",
        depth_from_radius("r").alias("depth_km"),
        "rho",
        "vpv",
        "vsv",
        "vph",
        "vsh",
        "eta",
        "qkappa",
        "qmu",
        harmonic_mean("vpv", "vph").alias("vp"),
        harmonic_mean("vsv", "vsh").alias("vs"),
    )


def profile_at_radii(profile: DataFrame, targets: DataFrame, variables) -> DataFrame:
    """Profile values linear in r at each target radius; NULL outside the profile's range.

    ``profile``: (model_id, r, <variables>) with distinct radii; ``targets``:
    (model_id, <keys>, r) where model_id names the profile. The bracket of
    every target is found by one ordered pass over targets and knots of the
    same profile together (an as-of lookup both ways), never by pairing
    every target with every knot.
    """
    knot_struct = F.struct(F.col("r").alias("r"), *variables)
    target_struct = F.struct(*targets.columns)
    knots = profile.select(
        "model_id",
        "r",
        F.lit(0).alias("_kind"),
        knot_struct.alias("_knot"),
        F.lit(None).cast(targets.select(target_struct.alias("t")).schema["t"].dataType).alias("_target"),
    )
    pts = targets.select(
        "model_id",
        "r",
        F.lit(1).alias("_kind"),
        F.lit(None).cast(profile.select(knot_struct.alias("k")).schema["k"].dataType).alias("_knot"),
        target_struct.alias("_target"),
    )
    both = knots.unionByName(pts)
    before = Window.partitionBy("model_id").orderBy("r", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("model_id").orderBy("r", F.col("_kind").desc()).rowsBetween(0, Window.unboundedFollowing)
    both = both.withColumn("_lo", F.last("_knot", ignorenulls=True).over(before))
    both = both.withColumn("_hi", F.first("_knot", ignorenulls=True).over(after))
    found = both.where(F.col("_kind") == 1)
    lo, hi = F.col("_lo"), F.col("_hi")
    exact = lo["r"] == F.col("r")
    t = F.try_divide(F.col("r") - lo["r"], hi["r"] - lo["r"])
    cols = []
    for v in variables:
        interp = lo[v] + t * (hi[v] - lo[v])
        val = F.when(lo.isNull() | hi.isNull(), F.lit(None).cast("double")).when(exact, lo[v]).otherwise(interp)
        cols.append(val.alias(v))
    return found.select("_target.*", *cols)


def layer_radii(layer_rows: DataFrame) -> DataFrame:
    """(model_id, layer, n_rows, mean_r_km rounded to 1e-9 km, min_r_km, max_r_km) per layer file."""
    return layer_rows.groupBy("model_id", "layer").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.round(F.avg("r_km"), 9).alias("mean_r_km"),
        F.min("r_km").alias("min_r_km"),
        F.max("r_km").alias("max_r_km"),
    )


def shift_repeated_layers(radii: DataFrame) -> DataFrame:
    """Raise the k-th layer of each run of equal mean radii by 100 m * k (layers by number)."""
    w = Window.partitionBy("model_id").orderBy("layer")
    starts = F.coalesce(F.lag("mean_r_km").over(w) != F.col("mean_r_km"), F.lit(True))
    runs = radii.withColumn("_run", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    k = F.row_number().over(Window.partitionBy("model_id", "_run").orderBy("layer")) - 1
    runs = runs.withColumn("_k", k)
    shift = F.lit(LAYER_SHIFT_M) * F.col("_k")
    return runs.select(
        "model_id",
        "layer",
        "mean_r_km",
        shift.cast("double").alias("shift_m"),
        (F.lit(1000.0) * F.col("mean_r_km") + shift).alias("radius_m"),
    )


def positional_join(layers: DataFrame, coords: DataFrame) -> DataFrame:
    """Attach to every layer row the coordinates row of the same model and row number.

    An equi-join on (model_id, row_no): both sides are hash-partitioned on
    the key (or the coordinates broadcast when small), so the twelve or so
    layers of a model join their shared coordinates in parallel.
    """
    c = coords.select("model_id", "row_no", "lat", "lon")
    return layers.join(c, ["model_id", "row_no"])
