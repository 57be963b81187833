"""Per-layer statistics of gridded models.

All of these aggregate per (model, depth) first, with every variable as its
own aggregate column, and only then turn the small result into one row per
variable. The cube is never multiplied by the number of variables before
the shuffle, and the partial aggregates combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mantlegrid import VARIABLES
from mantlegrid.functions.values import pct_difference


def _stack(df: DataFrame, keys, variables, fields) -> DataFrame:
    parts = ", ".join(
        f"'{v}', " + ", ".join(f"`{v}__{f}`" for f in fields) for v in variables
    )
    names = ", ".join(fields)
    return df.selectExpr(*keys, f"stack({len(variables)}, {parts}) as (variable, {names})")


def layer_means(cells: DataFrame, variables=VARIABLES) -> DataFrame:
    """(model_id, depth_km, variable, mean, n) for variables with values in the layer."""
    aggs = []
    for v in variables:
        aggs += [F.avg(v).alias(f"{v}__mean"), F.count(v).alias(f"{v}__n")]
    per_layer = cells.groupBy("model_id", "depth_km").agg(*aggs)
    stacked = _stack(per_layer, ["model_id", "depth_km"], variables, ["mean", "n"])
    return stacked.where(F.col("n") > 0)


def weighted_layer_means(cells: DataFrame, variables=VARIABLES) -> DataFrame:
    """Area-weighted layer means: weight cos(lat), each meridian counted once.

    ``cells`` should already have the repeated seam meridian removed.
    Cells at the poles weigh exactly 0 (the cosine there is only close to
    0 in floating point); a layer whose weights are all 0 has a NULL mean.
    """
    w = F.when(F.abs("lat") == 90, F.lit(0.0)).otherwise(F.cos(F.radians("lat")))
    aggs = []
    for v in variables:
        has = F.col(v).isNotNull()
        aggs += [
            F.sum(F.when(has, w * F.col(v))).alias(f"{v}__wsum"),
            F.sum(F.when(has, w)).alias(f"{v}__w"),
            F.count(v).alias(f"{v}__n"),
        ]
    per_layer = cells.groupBy("model_id", "depth_km").agg(*aggs)
    stacked = _stack(per_layer, ["model_id", "depth_km"], variables, ["wsum", "w", "n"])
    return stacked.where(F.col("n") > 0).select(
        "model_id",
        "depth_km",
        "variable",
        F.try_divide(F.col("wsum"), F.col("w")).alias("mean"),
        F.col("w").alias("weight"),
        "n",
    )


def layer_statistics(cells: DataFrame, filled: DataFrame, variables=VARIABLES) -> DataFrame:
    """Cells, NULL count, min, max, mean and sample deviation per layer and filled variable."""
    aggs = [F.count(F.lit(1)).alias("_cells")]
    for v in variables:
        aggs += [
            F.count(v).alias(f"{v}__n"),
            F.min(v).alias(f"{v}__min"),
            F.max(v).alias(f"{v}__max"),
            F.avg(v).alias(f"{v}__mean"),
            F.stddev_samp(v).alias(f"{v}__sd"),
        ]
    per_layer = cells.groupBy("model_id", "depth_km").agg(*aggs)
    stacked = _stack(
        per_layer, ["model_id", "depth_km", "_cells"], variables, ["n", "min", "max", "mean", "sd"]
    )
    stacked = stacked.join(filled, ["model_id", "variable"])
    return stacked.select(
        "model_id",
        "depth_km",
        "variable",
        F.col("_cells").alias("n_cells"),
        (F.col("_cells") - F.col("n")).alias("n_null"),
        F.col("min").alias("min_value"),
        F.col("max").alias("max_value"),
        "mean",
        F.when(F.col("n") >= 2, F.col("sd")).alias("stddev"),
    )


def layer_quantiles(
    cells: DataFrame, variables=VARIABLES, quantiles=(0.1, 0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per layer and variable from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group, merges
    summaries across partitions and returns values taken from the data;
    its rank error is at most n / accuracy.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    aggs = []
    for v in variables:
        aggs += [
            F.count(v).alias(f"{v}__n"),
            F.percentile_approx(v, qs, accuracy).alias(f"{v}__q"),
        ]
    per_layer = cells.groupBy("model_id", "depth_km").agg(*aggs)
    stacked = _stack(per_layer, ["model_id", "depth_km"], variables, ["n", "q"])
    return stacked.where(F.col("n") > 0).select(
        "model_id",
        "depth_km",
        "variable",
        "n",
        *[F.col("q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(quantiles)],
    )


def layer_mean_perturbations(cells: DataFrame, variables) -> DataFrame:
    """One row per cell and variable: value, its layer's plain mean and the percent difference.

    The per-layer means are a small table joined back to the cells, so the
    cube is not shuffled by layer (a window per layer would put a whole
    layer of a hot model into one task).
    """
    means = layer_means(cells, variables).select("model_id", "depth_km", "variable", F.col("mean").alias("layer_mean"))
    long = cells.select("model_id", "depth_km", "lat", "lon", *variables).unpivot(
        ["model_id", "depth_km", "lat", "lon"], list(variables), "variable", "value"
    )
    long = long.where(F.col("value").isNotNull())
    return long.join(means, ["model_id", "depth_km", "variable"]).select(
        "model_id",
        "depth_km",
        "lat",
        "lon",
        "variable",
        "value",
        "layer_mean",
        pct_difference("value", "layer_mean").alias("pct"),
    )


def vertical_gradients(cells: DataFrame, variables=VARIABLES) -> DataFrame:
    """Change of each variable per km of radius between every layer and the next deeper one.

    Each place is compared with the cell below it; where that is not in the
    next layer, as cells can be missing, the place does not count. The
    lists per layer hold one entry per depth found below it, so they are no
    longer than the depth axis.
    """
    down = Window.partitionBy("model_id", "lat", "lon").orderBy("depth_km")
    below = cells.withColumn("below", F.lead(F.struct("depth_km", *variables)).over(down))
    aggs = []
    for v in variables:
        gradient = (F.col(v) - F.col(f"below.{v}")) / (F.col("below.depth_km") - F.col("depth_km"))
        aggs += [
            F.count(v).alias(f"{v}__filled"),
            F.count(gradient).alias(f"{v}__n"),
            F.avg(gradient).alias(f"{v}__mean_gradient"),
            F.max(F.abs(gradient)).alias(f"{v}__max_abs_gradient"),
        ]
    pairs = below.groupBy("model_id", "depth_km", F.col("below.depth_km").alias("next_km")).agg(*aggs)
    fields = [c for c in pairs.columns if "__" in c and not c.endswith("__filled")]
    layers = pairs.groupBy("model_id", F.col("depth_km").alias("depth_top_km")).agg(
        F.collect_list(F.struct("next_km", *fields)).alias("found"),
        *[F.sum(f"{v}__filled").alias(f"{v}__layer") for v in variables],
    )
    model = Window.partitionBy("model_id")
    layers = layers.select(
        "model_id",
        "depth_top_km",
        F.lead("depth_top_km").over(model.orderBy("depth_top_km")).alias("depth_bottom_km"),
        "found",
        *[F.sum(f"{v}__layer").over(model).alias(f"{v}__filled") for v in variables],
    ).where(F.col("depth_bottom_km").isNotNull())
    pair = F.get(F.filter("found", lambda x: x["next_km"] == F.col("depth_bottom_km")), F.lit(0))
    layers = layers.withColumn("pair", pair).select("*", *[F.col(f"pair.{c}").alias(c) for c in fields])
    keys = ["model_id", "depth_top_km", "depth_bottom_km"]
    stacked = _stack(layers, keys, variables, ["filled", "n", "mean_gradient", "max_abs_gradient"])
    return stacked.where(F.col("filled") > 0).select(
        *keys, "variable", F.coalesce("n", F.lit(0)).alias("n"), "mean_gradient", "max_abs_gradient"
    )
