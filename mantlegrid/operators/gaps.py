"""Filling the holes of a grid from the nearest values of the same layer.

Holes are few and lie next to delivered cells. So space is cut into cubes a
little wider than the grid's steps, and each hole, not each cell, is copied to
the cubes around it to meet their cells. A hole without a value within one side
length goes on with cubes of twice the side, until all are filled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mantlegrid import VARIABLES
from mantlegrid.functions.coords import unit_vector
from mantlegrid.operators.directions import AXES, angle_between
from mantlegrid.operators.sections import selected_value
from mantlegrid.sources import snapshots

TIE_DEG = 0.001
"""Values at most this much farther than the nearest count as nearest too."""

GAP = ["model_id", "depth_km", "lat", "lon", "variable"]

_CUBES = [f"in_{a}" for a in AXES]


def gaps(dense: DataFrame) -> DataFrame:
    """(model_id, depth_km, lat, lon, variable) of every missing value whose layer has values of the variable.

    ``dense``: one row for every depth, latitude and longitude of each model.
    """
    filled = dense.groupBy("model_id", "depth_km").agg(*[F.count(v).alias(v) for v in VARIABLES])
    filled = filled.unpivot(["model_id", "depth_km"], list(VARIABLES), "variable", "n").where("n > 0").drop("n")
    missing = dense.select(*GAP[:4], *VARIABLES).unpivot(GAP[:4], list(VARIABLES), "variable", "value").where("value is null").drop("value")
    return missing.join(F.broadcast(filled), ["model_id", "depth_km", "variable"], "left_semi").select(*GAP)


def fill_gaps(dense: DataFrame, folder: str) -> DataFrame:
    """Every gap of ``dense`` with the plain mean of its nearest delivered values by great-circle distance.

    Returns the gap, value, n_used (values averaged) and distance_deg. Filled
    values fill no other gap. ``folder`` takes the intermediate tables.
    """
    spark = dense.sparkSession
    axes = dense.groupBy("model_id").agg(F.countDistinct("lat").alias("n_lat"), F.countDistinct("lon").alias("n_lon"))
    # One and a half steps of the coarser axis: the four neighbours are within reach.
    steps = snapshots.stage(spark, axes.select("model_id", F.least(F.lit(2.0), F.radians(540 / F.least(2 * F.col("n_lat"), "n_lon"))).alias("side")), f"{folder}/steps")

    def placed(rows: DataFrame, name: str, of: str = "") -> DataFrame:
        return rows.withColumns({f"{name}_{a}": x for a, x in zip(AXES, unit_vector(F.col(f"{of}lon"), F.col(f"{of}lat")), strict=True)})

    left = snapshots.stage(spark, placed(gaps(dense), "g").join(F.broadcast(steps), "model_id"), f"{folder}/gaps")
    settled = []
    while not left.isEmpty():
        wanted = left.select("model_id", "depth_km", "side").distinct()
        cells = placed(dense, "c").join(F.broadcast(wanted), ["model_id", "depth_km"])
        cells = cells.withColumns({c: F.floor(F.col(f"c_{a}") / F.col("side")) for a, c in zip(AXES, _CUBES, strict=True)})
        # Places are computed again after the join: coordinates of a grid take less room on the way than unit vectors.
        cells = cells.select("model_id", "depth_km", *_CUBES, F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"), *VARIABLES)
        near = left
        for a, c in zip(AXES, _CUBES, strict=True):
            own = F.floor(F.col(f"g_{a}") / F.col("side"))
            near = near.withColumn(c, F.explode(F.array(own - 1, own, own + 1)))
        pairs = near.select(*GAP, "side", *_CUBES).join(cells, ["model_id", "depth_km", *_CUBES]).withColumn("value", selected_value(F.col("variable"))).where("value is not null")
        pairs = placed(placed(pairs, "g"), "c", "c_").withColumn("angle", F.degrees(angle_between("g", "c")))
        # Values beyond one side length settle no gap, unless the cubes reach all round.
        pairs = pairs.where((2 * F.sin(F.radians("angle") / 2) <= 1.001 * F.col("side")) | (F.col("side") >= 2))
        found = pairs.groupBy(*GAP).agg(F.collect_list(F.struct("angle", "value")).alias("near"))
        found = left.join(found, GAP, "left").withColumn("nearest", F.array_min("near")["angle"])
        # All ties must be within one side length too, where no cell can be missed.
        done = (2 * F.sin(F.radians(F.col("nearest") + TIE_DEG) / 2) <= F.col("side")) | (F.col("side") >= 2)
        found = snapshots.stage(spark, found.withColumn("done", F.coalesce(done, F.lit(False))), f"{folder}/found")
        settled.append(found.where("done"))
        left = found.where("not done").drop("near", "nearest", "done").withColumn("side", F.least(F.lit(2.0), 2 * F.col("side")))
    if not settled:
        return left.select(*GAP, F.lit(None).cast("double").alias("value"), F.lit(0).cast("long").alias("n_used"), F.lit(None).cast("double").alias("distance_deg"))
    used = F.filter("near", lambda x: x["angle"] <= F.col("nearest") + TIE_DEG)
    every = reduce(DataFrame.unionByName, settled).withColumn("used", used)
    total = F.aggregate("used", F.lit(0.0), lambda s, x: s + x["value"])
    return every.select(*GAP, (total / F.size("used")).alias("value"), F.size("used").cast("long").alias("n_used"), F.round("nearest", 4).alias("distance_deg"))


def with_filled(dense: DataFrame, filled: DataFrame) -> DataFrame:
    """The grid with its filled values in place; delivered values stay as they are.

    Only the cells with gaps meet the filled values. They are told by the
    variables that have gaps in their layer, of which every missing value is one.
    """
    layers = filled.groupBy("model_id", "depth_km").agg(F.collect_set("variable").alias("gappy"))
    dense = dense.join(F.broadcast(layers), ["model_id", "depth_km"], "left")
    gap = F.coalesce(reduce(Column.__or__, [F.col(v).isNull() & F.array_contains("gappy", v) for v in VARIABLES]), F.lit(False))
    wide = filled.groupBy(*GAP[:4]).pivot("variable", list(VARIABLES)).agg(F.first("value"))
    wide = wide.select(*GAP[:4], *[F.col(v).alias(f"new_{v}") for v in VARIABLES])
    mended = dense.where(gap).join(wide, GAP[:4], "left").select(*GAP[:4], *[F.coalesce(v, f"new_{v}").alias(v) for v in VARIABLES])
    return dense.where(~gap).select(*GAP[:4], *VARIABLES).unionByName(mended)
