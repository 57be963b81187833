"""Directions of points from the Earth's centre, and the grid columns nearest to them."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mantlegrid.functions import coords as geo
from mantlegrid.sources import snapshots

AXES = ("x", "y", "z")


def directions(points: DataFrame) -> DataFrame:
    """(point_id, x, y, z): unit vector of every point, from its own coordinate system.

    Points at the origin, of an unknown system, or Cartesian with two
    components have none and are left out. Angles may be of many turns.
    """
    system, three = F.lower(F.trim("coord_system")), F.col("c3").isNotNull()
    first = geo.angle_in_radians(F.when(three, F.col("c2")).otherwise(F.col("c1")), "in_degrees")
    second = geo.angle_in_radians(F.when(three, F.col("c3")).otherwise(F.col("c2")), "in_degrees")
    pole = F.when(system == "geographic", F.lit(geo.HALF_PI) - second).otherwise(second)
    angular = geo.sph_to_cart(F.lit(1.0), first, pole)
    size = F.sqrt(F.col("c1") ** 2 + F.col("c2") ** 2 + F.col("c3") ** 2)
    plain = {axis: F.when(size > 0, F.col(c) / size) for axis, c in zip(AXES, ("c1", "c2", "c3"), strict=True)}
    placed = system.isin("spherical", "geographic") & (~three | (F.col("c1") != 0))
    columns = [F.when(system == "cartesian", plain[a]).when(placed, angular[a]).alias(a) for a in AXES]
    return points.select("point_id", *columns).dropna(subset=list(AXES))


def angle_between(a: str, b: str) -> Column:
    """Angle in radians between unit vectors in columns like ``a_x`` and ``b_x``; exact near 0 and 180 degrees too."""
    apart = [(F.col(f"{a}_{x}") - F.col(f"{b}_{x}")) ** 2 for x in AXES]
    along = [(F.col(f"{a}_{x}") + F.col(f"{b}_{x}")) ** 2 for x in AXES]
    return 2 * F.atan2(F.sqrt(sum(apart[1:], apart[0])), F.sqrt(sum(along[1:], along[0])))


def nearest_columns(points: DataFrame, columns: DataFrame, count: int, folder: str) -> DataFrame:
    """The ``count`` columns (lat, lon) nearest to each point (point_id, x, y, z), by rising distance_deg.

    Space is cut into cubes, and a point is compared with the columns of its
    own and the neighbouring cubes. It is settled once ``count`` columns lie
    within one side length, as no other can then be nearer; the remaining
    points go on with cubes of twice the side. Cubes need no care at the poles
    or the date line. The columns, not the points, are copied to their
    neighbours. ``folder`` takes the intermediate tables.
    """
    spark = points.sparkSession
    lon, lat = F.radians("lon"), F.radians("lat")
    unit = geo.sph_to_cart(F.lit(1.0), lon, F.lit(geo.HALF_PI) - lat)
    columns = snapshots.stage(spark, columns.select("lat", "lon", *[unit[a].alias(f"c_{a}") for a in AXES]), f"{folder}/columns")
    side = min(2.0, 1.5 * 2 * math.sqrt(count / max(columns.count(), 1)))  # holds that many columns where they are spread evenly
    left = points.select("point_id", *[F.col(a).alias(f"p_{a}") for a in AXES])
    settled = []
    while True:
        cubes = {f"in_{a}": F.floor(F.col(f"c_{a}") / side) for a in AXES}
        for name, cube in cubes.items():
            cubes[name] = F.explode(F.array(cube - 1, cube, cube + 1))
        spread = reduce(lambda df, item: df.withColumn(*item), cubes.items(), columns)
        own = left.withColumns({f"in_{a}": F.floor(F.col(f"p_{a}") / side) for a in AXES})
        pairs = own.join(spread, list(cubes), "left").withColumn("angle", angle_between("p", "c"))
        near = F.slice(F.array_sort(F.collect_list(F.when(F.col("angle").isNotNull(), F.struct("angle", "lat", "lon")))), 1, count)
        found = pairs.groupBy("point_id", *[f"p_{a}" for a in AXES]).agg(near.alias("near"))
        enough = (F.size("near") == count) & (2 * F.sin(F.element_at("near", -1)["angle"] / 2) <= side)
        found = snapshots.stage(spark, found.withColumn("done", F.lit(True) if side >= 2 else F.coalesce(enough, F.lit(False))), f"{folder}/nearest")
        settled.append(found.where("done"))
        left = found.where("not done").drop("near", "done")
        if side >= 2 or left.isEmpty():
            break
        side = min(2.0, 2 * side)
    ranked = reduce(DataFrame.unionByName, settled).select("point_id", F.posexplode("near").alias("rank", "column"))
    return ranked.select("point_id", (F.col("rank") + 1).alias("rank"), "column.lat", "column.lon", F.degrees("column.angle").alias("distance_deg"))
