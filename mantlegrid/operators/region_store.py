"""A grid table stored for regional reads.

The cells of a model are cut into tiles of neighbouring latitudes and
longitudes, each with its full depth, since regions are narrow on the map but
often reach far down. Every file belongs to one tile, and a small index keeps
the ranges that each file covers. A request is held against the index first,
and only the files that can hold some of its cells are opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mantlegrid import EARTH_RADIUS_M
from mantlegrid.functions.values import wrap_lon
from mantlegrid.operators.grid import axis_index_tables
from mantlegrid.operators.sections import selected_value
from mantlegrid.sources import snapshots

SPARE = 1e-6
"""Degrees and kilometres by which a cell may lie outside the bounds and still belong to a region."""

FILL = 0.8
"""Share of a file's room that tiles are planned to use, as rows and columns do not divide evenly."""


def write_store(cells: DataFrame, path: str, cells_per_file: int) -> DataFrame:
    """Write the cells in tiles of at most ``cells_per_file`` cells and return the index of the files.

    Index: model_id, tile, file, n_cells and the least and greatest depth_km, lat and lon.
    """
    spark = cells.sparkSession
    _, lat, lon = axis_index_tables(cells)
    ends = [t.groupBy("model_id").agg((F.max(i) + 1).alias(n)) for t, i, n in ((lat, "lat_idx", "n_lat"), (lon, "lon_idx", "n_lon"))]
    plan = cells.groupBy("model_id").agg(F.count(F.lit(1)).alias("n")).join(ends[0], "model_id").join(ends[1], "model_id")
    # Tiles are about as many degrees high as wide: half as many bands of latitude as strips of longitude.
    files = F.col("n") / F.lit(FILL * cells_per_file)
    plan = plan.withColumn("bands", F.least(F.ceil(F.sqrt(files / 2)), "n_lat")).withColumn("strips", F.least(F.ceil(files / F.col("bands")), "n_lon"))
    plan = snapshots.stage(spark, plan.drop("n"), f"{path}/plan")
    band = F.floor(F.col("lat_idx") * F.col("bands") / F.col("n_lat"))
    strip = F.floor(F.col("lon_idx") * F.col("strips") / F.col("n_lon"))
    placed = cells.join(lat, ["model_id", "lat"]).join(lon, ["model_id", "lon"]).join(plan, "model_id")
    tiled = placed.select(*cells.columns, (band * F.col("strips") + strip).alias("tile"))
    tiled = tiled.repartition("model_id", "tile").sortWithinPartitions("model_id", "tile", "depth_km")
    writer = tiled.write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", cells_per_file)
    writer.partitionBy("model_id", "tile").parquet(f"{path}/cells")
    stored = spark.read.schema(tiled.schema).parquet(f"{path}/cells")
    bounds = [f(c).alias(f"{n}_{c}") for c in ("depth_km", "lat", "lon") for f, n in ((F.min, "least"), (F.max, "most"))]
    index = stored.groupBy("model_id", "tile", F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("n_cells"), *bounds)
    return snapshots.write_table(index, f"{path}/index")


def with_bounds(requests: DataFrame) -> DataFrame:
    """Add the bounds of each region: south, north, west, width (degrees eastwards, the shorter way round), top_km and bottom_km (depths)."""
    turn = F.pmod(F.col("lon1") - F.col("lon0"), F.lit(360.0))
    east = turn <= 180 + SPARE
    surface = F.lit(EARTH_RADIUS_M / 1000)
    return requests.withColumns(
        {
            "south": F.least("lat0", "lat1"),
            "north": F.greatest("lat0", "lat1"),
            "west": wrap_lon(F.when(east, F.col("lon0")).otherwise(F.col("lon1"))),
            "width": F.when(east, turn).otherwise(F.lit(360.0) - turn),
            "top_km": surface - F.greatest("r_top_km", "r_bottom_km"),
            "bottom_km": surface - F.least("r_top_km", "r_bottom_km"),
        }
    )


def _meets(least: str, most: str, low: Column, high: Column) -> Column:
    return (F.col(least) <= high + SPARE) & (F.col(most) >= low - SPARE)


def read_regions(spark: SparkSession, path: str, requests: DataFrame, folder: str) -> DataFrame:
    """Answer every request from the store with the cells of its region.

    ``requests``: section_id, model_id, variable, lon0, lat0, lon1, lat1,
    r_top_km and r_bottom_km. Returns section_id, n_cells, n_values (cells
    with a value of the variable), mean, files_read and files_total.
    ``folder`` takes the list of files per request.
    """
    index = spark.read.parquet(f"{path}/index")
    bounded = with_bounds(requests)
    west, east = F.col("west"), F.col("west") + F.col("width")
    around = [_meets("least_lon", "most_lon", west + turn, east + turn) for turn in (-360.0, 0.0, 360.0)]
    possible = (
        _meets("least_depth_km", "most_depth_km", F.col("top_km"), F.col("bottom_km"))
        & _meets("least_lat", "most_lat", F.col("south"), F.col("north"))
        & (around[0] | around[1] | around[2])
    )
    wanted = snapshots.stage(spark, bounded.join(index, "model_id").where(possible).select(*bounded.columns, "tile", "file"), folder)

    # Spark's driver knows the files of every table that it reads; here it is given the few that are needed.
    files = [f"{path}/cells/model_id={r.model_id}/tile={r.tile}/{r.file}" for r in wanted.select("model_id", "tile", "file").distinct().collect()]
    counts = wanted.groupBy("section_id").agg(F.count(F.lit(1)).alias("files_read"))
    totals = index.groupBy("model_id").agg(F.count(F.lit(1)).alias("files_total"))
    result = requests.select("section_id", "model_id").join(counts, "section_id", "left").join(totals, "model_id", "left")
    if files:
        cells = spark.read.option("basePath", f"{path}/cells").parquet(*files).withColumn("file", F.col("_metadata.file_name"))
        inside = (
            F.col("depth_km").between(F.col("top_km") - SPARE, F.col("bottom_km") + SPARE)
            & F.col("lat").between(F.col("south") - SPARE, F.col("north") + SPARE)
            & (F.pmod(F.col("lon") - F.col("west") + SPARE, F.lit(360.0)) <= F.col("width") + 2 * SPARE)
        )
        found = wanted.join(cells, ["model_id", "tile", "file"]).where(inside).withColumn("value", selected_value(F.col("variable")))
        found = found.groupBy("section_id").agg(F.count(F.lit(1)).alias("n_cells"), F.count("value").alias("n_values"), F.avg("value").alias("mean"))
        result = result.join(found, "section_id", "left")
    else:
        result = result.withColumns({"n_cells": F.lit(0), "n_values": F.lit(0), "mean": F.lit(None).cast("double")})
    none = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_cells", "n_values", "files_read", "files_total")]
    return result.select("section_id", none[0], none[1], "mean", none[2], none[3])
