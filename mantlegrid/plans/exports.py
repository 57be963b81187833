"""Grids as plain text for plotting tools that read nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mantlegrid import VARIABLES
from mantlegrid.operators.cells import filled_variables
from mantlegrid.operators.grid import densify, drop_repeated_meridian
from mantlegrid.plans.cells import stored_cells
from mantlegrid.session import output_path
from mantlegrid.sources import snapshots, text

PLACE = ("lat", "lon", "depth_km")
FIELDS = (*PLACE, *VARIABLES)
"""Fields of an exported file, as far as its model fills them."""


def bipolar_cells(cells: DataFrame) -> DataFrame:
    """Cells with longitudes in [-180, 180). Where two meet, the one delivered there stays."""
    west = F.col("lon") >= 180
    moved = drop_repeated_meridian(cells).withColumn("own", ~west).withColumn("lon", F.when(west, F.col("lon") - 360).otherwise(F.col("lon")))
    kept = moved.groupBy("model_id", "depth_km", "lat", "lon").agg(F.max(F.struct("own", *VARIABLES)).alias("cell"))
    return kept.select("model_id", "depth_km", "lat", "lon", *[f"cell.{v}" for v in VARIABLES])


def layer_lines(cells: DataFrame) -> DataFrame:
    """(model_id, depth_km, lon, lat, line): the text lines of every layer; the header has no lon and lat.

    Numbers are written so that they read back exactly; missing ones as NaN.
    """
    filled = F.broadcast(filled_variables(cells).groupBy("model_id").agg(F.collect_set("variable").alias("filled")))
    names = F.concat(F.lit(" ".join(PLACE)), *[F.when(F.array_contains("filled", v), F.lit(f" {v}")).otherwise("") for v in VARIABLES])
    values = [F.when(F.array_contains("filled", v), F.concat(F.lit(" "), F.coalesce(F.col(v).cast("string"), F.lit("NaN")))).otherwise("") for v in VARIABLES]
    line = F.concat(F.concat_ws(" ", *[F.col(c).cast("string") for c in PLACE]), *values)
    rows = densify(cells).join(filled, "model_id").select("model_id", "depth_km", "lon", "lat", line.alias("line"))
    nowhere = F.lit(None).cast("double")
    headers = cells.select("model_id", "depth_km").distinct().join(filled, "model_id")
    return rows.unionByName(headers.select("model_id", "depth_km", nowhere.alias("lon"), nowhere.alias("lat"), names.alias("line")))


def export_layer_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every layer of every model as one text file and return the files' data lines, read back.

    A file lies in the folder of its model and depth. The whole export is
    replaced, so no file of a withdrawn layer stays. Lines run through
    latitude first, then longitude. Every layer is written by a task of its
    own; its lines are read back by as many tasks as the file has splits.
    """
    folder = output_path(spark, "layer_files", root)
    cells = snapshots.stage(spark, bipolar_cells(stored_cells(spark, root)), output_path(spark, "staging/export_cells", root))
    layers = cells.select("model_id", "depth_km").distinct()
    layers = snapshots.stage(spark, layers.withColumn("task", F.row_number().over(Window.orderBy("model_id", "depth_km"))), output_path(spark, "staging/export_layers", root))
    lines = layer_lines(cells).join(F.broadcast(layers), ["model_id", "depth_km"]).repartitionById(max(1, layers.count()), "task")
    lines = lines.sortWithinPartitions("model_id", "depth_km", F.col("lon").asc_nulls_first(), "lat")
    writer = lines.select("model_id", "depth_km", "line").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("model_id", "depth_km").text(folder)

    stored = text.text_file_lines(spark, folder).withColumn("toks", text.tokens("line"))
    header = stored.where("line_no = 1").select("file_path", F.col("toks").alias("header"))
    rows = stored.where("line_no > 1").join(F.broadcast(header), "file_path")

    def field(name: str) -> F.Column:
        place = F.array_position("header", name).cast("int")
        return text.parse_double(F.when(place > 0, F.try_element_at("toks", F.greatest(place, F.lit(1))))).alias(name)

    model = F.regexp_extract("file_path", r"/model_id=(\d+)/", 1).cast("long").alias("model_id")
    return rows.select(model, field("depth_km"), "line_no", field("lat"), field("lon"), *[field(v) for v in VARIABLES])
