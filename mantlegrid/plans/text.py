"""Jobs over raw text files: scans, layer files, token cubes and 1-D profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mantlegrid.operators import profiles as prof
from mantlegrid.session import output_path
from mantlegrid.sources import snapshots, text
from mantlegrid.sources.tables import earth_models, source_files, source_lines


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return source_lines(spark, root), source_files(spark, root)


def load_text_folder(spark: SparkSession, folder: str, files: DataFrame, out: str) -> DataFrame:
    """Numbered lines (file_id, line_no, line) of the text files in ``folder``/file_id=<id>/.

    ``files`` announces file_id, kind and n_lines. Below ``out`` the job
    writes the lines, every file with its kind and number of lines
    (``files``) and those that differ from what was announced
    (``differing_files``); a file that was not announced counts as one.
    """
    lines = text.text_file_lines(spark, folder)
    file_id = F.regexp_extract("file_path", r"/file_id=(\d+)/[^/]*$", 1).cast("long")
    stored = snapshots.write_table(lines.select(file_id.alias("file_id"), "line_no", "line"), f"{out}/lines")
    found = stored.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_found"))
    known = files.select("file_id", "kind", "n_lines").join(found, "file_id", "full")
    register = snapshots.write_table(known.withColumn("n_found", F.coalesce("n_found", F.lit(0))), f"{out}/files")
    snapshots.write_table(register.where(~F.col("n_lines").eqNullSafe(F.col("n_found"))), f"{out}/differing_files")
    return stored


def scan_delimited_text(spark: SparkSession, root: str) -> DataFrame:
    """Every data token of keyed tables and profiles under its header field name."""
    lines, files = _inputs(spark, root)
    return text.scan_delimited(lines, files, ["keyed_table", "profile"])


def scan_layer_files(spark: SparkSession, root: str) -> DataFrame:
    """Layer-file rows with layer number and 0-based row position."""
    lines, files = _inputs(spark, root)
    rows = text.layer_rows(lines, files)
    return rows.select("model_id", "layer", "row_no", "r_km", "vp", "dvp_pct", "vs", "dvs_pct")


def cube_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Declared cube shape and depth axis of every token-cube model."""
    return earth_models(spark, root).where(F.col("layout") == "flat_tokens").select(
        "model_id", "n_r", "n_lat", "n_lon", "depth_axis_km", "cmb_depth_km"
    )


def scan_flat_cube(spark: SparkSession, root: str) -> DataFrame:
    """Every token of each token cube with its position mapped to layer, lat and lon indices."""
    lines, files = _inputs(spark, root)
    toks = text.cube_tokens(lines, files).join(cube_shapes(spark, root), "model_id")
    plane = F.col("n_lat") * F.col("n_lon")
    return toks.select(
        "model_id",
        "pos",
        F.floor(F.col("pos") / plane).cast("int").alias("r_pos"),
        F.pmod(F.floor(F.col("pos") / F.col("n_lon")), F.col("n_lat")).cast("int").alias("lat_pos"),
        F.pmod(F.col("pos"), F.col("n_lon")).cast("int").alias("lon_pos"),
        "value",
    )


def roll_lon_halves(spark: SparkSession, root: str) -> DataFrame:
    """Token-cube longitudes re-indexed so the eastern half (from 180 E) comes first."""
    cube = scan_flat_cube(spark, root).join(cube_shapes(spark, root), "model_id")
    cube = cube.where(F.col("pos") < F.col("n_r") * F.col("n_lat") * F.col("n_lon"))
    half = F.floor(F.col("n_lon") / 2)
    lon_idx = F.pmod(F.col("lon_pos") + half, F.col("n_lon")).cast("int")
    return cube.select(
        "model_id",
        "pos",
        "lon_pos",
        lon_idx.alias("lon_idx"),
        (F.lit(-180.0) + (lon_idx + F.lit(0.5)) * F.lit(360.0) / F.col("n_lon")).alias("lon"),
        "value",
    )


def cell_centre_axis(spark: SparkSession, root: str) -> DataFrame:
    """Latitude, longitude (after the half roll) and depth axes of every token-cube model."""
    shapes = cube_shapes(spark, root)
    lat = shapes.select(
        "model_id",
        F.lit("lat").alias("dim"),
        F.explode(F.sequence(F.lit(0), F.col("n_lat") - 1)).alias("idx"),
        "n_lat",
    ).select("model_id", "dim", "idx", (F.lit(90.0) - (F.col("idx") + 0.5) * 180.0 / F.col("n_lat")).alias("value"))
    lon = shapes.select(
        "model_id",
        F.lit("lon").alias("dim"),
        F.explode(F.sequence(F.lit(0), F.col("n_lon") - 1)).alias("idx"),
        "n_lon",
    ).select("model_id", "dim", "idx", (F.lit(-180.0) + (F.col("idx") + 0.5) * 360.0 / F.col("n_lon")).alias("value"))
    depth = shapes.select(
        "model_id", F.lit("depth").alias("dim"), F.posexplode("depth_axis_km").alias("idx", "value")
    )
    return lat.unionByName(lon).unionByName(depth).select(
        "model_id", "dim", F.col("idx").cast("int").alias("idx"), "value"
    )


def order_layer_files(spark: SparkSession, root: str) -> DataFrame:
    """Each model's layer files in numeric order of their embedded layer number."""
    files = source_files(spark, root).where(F.col("kind") == "layer")
    files = files.withColumn("layer", text.layer_number("file_name"))
    w = Window.partitionBy("model_id").orderBy("layer", "file_id")
    return files.select(
        "model_id", "file_id", "file_name", "layer", F.row_number().over(w).cast("int").alias("layer_rank")
    )


def positional_layer_join(spark: SparkSession, root: str) -> DataFrame:
    """Every layer row with the coordinates row of the same model and row position."""
    lines, files = _inputs(spark, root)
    layers = text.layer_rows(lines, files).drop("lat", "lon")
    coords = text.coordinate_rows(lines, files)
    joined = prof.positional_join(layers, coords)
    return joined.select("model_id", "layer", "row_no", "lat", "lon", "r_km", "vp", "dvp_pct", "vs", "dvs_pct")


def mean_layer_radius(spark: SparkSession, root: str) -> DataFrame:
    """Rows, mean radius and radius spread of each layer file."""
    lines, files = _inputs(spark, root)
    return prof.layer_radii(text.layer_rows(lines, files))


def shift_repeated_layers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct radii for layers sharing a mean radius with the layer before them."""
    return prof.shift_repeated_layers(mean_layer_radius(spark, root))


def profile_lines(spark: SparkSession, root: str) -> DataFrame:
    lines, files = _inputs(spark, root)
    return text.profile_rows(lines, files)


def separate_duplicate_radii(spark: SparkSession, root: str) -> DataFrame:
    """Profile radii with repeated neighbours pulled 0.1 m apart."""
    rows = prof.separate_repeated_radii(profile_lines(spark, root))
    return rows.select("file_id", "line_no", F.col("r").alias("r_orig"), F.col("r_sep").alias("r"))


def radius_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Multiplicity and first line of every profile radius value."""
    return prof.radius_multiplicity(profile_lines(spark, root))


def reference_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The canonical profile table of every profile file (not persisted)."""
    return prof.reference_profile(profile_lines(spark, root))


def ingest_reference_profile(spark: SparkSession, root: str) -> DataFrame:
    """Parse, separate, sort and complete every 1-D profile; write the profile table by model."""
    profile = reference_profiles(spark, root)
    return snapshots.write_table(profile, output_path(spark, "profiles", root), partition_by=["model_id"])


def axis_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lat, lon and depth values of each keyed table, with counts and first appearance."""
    lines, files = _inputs(spark, root)
    rows = text.keyed_table_rows(lines, files)
    long = rows.select(
        "file_id",
        "line_no",
        F.explode(
            F.array(
                F.struct(F.lit("lat").alias("dim"), F.col("lat").alias("value")),
                F.struct(F.lit("lon").alias("dim"), F.col("lon").alias("value")),
                F.struct(F.lit("depth").alias("dim"), F.col("depth_km").alias("value")),
            )
        ).alias("_v"),
    ).select("file_id", "line_no", "_v.dim", "_v.value")
    long = long.where(F.col("value").isNotNull())
    per_value = long.groupBy("file_id", "dim", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line")
    )
    w = Window.partitionBy("file_id", "dim").orderBy("first_line", "value")
    return per_value.withColumn("ord", F.row_number().over(w).cast("int"))
