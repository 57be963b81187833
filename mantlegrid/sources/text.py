"""Parsing raw text files held as (file_id, line_no, line) rows.

Files are whitespace-separated text: keyed tables with a header, flat
token cubes, coordinate and layer files without a header, and 1-D profiles
with a header. Positions inside a file (a line's row number, a token's
global position) are running counts over the file in ``line_no`` order.
They are computed in two passes over fixed-size blocks of lines, so no
task ever has to hold or sort a whole file, however large it is.

``text_file_lines`` reads files from storage into the same row shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mantlegrid.functions.values import nan_to_null

LINE_BLOCK = 65536
"""Lines per block of the two-pass running counts."""

SEPARATORS = "[ \t]+"


def tokens(line: Column | str = "line") -> Column:
    """Whitespace-separated tokens of a line; a blank line gives an empty array."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(line, r"^[ \t]+|[ \t]+$", "")
    return F.filter(F.split(trimmed, SEPARATORS), lambda t: t != "")


def parse_double(token: Column) -> Column:
    """Token as a double; NaN, unparsable and missing tokens give NULL."""
    return nan_to_null(token.try_cast("double"))


def token_at(toks: Column, i: int) -> Column:
    """The i-th (0-based) token as a double, NULL when absent or unparsable."""
    return parse_double(F.try_element_at(toks, F.lit(i + 1)))


def layer_number(file_name: Column | str = "file_name") -> Column:
    """Layer number: the fourth dot-separated part of the file name, as an integer."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_element_at(F.split(name, r"\."), F.lit(4)).try_cast("int")


def lines_of_kind(lines: DataFrame, files: DataFrame, kinds) -> DataFrame:
    """Lines of the files of the given kinds, with the file's model and name."""
    chosen = files.where(F.col("kind").isin(*kinds)).select("file_id", "model_id", "file_name", "kind")
    return lines.join(chosen, "file_id")


def running_offset(df: DataFrame, count_col: str, by: str = "file_id", order: str = "line_no") -> DataFrame:
    """Add ``offset``: the sum of ``count_col`` over earlier rows of the same ``by`` group.

    Pass 1 totals every block of ``LINE_BLOCK`` lines and prefix-sums the
    (small) block table per file; pass 2 runs a window inside each block
    only. Block windows are bounded, so a huge file spreads over many
    tasks instead of landing in one.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(LINE_BLOCK)))
    totals = blocked.groupBy(by, "_block").agg(F.sum(count_col).alias("_tot"))
    w_blocks = Window.partitionBy(by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_start", F.coalesce(F.sum("_tot").over(w_blocks), F.lit(0))).drop("_tot")
    w_in = Window.partitionBy(by, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = blocked.withColumn("_inner", F.coalesce(F.sum(count_col).over(w_in), F.lit(0)))
    return (
        inner.join(starts, [by, "_block"])
        .withColumn("offset", (F.col("_start") + F.col("_inner")).cast("long"))
        .drop("_block", "_start", "_inner")
    )


def numbered_rows(lines: DataFrame) -> DataFrame:
    """Add ``row_no``: 0-based position of each line among its file's lines by line_no."""
    counted = lines.withColumn("_one", F.lit(1))
    return running_offset(counted, "_one").withColumnRenamed("offset", "row_no").drop("_one")


def header_fields(lines: DataFrame, files: DataFrame, kinds) -> tuple[DataFrame, DataFrame]:
    """(header per file, data lines): line 1 names the fields of every later line."""
    rows = lines_of_kind(lines, files, kinds)
    header = rows.where(F.col("line_no") == 1).select("file_id", tokens("line").alias("header"))
    data = rows.where(F.col("line_no") > 1).withColumn("toks", tokens("line")).where(F.size("toks") > 0)
    return header, data


def scan_delimited(lines: DataFrame, files: DataFrame, kinds) -> DataFrame:
    """(file_id, line_no, field, value): every data token under its header field name."""
    header, data = header_fields(lines, files, kinds)
    joined = data.join(header, "file_id")
    fields = joined.select(
        "file_id", "line_no", "toks", F.posexplode("header").alias("_pos", "field")
    )
    return fields.select(
        "file_id",
        "line_no",
        "field",
        parse_double(F.try_element_at("toks", F.col("_pos") + 1)).alias("value"),
    )


def named_columns(lines: DataFrame, files: DataFrame, kinds, names) -> DataFrame:
    """Data lines with one double column per requested header field name."""
    header, data = header_fields(lines, files, kinds)
    joined = data.join(header, "file_id")
    cols = [
        parse_double(F.try_element_at("toks", F.array_position("header", name).cast("int"))).alias(name)
        for name in names
    ]
    return joined.select("file_id", "model_id", "line_no", *cols)


KEYED_FIELDS = ("lat", "lon", "depth_km", "dvp_pct")
"""Column order of keyed tables: latitude, longitude, depth, P perturbation."""


def keyed_table_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of keyed tables as (file_id, model_id, line_no, lat, lon, depth_km, dvp_pct)."""
    rows = lines_of_kind(lines, files, ["keyed_table"]).where(F.col("line_no") > 1)
    rows = rows.withColumn("toks", tokens("line")).where(F.size("toks") > 0)
    return rows.select(
        "file_id", "model_id", "line_no", *[token_at(F.col("toks"), i).alias(n) for i, n in enumerate(KEYED_FIELDS)]
    )


LAYER_FIELDS = ("r_km", "depth_km", "vp", "dvp_pct", "vs", "dvs_pct")
"""Column order of layer files."""

COORDINATE_FIELDS = ("geodetic_lat", "lon", "lat", "slr")
"""Column order of coordinates files."""


def _numbered(lines: DataFrame, files: DataFrame, kind: str, fields) -> DataFrame:
    rows = lines_of_kind(lines, files, [kind])
    rows = numbered_rows(rows.select("file_id", "model_id", "file_name", "line_no", "line"))
    toks = tokens("line")
    return rows.select(
        "file_id",
        "model_id",
        "file_name",
        "line_no",
        "row_no",
        *[token_at(toks, i).alias(n) for i, n in enumerate(fields)],
    )


def layer_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Layer-file lines with the layer number and 0-based row number."""
    rows = _numbered(lines, files, "layer", LAYER_FIELDS)
    return rows.withColumn("layer", layer_number("file_name"))


def coordinate_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Coordinates-file lines with their 0-based row number."""
    return _numbered(lines, files, "coordinates", COORDINATE_FIELDS)


def cube_tokens(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every token of every token-cube file with its 0-based position in the file."""
    rows = lines_of_kind(lines, files, ["token_cube"]).select("file_id", "model_id", "line_no", "line")
    rows = rows.withColumn("toks", tokens("line")).withColumn("_n", F.size("toks"))
    rows = running_offset(rows, "_n")
    exploded = rows.select("file_id", "model_id", "offset", F.posexplode("toks").alias("_i", "token"))
    return exploded.select(
        "file_id",
        "model_id",
        (F.col("offset") + F.col("_i")).cast("long").alias("pos"),
        parse_double(F.col("token")).alias("value"),
    )


PROFILE_FIELDS = ("r", "rho", "vpv", "vsv", "qkappa", "qmu", "vph", "vsh", "eta")
"""Fields of 1-D profile files, named by their header."""


def profile_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Profile data lines with one column per profile field."""
    return named_columns(lines, files, ["profile"], PROFILE_FIELDS)


def text_file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files from storage as (file_path, file_name, line_no, line), line_no 1-based.

    Spark's text reader hands every line to exactly one split and keeps file
    order within it, so a running number of all lines read places each line in
    its split. Only one small row for each split tells where the split's lines
    start in their file; the lines themselves stay in the tasks that read them.
    """
    least = "spark.sql.files.minPartitionNum"
    if spark.conf.get(least, None) is None:  # else splits follow the executors at hand, which may change between the two readings
        spark.conf.set(least, spark.conf.get("spark.sql.shuffle.partitions"))
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_tot"), F.min("_seq").alias("_first"))
    w_split = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_tot").over(w_split), F.lit(0))
    starts = splits.select("file_path", "_split", (before + 1 - F.col("_first")).alias("_shift"))
    return raw.join(F.broadcast(starts), ["file_path", "_split"]).select(
        "file_path", "file_name", (F.col("_seq") + F.col("_shift")).cast("long").alias("line_no"), "line"
    )
