"""Reading the input tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mantlegrid.session import apply_safe_settings


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table (``<root>/<name>.parquet``); columns are pruned by Catalyst."""
    apply_safe_settings(spark)
    return spark.read.parquet(table_path(root, name))


def grid_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_cells")


def earth_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "earth_models")


def source_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_files")


def source_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_lines")


def sections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sections")


def points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "points")


def point_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "point_pairs")
