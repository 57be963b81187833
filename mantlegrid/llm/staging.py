"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mantlegrid.session import output_root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder in the shared storage that no other run uses."""
    return f"{output_root(spark)}/mantlegrid/llm/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write the table once under a fresh path in the shared folder and read it back."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
