"""Spark session settings and the folder where jobs persist their tables."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "mantlegrid.output.dir"
"""Session setting naming the shared folder for tables the jobs write."""

SAFE_SETTINGS = {
    # A union whose inputs share a hash partitioning may report that
    # partitioning as its own; together with adaptive execution reusing
    # exchanges this mis-aligns join inputs (wrong rows or a failed job),
    # so the jobs switch that optimisation off.
    "spark.sql.unionOutputPartitioning": "false",
}
"""Settings every job needs for correct results, applied to whatever session runs it."""


def apply_safe_settings(spark: SparkSession) -> None:
    for key, value in SAFE_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(
    app: str = "mantlegrid",
    master: str | None = None,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time from real stage sizes, so
    the small axis, weight and mean tables end up broadcast without the code
    having to guess their size, and large ones stay sort-merge joins.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(SAFE_SETTINGS)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _context_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    option = spark.sparkContext._jsc.sc().getCheckpointDir()
    return option.get() if option.isDefined() else None


def output_root(spark: SparkSession) -> str:
    """Shared folder for the tables jobs write.

    Taken from ``mantlegrid.output.dir``, else the cluster's
    ``spark.checkpoint.dir``. A session that runs in this process alone may
    leave both unset and then uses its warehouse folder; on a cluster that
    folder may be local to one machine, so a setting is required.
    """
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    context_dir = _context_checkpoint_dir(spark)
    if context_dir:
        return context_dir.rstrip("/")
    if re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")


def output_path(spark: SparkSession, table: str, source: str) -> str:
    """Folder of one written table, kept apart per input folder.

    The input folder's hash keeps tables built from different inputs (for
    example two scales of the same data) from overwriting each other.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/mantlegrid/{tag}/{table}"
