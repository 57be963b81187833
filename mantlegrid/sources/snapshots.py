"""Parquet tables for jobs that upsert or resume.

A table that is upserted is a folder of numbered changes ``v=<n>``; a change
counts once its ``_COMMITTED`` marker exists, which is created only after the
write has finished. A job that stops mid-write leaves an uncommitted change
that readers ignore and the next run overwrites.

Most changes hold just the rows of one run. Every 32nd also takes in the 31
before it, every 1024th all 1023 before it, and so on. So a row is rewritten
once while there are fewer than a thousand runs, and the table is read from at
most 31 folders for each such step.
Paths go through Hadoop's FileSystem API and work on any cluster store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


COMMIT_MARKER = "_COMMITTED"

MERGED_RUNS = 32
"""Changes that are merged into one, and merged changes into a larger one."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def runs_held(number: int) -> int:
    """How many runs a change holds: its own, and those that it takes in."""
    held = 1
    while (number + 1) % (held * MERGED_RUNS) == 0:
        held *= MERGED_RUNS
    return held


def changes_between(first: int, last: int) -> list[int]:
    """The fewest changes that hold all rows of changes ``first`` to ``last``, newest first."""
    found = []
    while last >= first:
        found.append(last)
        last -= runs_held(last)
    return found


def write_change(df: DataFrame, path: str, number: int, merge: Callable[[DataFrame], DataFrame], cluster_by: str) -> None:
    """Write (or rewrite after a crash) the rows of one run as change ``number``.

    ``merge`` reduces the rows of several changes to the current ones. Rows
    stay in the tasks that merged them; each file is sorted by ``cluster_by``.
    """
    first = number + 1 - runs_held(number)
    earlier = [f"{path}/v={n}" for n in changes_between(first, number - 1)]
    if earlier:
        df = merge(df.sparkSession.read.schema(df.schema).parquet(*earlier).unionByName(df))
    write_table(df.sortWithinPartitions(cluster_by), f"{path}/v={number}")


def read_changes(spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current rows of an upserted table; none if nothing has been committed."""
    committed = committed_versions(spark, path)
    parts = changes_between(0, committed[-1]) if committed else []
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*(f"{path}/v={n}" for n in parts))
    return merge(rows) if len(parts) > 1 else rows


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create the commit marker of a finished write."""
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, COMMIT_MARKER), True).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a whole Parquet table and return it read back (cuts the lineage).

    Partitions that ``df`` no longer has go with the old table, whatever
    overwrite mode the session prefers.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    mark_committed(df.sparkSession, path)
    return read_back(df.sparkSession, df, path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the names, sizes and times of a table's files; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    return str(tuple(files.agg(F.count("h"), F.sum("h")).first()))


def read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Read a written table with the writer's schema and column order.

    Giving the schema keeps partition columns at their declared type
    instead of the type Spark would infer from folder names.
    """
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Persist an intermediate result and continue from the stored copy.

    Used where a job reads one intermediate several times (for instance a
    grid and the axes derived from it): the plan after this point starts
    from files instead of re-running, and re-planning, the whole lineage.
    The copy sits in the shared output folder, so it survives lost
    executors, unlike a cache or a local checkpoint. Every call writes a
    fresh sub-folder, so a DataFrame staged earlier in the same session
    never loses its files to a later run of the same job.
    """
    return write_table(df, f"{path}/run-{uuid.uuid4().hex}")
