"""From raw documents to training shards, one written table per stage.

Low-quality documents go first, then all but one of each group of near
copies, then documents with benchmark passages. What is left is sampled so
that sources, languages and topics are more even, and placed in 16 shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mantlegrid.llm.mixture import sample_mixture
from mantlegrid.llm.near_copies import near_copies
from mantlegrid.llm.phrases import clean_documents
from mantlegrid.llm.quality import good_documents
from mantlegrid.llm.queries import SHARD_TREE, table
from mantlegrid.llm.shards import with_shard
from mantlegrid.llm.staging import stage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, table(spark, tables_dir, "labels"))


def keep_originals(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences.

    Ids may repeat or be missing, so rows are told apart by a key of their
    own, written out first so that it stays the same. The smallest id of a
    group stays. Texts without words are copies if they repeat an id.
    """
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    found = near_copies(rows, id_col="__row").select(F.col("doc_id").alias("__row"), "n_shingles", "component_id")
    found = rows.select("__row", F.col("doc_id").alias("__id")).join(found, "__row")
    worded, named = F.col("n_shingles") > 0, F.col("__id").isNotNull()
    kind = F.when(worded, 0).when(named, 1).otherwise(2).alias("kind")
    group = F.when(worded, F.col("component_id")).when(named, F.col("__id").cast("long")).otherwise(F.col("__row")).alias("group")
    first = found.groupBy(kind, group).agg(F.min(F.struct(F.col("__id").isNull(), "__id", "__row")).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return clean_documents(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics are more even."""
    chosen = sample_mixture(docs).where("chosen").select(F.col("doc_id").alias("__chosen")).distinct()
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("__chosen")), "left_semi")


def place_in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the number of their shard; a column of that name is replaced."""
    return with_shard(docs, "doc_id", SHARD_TREE, "shard")


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_originals),
    ("benchmark passages", keep_unseen),
    ("mixture", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each works on what the one before has written."""
    docs = table(spark, tables_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
