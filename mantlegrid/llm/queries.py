"""Text jobs over whole tables of a folder: documents, pages, benchmark and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mantlegrid.llm.fingerprints import fingerprint_versions
from mantlegrid.llm.infilling import fill_in_middle, restored
from mantlegrid.llm.main_text import extract_main_text
from mantlegrid.llm.mixture import sample_mixture
from mantlegrid.llm.near_copies import near_copies
from mantlegrid.llm.phrases import contamination
from mantlegrid.llm.private_data import find_private_data
from mantlegrid.llm.quality import score_quality
from mantlegrid.llm.secret_scans import PLAIN, scan_history
from mantlegrid.llm.shards import shard_documents, tree
from mantlegrid.llm.staging import fresh_folder
from mantlegrid.llm.toxicity import score_toxicity
from mantlegrid.llm.vector_clusters import cluster_vectors

SHARD_TREE = tree(regions=4, racks=2, shards=2)
GROWN_TREE = tree(regions=4, racks=2, shards=2, extra=1)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard if one more opens."""
    return shard_documents(table(spark, tables_dir, "documents"), SHARD_TREE, GROWN_TREE)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every text."""
    return score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every text, plain or disguised."""
    return find_private_data(table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copies(table(spark, tables_dir, "documents"), shingle_words=2)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    return contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def version_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited version."""
    return fingerprint_versions(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to draw so that sources, languages and topics are more even."""
    return sample_mixture(table(spark, tables_dir, "documents"))


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every text."""
    return score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding vector, its distance from the centroid, and how tight the clusters are."""
    members, centroids = cluster_vectors(table(spark, tables_dir, "embeddings"))
    known = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),  # one row per cluster
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return members.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document. The ledger is new, so that every content is scanned."""
    found = scan_history(table(spark, tables_dir, "documents"), fresh_folder(spark, "secret-ledger"), path_col="doc_id")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    plain = [rule.kind for rule in PLAIN]
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(listed(of_kind(*plain)), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with hashes of the result and of the text restored from it."""
    found = fill_in_middle(table(spark, tables_dir, "documents"))
    original = restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256")
    )
