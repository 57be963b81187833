"""Shard assignment by a weighted hash tree of regions, racks and shards.

Each document walks down the tree. At every node it draws one hash value per
child, scales it by the child's weight and follows the smallest, so children
get documents in proportion to their weights. A draw depends on the document
and the child's name alone: changing a child's weight moves documents only
to or from that child, and a changed rack never moves a document of another
region as long as the region keeps its weight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 100_000
"""Documents of a shard that one task numbers."""


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. Only shards have a number and no children."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def tree(regions: int, racks: int, shards: int, extra: int = 0) -> Node:
    """Equal shards, numbered through; ``extra`` further shards each open a region of their own."""
    top = []
    for region in range(regions):
        under = []
        for rack in range(racks):
            first = (region * racks + rack) * shards
            leaves = tuple(Node(f"{region}/{rack}/{i}", 1.0, shard=first + i) for i in range(shards))
            under.append(Node(f"{region}/{rack}", float(shards), leaves))
        top.append(Node(f"{region}", float(racks * shards), tuple(under)))
    for i in range(extra):
        name, shard = f"{regions + i}", regions * racks * shards + i
        top.append(Node(name, 1.0, (Node(f"{name}/0", 1.0, (Node(f"{name}/0/0", 1.0, shard=shard),)),)))
    return Node("", sum(x.weight for x in top), tuple(top))


def _inner(node: Node) -> list[Node]:
    return [node, *(x for child in node.children for x in _inner(child))] if node.children else []


def _leaves(node: Node) -> list[Node]:
    return [x for child in node.children for x in _leaves(child)] if node.children else [node]


def _literal_map(entries: dict[str, Column]) -> Column:
    return F.create_map(*(x for name, value in entries.items() for x in (F.lit(name), value)))


def _descend(key: Column, at: Column, children: Column) -> Column:
    """Name of the child that wins the draws at node ``at``.

    A draw is an exponential waiting time with the child's weight as rate,
    from the hash of the child's name and the key; the shortest wins.
    """

    def wait(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(child["name"], key), 11)
        return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / child["weight"]).alias("wait"), child["name"].alias("name"))

    return F.array_min(F.transform(children[at], wait))["name"]


def with_shard(df: DataFrame, key_col: str, root: Node, name: str) -> DataFrame:
    """Add the shard that each row's key reaches in the tree.

    All shards lie at the same depth; a child of weight 0 takes nothing. A
    NULL key counts as a key of its own.
    """
    key = F.coalesce(F.col(key_col).cast("string"), F.lit(""))
    children = _literal_map(
        {
            node.name: F.array(*(F.struct(F.lit(x.name).alias("name"), F.lit(x.weight).alias("weight")) for x in node.children if x.weight > 0))
            for node in _inner(root)
        }
    )
    at, level = F.lit(root.name), root
    while level.children:
        at, level = _descend(key, at, children), level.children[0]
    return df.withColumn(name, _literal_map({x.name: F.lit(x.shard) for x in _leaves(root)})[at])


def with_slot(df: DataFrame, shard_col: str, order_cols: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard is numbered in buckets of bounded size: rows are counted per
    bucket, the counts add up to each bucket's first number, and only a
    bucket's own rows are ordered in one task.
    """
    total = df.agg(F.count("*")).first()[0]
    buckets = max(1, -(-total // BUCKET_ROWS))
    placed = df.withColumn("__bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)).cast("int"))
    counts = placed.groupBy(F.col(shard_col).alias("__of"), F.col("__bucket").alias("__in")).agg(F.count("*").alias("__n"))
    before = Window.partitionBy("__of").orderBy("__in").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__of", "__in", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy(shard_col, "__bucket").orderBy(*order_cols)
    numbered = placed.withColumn("__row", F.row_number().over(within) - 1)
    joined = numbered.join(starts, (F.col(shard_col) == F.col("__of")) & (F.col("__bucket") == F.col("__in")))
    return joined.withColumn(name, F.col("__start") + F.col("__row")).drop("__of", "__in", "__n", "__start", "__row", "__bucket")


def shard_documents(docs: DataFrame, root: Node, grown: Node, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard, slot and size of every document, and its shard in a grown tree.

    Returns doc_id, size (UTF-8 bytes plus 1; 1 for NULL), text_crc32 (0 for
    empty and NULL), law ("key"), shard, slot and grown_shard. Repeated ids
    share a shard and take a slot each; rows without an id all share one
    shard.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    slim = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = with_shard(with_shard(slim, "doc_id", root, "shard"), "doc_id", grown, "grown_shard")
    numbered = with_slot(placed, "shard", ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
