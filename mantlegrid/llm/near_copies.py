"""Near-duplicate documents by b-bit MinHash.

Every document is reduced to its distinct word shingles and these to the
minima of 192 hash functions. Minima joined in bands find candidate pairs;
the lowest four bits of each minimum, packed into twelve longs, estimate a
candidate's similarity by counting equal bits, corrected for bits that are
equal by chance. Pairs that could reach the threshold are then confirmed on
their full shingle sets.

Groups of copies may be very large, so pairs are never listed exhaustively:

1. Documents with equal shingle sets form a class and go on as one document.
2. In every band a document is compared with the most central one of those
   it shares the band with; for a text and its edited copies that is mostly
   the text itself. Linked documents form groups.
3. Documents that share a band with a group but were not linked to it are
   compared with all its members, and with each other, as products of 0/1
   shingle matrices: blocks of bounded size, of which only links come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mantlegrid.llm.components import connected
from mantlegrid.llm.staging import stage
from mantlegrid.llm.words import hashed_words, mix, shingle_hashes

HASHES = 192
BAND_ROWS = 5
BANDS = HASHES // BAND_ROWS
"""A pair of similarity 0.8 shares none of 38 bands of 5 minima in 3 of 10 million cases."""

KEPT_BITS = 4
PACKED = HASHES * KEPT_BITS // 64
SLACK = 5.0
"""Standard deviations of the estimate below the threshold at which a candidate is still confirmed."""

BLOCK = 1024
"""Pairs whose texts are confirmed at a time."""

STRAY_ROWS, MEMBER_ROWS, COLUMNS = 512, 2048, 4096
"""Largest shingle matrices that one comparison of strays with a group's members multiplies."""

_FACTORS = np.random.default_rng(11).integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = np.random.default_rng(12).integers(0, 2**32, HASHES, dtype=np.uint32)

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>"


def _lists(values: np.ndarray) -> pa.ListArray:
    flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)


def _sketches(shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                hashes, offsets = shingle_hashes(words, shingle_words)
                n = len(offsets) - 1
                sizes = np.diff(offsets)
                filled = np.flatnonzero(sizes)
                minima = np.zeros((n, HASHES), np.uint32)
                sums = np.zeros((2, n), np.uint64)
                if len(filled):
                    short, at = hashes.astype(np.uint32), offsets[filled]
                    for k in range(HASHES):
                        minima[filled, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], at)
                    sums[0, filled] = np.add.reduceat(hashes, at)
                    sums[1, filled] = np.add.reduceat(mix(hashes + np.uint64(1)), at)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
                for k in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(31) + minima[:, k : BANDS * BAND_ROWS : BAND_ROWS])
                low = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(32 - KEPT_BITS)).astype(np.uint8)
                packed = (low[:, ::2] << 4 | low[:, 1::2]).view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first, n),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        _lists(bands),
                        _lists(packed),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"],
                )

    return sketch


def likeness(equal: np.ndarray) -> np.ndarray:
    """Estimated similarity from the number of equal packed values, less those equal by chance."""
    chance = 0.5**KEPT_BITS
    return (equal / HASHES - chance) / (1 - chance)


def least_likeness(threshold: float) -> float:
    """Estimate below which a pair is not worth confirming."""
    return threshold - SLACK * float(np.sqrt(threshold * (1 - threshold) / HASHES))


def _sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    found = []
    for words in hashed_words(column):
        hashes, offsets = shingle_hashes(words, shingle_words)
        found += [hashes[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
    return found


def _confirmed(threshold: float, shingle_words: int):
    """Keep the pairs whose full shingle sets reach the threshold."""
    share = round(threshold * 100)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                central = part.column(2).dictionary_encode()  # one central text stands beside many others
                known, index = _sets(central.dictionary, shingle_words), central.indices.to_numpy(zero_copy_only=False)
                keep = []
                for i, other in zip(index, _sets(part.column(3), shingle_words), strict=True):
                    both = len(np.intersect1d(known[i], other, assume_unique=True))
                    keep.append(100 * both >= share * (len(known[i]) + len(other) - both))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _shared(rows: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all rows with all others."""
    known = np.unique(np.concatenate(rows))

    def cells(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row, value = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
        column = np.minimum(np.searchsorted(known, value), len(known) - 1)
        found = known[column] == value
        return row[found], column[found]

    (row, column), (other, other_column) = cells(rows), cells(others)
    sizes = np.zeros((len(rows), len(others)), np.float32)
    used = np.unique(other_column)
    for at in range(0, len(used), COLUMNS):
        part = used[at : at + COLUMNS]
        sides = []
        for n, i, j in ((len(rows), row, column), (len(others), other, other_column)):
            here = np.minimum(np.searchsorted(part, j), len(part) - 1)
            found = part[here] == j
            side = np.zeros((n, len(part)), np.float32)
            side[i[found], here[found]] = 1
            sides.append(side)
        sizes += sides[0] @ sides[1].T
    return sizes


def _strays(threshold: float, shingle_words: int):
    """Links of a group's strays to its members, and to each other."""
    share = round(threshold * 100)

    def links(block: pa.Table) -> pa.Table:
        if not block.num_rows:
            return block.select([]).append_column("a", pa.array([], pa.int64())).append_column("b", pa.array([], pa.int64()))
        block = block.combine_chunks()
        ids, groups, stray = (block[c].to_numpy() for c in ("doc_id", "component", "stray"))
        sets = _sets(block["text"].chunk(0), shingle_words)
        rows, others = np.flatnonzero(stray), np.flatnonzero(~stray)
        if not len(rows) or not len(others):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        both = _shared([sets[i] for i in rows], [sets[i] for i in others])
        sizes = np.array([len(x) for x in sets])
        near = 100 * both >= share * (sizes[rows][:, None] + sizes[others][None, :] - both)
        i, j = np.nonzero(near & (groups[rows][:, None] != groups[others][None, :]))
        return pa.table({"a": ids[rows[i]], "b": ids[others[j]]})

    return links


def _equal_bits(a: str, b: str) -> Column:
    """The same count as ``_equal_values`` as a column expression over two signatures."""
    return F.expr(
        f"{HASHES} - aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, x) -> n + cast(bit_count("
        "(x | shiftrightunsigned(x, 1) | shiftrightunsigned(x, 2) | shiftrightunsigned(x, 3)) & 1229782938247303441L) as int))"
    )


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns doc_id, n_shingles, component_id (smallest id reachable over
    links, the document's own if it has none) and kept (true for that
    document), one row per input row. Words are separated by ASCII white
    space, A-Z lowered; a document of fewer words than a shingle has one
    shingle of all its words. Empty and NULL texts have no shingles and stand
    alone. Rows that repeat an id share its group; a row without an id joins
    the group of its text and is kept only where no id of that group exists.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = stage(texts.mapInArrow(_sketches(shingle_words), SKETCH), "sketches")

    classes = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    members = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(
        classes.withColumnsRenamed({"set_a": "of_a", "set_b": "of_b"}),
        (F.col("set_a") == F.col("of_a")) & (F.col("set_b") == F.col("of_b")) & (F.col("n_shingles") > 0),
        "left",
    )
    members = stage(members.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("class_id")), "classes")
    heads = members.where("n_shingles > 0 and doc_id = class_id").select("doc_id").distinct()

    banded = sketches.where("n_shingles > 0").join(heads, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    banded = stage(banded.join(shared, "band"), "buckets")
    central = banded.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    # Only rows that repeat an id are reduced to one, as that sorts and sends whole texts once more.
    repeated = stage(sketches.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = texts.join(repeated, "doc_id", "left_anti").union(texts.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    wanted = stage(sketches.select("doc_id", "bits").join(central, "doc_id").dropDuplicates(["doc_id"]).join(once, "doc_id"), "candidates")
    weights, bits, texts = wanted.select("doc_id", "weight"), wanted.select("doc_id", "bits"), wanted.select("doc_id", "text")
    least = least_likeness(threshold)

    def side(table: DataFrame, name: str, column: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), F.col(column).alias(f"{column}_{name}"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(side(texts, "b", "text"), "b").join(side(texts, "a", "text"), "a")
        return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(threshold, shingle_words), "a long, b long")

    ranked = banded.where("size > 1").join(weights, "doc_id").select("band", F.struct("weight", "doc_id").alias("rank"))
    centres = ranked.groupBy("band").agg(F.max("rank.doc_id").alias("any"), F.max("rank").alias("centre"))
    pairs = ranked.join(centres, "band").where("rank != centre").select(F.col("centre.doc_id").alias("a"), F.col("rank.doc_id").alias("b")).distinct()
    close = pairs.join(side(bits, "b", "bits"), "b").join(side(bits, "a", "bits"), "a")
    close = close.where(_equal_bits("bits_a", "bits_b") >= HASHES * (least + (1 - least) * 0.5**KEPT_BITS)).select("a", "b")
    groups = stage(connected(confirmed(stage(close, "pairs"))), "groups")

    found = groups.select(F.col("node").alias("doc_id"), "component")
    placed = banded.where("size > 2").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
    strays = placed.join(largest.where("groups > 1"), "band").where("component != largest.component")
    strays = stage(strays.select(F.col("largest.component").alias("family"), "doc_id", "component").distinct(), "strays")
    every = wanted.select("doc_id").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    relatives = every.join(strays.select("family").distinct(), F.col("component") == F.col("family")).select("family", "doc_id", "component")
    sides = relatives.withColumn("stray", F.lit(False)).union(strays.withColumn("stray", F.lit(False))).union(strays.withColumn("stray", F.lit(True)))
    counts = sides.groupBy("family").agg(
        F.ceil(F.count_if("stray") / STRAY_ROWS).cast("int").alias("stray_blocks"),
        F.ceil(F.count_if(~F.col("stray")) / MEMBER_ROWS).cast("int").alias("member_blocks"),
    )
    own_block, blocks = F.xxhash64("doc_id"), lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    sides = (
        sides.join(counts, "family")
        .withColumn("stray_block", F.explode(F.when(F.col("stray"), F.array(F.pmod(own_block, "stray_blocks").cast("int"))).otherwise(blocks("stray_blocks"))))
        .withColumn("member_block", F.explode(F.when(F.col("stray"), blocks("member_blocks")).otherwise(F.array(F.pmod(own_block, "member_blocks").cast("int")))))
        .join(texts, "doc_id")
        .select("family", "stray_block", "member_block", "doc_id", "component", "stray", "text")
    )
    links = sides.groupBy("family", "stray_block", "member_block").applyInArrow(_strays(threshold, shingle_words), "a long, b long")
    groups = connected(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    groups = groups.withColumnsRenamed({"node": "class_id", "component": "reached"})
    result = members.join(groups, "class_id", "left").withColumn("component_id", F.coalesce("reached", "class_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
