"""Document fingerprints that tell which paragraphs two versions do not share.

A text is cut at line ends, and longer paragraphs at words chosen by their
hash, so an edit changes only the pieces it touches. The digests of the
pieces go into an invertible Bloom lookup table: a few cells with a count and
sums of digests. Subtracting two tables cancels common pieces; cells left
with a single digest are peeled off one after another until the differing
digests are recovered. If cells remain, larger tables are built and peeled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mantlegrid.llm.words import hashed_words, mix
from mantlegrid.operators.interp import count_at_most

CELLS = 24
"""Cells of the stored fingerprint, in three equal parts; each digest has a cell in every part."""

GROWTH = 4
PIECE_WORDS = 8
"""Mean length of the pieces a long paragraph is cut into."""

BUCKET_ROWS = 4_000
ROWS = 256

_SALTS = [np.uint64(s) for s in (0x51ED270B, 0xB492B66F, 0x9AE16A3B)]


def pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests of every text's pieces, and n + 1 offsets."""
    digests, sizes = [], []
    for words in hashed_words(column):
        n = len(words.hashes)
        first = np.zeros(n + 1, bool)
        first[words.offsets] = True
        if n:
            lines = np.concatenate([[0], np.cumsum(words.data == 10)])[words.starts]
            first[1:n] |= lines[1:] != lines[:-1]
            first[1:n] |= words.hashes[:-1] % np.uint64(PIECE_WORDS) == 0
        starts = np.flatnonzero(first[:n])
        owner = np.searchsorted(words.offsets, starts, "right") - 1
        if n:
            place = (np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))).astype(np.uint64)
            digest = mix(np.add.reduceat(mix(words.hashes + place * np.uint64(0x9E3779B1)), starts))
        else:
            digest = np.zeros(0, np.uint64)
        order = np.lexsort((digest, owner))
        owner, digest = owner[order], digest[order]
        new = np.ones(len(digest), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
        digests.append(digest[new])
        sizes.append(np.bincount(owner[new], minlength=len(words.offsets) - 1))
    return np.concatenate([np.zeros(0, np.uint64), *digests]), np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])


class Tables:
    """One lookup table of ``cells`` cells per row: counts, digest sums and check sums."""

    def __init__(self, rows: int, cells: int) -> None:
        self.rows, self.cells = rows, cells
        self.count = np.zeros(rows * cells, np.int64)
        self.digests, self.checks = np.zeros((2, rows * cells), np.uint64)

    def places(self, row: np.ndarray, digest: np.ndarray) -> Iterator[np.ndarray]:
        part = self.cells // 3
        for i, salt in enumerate(_SALTS):
            yield row * self.cells + i * part + ((mix(digest ^ salt) >> np.uint64(32)) % np.uint64(part)).astype(np.int64)

    def add(self, row: np.ndarray, digest: np.ndarray, times: np.ndarray) -> None:
        """Add digests, or take them out where ``times`` is -1."""
        wrapped = times.astype(np.uint64)
        check = mix(digest + np.uint64(5)) * wrapped
        for place in self.places(row, digest):
            np.add.at(self.count, place, times)
            np.add.at(self.digests, place, digest * wrapped)
            np.add.at(self.checks, place, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, digest, side) of all recovered digests, and whether each row was emptied."""
        found = []
        at = np.arange(len(self.count))
        while True:
            at = at[np.abs(self.count[at]) == 1]
            side = self.count[at]
            digest = self.digests[at] * side.astype(np.uint64)
            alone = self.checks[at] * side.astype(np.uint64) == mix(digest + np.uint64(5))
            row, digest, side = at[alone] // self.cells, digest[alone], side[alone]
            if not len(row):
                break
            order = np.lexsort((digest, row))
            row, digest, side = row[order], digest[order], side[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])
            row, digest, side = row[new], digest[new], side[new]
            found.append((row, digest, side))
            self.add(row, digest, -side)
            at = np.unique(np.concatenate(list(self.places(row, digest))))
        empty = ~(self.count.reshape(self.rows, -1) != 0).any(axis=1) & ~(self.digests.reshape(self.rows, -1) != 0).any(axis=1)
        return *(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)), empty

    def texts(self) -> list[str]:
        """Each table as base64 text: per cell a digest sum and 16 bits each of its count and check sum."""
        packed = np.zeros((self.rows, self.cells), np.dtype([("digests", "<u8"), ("count", "<u2"), ("checks", "<u2")]))
        packed["digests"], packed["count"] = self.digests.reshape(self.rows, -1), self.count.reshape(self.rows, -1) & 0xFFFF
        packed["checks"] = self.checks.reshape(self.rows, -1) >> np.uint64(48)
        return [base64.b64encode(row.tobytes()).decode() for row in packed]


def _chosen(sets: tuple[np.ndarray, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    digests, offsets = sets
    size = offsets[rows + 1] - offsets[rows]
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(offsets[rows], size)
    return np.repeat(np.arange(len(rows)), size), digests[at]


def tables(sets: tuple[np.ndarray, np.ndarray], rows: np.ndarray, cells: int = CELLS) -> Tables:
    table = Tables(len(rows), cells)
    row, digest = _chosen(sets, rows)
    table.add(row, digest, np.ones(len(row), np.int64))
    return table


def differing(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Number of digests that only one of two texts has, for each pair of texts, by peeling."""
    sizes_a, sizes_b = np.diff(a[1]), np.diff(b[1])
    result, open_rows, cells = np.zeros(len(sizes_a), np.int64), np.arange(len(sizes_a)), CELLS
    while len(open_rows):
        hopeless = np.abs(sizes_a - sizes_b)[open_rows] > cells  # more differing digests than cells can't be peeled
        now, later = open_rows[~hopeless], [open_rows[hopeless]]
        step = max(1, ROWS * CELLS // cells)
        for at in range(0, len(now), step):
            rows = now[at : at + step]
            table, other = tables(a, rows, cells), tables(b, rows, cells)
            table.count -= other.count
            table.digests -= other.digests
            table.checks -= other.checks
            row, _, _, done = table.peel()
            result[rows] = np.bincount(row, minlength=len(rows))
            later.append(rows[~done])
        open_rows, cells = np.concatenate(later), cells * GROWTH
    return result


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Share of common pieces among all pieces of two texts; 1 for two texts without any."""
    apart, total = differing(a, b), np.diff(a[1]) + np.diff(b[1])
    return np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0)


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): every text with that of the next id; the first follows the last.

    Ids are cut into ranges of bounded size. The first row of each range also
    joins the range before it, so every range finds its last row's successor
    without a global order in one task.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    count = slim.select("doc_id").count()
    ranges = max(1, -(-count // BUCKET_ROWS))
    bounds = sorted(set(slim.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    bucket = count_at_most(F.lit([int(b) for b in bounds]), F.col("doc_id")) if bounds else F.lit(0)
    firsts = [(r[0], r[1]) for r in slim.groupBy(bucket.alias("bucket")).agg(F.min("doc_id")).orderBy("bucket").collect()]
    # By range: its first id, and the range before it (of the first one, the last) that needs this row too.
    first, before = [None] * (len(bounds) + 1), [0] * (len(bounds) + 1)
    for i, (at, doc_id) in enumerate(firsts):
        first[at], before[at] = doc_id, firsts[i - 1][0]
    leads = F.col("doc_id").eqNullSafe(F.element_at(F.lit(first).cast("array<bigint>"), bucket + 1))
    guest = F.when(leads, F.element_at(F.lit(before), bucket + 1))
    seats = F.array_compact(F.array(F.struct(bucket.alias("bucket"), F.lit(False).alias("guest")), F.when(guest.isNotNull(), F.struct(guest.alias("bucket"), F.lit(True).alias("guest")))))
    seated = slim.select("doc_id", "text", F.explode(seats).alias("seat")).select("doc_id", "text", "seat.*")
    order = Window.partitionBy("bucket").orderBy("guest", "doc_id", F.crc32("text"))
    return seated.withColumn("next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text")


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of an edited version, and how alike they are.

    The edited version has its last half replaced by the beginning of the
    next document. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. NULL texts count as empty;
    a single document is its own successor; rows with equal ids follow one
    another.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                own, edited, following = (pieces(part.column(i)) for i in (3, 4, 5))
                rows = np.arange(part.num_rows)
                columns = [tables(own, rows).texts(), tables(edited, rows).texts()]
                near = [likeness(own, edited), likeness(own, following)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], *(pa.array(c, pa.string()) for c in columns), *(pa.array(n, pa.float64()) for n in near)],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    versions = with_next_text(docs).withColumn("edited", edited)
    rows = versions.select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "text", "edited", "next_text")
    return rows.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
