"""Benchmark passages in documents, found with an FM-index of each block of documents.

The documents of a block are indexed together: a suffix array, its
Burrows-Wheeler transform in a wavelet tree, and sampled suffix positions.
All benchmark phrases are searched backwards at once, one word per step, and
their occurrences mark the words to remove.

Only words that the benchmark has can be part of an occurrence, and only in
runs as long as the shortest phrase. Other words are left out of the index,
which loses no occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.llm.words import ALPHANUMERIC, Words, hashed_words

SLICE_BYTES = 32 << 20
"""Benchmark text whose phrases are searched at a time; a larger benchmark takes several passes."""

SAMPLED = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``text``, by doubling the length they are ordered by."""
    n = len(text)
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - length, 0)] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == n - 1 or length >= n:
            return order
        length *= 2


class WaveletTree:
    """Occurrences of a symbol before a position, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.levels = max(1, int(size - 1).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(symbols) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for i, level in enumerate(reversed(range(self.levels))):
            up = ((symbol >> level) & 1).astype(bool)
            ones, zeros = self.ones[i], self.zeros[i]
            at = np.where(up, zeros + ones[at], at - ones[at])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return at - start


class FmIndex:
    """Searches many phrases at once in a text of symbols 1 to size - 1; 0 ends the text."""

    def __init__(self, text: np.ndarray, size: int) -> None:
        text = np.append(text, 0)
        order = suffix_array(text)
        last = text[order - 1]
        self.tree = WaveletTree(last, size)
        self.last = last
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.sampled = np.where(order % SAMPLED == 0, order, -1)
        self.length = len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 row of the suffixes that start with each phrase (right-aligned rows)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.length)
        for step in range(phrases.shape[1]):
            symbol = phrases[:, phrases.shape[1] - 1 - step]
            live = (step < lengths) & (low < high)
            new_low = self.before[symbol] + self.tree.rank(symbol, low)
            new_high = self.before[symbol] + self.tree.rank(symbol, high)
            low, high = np.where(live, new_low, low), np.where(live, new_high, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, walking back to the nearest sampled one."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), self.sampled[rows]
        while (open_rows := np.flatnonzero(found < 0)).size:
            symbol = self.last[rows[open_rows]]
            rows[open_rows] = self.before[symbol] + self.tree.rank(symbol, rows[open_rows])
            steps[open_rows] += 1
            found[open_rows] = self.sampled[rows[open_rows]]
        return found + steps


class Phrases:
    """Distinct windows of the items' words, and the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        rows, owners = [], []
        self.names = [name for name, _ in items]
        for words in hashed_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
            for i, (start, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
                for at in range(start, max(end - window, start) + 1 if end > start else start):
                    rows.append(words.hashes[at : min(at + window, end)])
                    owners.append(words.first + i)
        self.vocabulary = np.unique(np.concatenate(rows)) if rows else np.zeros(0, np.uint64)
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.symbols = np.zeros((len(rows), window), np.int64)
        for i, row in enumerate(rows):
            self.symbols[i, window - len(row) :] = np.searchsorted(self.vocabulary, row) + 2
        self.owners = np.array(owners, np.int64)
        distinct, self.which = np.unique(self.symbols, axis=0, return_inverse=True) if rows else (self.symbols, self.owners)
        self.which = self.which.ravel()
        self.symbols, self.lengths = distinct, (distinct > 0).sum(axis=1)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first word) of every occurrence in a block of documents."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.lengths) or not len(words.hashes):
            return nothing
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        symbol = np.where(self.vocabulary[at] == words.hashes, at + 2, 0)
        starts = np.zeros(len(symbol) + 1, bool)
        starts[words.offsets] = True
        known = symbol > 0
        begins = np.flatnonzero(known & (starts[:-1] | ~np.concatenate([[False], known[:-1]])))
        ends = np.flatnonzero(known & (starts[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long = ends - begins >= self.lengths.min()
        begins, sizes = begins[long], (ends - begins)[long]
        if not len(begins):
            return nothing
        offsets = np.cumsum(sizes + 1) - sizes - 1
        text, place = np.ones(sizes.sum() + len(sizes), np.int64), np.zeros(sizes.sum() + len(sizes), np.int64)  # 1 ends a run
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        source = within + np.repeat(begins, sizes)
        text[within + np.repeat(offsets, sizes)] = symbol[source]
        place[within + np.repeat(offsets, sizes)] = source
        index = FmIndex(text, len(self.vocabulary) + 2)
        low, high = index.search(self.symbols, self.lengths)
        count = np.maximum(high - low, 0)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return np.repeat(np.arange(len(count)), count), place[index.locate(rows)]


def phrase_slices(benchmark: DataFrame, window: int) -> Iterator[Broadcast]:
    """The benchmark's phrases in broadcasts that each stem from about SLICE_BYTES of text at most."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("string").alias("text"))
    slices = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES) or 1
    for i in range(slices):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(slices)) == i).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Phrases([(r.name, r.text) for r in rows], window))


def _joined(values: list[list], kind: pa.DataType) -> pa.Array:
    return pa.array(values, pa.list_(kind))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark.

    Returns doc_id, n_words, spans (merged [first, last + 1) word ranges to
    remove) and items (ids of benchmark items with a passage there, as sorted
    strings). A passage is ``window`` consecutive words of an item, or all
    words of a shorter one; letters are compared without case (A-Z) and
    punctuation ignored. NULL and empty texts have no words; items without an
    id mark words but aren't listed.
    """
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )

    def search(phrases: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = phrases.value
            owners = [[] for _ in range(len(known.lengths))]
            for phrase, owner in zip(known.which, known.owners, strict=True):
                owners[phrase].append(owner)
            for batch in batches:
                counts, spans, items = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
                for words in hashed_words(batch.column(1), ALPHANUMERIC):
                    counts.append(words.counts)
                    phrase, start = known.occurrences(words)
                    if not len(phrase):
                        continue
                    text = np.searchsorted(words.offsets, start, "right") - 1
                    for i in np.unique(text):
                        mine = np.flatnonzero(text == i)
                        first = start[mine] - words.offsets[i]
                        row = words.first + i
                        spans[row] = merged([*spans[row], *zip(first.tolist(), (first + known.lengths[phrase[mine]]).tolist(), strict=True)])
                        names = {known.names[o] for p in np.unique(phrase[mine]) for o in owners[p]} - {None}
                        items[row] = sorted({*items[row], *names})
                counts = pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), counts, _joined(spans, pa.list_(pa.int64())), _joined(items, pa.string())], names=batch.schema.names
                )

        return run

    for phrases in phrase_slices(benchmark, window):
        found = found.mapInArrow(search(phrases), found.schema)
    return found.drop("text")


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any passage of the benchmark, with all their columns."""
    at = docs.columns.index("text")

    def without(phrases: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for words in hashed_words(batch.column(at), ALPHANUMERIC):
                    _, start = phrases.value.occurrences(words)
                    clean[words.first + np.searchsorted(words.offsets, start, "right") - 1] = False
                yield batch.filter(pa.array(clean))

        return run

    for phrases in phrase_slices(benchmark, window):
        docs = docs.mapInArrow(without(phrases), docs.schema)
    return docs


def merged(spans: list) -> list[list[int]]:
    """Union of [first, last + 1) ranges as disjoint ranges in order."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Hit words and benchmark items of every document, in a compact form.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids,
    sorted as strings and joined by commas), contaminated and spans.
    """
    found = find_passages(docs, benchmark, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
    )
