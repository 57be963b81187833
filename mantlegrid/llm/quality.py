"""Text quality from a generalised additive model with pairwise interactions.

Every text becomes a few counts and shares (symbols, capitals, repeated words
and lines, word lengths). Shallow trees on one feature at a time, boosted in
turn, add up to one lookup table per feature; trees on two features at a time
then fill tables for the pairs that explain most of what is left. A score is
the sum of one table entry per feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mantlegrid.llm.boosting import BINS, Tree, binned, cut_points, grow, sigmoid
from mantlegrid.llm.words import SPACED, hashed_words, shingle_hashes

SAMPLE_ROWS = 20_000
"""Labelled documents the model is fitted on: those with the smallest hashed ids."""

ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 40, 20, 6, 0.15
KEEP_SCORE = 0.7

_LINES = np.where(np.arange(256) == 10, 0, np.maximum(np.arange(256), 1)).astype(np.uint8)
_BYTES = np.arange(256)
_KINDS = [
    (_BYTES >= 65) & (_BYTES <= 90),  # capitals
    (_BYTES >= 48) & (_BYTES <= 57),  # digits
    (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123), *b".,'"]),  # symbols
    np.isin(_BYTES, [*b".,"]),  # stops and commas
    _BYTES == 10,  # line ends
]


def features(column: pa.Array) -> np.ndarray:
    """One row of features per text; an empty or NULL text has zeros."""
    rows = []
    lines = iter(hashed_words(column, _LINES))
    for words in hashed_words(column, SPACED):
        line = next(lines)
        part, bounds = words.data, words.text_offsets
        size = np.maximum(np.diff(bounds), 1)
        counts = np.maximum(words.counts, 1)
        shares = []
        for kind in _KINDS:
            running = np.concatenate([[0], np.cumsum(kind[part])])
            shares.append(np.diff(running[bounds]) / size)

        def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0.0], np.cumsum(values)])[at])

        same = np.zeros(len(words.hashes))
        same[1:] = words.hashes[1:] == words.hashes[:-1]
        length = (words.ends - words.starts).astype(float)
        rows.append(
            np.column_stack(
                [
                    np.log1p(np.diff(bounds)),
                    *shares,
                    per_text(length, words.offsets) / counts,
                    per_text(length > 20, words.offsets) / counts,
                    np.diff(shingle_hashes(words, 1)[1]) / counts,
                    np.diff(shingle_hashes(words, 3)[1]) / counts,
                    per_text(same, words.offsets) / counts,
                    np.diff(shingle_hashes(line, 1)[1]) / np.maximum(line.counts, 1),
                ]
            )
        )
    return np.concatenate(rows) if rows else np.zeros((0, len(_KINDS) + 7))


@dataclass
class Additive:
    """Lookup tables: one per feature over its bins, one per pair over both features' bins."""

    cuts: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = binned(values, self.cuts)
        total = self.base + self.single[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (i, j), table in self.pairs.items():
            total = total + table[bins[:, i], bins[:, j]]
        return sigmoid(total)


def _table(tree: Tree, features: list[int], width: int) -> np.ndarray:
    """The tree's value at every bin, or pair of bins, of its features."""
    grid = np.meshgrid(*[np.arange(BINS, dtype=np.uint8)] * len(features), indexing="ij")
    bins = np.zeros((grid[0].size, width), np.uint8)
    for f, axis in zip(features, grid, strict=True):
        bins[:, f] = axis.ravel()
    return RATE * tree.predict(bins).reshape([BINS] * len(features))


def fit(values: np.ndarray, labels: np.ndarray) -> Additive:
    """Boost the features in turn, then the pairs with the largest gain on the rest."""
    width = values.shape[1]
    if not len(labels):
        return Additive([np.zeros(0)] * width, 0.0, np.zeros((width, BINS)), {})
    cuts = cut_points(values)
    bins, labels = binned(values, cuts), labels.astype(float)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = Additive(cuts, float(np.log(share / (1 - share))), np.zeros((width, BINS)), {})
    total = np.full(len(labels), model.base)

    def step(features: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(total)
        table = _table(grow(bins, p - labels, p * (1 - p), features, depth), features, width)
        return table, table[tuple(bins[:, f] for f in features)]

    for _ in range(ROUNDS):
        for f in range(width):
            table, change = step([f], 2)
            model.single[f] += table
            total += change

    def left_over(pair: tuple[int, int]) -> float:
        return float(np.abs((labels - sigmoid(total)) * step(list(pair), 3)[1]).sum())

    for pair in sorted(combinations(range(width), 2), key=left_over)[-PAIRS:]:
        model.pairs[pair] = np.zeros((BINS, BINS))
    for _ in range(PAIR_ROUNDS):
        for pair, known in model.pairs.items():
            table, change = step(list(pair), 3)
            known += table
            total += change
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, held_out: Column, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside the held-out part.

    The choice follows the hashed id, not the order of the rows.
    """
    usable = labels.select(F.col("doc_id").alias("of"), F.col(label_col).cast("int").alias("label")).where("of is not null and label in (0, 1)")
    usable = usable.where(~held_out).orderBy(F.xxhash64("of"), "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(usable), F.col("doc_id") == F.col("of")).select("doc_id", "text", "label")


def held_out_rows(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, leaves the given remainder."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def trained_model(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, sample_rows: int = SAMPLE_ROWS) -> Additive:
    """The model fitted on a bounded sample of labelled documents; held-out ids are never learned from."""
    sample = labelled_sample(docs, labels, "quality", held_out_rows("of", folds, fold), sample_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(features(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(2)], names=["features", "label"])

    known = sample.mapInArrow(describe, "features array<double>, label int").toPandas()
    return fit(np.array(known["features"].tolist()).reshape(-1, len(_KINDS) + 7), known["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Probability of label 1 of ``labels.quality`` for every document, from its text alone.

    Returns doc_id, held_out, score and predicted (1 from 0.7). NULL texts
    count as empty; without any usable label every score is 0.5.
    """
    model = trained_model(docs, labels, folds, fold, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(features(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], names=["doc_id", "held_out", "score"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out_rows("doc_id", folds, fold).alias("held_out"), F.col("text").cast("string").alias("text"))
    scored = slim.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.7 or more, with all their columns; all of them if nothing is labelled."""
    model, at = trained_model(docs, labels), docs.columns.index("text")
    if not model.single.any():
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(features(batch.column(at))) >= KEEP_SCORE))

    return docs.mapInArrow(keep, docs.schema)
