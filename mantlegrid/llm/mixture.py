"""Sampling documents so that sources, languages and topics reach target shares of the words.

Word counts are summed per source, language and topic. Iterative proportional
fitting then rakes a sampling probability for every such cell until all three
marginals meet their targets, and each document is drawn with its cell's
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.llm.staging import stage
from mantlegrid.llm.words import Words, hashed_words

TOPICS = 8
PROFILE = 256
"""Cells that words are counted in by their hash, to find topics."""

ARRAY_CELLS = 100_000
"""Up to so many combinations of source, language and topic are raked as one array, more as a table."""

FLATTEN = 0.5
KEEP = 0.5
DIMENSIONS = ["source", "lang", "topic"]


def word_profiles(words: Words) -> pa.Array:
    """How often each text has words of each of the PROFILE hash cells, as 32-bit counts."""
    n = len(words.offsets) - 1
    owner = np.repeat(np.arange(n), words.counts)
    cells = np.bincount(owner * PROFILE + (words.hashes % np.uint64(PROFILE)).astype(np.int64), minlength=n * PROFILE)
    return pa.array([row.tobytes() for row in cells.astype("<u4").reshape(n, PROFILE)], pa.binary())


def profile_vectors(profiles: pa.Array) -> np.ndarray:
    """Unit vectors of damped word counts, one per profile."""
    damped = np.sqrt(np.frombuffer(b"".join(profiles.to_pylist()), "<u4").reshape(-1, PROFILE))
    return damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1e-9)


def drawn_profile(profiles: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """The vector of one document, drawn from all with a chance that grows with its distance from the centres."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = 1 - (profile_vectors(batch.column(0)) @ centres.T).max(axis=1, initial=0)
                wait = np.round(-np.log(batch.column(1).to_numpy()) / np.maximum(far, 1e-9), 9)
                first = np.flatnonzero(wait == wait.min())
                yield pa.RecordBatch.from_arrays([pa.array(wait[first]), batch.column(0).take(pa.array(first))], names=["wait", "profile"])

    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(len(centres)), "doc_id"), 11) + 0.5) / float(2**53)
    found = profiles.select("profile", chance.alias("chance")).mapInArrow(draw, "wait double, profile binary").agg(F.min(F.struct("wait", "profile"))).first()[0]
    return found and profile_vectors(pa.array([bytes(found["profile"])]))[0]


def find_topics(profiles: DataFrame, count: int = TOPICS, rounds: int = 15) -> np.ndarray:
    """Centres of spherical k-means over all documents (doc_id, profile) that have words.

    Every round sums the vectors of each topic where they are. The sums are of
    whole numbers, so that they do not depend on how the documents are divided.
    """
    centres = np.zeros((0, PROFILE))
    while len(centres) < count:
        drawn = drawn_profile(profiles, centres)
        if drawn is None:
            return np.zeros((1, PROFILE))
        centres = np.vstack([centres, drawn])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, PROFILE), np.int64)
        for batch in batches:
            vectors = profile_vectors(batch.column(0))
            nearest = (vectors @ centres.T).argmax(axis=1)
            whole = np.rint(vectors * 2**20).astype(np.int64)
            for k in range(count):
                sums[k] += whole[nearest == k].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "value"])

    for _ in range(rounds):
        summed = profiles.select("profile").mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        sums = summed.sort_values("place")["value"].to_numpy(float).reshape(count, PROFILE)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(length > 0, sums / np.maximum(length, 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def rake(words: np.ndarray, targets: list[np.ndarray], keep: float, rounds: int = 500) -> np.ndarray:
    """Sampling probability per cell so that the kept words meet every axis' target shares.

    No probability exceeds 1; where a target asks for more words than there
    are, its cells are kept whole and the others stay in proportion.
    """
    chance = np.full(words.shape, keep)
    wanted = keep * words.sum()
    for _ in range(rounds):
        before = chance
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(words.ndim) if i != axis)
            kept = (words * chance).sum(axis=others, keepdims=True)
            factor = np.where(kept > 0, wanted * target.reshape(kept.shape) / np.maximum(kept, 1e-12), 1)
            chance = np.minimum(chance * factor, 1)
        if np.abs(chance - before).max() < 1e-9:
            break
    return chance


def axis_shares(cells: DataFrame, axis: str, named: dict[str, float] | None) -> DataFrame:
    """(value, share) for every value of the axis; values that ``named`` leaves out divide the rest by their words."""
    held = cells.groupBy(axis).agg(F.sum("n").alias("held"))
    if named is None:
        weight = F.pow("held", F.lit(FLATTEN))
    else:
        given = cells.sparkSession.createDataFrame([(v, float(s)) for v, s in named.items()], f"{axis} string, given double")
        held = held.join(F.broadcast(given), axis, "left")
        found = {r[0] for r in held.where("given is not null and held > 0").select(axis).collect()}
        rest, others = 1 - sum(named.values()), held.where("given is null").agg(F.sum("held")).first()[0] or 0
        if missing := sorted(v for v, share in named.items() if share > 0 and v not in found):
            raise ValueError(f"no document has words for the {axis} targets of {missing}")
        if rest < -1e-6 or (rest > 1e-6 and not others):
            raise ValueError(f"the {axis} targets add up to {1 - rest:g}, which no choice of documents can meet")
        weight = F.coalesce("given", F.col("held") * (max(rest, 0.0) / max(others, 1)))
    total = held.agg(F.sum(weight)).first()[0]
    return stage(held.select(axis, (weight / total).alias("share")), "shares")


def rake_array(cells: DataFrame, shares: dict[str, DataFrame], keep: float) -> DataFrame:
    """The cells with their probability, raked in memory."""
    known = [share.collect() for share in shares.values()]
    index = [{r[0]: i for i, r in enumerate(rows)} for rows in known]
    rows = cells.collect()
    places = [tuple(at[r[c]] for at, c in zip(index, shares, strict=True)) for r in rows]
    words = np.zeros([len(at) for at in index])
    for place, r in zip(places, rows, strict=True):
        words[place] = r["n"]
    chance = rake(words, [np.array([r["share"] for r in rows]) for rows in known], keep)
    raked = [(*(r[c] for c in shares), float(chance[place])) for place, r in zip(places, rows, strict=True)]
    return F.broadcast(cells.sparkSession.createDataFrame(raked, ", ".join(f"{c} string" for c in shares) + ", probability double"))


def rake_table(cells: DataFrame, shares: dict[str, DataFrame], keep: float, rounds: int = 500) -> DataFrame:
    """The same by aggregates over the table of cells, for any number of values."""
    wanted = keep * cells.agg(F.sum("n")).first()[0]
    cells = cells.withColumn("probability", F.lit(float(keep)))
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("probability"))
        for axis, share in shares.items():
            kept = cells.groupBy(axis).agg(F.sum(F.col("n") * F.col("probability")).alias("kept")).join(share, axis)
            factor = F.when(F.col("kept") > 0, wanted * F.col("share") / F.col("kept")).otherwise(1.0)
            scaled = cells.join(kept.select(axis, factor.alias("factor")), axis)
            cells = stage(scaled.withColumn("probability", F.least(F.col("probability") * F.col("factor"), F.lit(1.0))).drop("factor"), "raked")
        if cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] < 1e-6:
            break
    return cells.select(*shares, "probability")


def sample_mixture(docs: DataFrame, keep: float = KEEP, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Draw about ``keep`` of all words with target shares per source, language and topic.

    ``targets`` gives shares of the words for values of source, lang or
    topic; a dimension that it leaves out gets its own shares, flattened by a
    square root. Targets that no document can meet are an error. Returns doc_id, source, lang, topic, n_words, probability
    and chosen, one row per document. NULL sources and languages count as
    the empty value. Documents without words are drawn with their cell. The
    draw depends on the id alone, so a repeated run chooses the same ones.
    """
    targets = targets or {}
    if unknown := sorted(set(targets) - set(DIMENSIONS)):
        raise ValueError(f"targets for {unknown}; only {DIMENSIONS} have any")
    slim = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")),
        F.col("text").cast("string").alias("text"),
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(3)):
                n = len(words.offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(words.first, n) for c in batch.columns[:3]), pa.array(words.counts), word_profiles(words)],
                    names=["doc_id", "source", "lang", "n_words", "profile"],
                )

    described = stage(slim.mapInArrow(describe, "doc_id long, source string, lang string, n_words long, profile binary"), "profiles")
    centres = find_topics(described.where("n_words > 0").select("doc_id", "profile"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = (profile_vectors(batch.column(4)) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(topic).cast(pa.string()), batch.column(3)], names=["doc_id", "source", "lang", "topic", "n_words"])

    profile = stage(described.mapInArrow(assign, "doc_id long, source string, lang string, topic string, n_words long"), "mixture")
    cells = stage(profile.groupBy(*DIMENSIONS).agg(F.sum("n_words").alias("n")), "cells")
    if cells.agg(F.sum("n")).first()[0]:
        shares = {c: axis_shares(cells, c, targets.get(c)) for c in DIMENSIONS}
        small = np.prod([float(share.count()) for share in shares.values()]) <= ARRAY_CELLS
        chances = (rake_array if small else rake_table)(cells, shares, keep)
    else:
        chances = cells.select(*DIMENSIONS, F.lit(float(keep)).alias("probability"))

    draw = (F.shiftrightunsigned(F.xxhash64(F.lit("mixture"), "doc_id"), 11) + 0.5) / float(2**53)
    drawn = profile.join(chances, DIMENSIONS)
    return drawn.select("doc_id", *DIMENSIONS, "n_words", "probability", (draw < F.col("probability")).alias("chosen"))
