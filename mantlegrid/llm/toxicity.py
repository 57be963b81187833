"""Toxic texts by a support vector machine over a gapped subsequence kernel.

Two passages are alike by the letter triples they share as subsequences, each
weighted down by the gaps it spans, so ``idiot`` stays close to ``idxiot``
and ``i-d-i-o-t``. Subsequences run across word borders, so insults made of
several ordinary words are told from the words alone.

The machine learns from labelled sentences. As one passage is enough to make
a sentence toxic, a sentence stands for its most toxic passage of up to three
words, and a text for its most toxic sentence. Which passages these are is
settled anew with every machine trained.

The kernel is approximated by its values at landmark passages (Nyström). A
linear machine over those values is itself a weighted sum over letter
triples; it is kept as one table of triple weights, and all passages of a
text are scored by differences of running sums of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.llm.boosting import sigmoid
from mantlegrid.llm.quality import held_out_rows, labelled_sample
from mantlegrid.llm.staging import stage
from mantlegrid.llm.words import Words, hashed_words, mix, separators, shingle_hashes

SAMPLE_ROWS = 20_000
"""Labelled documents the machine is trained on: those with the smallest hashed ids."""

LANDMARKS = 192
CLEAN_PASSAGES = 6_000
"""Passages of clean sentences in the first machine, and those added for each later one at most."""

WIDEST = 3
"""Words of the longest passage."""

SPAN, DECAY = 6, 0.6
TABLE = 1 << 16
"""Triples share a table of this size by the top 16 bits of their hash."""

TOXIC_SCORE = 0.7
STEEPNESS = 4.0
"""How fast the score rises with the margin."""

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[:65] = _LETTERS[91:97] = _LETTERS[123:128] = 0
_LETTER_RUNS = separators((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_EDGE = 1
_GAPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
_UNIT = 2.0**32
"""Running sums are kept in whole numbers of 1 / _UNIT, so that a passage scores the same wherever it stands."""


def _letters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words with an edge mark before, between and after them, and n + 1 places of those marks.

    Other characters are left out; a word without letters takes no place.
    """
    kept = _LETTERS[words.data]
    before = np.concatenate([[0], np.cumsum(kept > 0)])
    sizes = before[words.ends] - before[words.starts]
    edges = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))])
    out = np.full(edges[-1] + 1, _EDGE, np.uint8)
    out[np.arange(before[-1]) + np.repeat(np.cumsum(sizes > 0), sizes)] = kept[kept > 0]
    return out, edges


def _cut(letters: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copies of the given stretches one after the other, and their n + 1 offsets."""
    sizes = ends - begins
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return letters[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)], offsets


def packed(passages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and offsets of a list of passages."""
    parts, sizes = [], []
    for words in hashed_words(pa.array(passages, pa.string())):
        letters, edges = _letters(words)
        part, offsets = _cut(letters, edges[words.offsets[:-1]], edges[words.offsets[1:]] + 1)
        parts.append(part)
        sizes.append(np.diff(offsets))
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _places(letters: np.ndarray, j: int, k: int) -> np.ndarray:
    """Table index of the triple that starts at each letter and has the given gaps."""
    codes = letters.astype(np.uint32)
    n = max(len(codes) - k, 0)
    triple = codes[:n] | codes[j : n + j] << np.uint32(8) | codes[k:] << np.uint32(16)
    return triple * np.uint32(0x9E3779B1) >> np.uint32(16)


def _triples(letters: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(passage, table index, weight) of all letter triples with the same gaps, for each choice of gaps."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for j, k in _GAPS:
        index = _places(letters, j, k).astype(np.int64)
        within = owner[: len(index)] == owner[k:]
        yield owner[: len(index)][within], index[within], DECAY ** (k - 2)


def _least_norms(sizes: np.ndarray) -> np.ndarray:
    """Norm of a passage whose triples all differ: a lower bound that depends on its length alone."""
    return np.sqrt(np.maximum(sum(np.maximum(sizes - k, 0) * DECAY ** (2 * (k - 2)) for _, k in _GAPS), 1e-9))


def _norms(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Root of the kernel of each passage with itself."""
    parts = [(owner * TABLE + index, np.full(len(owner), weight)) for owner, index, weight in _triples(letters, offsets)]
    cells, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    weights = np.bincount(which, np.concatenate([p[1] for p in parts]), len(cells))
    return np.sqrt(np.maximum(np.bincount(cells // TABLE, weights**2, len(offsets) - 1), 1e-9))


def passage_scores(passages: list[str], table: np.ndarray) -> np.ndarray:
    """Table entries of each passage's triples over its norm."""
    letters, offsets = packed(passages)
    total = np.zeros(len(passages))
    for owner, index, weight in _triples(letters, offsets):
        total += weight * np.bincount(owner, table[index], len(total))
    return total / _norms(letters, offsets)


def _spaced_out(words: Words) -> list[tuple[int, str]]:
    """(text, word) for runs of three or more single letters, such as ``i d i o t``."""
    single = np.concatenate([[False], (words.ends - words.starts == 1) & (_LETTERS[words.data[words.starts]] > 0), [False]])
    begins, ends = np.flatnonzero(single[1:] & ~single[:-1]), np.flatnonzero(single[:-1] & ~single[1:])
    found = []
    for i, j in zip(begins, ends, strict=True):
        cuts = [i, *words.offsets[(words.offsets > i) & (words.offsets < j)], j] if j - i >= 3 else []
        for a, b in zip(cuts, cuts[1:]):
            if b - a >= 3:
                found.append((int(np.searchsorted(words.offsets, a, "right")) - 1, words.data[words.starts[a:b]].tobytes().decode()))
    return found


def text_scores(column: pa.Array, table: np.ndarray, exact_from: float = -np.inf) -> tuple[np.ndarray, list[str]]:
    """Score of each text's most toxic passage, -9 without letters, and that passage.

    Scores below ``exact_from`` may come out too large in size, as they are
    only divided by the lower bound of the norm.
    """
    whole = [np.round(table * DECAY ** (k - 2) * _UNIT).astype(np.int64) for k in range(SPAN)]
    worst, names = [], []
    for words in hashed_words(column):
        n = len(words.offsets) - 1
        letters, edges = _letters(words)
        sums = {k: np.zeros(len(letters) + 1, np.int64) for _, k in _GAPS}
        for j, k in _GAPS:
            found = whole[k][_places(letters, j, k)]
            sums[k][1 : len(found) + 1] += found
        for k in sums:
            np.cumsum(sums[k], out=sums[k])

        last = words.data[words.ends - 1]
        stops = np.concatenate([[0], np.cumsum((last == 46) | (last == 33) | (last == 63))])[:-1]
        owner = np.repeat(np.arange(n), words.counts)
        filled = np.flatnonzero(np.diff(edges))
        score, name = np.full(n, -9.0), [""] * n
        best, ends = np.full(len(filled), -9.0), np.zeros(len(filled), np.int64)
        for width in range(1, WIDEST + 1):
            first, final = filled[: len(filled) - width + 1], filled[width - 1 :]
            at = np.flatnonzero((owner[first] == owner[final]) & (stops[first] == stops[final]))
            a, b = edges[first[at]], edges[final[at] + 1] + 1
            value = sum(s[np.maximum(b - k, a)] - s[a] for k, s in sums.items()) / _UNIT
            each = value / _least_norms(b - a)
            high = np.flatnonzero(each >= exact_from)
            if len(high):
                each[high] = value[high] / _norms(*_cut(letters, a[high], b[high]))
            better = each > best[at]
            best[at[better]], ends[at[better]] = each[better], final[at[better]]
        if len(filled):
            texts, begins = np.unique(owner[filled], return_index=True)
            score[texts] = np.maximum.reduceat(best, begins)
            top = np.flatnonzero(best == score[owner[filled]])
            for text, i in zip(*np.unique(owner[filled[top]], return_index=True), strict=True):
                start, end = words.starts[filled[top[i]]], words.ends[ends[top[i]]]
                name[text] = words.data[start:end].tobytes().decode("utf-8", "ignore")
        for text, joined in _spaced_out(words):
            value = float(passage_scores([joined], table)[0])
            if value > score[text]:
                score[text], name[text] = value, joined
        worst.append(score)
        names += name
    return (np.concatenate(worst) if worst else np.zeros(0)), names


def with_insertions(passages: list[str]) -> list[str]:
    """The passages, then each with one letter more at every inner place, as some writers disguise them."""
    return passages + [p[:i] + chr(97 + (7 * i + len(p)) % 26) + p[i:] for p in passages for i in range(1, len(p))]


def train(toxic: list[str], clean: list[str], mistaken: list[str]) -> tuple[np.ndarray, float]:
    """Triple weights and offset of a linear machine over kernel values at landmark passages.

    Toxic passages weigh as much together as clean ones, and as the clean
    ones that an earlier machine took for toxic.
    """
    if not toxic or not clean:
        return np.zeros(TABLE), 0.0
    marks = [*toxic[:LANDMARKS], *mistaken[:LANDMARKS], *clean[: LANDMARKS // 4]]
    groups = [toxic, clean, mistaken]
    letters, offsets = packed(marks)
    mapped_marks = np.zeros((len(marks), TABLE), np.float32)
    for owner, index, weight in _triples(letters, offsets):
        np.add.at(mapped_marks, (owner, index), weight)
    mapped_marks /= _norms(letters, offsets)[:, None]

    letters, offsets = packed([*toxic, *clean, *mistaken])
    owner, index, weight = (np.concatenate(part) for part in zip(*((o, i, np.full(len(o), w)) for o, i, w in _triples(letters, offsets)), strict=True))
    kernel = np.column_stack([np.bincount(owner, mark[index] * weight, len(offsets) - 1) for mark in mapped_marks])
    kernel /= _norms(letters, offsets)[:, None]
    values, vectors = np.linalg.eigh(mapped_marks @ mapped_marks.T)
    root = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    x = np.column_stack([kernel @ root, np.ones(len(kernel))])
    side = np.repeat([1.0, -1.0, -1.0], [len(g) for g in groups])
    share = np.concatenate([np.full(len(g), 1 / max(len(g), 1)) for g in groups])
    normal = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        wrong = side * (x @ normal) < 1
        weighted = (x[wrong] * share[wrong][:, None]).T
        update = np.linalg.solve(weighted @ x[wrong] + 1e-5 * np.eye(x.shape[1]), weighted @ side[wrong])
        if np.allclose(update, normal, atol=1e-6):
            break
        normal = update
    return (root @ normal[:-1]) @ mapped_marks, float(normal[-1])


def without_copies(sample: DataFrame) -> DataFrame:
    """The sampled documents less later copies and near copies of one another.

    Words of a text that was copied many times would else look like evidence
    from many documents. A document stays if no smaller id shares any of its
    four smallest hashed three-word sequences, each under its own hash.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                hashes, offsets = shingle_hashes(words, 3)
                filled = np.flatnonzero(np.diff(offsets))
                for k in range(4 * bool(len(filled))):
                    least = np.minimum.reduceat(mix(hashes + np.uint64(k)), offsets[filled])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(words.first + filled)), pa.array(least.view(np.int64))], names=["id", "key"])

    keyed = sample.mapInArrow(keys, "id long, key long")
    first = keyed.groupBy("key").agg(F.min("id").alias("first"))
    later = keyed.join(first, "key").where("id > first").select(F.col("id").alias("doc_id"))
    return sample.join(later, "doc_id", "left_anti")


def _phrases(words: Words, width: int) -> np.ndarray:
    """Hash of the words that start at each place, as for distinct sequences; the last places hold no whole one."""
    rolled = words.hashes.copy()
    for i in range(1, width):
        rolled[:-i] = mix(rolled[:-i] * np.uint64(3) + words.hashes[i:])
    return rolled


def telling_passages(sample: DataFrame) -> list[str]:
    """Sequences of up to three words that mark toxic documents beyond chance, the most telling first.

    A sequence is telling if so few clean documents have it that its toxic
    ones can't be an accident among all sequences tried. Longer ones around
    a telling one are left out.
    """
    totals = sample.agg(F.sum("label"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return []
    prior = totals[0] / totals[1]

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(0), _LETTER_RUNS):
                for width in range(1, WIDEST + 1):
                    hashes = shingle_hashes(words, width)[0]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), width, np.int32)), pa.array(hashes.view(np.int64))], names=["width", "hash"])

    toxic, clean = (sample.where(F.col("label") == label).select("text") for label in (1, 0))
    counts = stage(toxic.mapInArrow(distinct, "width int, hash long").groupBy("width", "hash").agg(F.count("*").alias("toxic")), "toxic-passages")
    tried = F.log(F.greatest(F.col("tried"), F.lit(2)))
    often = counts.join(counts.groupBy("width").agg(F.count("*").alias("tried")), "width").where(F.col("toxic") * -float(np.log(prior)) > tried)
    known = often.groupBy("hash").agg(F.min("width").alias("width"), F.max("toxic").alias("toxic"), F.max(tried).alias("bar")).toPandas()
    known = known.sort_values("hash", ignore_index=True)
    hashes = known["hash"].to_numpy(np.int64)

    def among(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(hashes), np.int64)
        for batch in batches:
            for words in hashed_words(batch.column(0), _LETTER_RUNS):
                for width in range(1, WIDEST + 1):
                    seen = shingle_hashes(words, width)[0].view(np.int64)
                    at = np.minimum(np.searchsorted(hashes, seen), len(hashes) - 1)
                    found += np.bincount(at[hashes[at] == seen], minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(found)], names=["hash", "n"])

    if not len(hashes):
        return []
    inside = clean.mapInArrow(among, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("clean")).toPandas()
    known = known.merge(inside, "left", "hash").fillna({"clean": 0})
    n = known.toxic + known.clean
    rate = (known.toxic + 0.01) / (n + 0.02)
    known["surprise"] = n * (rate * np.log(rate / prior) + (1 - rate) * np.log((1 - rate) / (1 - prior)))
    known = known[(rate > 0.8) & (known.surprise > known.bar)]
    wanted = np.sort(known["hash"].to_numpy(np.int64))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, str] = {}
        for batch in batches:
            for words in hashed_words(batch.column(0), _LETTER_RUNS):
                for width in range(1, WIDEST + 1):
                    rolled = _phrases(words, width).view(np.int64)[: max(len(words.hashes) - width + 1, 0)]
                    for i in np.flatnonzero(np.isin(rolled, wanted)):
                        if int(rolled[i]) not in names:
                            parts = (words.data[a:b].tobytes().decode("utf-8", "ignore") for a, b in zip(words.starts[i : i + width], words.ends[i : i + width], strict=True))
                            names[int(rolled[i])] = " ".join(parts).lower()
        yield pa.RecordBatch.from_arrays([pa.array(list(names), pa.int64()), pa.array(list(names.values()), pa.string())], names=["hash", "name"])

    if not len(wanted):
        return []
    names = toxic.mapInArrow(named, "hash long, name string").groupBy("hash").agg(F.min("name").alias("name")).toPandas()
    kept: dict[str, float] = {}
    for row in known.merge(names, "inner", "hash").sort_values(["width", "name"]).itertuples():
        parts = row.name.split()
        shorter = (" ".join(parts[i:j]) for i in range(len(parts)) for j in range(i + 1, len(parts) + 1))
        if len(row.name) >= 3 and not any(part in kept for part in shorter):
            kept[row.name] = row.surprise
    return sorted(kept, key=lambda name: (-kept[name], name))


def clean_passages(sample: DataFrame, rows: int) -> list[str]:
    """One passage of each clean document, at most ``rows``, at a place that follows from the text's hashes."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(0), _LETTER_RUNS):
                names = []
                for i, j in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
                    if j > i:
                        drawn = int(mix(words.hashes[i : i + 1] + words.hashes[j - 1 : j])[0])
                        at, width = i + drawn % (j - i), 1 + (drawn >> 40) % WIDEST
                        names.append(words.data[words.starts[at] : words.ends[min(at + width, j) - 1]].tobytes().decode("utf-8", "ignore"))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["passage"])

    found = sample.where("label = 0").select("text").mapInArrow(choose, "passage string").distinct()
    return [row.passage for row in found.orderBy(F.xxhash64("passage"), "passage").limit(rows).collect()]


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Probability of label 1 of ``labels.toxic`` for every document, from its text alone.

    Returns doc_id, held_out, score, predicted (1 from 0.7) and worst_passage.
    Labels of held-out ids are never learned from. Empty and NULL texts score
    0; without labels of both kinds, or if nothing tells them apart, every
    score is 0.
    """
    sample = stage(labelled_sample(docs, labels, "toxic", held_out_rows("of", folds, fold), sample_rows), "toxic-sample")
    distinct = stage(without_copies(sample), "toxic-distinct")
    toxic = with_insertions(telling_passages(distinct))
    clean = clean_passages(distinct, CLEAN_PASSAGES) if toxic else []
    table, offset = train(toxic, clean, [])

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, names = text_scores(batch.column(1), table, -0.5 - offset)
            yield pa.RecordBatch.from_arrays([pa.array(scores + offset), pa.array(names, pa.string()), batch.column(2)], names=["margin", "passage", "label"])

    if toxic and clean:
        mistaken: dict[str, None] = {}
        for _ in range(2):  # train again with the passages that now stand for the sentences
            found = distinct.mapInArrow(worst, "margin double, passage string, label int").toPandas().sort_values(["margin", "passage"], ascending=False)
            mistaken |= dict.fromkeys(found[(found.label == 0) & (found.margin > -0.5)]["passage"][:CLEAN_PASSAGES])
            right = found[(found.label == 1) & (found.margin > 0)]["passage"]
            table, offset = train(list(dict.fromkeys([*toxic, *right])), clean, list(mistaken))
    able = bool(toxic and clean)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins, names = text_scores(batch.column(2), table, -0.5 - offset)
            scores = sigmoid(STEEPNESS * (margins + offset) + np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))) * (margins > -9) * able
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores), pa.array(names, pa.string())], names=["doc_id", "held_out", "score", "worst_passage"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out_rows("doc_id", folds, fold).alias("held_out"), F.col("text").cast("string").alias("text"))
    scored = slim.mapInArrow(score, "doc_id long, held_out boolean, score double, worst_passage string")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "worst_passage")
