"""Toxicity scores: the kernel against a plain version, and insults of several kinds on texts held out from training."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mantlegrid.llm.toxicity import DECAY, SPAN, TABLE, WIDEST, packed, passage_scores, score_toxicity, text_scores, train

_INSULTS = ["idiot", "worthless", "waste of space"]
"""Mild insults, made up for the test; the last has only words that clean texts use too."""


def _letters(passage: str) -> str:
    words = ("".join(c for c in word.lower() if "a" <= c <= "z") for word in passage.split())
    return "\1" + "".join(word + "\1" for word in words if word)


def _triples(passage: str) -> Counter:
    text, found = _letters(passage), Counter()
    for i, j, k in combinations(range(len(text)), 3):
        if k - i < SPAN:
            code = ord(text[i]) | ord(text[j]) << 8 | ord(text[k]) << 16
            found[(code * 0x9E3779B1 & 0xFFFFFFFF) >> 16] += DECAY ** (k - i - 2)
    return found


def _score(passage: str, table: np.ndarray) -> float:
    found = _triples(passage)
    return sum(table[at] * n for at, n in found.items()) / sum(n * n for n in found.values()) ** 0.5


def test_texts_score_as_their_most_toxic_passage():
    table = np.random.default_rng(5).standard_normal(TABLE)
    texts = ["One two, three four. Five 66 six!\nSeven aaaaaa", None, "", "12 ..", "a", "x-y-z", " b  c ", "same words same words"]
    scores, names = text_scores(pa.array(texts), table)
    for text, score, name in zip(texts, scores, names, strict=True):
        sentences, passages = [[]], []
        for word in (text or "").split():
            if len(_letters(word)) > 1:
                sentences[-1].append(word)
            if word[-1] in ".!?":
                sentences.append([])
        for words in sentences:
            passages += [" ".join(words[i : i + n]) for n in range(1, WIDEST + 1) for i in range(len(words) - n + 1)]
        if passages:
            best = max(_score(p, table) for p in passages)
            assert score == pytest.approx(best, abs=1e-6)
            assert _score(name, table) == pytest.approx(best, abs=1e-6)
        else:
            assert (score, name) == (-9, "")


def test_gapped_insults_stay_close(texts):
    clean = sorted({w.strip(".").lower() for t in texts for w in t.split() if len(w) > 3})
    table, offset = train(["idiot", "worthless", "pathetic"], clean, [])  # mild insults, made up for the test
    near = passage_scores(["i.d.i.o.t", "idioot", "IDIOT!"], table) + offset
    assert near.min() > np.quantile(passage_scores(clean, table) + offset, 0.99)
    assert len(packed(["", "a"])[1]) == 3


def test_insults_on_held_out_texts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 7))) for _ in range(300)] + ["waste", "of", "space"] * 8
    docs, labels = [], []
    for i in range(1200):
        text, toxic = rng.choices(words, k=60), i % 4 == 0
        held_out = zlib.crc32(str(i).encode()) % 3 == 1
        if toxic:
            insult = rng.choice(_INSULTS)
            if held_out and insult == "idiot":
                insult = rng.choice(["idiot", "idi.ot", "idxiot", "i-d-i-o-t", "i d i o t"])
            text.insert(rng.randrange(60), insult)
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    scored = score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = [r for r in scored.collect() if r.held_out]
    caught = [r.predicted for r in rows if r.doc_id % 4 == 0]
    flagged = [r.predicted for r in rows if r.doc_id % 4]
    assert np.mean(caught) > 0.95 and np.mean(flagged) < 0.03
