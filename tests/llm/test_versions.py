"""Next texts and edited versions over many ranges of ids, against a plain list."""

from __future__ import annotations

import random
from hashlib import sha256

from mantlegrid.llm import fingerprints


def test_every_range_hands_over_to_the_next(spark, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", 2)  # some 2,000 ranges
    ids = random.Random(3).sample(range(-(10**9), 10**9), 4000)
    rows = {i: f"{texts[k % 60][:30]} é{i}" for k, i in enumerate(ids)}
    found = {r.doc_id: r for r in fingerprints.with_next_text(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    order = sorted(ids)
    assert len(found) == len(ids)
    assert all(found[i].next_text == rows[n] for i, n in zip(order, [*order[1:], order[0]], strict=True))


def test_edited_versions(spark, texts):
    rows = [*enumerate(texts[:12]), (50, ""), (51, "x"), (52, "日本語のtext")]
    found = {r.doc_id: r for r in fingerprints.fingerprint_versions(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (i, text), (_, following) in zip(rows, [*rows[1:], rows[0]], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
