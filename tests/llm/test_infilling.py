"""Rearranged texts against a plain version on code points, and their exact round trip."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from mantlegrid.llm.infilling import Exceptions, fill_in_middle, restored

PIECES = ["Ein Wörtchen, ", "日本語 text ", "a🙂b🙂 ", "\n\t12 ", "<", "S>", "ｅnd", "plain ascii words and more. ", "é"]


def plain_version(doc_id: int | None, text: str | None, by_token: bool) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text) if by_token else list(text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    before, middle, after = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    if h[3] % 100 < 20:
        return n, "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return n, "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


@pytest.mark.parametrize("by_token", [True, False])
def test_rearranged_texts_equal_a_plain_version(spark, by_token):
    rng = np.random.default_rng(9)
    rows = [(i, "".join(rng.choice(PIECES, rng.integers(0, 12)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "a"), (1003, "has <M> inside"), (None, "no id"), (7, "again"), (7, "again")]
    rows += [(1010 + i, "long ünd " * 150_000) for i in range(3)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string")
    found = fill_in_middle(docs, by_token=by_token).withColumn("back", restored(F.col("output"), F.col("form"))).collect()

    def key(row):
        return row[0] is None, row[0] or 0, row[-1]

    wanted = sorted([(i, *plain_version(i, text, by_token), text or "") for i, text in rows], key=key)
    assert sorted(map(tuple, found), key=key) == wanted
    assert {row[2] for row in wanted} == {"plain", "psm", "spm"}


def test_no_documents(spark, no_documents):
    assert fill_in_middle(no_documents).collect() == []


def test_exceptions_turn_bytes_into_code_points_and_back():
    text = "".join(PIECES) * 3
    places = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    index = Exceptions(np.frombuffer(text.encode(), np.uint8))
    assert (index.characters(places) == np.arange(len(text) + 1)).all()
    assert (index.bytes(np.arange(len(text) + 1)) == places).all()
