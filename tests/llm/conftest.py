"""Small document tables that the tests make up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="session")
def texts() -> list[str]:
    """Made-up prose from a fixed vocabulary."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(30, 120))).capitalize() + "." for _ in range(60)]


@pytest.fixture(scope="session")
def odd_documents(spark, texts):
    """NULLs in every column, empty and very long texts, repeated rows, and a column named like a result."""
    rows = [(i, t, "en", f"s{i % 3}", len(t), "x") for i, t in enumerate(texts)]
    rows += [rows[3], (100, None, None, None, None, None), (101, "", "en", "s1", 0, "x"), (102, " \n\t ", "en", "s1", 4, "x")]
    rows += [(103, texts[0] * 300, "de", "s2", 0, "x"), (104, texts[5], "en", "s1", 0, "x"), (105, "word", None, "s1", 4, "x"), (None, texts[7], "en", "s0", 0, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_labels(spark):
    """Labels with NULLs, an unknown id and a repeated row."""
    rows = [(i, int(i % 5 != 0), int(i % 7 == 0)) for i in range(60)] + [(1, 1, 0), (None, 1, 1), (5, None, None), (9999, 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
