"""Stages of the corpus pipeline on repeated and missing ids."""

from __future__ import annotations

from corpus_pipeline import keep_originals


def test_one_row_of_each_group_of_copies_stays(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts[:10])] * 2  # a table loaded twice
    rows += [(None, texts[3]), (None, texts[20]), (None, texts[20])]
    rows += [(4, texts[21]), (50, texts[21] + " end"), (51, texts[4])]  # one id with two texts, each with a copy
    rows += [(60, ""), (60, ""), (61, None), (None, "")]
    kept = keep_originals(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    wanted = [*enumerate(texts[:10]), (None, texts[20]), (4, texts[21]), (60, ""), (61, None), (None, "")]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(wanted, key=repr)
