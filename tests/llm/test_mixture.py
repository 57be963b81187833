"""Target shares of small sources, languages and topics."""

from __future__ import annotations

import pytest

from mantlegrid.llm import mixture


@pytest.fixture(scope="module")
def many_sources(spark, texts):
    """240 sources of less than a hundredth of all words each, with both languages and many texts in each."""
    rows = [(i, texts[(i + i // 240 * 11) % 60], "en" if i // 240 % 3 else "de", f"s{i % 240}") for i in range(2400)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_small_sources_reach_their_targets(many_sources):
    rows = mixture.sample_mixture(many_sources, keep=0.2, targets={"source": {"s7": 0.01, "s8": 0.0}}).collect()
    kept = sum(r.n_words * r.probability for r in rows)
    share = {s: sum(r.n_words * r.probability for r in rows if r.source == s) / kept for s in ("s7", "s8", "s9")}
    assert share["s7"] == pytest.approx(0.01, rel=0.01) and share["s8"] == 0 and share["s9"] > 0


def test_topics_are_found_in_all_documents(spark):
    """Made-up texts of two kinds. The rarer kind has the ids that come last by their hash."""
    ids = spark.range(6000).selectExpr("id as doc_id", "row_number() over (order by xxhash64(id)) > 5500 as rare")
    docs = ids.selectExpr("doc_id", "if(rare, 'granite basalt gabbro', 'violin cello flute') as text", "'en' as lang", "'s' as source")
    found = mixture.sample_mixture(docs).join(ids, "doc_id").select("rare", "topic").distinct().collect()
    assert len(found) == len({r.topic for r in found}) == 2


@pytest.mark.parametrize("targets", [{"source": {"none": 0.1}}, {"lang": {"en": 0.9, "de": 0.3}}, {"lang": {"en": 0.5, "de": 0.3}}, {"size": {"1": 1.0}}])
def test_targets_that_cannot_be_met_are_an_error(many_sources, targets):
    with pytest.raises(ValueError, match="targets"):
        mixture.sample_mixture(many_sources, targets=targets)


def test_raking_a_table_equals_raking_an_array(spark):
    rows = [(f"s{i}", lang, str(k), 50 + (i * 7 + k * 13 + len(lang) * i) % 50) for i in range(5) for lang in ("en", "de", "gsw") for k in range(2) if i + k]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, n long")
    shares = {c: mixture.axis_shares(cells, c, {"s0": 0.1} if c == "source" else None) for c in mixture.DIMENSIONS}
    array, table = ({tuple(r[:3]): r.probability for r in job(cells, shares, 0.4).collect()} for job in (mixture.rake_array, mixture.rake_table))
    assert len(table) == len(rows) and table == pytest.approx(array, abs=1e-5)
