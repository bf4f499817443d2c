"""Stages of the corpus pipeline, on texts made up for the tests."""

from collections import Counter

import corpus_pipeline
from aerolith.llm.mixing import mix_sources
from tests.llm.test_dedup import DDL, shingles


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    text = [f"word{i}" for i in range(55)]
    docs = [(1, " ".join(text)), (2, " ".join([*text[:27], "other", *text[28:]])), (3, " ".join(reversed(text)))]
    one, two = (shingles(t) for _, t in docs[:2])
    assert 0.80 < len(one & two) / len(one | two) < 0.85
    kept = corpus_pipeline.near_dedup(spark, spark.createDataFrame(docs, DDL), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_small_sources_are_drawn_once_per_epoch(spark):
    docs = [(i, f"text {i} " * 5, "en", "src0" if i < 20 else "big") for i in range(400)]
    df = spark.createDataFrame(docs, DDL + ", lang string, source string")
    mixed = corpus_pipeline.source_mix(spark, df, "")
    rows = Counter(tuple(r) for r in mixed.collect())
    assert mixed.columns == df.columns and set(rows) <= set(docs)
    assert {r[0]: n for r, n in rows.items()} == Counter(r.doc_id for r in mix_sources(df).collect())
    assert all(rows[d] == 2 for d in docs[:20])
