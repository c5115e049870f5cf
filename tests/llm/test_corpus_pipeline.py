"""Tests of the corpus stages on small rows made up for them."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_mix_is_as_large_as_its_input_and_repeats_scarce_forms(spark):
    notes = [(i, "word " * 100, "en", "web") for i in range(100)]
    articles = [(100 + i, "word " * 400, "en", "web") for i in range(5)]
    docs = spark.createDataFrame(notes + articles, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    uses = Counter(r.doc_id for r in mixed.collect())
    # Articles weigh three times as much as notes, but four passes over them are the most.
    assert all(uses[100 + i] == 4 for i in range(5))
    assert sum(n * (400 if i >= 100 else 100) for i, n in uses.items()) == 12_000
