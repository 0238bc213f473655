"""Stages of the corpus pipeline.  All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_documents_stay_when_no_language_is_known(spark):
    texts = ["The cat sat on the mat", "Привет", None, "", "12 + 3 = 15"]
    rows = [(i, t, None, "a", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(0, texts[0], None), (1, texts[1], None)]


def test_one_row_stays_of_near_duplicates_and_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (3, "another text"), (3, "another text"), (3, "a third one"), (None, "no id"), (None, "no id"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = sorted((r.doc_id or 0, r.text or "") for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert got == [(0, "no id"), (1, text), (3, "a third one"), (3, "another text"), (4, ""), (5, "")]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_every_stage_keeps_clean_documents(spark, sf0001):
    whole = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    result = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "text", "lang", "source", "n_chars", "domain", "epoch"} == set(result.columns)
    assert 0.2 * whole < result.select("doc_id").distinct().count() < whole
