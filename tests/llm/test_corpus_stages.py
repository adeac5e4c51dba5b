"""Pipeline stages keep every document and column, also with odd ids and names."""

from __future__ import annotations

import corpus_pipeline
from llm_texts import prose


def made_up_documents(spark):
    """Rows without an id, a row given twice, and columns named like those that the stages compute."""
    rows = [(None, prose(1, 60)), (None, prose(2, 60)), (3, prose(3, 60)), (3, prose(3, 60)), (4, prose(3, 60)), (5, None)]
    rows = [(i, t, "en", "web", len(t or ""), "mine", f"a{k}", "b", "c") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string, n_words string, n_removed string, carried string")


def test_passages_are_cut_and_all_columns_kept(spark):
    docs = made_up_documents(spark)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert sorted(r["n_words"] for r in cut.collect()) == ["a0", "a1", "a2", "a3", "a5"]


def test_mix_takes_documents_without_an_id(spark):
    docs = made_up_documents(spark)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == [c for c in docs.columns if c != "copies"] + ["copies"]
    rows = mixed.collect()
    assert sum(r["copies"] for r in rows) == 7  # 1.5 times 300 words, in whole documents of 60
    assert {"a0", "a1", "a2", "a3", "a4"} >= {r["n_words"] for r in rows} and len(rows) >= 4
    assert any(r["doc_id"] is None for r in rows)
