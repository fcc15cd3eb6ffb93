"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, known_languages, run
from shipshape.llm.near_duplicates import near_duplicates


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_without_any_known_language_stay(spark, lang):
    texts = ["some words", "几个字", "12 ☃ !", "", None]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(0, "some words", lang), (1, "几个字", lang)]


def test_stages_keep_columns_and_clean_documents(spark, docs, rows, tmp_path):
    """All stages over odd rows; score, n_words and _copy are columns of the corpus here."""
    own = docs.selectExpr("*", "0.25D as score", "doc_id as _copy")
    own.write.parquet(str(tmp_path / "documents.parquet"))
    stages, at = dict(STAGES), own
    for name in ("language", "near-duplicates", "repeated-passages", "mixing"):
        before, at = at, stages[name](spark, at, str(tmp_path)).cache()
        assert at.columns == own.columns
        assert at.where("score <> 0.25 or n_words <> 'x' or _copy <> doc_id").count() == 0
        ids = {r[0] for r in at.select("doc_id").collect()}
        gone = {r[0] for r in before.select("doc_id").collect()} - ids
        if name == "language":
            assert gone == {i for i, t, *_ in rows if not any(c.isalpha() for c in t or "")}
        if name == "near-duplicates":
            assert gone == {r["doc_id"] for r in near_duplicates(before).where("not kept").collect()} and gone
        if name == "repeated-passages":
            assert not gone and sum(len(r["text"]) for r in at.collect()) < sum(len(r["text"]) for r in before.collect())
    pieces = run(spark, str(tmp_path))
    assert {r[0] for r in pieces.select("doc_id").collect()} <= {i for i, *_ in rows} and pieces.count() > 0
