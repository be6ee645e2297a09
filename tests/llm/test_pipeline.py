"""The corpus pipeline's stages on small and odd documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabularies")

PROSE = ("The harbour was quiet when the first boats came in with their catch of herring and cod, "
         "and only two old men stood by the wall to see what the night had brought them.")


def test_each_stage_keeps_what_it_should(spark):
    rows = [(1, PROSE, "en", "x"), (2, PROSE, "en", "x"), (2, PROSE, "en", "x"), (3, None, None, None),
            (4, "123 456", "en", "y"), (5, "Too short", "en", "y"), (None, PROSE[::-1], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "found"], name
        kept.append(sorted(r.doc_id or 0 for r in docs.collect()))
    assert kept == [[0, 1, 2, 2, 5], [0, 1, 2, 2], [0, 1]]


def test_a_corpus_without_labels_stays(spark):
    docs = spark.createDataFrame([(1, PROSE, None), (2, "Short", None), (3, "12", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.with_language(spark, docs, "").collect()} == {1, 2}


def test_whole_run(spark, odd):
    pieces = corpus_pipeline.run(spark, odd)
    assert pieces.count() > 0
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()


def test_near_copies_leave_any_columns_as_they_are(spark):
    """Column names and types that a stage might trip over; the texts are made up."""
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, 7, {"k": 1}, "x"), (2, text, 8, {"k": 2}, "y"), (3, "another text altogether", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int, tags map<string,int>, `a.b` string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2]]
