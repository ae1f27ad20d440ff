"""Stages of the corpus pipeline on small rows made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_one_copy_is_kept_whatever_the_keys(spark):
    text, other = (" ".join(f"{letter}{i}" for i in range(200)) for letter in "ab")
    rows = [(None, text), (None, text), (7, text), (7, text + " more"), (9, text), (9, other), (None, other),
            (None, "alone"), (3, None), (3, None), (4, None), (4, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert len(kept) == 6
    assert {(9, other), (None, "alone"), (3, None), (4, None), (4, " ")} < set(kept)
    assert [k for k, t in kept if t and t.startswith(text)] == [7]
