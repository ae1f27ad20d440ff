"""Models trained and applied as Spark jobs, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

from fleetgraph.llm import quality_rules, rule_ensemble, toxicity

WORDS = [f"{a}{b}{c}" for a in "bdgklmnprst" for b in "aeiou" for c in "lnrst"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Good and loud texts, some with a pair of words that is harmful only together."""
    rng, docs, labels = random.Random(5), [], []
    for i in range(3000):
        words = rng.choices(WORDS[::3], k=rng.randint(55, 80))
        good, toxic = i % 3 != 0, i % 5 == 0
        words += ["vile", "group"] if toxic else [rng.choice(["vile", "group"])] if i % 2 else []
        rng.shuffle(words)
        text = " ".join(words) if good else " ".join(w.upper() + "!!" if j % 2 else "|" for j, w in enumerate(words))
        docs.append((i, text, "clash", 1.5))
        labels.append((i, int(good), int(toxic)))
    docs += [(3000, None, "clash", 1.5), (3001, "", "clash", 1.5), (None, "short", "clash", 1.5)]
    labels += [(3000, None, None), (5000, 1, 1)]
    return (spark.createDataFrame(docs, "doc_id long, text string, kept string, score double").repartition(3),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def accuracy(rows, labels, column, limit=0.5):
    want = {r.doc_id: r[column] for r in labels.collect() if r[column] is not None}
    found = [(r[0] >= limit) == want[r.doc_id] for r in rows if r.doc_id in want]
    return sum(found) / len(found)


def test_toxicity_on_held_out_documents(spark, corpus):
    docs, labels = corpus
    model = toxicity.train(docs, labels.where("doc_id % 4 <> 1"))
    rows = toxicity.score_toxicity(docs, model).select("score", "doc_id").collect()
    assert len(rows) == 3003 and all(0 <= r.score <= 1 for r in rows)
    assert accuracy([r for r in rows if r.doc_id is not None and r.doc_id % 4 == 1], labels, "toxic") > 0.9


def test_quality_on_held_out_documents(spark, corpus):
    docs, labels = corpus
    trained = labels.where("doc_id % 4 <> 1")
    judged = quality_rules.judge_quality(docs, quality_rules.train(docs, trained))
    rows = judged.select("quality", "doc_id", "n_words", "n_repeat_words", "base_failed", "kept").collect()
    assert accuracy([r for r in rows if r.doc_id is not None and r.doc_id % 4 == 1], labels, "quality") > 0.95
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and r.quality >= 0.3)
    scored = rule_ensemble.score_quality(docs, rule_ensemble.train(docs, trained)).select("score", "doc_id").collect()
    assert len(scored) == 3003 and accuracy([r for r in scored if r.doc_id is not None and r.doc_id % 4 == 1], labels, "quality") > 0.95


def test_no_labels_and_no_rows(spark, corpus):
    docs, labels = corpus
    none, no_docs = labels.limit(0), docs.limit(0)
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, none)).collect()} == {0.5}
    assert quality_rules.judge_quality(no_docs, quality_rules.train(docs, labels)).count() == 0
    assert rule_ensemble.score_quality(no_docs, rule_ensemble.train(docs, labels)).count() == 0
