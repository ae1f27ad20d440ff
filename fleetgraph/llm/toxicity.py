"""Toxicity by a factorization machine over hashed terms.

Besides a weight per term, every term has a short vector, and the inner product of two terms'
vectors is the weight of meeting both: an insult may count for little alone and for much next to
the mention of a group.  Terms are hashed to buckets, so no vocabulary is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.llm.labelled import labelled_sample
from fleetgraph.llm.words import NOT_LETTERS, find_words, text_slices

BUCKETS = 1 << 20


def _terms(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of each distinct term."""
    words = find_words(offsets, data, fold_case=True, breaks=NOT_LETTERS)
    pairs = words.text_index * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    pairs = np.sort(pairs)
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class FactorizationMachine:
    """Weights of the buckets in ``terms`` (sorted); all others count nothing."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, text: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        at = np.searchsorted(self.terms, buckets)
        known = self.terms[np.minimum(at, len(self.terms) - 1)] == buckets
        text, at = text[known], at[known]
        vectors = self.vectors[at]
        sums = np.stack([np.bincount(text, v, n) for v in vectors.T], 1)
        squares = np.bincount(text, (vectors**2).sum(1), n)
        return _logistic(self.bias + np.bincount(text, self.weights[at], n) + ((sums**2).sum(1) - squares) / 2)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: list[np.ndarray], labels: np.ndarray, n_terms: int = 1024, factors: int = 4, least_texts: int = 4,
        steps: int = 300, rate: float = 0.05, penalty: float = 2e-5, seed: int = 0) -> FactorizationMachine:
    """Fit by full-gradient Adam on the ``n_terms`` buckets that differ most between the labels.

    ``rows`` holds the distinct buckets of each text; repeated texts count once.
    """
    distinct = {(r.tobytes(), y): i for i, (r, y) in enumerate(zip(rows, labels))}
    rows, y = [rows[i] for i in distinct.values()], np.array([labels[i] for i in distinct.values()], float)
    flat = np.concatenate([np.zeros(0, np.int64), *rows])
    text = np.repeat(np.arange(len(rows)), [*map(len, rows)])
    seen = np.bincount(flat, minlength=BUCKETS)
    bad = np.bincount(flat, y[text], minlength=BUCKETS)
    rate_all = y.mean() if len(y) else 0.0
    strength = np.where(seen >= least_texts, np.abs(bad - seen * rate_all) / np.sqrt(seen + 1), 0)
    terms = np.sort(np.argsort(-strength, kind="stable")[:n_terms])
    at = np.searchsorted(terms, flat)
    known = terms[np.minimum(at, len(terms) - 1)] == flat
    x = np.zeros((len(rows), len(terms)), np.float32)
    x[text[known], at[known]] = 1

    rng = np.random.default_rng(seed)
    start = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    params = [np.array([start]), np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), factors))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1 if len(rows) else 1):
        bias, w, v = params
        sums = x @ v.astype(np.float32)
        score = bias + x @ w.astype(np.float32) + ((sums**2).sum(1) - x @ (v**2).sum(1).astype(np.float32)) / 2
        error = ((_logistic(score) - y) / len(y)).astype(np.float32)
        by_term = x.T @ error
        slopes = [error.sum(keepdims=True), by_term + penalty * w,
                  x.T @ (error[:, None] * sums) - v * by_term[:, None] + penalty * v]
        for p, g, m, s in zip(params, slopes, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(terms, float(params[0][0]), params[1], params[2])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 12_000) -> FactorizationMachine:
    """Fit on at most ``sample_rows`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the label column (0 or 1;
    other values are skipped).  Without labelled rows every text scores one half.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch["text"]):
                text, buckets = _terms(offsets, data)
                n = len(offsets) - 1
                ends = np.searchsorted(text, np.arange(n + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(first, n), pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                                            pa.array(buckets.astype(np.int32)))],
                    ["label", "terms"])

    found = labelled_sample(docs, labels, label, sample_rows).mapInArrow(run, "label int, terms array<int>").toArrow()
    order = sorted(range(len(found)), key=lambda i: found["terms"][i].values.to_numpy().tobytes())
    rows = [found["terms"][i].values.to_numpy().astype(np.int64) for i in order]
    return fit(rows, found["label"].to_numpy()[order])


def score_toxicity(docs: DataFrame, model: FactorizationMachine, score: str = "score") -> DataFrame:
    """Add the probability that a text is toxic, from its whole text and nothing else.

    NULL and empty texts get the score of a text without known terms.  Rows and other columns
    stay; an existing column named like ``score`` is replaced.
    """
    docs = docs.drop(score).withColumn("text", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch["text"]):
                n = len(offsets) - 1
                part = batch.slice(first, n)
                found = pa.array(model.scores(*_terms(offsets, data), n))
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, score])

    return docs.mapInArrow(run, docs.withColumn(score, F.lit(0.0)).schema)
