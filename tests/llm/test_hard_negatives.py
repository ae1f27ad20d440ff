"""Hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgraph.llm import hard_negatives
from fleetgraph.llm.cover_tree import whole_units


@pytest.mark.parametrize("block_rows", [8192, 100])
def test_equal_to_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (6, 10))
    # A third of all rows has one label; some vectors are equal.
    labels = [0 if i % 3 == 0 else int(rng.integers(1, 6)) for i in range(600)]
    points = [centres[i % 6] if i % 11 == 0 else centres[int(rng.integers(6))] + rng.normal(0, 0.6, 10) for i in range(600)]
    rows = [(i, label, p.tolist(), "x") for i, (label, p) in enumerate(zip(labels, points))]
    rows += [(1000, None, [1.0] * 10, "x"), (1100, 1, None, "x"), (1200, 1, [math.nan] * 10, "x"), (1300, 1, [None] * 10, "x"),
             (None, 1, [1.0] * 10, "x"), (1400, 1, [1.0], "x"), (1500, 1, [], "x")]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, score string").select(
        "vec_id", "label", "score", whole_units(F.col("embedding"), 256).alias("vector"))
    found = hard_negatives.hard_negatives(df.where("vec_id % 20 = 0"), df).collect()

    whole = np.floor(np.array(points, np.float32).astype(float) * 256).astype(int)
    want = set()
    for a in range(0, 600, 20):
        scores = (whole @ whole[a]).tolist()
        order = sorted((i for i in range(600) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            want |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit, 1)}
    assert len(found) == len(want) > 100 and set(map(tuple, found)) == want


def test_bounds_hold_and_tighten():
    rng = np.random.default_rng(2)
    one, two = rng.normal(0, 3, (40, 33)), rng.normal(1, 3, (50, 33))
    widths = []
    for segments in (1, 4, 16, 33):
        low, high = hard_negatives.score_bounds(*(hard_negatives.summaries(x, segments) for x in (one, two)))
        assert (low <= one @ two.T).all() and (one @ two.T <= high).all()
        widths.append((high - low).mean())
    assert widths == sorted(widths, reverse=True)


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.hard_negatives(df, df).count() == 0
