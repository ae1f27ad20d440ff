"""The day-bucketed neighbour operator equals a plain lag/lead over the whole key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetgraph.operators.sequence import with_neighbour


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    base = datetime(2026, 1, 1)
    # Gaps of minutes to days, so neighbours cross empty days; one hot key holds most rows.
    return [(rnd.choice(["hot", "hot", "hot", "k1", "k2"]), f"e{i:04d}",
             base + timedelta(minutes=rnd.choice([1, 30, 600, 3000, 8000]) * rnd.randint(0, 60)),
             rnd.choice([None, rnd.uniform(0, 100)]))
            for i in range(n)]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=120))
def test_matches_window_lag_and_lead(spark, seed, n):
    df = spark.createDataFrame(_rows(seed, n), "k string, id string, ts timestamp, v double")
    w = Window.partitionBy("k").orderBy("ts", "id")
    expected = {(r.id): (r.p, r.n) for r in df.select(
        "id", F.lag("v").over(w).alias("p"), F.lead("ts").over(w).alias("n")).collect()}
    prev = with_neighbour(df, ["k"], ["ts", "id"], ["v"])
    nxt = with_neighbour(df, ["k"], ["ts", "id"], ["ts"], direction="next")
    got_prev = {r.id: r.prev_v for r in prev.collect()}
    got_next = {r.id: r.next_ts for r in nxt.collect()}
    assert got_prev == {k: v[0] for k, v in expected.items()}
    assert got_next == {k: v[1] for k, v in expected.items()}
    firsts = {r.id for r in prev.where(~F.col("prev_exists")).collect()}
    assert len(firsts) == df.select("k").distinct().count()
