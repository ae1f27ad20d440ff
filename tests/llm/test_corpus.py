"""Search, near duplicates, mixing, URL filter and models, on small rows made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgraph.llm import cover_tree, mixing, near_duplicates, rule_ensemble, toxicity, trees, url_templates


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (v if i % 9 else np.full(6, 0.5)).tolist()) for i, v in enumerate(rng.normal(0, 1, (700, 6)))]
    rows += [(1001, None), (1002, [math.nan] * 6), (1003, [None] * 6), (1004, [math.inf] * 6), (None, [1.0] * 6), (1005, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", cover_tree.whole_units(F.col("embedding")).alias("vector"))
    found = cover_tree.top_k(df.where("vec_id % 50 = 0"), df, 10).collect()
    points = np.floor(np.array([v for _, v in rows[:700]], np.float32).astype(float) * 1024)
    for q in range(0, 700, 50):
        scores = points @ points[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:10]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    rng, texts = random.Random(size), [None, "", " \n", "one two", "One  two", "one"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 20, 60, 150, 400, 1100]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40 + 1)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts += [" ".join(copy)] * rng.choice([1, 1, 2])
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key long")
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(df, size, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_wide_sketches_fold_and_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    for n in (520, 1000, 1023, 1025, 5000):
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        b = np.append(a[n // 9:], rng.integers(0, 2**63, n // 5).astype(np.uint64))
        one, two = sorted((near_duplicates._wide_sketch(a), near_duplicates._wide_sketch(b)), key=len)
        while len(two) > len(one):
            two = two[:len(two) // 2] ^ two[len(two) // 2:]
        assert np.bitwise_count(one ^ two).sum() <= len(np.setxor1d(a, b))


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        for n in (10, 19, 40, 100, 350, 1500):
            for _ in range(40):
                a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
                drop = rng.integers(0, n * (100 - percent) // 100 + 1)
                b = a[np.sort(rng.permutation(len(a))[drop:])]
                keys = []
                for s in (a, b):
                    levels = near_duplicates.bands(percent, len(s) * 100 // percent + 1)
                    tops = [x.largest for x in levels]
                    near = {int(np.searchsorted(tops, len(s))), int(np.searchsorted(tops, len(s) * 100 // percent))}
                    keys.append({int(k) for i in near for k in near_duplicates._segment_keys(s, i, levels[i])})
                assert drop == 0 or keys[0] & keys[1]


def test_mix_reaches_weights_and_loses_nothing(spark):
    rows = [(i, "a b c d", "big" if i % 10 else ("small" if i % 20 else None), 7) for i in range(2000)]
    df = spark.createDataFrame([*rows, (5000, None, "small", 7)], "doc_id long, text string, source string, turn int")
    mixed = mixing.mix_sources(df, most_passes=1.5)
    assert mixed.columns == ["doc_id", "text", "source", "pass", "turn"]
    counts = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert counts["big"] == 1800 and abs(counts["small"] - 151) <= 2 and abs(counts[None] - 150) <= 2
    assert mixed.select("doc_id").distinct().count() == 2001
    sizes = [900, 90, 10]
    exponent = mixing.find_exponent(sizes, 1e9, target_entropy=0.9)
    weights = mixing.temperature_weights(sizes, exponent)
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9, abs=1e-6)


def test_url_rules_and_templates(spark):
    rules = {"com/": "allow", "bad.com/x/": "block", "good.bad.com/x/": "allow"}
    urls = ["http://BAD.com/x/1?q", "https://a.bad.com/x/2", "http://good.bad.com/x/3#t", "http://notbad.com/x/", None, "no scheme",
            "http://a.org", "http://bad.com", "x://y.org/a://b", "http://z.net/p/\u00e9?u=://q/r"]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(df, rules).collect()}
    assert found[0] == ("bad.com", "/x/1", "bad.com/x/", "block") and found[1][2:] == ("bad.com/x/", "block")
    assert found[2][2:] == ("good.bad.com/x/", "allow") and found[3][2:] == ("com/", "allow")
    assert found[4] == found[5] == ("", "", None, "allow") and found[7] == ("bad.com", "", None, "allow")
    assert found[8][:2] == ("y.org", "/a://b") and found[9][:2] == ("z.net", "/p/\u00e9")


@pytest.mark.parametrize("sections", [5, 60])
def test_url_rules_do_not_reach_beside_their_own_branch(spark, sections):
    rules = {"y.net/s0x/": "block", "y.net/2023/": "block", "z.net/item/1": "block"}
    names = ["s0x", "2023", "2022", *(f"s{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(sections))]
    urls = [f"http://y.net/{name}/page/{i}" for name in names for i in range(40)]
    urls += [f"http://z.net/item/{i}" for i in range(100, 230)]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    blocked = {r.url for r in url_templates.judge_urls(df, rules).collect() if r.verdict == "block"}
    assert blocked == {u for u in urls if "/s0x/" in u or "/2023/" in u or "/item/" in u}


@pytest.mark.parametrize("hosts, blocked", [(12, {"http://new.org/tag/5"}), (3, set())])
def test_url_templates_judge_a_new_host_by_known_ones(spark, hosts, blocked):
    rules = {"a.com/": "allow", "a.com/tag/": "block", "b.net/": "block"}
    urls = [f"http://h{i}.a.com/{section}/{page}" for i in range(hosts) for section in ("tag", "news") for page in range(3)]
    urls += [f"http://h{i}.b.net/{i}" for i in range(hosts)]
    urls += ["http://new.org/tag/5", "http://new.org/news/5", "http://new.org/other/5", "http://new.org/5", "http://new.org"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    found = url_templates.judge_urls(df, rules).filter("rule IS NULL").collect()
    assert len(found) == 5 and {r.url for r in found if r.verdict == "block"} == blocked


def test_factorization_machine_learns_an_interaction():
    """Two terms that are harmless alone and harmful together."""
    rng = np.random.default_rng(0)
    rows = [np.flatnonzero(rng.random(12) < 0.5) for _ in range(3000)]
    labels = np.array([int(0 in r and 1 in r) for r in rows])
    model = toxicity.fit(rows, labels, steps=600)
    text, bucket = np.array([0, 1, 2, 2]), np.array([0, 1, 0, 1])
    alone_0, alone_1, both = model.scores(text, bucket, 3)
    assert both > 0.5 > max(alone_0, alone_1)


def test_trees_obey_monotone_constraints_and_rules_predict():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 3))
    y = ((x[:, 0] + 0.2 * np.sin(20 * x[:, 0]) > 0.6) & (x[:, 1] > 0.3)).astype(float)
    forest = trees.fit_forest(x[:3000], y[:3000], monotone={0: 1})
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.7), np.full(200, 0.5)])
    assert (np.diff(forest.margins(line)) >= -1e-9).all()
    assert ((forest.probabilities(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    model = rule_ensemble.fit_rules(x[:3000], y[:3000], ("a", "b", "c"))
    assert 0 < len(model.rules) < 150
    met = np.array([[all((row["abc".index(s)] > t) == up for s, up, t in rule) for _, rule in model.rules] for row in x[3000:]])
    guess = model.bias + met @ np.array([w for w, _ in model.rules]) > 0
    assert (guess == y[3000:]).mean() > 0.95
