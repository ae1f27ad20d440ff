"""Near duplicates in a large bucket whose first member to be compared is unlike the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetgraph.llm import near_duplicates


def test_large_bucket_is_connected_without_all_its_pairs(spark, monkeypatch):
    ids = spark.range(200).select(F.col("id").alias("set_id"))
    odd = ids.orderBy(F.xxhash64("set_id", F.lit(0))).first()[0]
    odd_too = ids.orderBy(F.xxhash64("set_id")).first()[0]
    unlike = F.col("set_id").isin(odd, odd_too)
    sets = ids.withColumn("shingles", F.when(unlike, F.array(F.col("set_id") + 1000)).otherwise(
        F.array(*[F.lit(i).cast("long") for i in range(20)], F.col("set_id") + 2000)))
    sketches = ids.select("set_id", F.lit(21).alias("n"), F.array().cast("array<long>").alias("wide"),
                          *[F.lit(0).cast("long").alias(f"bits_{i}") for i in range(near_duplicates.SKETCH_LONGS)])
    counts = []
    all_pairs = near_duplicates._all_pairs

    def counted(*args):
        counts.append(all_pairs(*args).count())
        return all_pairs(*args)

    monkeypatch.setattr(near_duplicates, "_all_pairs", counted)
    groups = near_duplicates._set_components(
        ids.withColumn("key", F.lit(1)), sketches, lambda wanted: sets.join(wanted, "set_id", "left_semi"), 80)
    members = set(range(200)) - {odd, odd_too}
    assert {r.node: r.component_id for r in groups.collect()} == dict.fromkeys(members, min(members))
    assert counts == [2 * len(members) + (odd != odd_too)] or counts == [len(members)]


def test_a_common_passage_brings_no_unlike_texts_together(spark, monkeypatch):
    # Made-up texts: 20 shared words in each, and 30 of its own; two of them are near copies.
    passage = " ".join(f"common{i}" for i in range(20))
    texts = [passage + " " + " ".join(f"own{doc}x{i}" for i in range(30)) for doc in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, texts[7] + " more")], "doc_id long, text string")
    compared = []
    set_components = near_duplicates._set_components

    def counted(buckets, *args):
        compared.append(buckets.select("set_id").distinct().count())
        return set_components(buckets, *args)

    monkeypatch.setattr(near_duplicates, "_set_components", counted)
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {i: i for i in range(300)} | {300: 7}
    assert compared[0] < 30
