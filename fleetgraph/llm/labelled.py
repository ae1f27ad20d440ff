"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_remainder(key: str, divisor: int) -> Column:
    """crc32 of a key as text, modulo ``divisor``: a fixed split of documents into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels (0 or 1) of at most ``rows`` documents, the same ones on every run.

    The sample has at most ``rows`` keys, so it is broadcast and the texts aren't shuffled.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
