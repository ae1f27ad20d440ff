"""Mixing sources to target weights by temperature.

A source's weight is its share of all words raised to an exponent between 0 (all sources alike)
and 1 (as they are), normalised.  The exponent is found by bisection: the flattest mix in which no
source is repeated more often than allowed, or the one with a wanted entropy.

Each source then gets its budget of words.  Documents are dealt into blocks by a hash, and every
pass visits the blocks in a new random order; the last pass ends where the budget does, to within
a block.  Only counts per block are shuffled, never texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from fleetgraph.session import checkpoint_root

#: Blocks of each source.
BLOCKS = 1 << 14
#: Most sources whose budgets are sent to every executor; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def temperature_weights(sizes: list[int], exponent: float) -> list[float]:
    """Shares raised to the exponent, normalised; an empty source gets nothing."""
    total = sum(sizes) or 1
    powered = [(s / total) ** exponent if s else 0.0 for s in sizes]
    return [p / (sum(powered) or 1) for p in powered]


def passes(sizes: list[int], exponent: float, least_passes: float = 1.0) -> list[float]:
    """How often each source is read when the one read least is read ``least_passes`` times.

    A source without words has no weight to reach and is read ``least_passes`` times.
    """
    rates = [w / s if s else 0.0 for w, s in zip(temperature_weights(sizes, exponent), sizes)]
    lowest = min((r for r in rates if r), default=1.0)
    return [(r / lowest if s else 1.0) * least_passes for r, s in zip(rates, sizes)]


def find_exponent(sizes: list[int], most_passes: float, target_entropy: float | None = None,
                  least_passes: float = 1.0) -> float:
    """Smallest exponent within the repetition limit and, if given, at most the target entropy.

    Entropy is in nats.  Both fall as the exponent rises, so bisection finds their limit; a target
    under the entropy of the sources as they are leaves them as they are.
    """
    def within(exponent: float) -> bool:
        if max(passes(sizes, exponent, least_passes), default=0) > most_passes:
            return False
        weights = temperature_weights(sizes, exponent)
        return target_entropy is None or -sum(w * math.log(w) for w in weights if w) <= target_entropy

    low, high = 0.0, 1.0
    if within(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def mix_sources(docs: DataFrame, most_passes: float = 2.0, target_entropy: float | None = None,
                least_passes: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat documents so that their sources reach the tempered weights.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Every source is read at least
    ``least_passes`` and at most ``most_passes`` times; at the defaults no document is lost.  A
    NULL source is a source of its own, and documents without a word are in every full pass.

    Returns the rows of ``docs`` once per pass, with ``pass`` (from 1) and ``turn``: sorting by
    both gives the order of the mix.  Existing columns of these names are replaced.  One row per
    source, and no text, reaches the driver.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.drop("pass", "turn")
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS))

    def turn(block: Column, reading: Column) -> Column:
        return F.xxhash64(block, reading, F.lit(seed))

    blocks = docs.groupBy("source", block.alias("block")).agg(F.sum(word_count()).alias("words")).checkpoint()
    totals = sorted(map(tuple, blocks.groupBy("source").agg(F.sum("words")).collect()), key=str)
    sizes = [n for _, n in totals]
    rates = passes(sizes, find_exponent(sizes, most_passes, target_entropy, least_passes), least_passes)
    full = [math.floor(r + 1e-9) for r in rates]
    budgets = spark.createDataFrame(
        [(s, f, round(max(r - f, 0) * n)) for (s, n), r, f in zip(totals, rates, full)],
        StructType([docs.schema["source"], StructField("full", IntegerType()), StructField("budget", LongType())]))

    last = turn(F.col("block"), F.col("full") + 1)
    spent = F.sum("words").over(Window.partitionBy("source").orderBy("turn", "block"))
    ends = (blocks.join(budgets.withColumnRenamed("source", "of"), F.expr("source <=> of")).withColumn("turn", last)
            .withColumn("spent", spent).groupBy("of", "full")
            .agg(F.max(F.when(F.col("spent") <= F.col("budget"), F.col("turn"))).alias("end")))
    more = (turn(block, F.col("full") + 1) <= F.col("end")) & (word_count() > 0)
    readings = F.col("full") + F.coalesce(more, F.lit(False)).cast("int")
    # One row per source, as the driver has just counted: texts need no shuffle to meet them.
    small = F.broadcast(ends) if len(totals) <= BROADCAST_SOURCES else ends
    return (docs.join(small, F.expr("source <=> of"))
            .withColumn("pass", F.explode(F.when(readings > 0, F.sequence(F.lit(1), readings))))
            .withColumn("turn", turn(block, F.col("pass"))).drop("of", "full", "end"))
