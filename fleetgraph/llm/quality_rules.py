"""Quality rules: hard limits on document statistics, then boosted trees over them.

The trees' node arrays travel to the tasks, where numpy scores whole batches.  The chance of good
quality never rises with the share of symbols, repeated lines or repeated words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgraph.llm.labelled import labelled_sample
from fleetgraph.llm.text_statistics import RATIOS, with_statistics
from fleetgraph.llm.trees import Forest, fit_forest

FALLING = ("symbol_share", "dup_line_share", "repeat_share", "loud_share", "bar_share")
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000) -> Forest:
    """Fit on at most ``sample_rows`` labelled documents (label 1 is good quality)."""
    found = with_statistics(labelled_sample(docs, labels, label, sample_rows), keep_text=False).toPandas()
    found = found.sort_values([*RATIOS, "label"])
    return fit_forest(found[list(RATIOS)].to_numpy(float), found["label"].to_numpy(float),
                      monotone={RATIOS.index(name): -1 for name in FALLING})


def breaks_limits() -> Column:
    """Too short, or mostly made of word sequences that occur again."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def judge_quality(docs: DataFrame, model: Forest, least_probability: float = 0.3, keep_text: bool = True) -> DataFrame:
    """Add the statistics of each text, ``base_failed``, ``quality`` and ``kept``.

    A document is kept unless it breaks the hard limits or its chance of good quality is under
    ``least_probability``.  NULL and empty texts have no words and break the limits.
    """
    scored = with_statistics(docs.drop("base_failed", "kept"), keep_text=keep_text,
                             derived={"quality": lambda found: model.probabilities(found[list(RATIOS)].to_numpy(float))})
    return (scored
            .withColumn("base_failed", breaks_limits())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_probability)))
