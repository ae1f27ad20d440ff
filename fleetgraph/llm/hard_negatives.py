"""Hard negatives: vectors of other labels that score just below an anchor's positives.

Scores are inner products.  Each vector is cut into segments, and a segment is summarised by its
mean and its deviation from it.  For two vectors, the products of the means give the score to
within the products of the deviations.  Pairs that these bounds settle are dropped, the others are
looked at again with finer segments, and what is left is scored exactly.

Anchors and candidates are dealt into blocks, so a task holds two blocks however common a label is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetgraph.session import fresh_path

BLOCK_ROWS = 8192
#: Anchors whose bounds are in memory at once.
TILE_ROWS = 256
#: Numbers of segments, coarse to fine.
LEVELS = (1, 4, 16)


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both scaled so that their products add up to scores."""
    cuts = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    widths = np.diff(cuts)
    means = np.add.reduceat(vectors, cuts[:-1], axis=1) / widths
    spread = np.add.reduceat((vectors - np.repeat(means, widths, axis=1)) ** 2, cuts[:-1], axis=1)
    return means * np.sqrt(widths), np.sqrt(spread)


def score_bounds(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of each pair."""
    centre, slack = one[0] @ two[0].T, one[1] @ two[1].T
    slack = slack + 1e-9 * (np.abs(centre) + slack) + 1e-6
    return centre - slack, centre + slack


def best_within(anchors: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray, points: np.ndarray,
                ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best allowed points of each anchor whose score lies from ``low`` to ``high``.

    ``allowed`` tells which pairs of anchor and point count.  Yields the anchor's row, ids and
    scores, best first; ties go to the smaller id.
    """
    names = np.arange(len(anchors))
    for level in LEVELS:
        if not allowed.any():
            return
        least, most = score_bounds(summaries(anchors, level), summaries(points, level))
        allowed = allowed & (most >= low[:, None]) & (least <= high[:, None])
        # Points that surely lie within the limits: k of them set a mark for all others.
        sure = np.where(allowed & (least >= low[:, None]) & (most <= high[:, None]), least, -np.inf)
        if sure.shape[1] > k:
            allowed &= most >= np.partition(sure, -k, axis=1)[:, -k][:, None]
        rows, columns = allowed.any(1), allowed.any(0)
        names, anchors, low, high = names[rows], anchors[rows], low[rows], high[rows]
        points, ids, allowed = points[columns], ids[columns], allowed[rows][:, columns]
    scores = anchors @ points.T
    allowed &= (scores >= low[:, None]) & (scores <= high[:, None])
    for name, row, own in zip(names, scores, allowed):
        at = np.flatnonzero(own)
        at = at[np.lexsort((ids[at], -row[at]))[:k]]
        if len(at):
            yield int(name), ids[at], row[at].astype(np.int64)


def _search(asked: pd.DataFrame, held: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """Best points of one block for the anchors of another; each row of ``asked`` has its own limits."""
    out = []
    if len(asked) and len(held):
        points, ids, labels = np.stack(held["vector"]), held["vec_id"].to_numpy(), held["label"].to_numpy()
        for first in range(0, len(asked), TILE_ROWS):
            tile = asked.iloc[first:first + TILE_ROWS]
            allowed = (tile["label"].to_numpy()[:, None] == labels) == same_label
            allowed &= tile["vec_id"].to_numpy()[:, None] != ids
            for row, found, scores in best_within(np.stack(tile["vector"]), tile["low"].to_numpy(), tile["high"].to_numpy(),
                                                  allowed, points, ids, k):
                out.append(pd.DataFrame({"anchor_id": tile["vec_id"].iloc[row], "positive_id": tile["positive_id"].iloc[row],
                                         "vec_id": found, "score": scores}))
    return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "vec_id", "score")}, dtype="int64")


def _best(asked: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Search every block pair, then keep each (anchor, positive)'s k best with their ``rank``."""
    # Both tables may stem from one: new names keep their columns apart.
    asked = asked.select(*(F.col(c).alias(c) for c in asked.columns))
    n_asked, n_held = (-(-df.count() // BLOCK_ROWS) or 1 for df in (asked, vectors))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))
                .withColumn("length", F.size("vector")))

    # Positives share the anchor's label, so a block is searched label by label.
    keys = ["asked_block", "block", "length", *(["label"] if same_label else [])]
    found = (dealt(asked, "asked_block", n_asked, "block", n_held).groupBy(*keys)
             .cogroup(dealt(vectors, "block", n_held, "asked_block", n_asked).groupBy(*keys))
             .applyInPandas(lambda a, b: _search(a, b, k, same_label),
                            "anchor_id long, positive_id long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score clearly lower.

    Both tables have ``vec_id`` (long), ``label`` and ``vector`` (array<double> of whole numbers).  An
    anchor's positives are the ``positives`` best other rows of its label.  A negative has another
    label and scores from ``least_percent`` to ``most_percent`` of the positive.  Ties go to the
    smaller id.  Scores are exact while 100 times a score stays below 2**53.

    Rows with a NULL id, label or vector, or an empty vector, take no part, and vectors of different
    lengths aren't compared.  A repeated anchor counts once, with its first label and vector in order;
    other rows that repeat an id are each a candidate.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  A positive without negatives in its range has no row.
    """
    usable = "vec_id is not null and label is not null and size(vector) > 0"
    vectors = vectors.filter(usable).select("vec_id", "label", "vector")
    anchors = anchors.filter(usable).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")
    every = anchors.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(float("-inf")).alias("low"),
                           F.lit(float("inf")).alias("high"))
    # Stored: the second search reads the positives for its limits, and the result for their scores.
    path = fresh_path(anchors.sparkSession, "positives")
    (_best(every, vectors, positives, same_label=True)
     .groupBy("anchor_id", F.col("vec_id").alias("positive_id")).agg(F.max("score").alias("positive_score"))
     .write.parquet(path))
    pairs = anchors.sparkSession.read.parquet(path)
    score = F.col("positive_score")
    limits = pairs.select(F.col("anchor_id").alias("vec_id"), "positive_id",
                          F.ceil(score * least_percent / 100).cast("double").alias("low"),
                          F.floor(score * most_percent / 100).cast("double").alias("high")).filter("low <= high")
    found = _best(anchors.join(limits, "vec_id"), vectors, negatives, same_label=False)
    return (found.join(pairs, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
