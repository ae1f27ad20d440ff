"""Exact top-k inner-product search with two cover trees.

Queries and candidates are dealt into blocks, and every pair of blocks is one group: both sides
are indexed by cover trees and searched together.  For a node of each tree the inner product is at
most that of the centres plus what the covering radii allow; a pair of nodes is skipped when that
bound is below the worst k-th score among the node's queries.  The best k of each pair of blocks
are then ranked per query, so no task holds more than two blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 8192
LEAF_ROWS = 128
FANOUT = 12


@dataclass
class Node:
    """A point of the set, the rows it covers and the largest distance to them."""

    centre: np.ndarray
    norm: float
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def build(points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """Cover tree: children are points far from each other, each covering its nearest rows.

    Centres are added farthest first until the radius is halved or FANOUT is reached.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    away = np.linalg.norm(points[rows] - points[centre], axis=1)
    node = Node(points[centre], float(np.linalg.norm(points[centre])), float(away.max()), rows)
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    nearest, centres = np.zeros(len(rows), np.int64), [centre]
    while len(centres) < FANOUT and away.max() > node.radius / 2:
        far = int(rows[np.argmax(away)])
        new = np.linalg.norm(points[rows] - points[far], axis=1)
        nearest[new < away] = len(centres)
        away = np.minimum(away, new)
        centres.append(far)
    parts = [rows[nearest == i] for i in range(len(centres))]
    if max(map(len, parts)) > 0.95 * len(rows):
        return node
    node.children = [build(points, part, c) for part, c in zip(parts, centres) if len(part)]
    return node


class Search:
    """Best k candidates of each query; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(build(queries), build(points))

    @staticmethod
    def _bound(q: Node, c: Node) -> float:
        exact = float(q.centre @ c.centre) + q.norm * c.radius + c.norm * q.radius + q.radius * c.radius
        return exact + 1e-9 * abs(exact) + 1e-6

    def _visit(self, q: Node, c: Node) -> None:
        stack = [(q, c)]
        while stack:
            q, c = stack.pop()
            if self._bound(q, c) < self.scores[q.rows, -1].min():
                continue
            if q.children and (not c.children or q.radius > c.radius):
                stack += [(child, c) for child in q.children]
            elif c.children:
                stack += [(q, child) for child in sorted(c.children, key=lambda x: float(q.centre @ x.centre))]
            else:
                self._compare(q.rows, c.rows)

    def _compare(self, q: np.ndarray, c: np.ndarray) -> None:
        scores = self.queries[q] @ self.points[c].T
        scores[self.query_ids[q][:, None] == self.ids[c]] = -np.inf
        better = scores >= np.maximum(self.scores[q, -1:], -1e300)
        q, scores = q[better.any(1)], scores[better.any(1)]
        c, scores = c[better.any(0)], scores[:, better.any(0)]
        if not len(q):
            return
        scores = np.concatenate([self.scores[q], scores], 1)
        ids = np.concatenate([self.found[q], np.broadcast_to(self.ids[c], (len(q), len(c)))], 1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[q], self.found[q] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def whole_units(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down to whole numbers; NULL unless all are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all candidates but its own row.

    Both sides have ``vec_id`` (long) and ``vector`` (array<double> of whole numbers).  Rows with a
    NULL id, or a NULL or empty vector, take no part, and vectors of different lengths aren't
    compared.  Scores are exact while they stay below 2**53.  Rows that repeat a candidate's id are
    candidates of their own; a repeated query counts once, with its first vector in order.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    """
    usable = "vec_id is not null and size(vector) > 0"
    queries = queries.filter(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidates = candidates.filter(usable)

    def blocks(df: DataFrame) -> int:
        return -(-df.count() // BLOCK_ROWS) or 1

    n_q, n_c = blocks(queries), blocks(candidates)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))
                .withColumn("length", F.size("vector")))

    keys = ["query_block", "block", "length"]
    asked = dealt(queries, "query_block", n_q, "block", n_c).groupBy(*keys)
    held = dealt(candidates, "block", n_c, "query_block", n_q).groupBy(*keys)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        done = Search(np.stack(asked["vector"]), asked["vec_id"].to_numpy(), np.stack(held["vector"]),
                      held["vec_id"].to_numpy(), k)
        hit = np.isfinite(done.scores)
        return pd.DataFrame({"query_id": np.repeat(asked["vec_id"].to_numpy(), hit.sum(1)), "vec_id": done.found[hit],
                             "score": done.scores[hit].astype(np.int64)})

    best = asked.cogroup(held).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
