"""Traversals expressed as joins.

A foreign-key edge lives on its source table, so one hop is one equi-join from the foreign key
to the target's key; no edge table is materialised.  Catalyst picks the join strategy: tables
under the broadcast threshold are broadcast after their size is measured, and anything larger
is shuffled on the key, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgraph.ontology import RELATIONSHIPS_BY_NAME
from fleetgraph.operators.graph import graph_edges
from fleetgraph.sources.tables import Fleet


def expand(m: DataFrame, fk: str, target: DataFrame, key: str, optional: bool = False,
           prefix: str | None = None) -> DataFrame:
    """One hop from ``m`` along ``m[fk] -> target[key]``.

    Target columns are added under ``prefix`` (default: none); unmatched rows of ``m`` drop
    out unless ``optional``.  The target should hold one row per key so the hop never adds rows.
    """
    t = target
    if prefix:
        t = t.select(*[F.col(c).alias(f"{prefix}{c}") for c in t.columns])
        key = f"{prefix}{key}"
    return m.join(t, m[fk] == t[key], "left" if optional else "inner")


def expand_path(g: Fleet, start: str, steps: Sequence[tuple[str, bool]]) -> DataFrame:
    """Pairs of nodes linked by a path of relationships, with the number of different paths.

    ``start`` is the label where paths begin.  Each step is a relationship's name and whether it is
    followed along its direction (True) or against it.  Nodes and edges may recur.  After each step the
    paths that meet at one node are added up per start node, so a node with many edges doesn't
    multiply rows with every step.

    Returns ``start_id``, ``end_id`` and ``paths``, one row per pair with a path.
    """
    if not steps:
        raise ValueError("a path needs at least one step")
    found, label = None, start
    for name, along in steps:
        rel = RELATIONSHIPS_BY_NAME[name]
        leaves, reaches = (rel.source, rel.target) if along else (rel.target, rel.source)
        if leaves != label:
            raise ValueError(f"{name} {'along' if along else 'against'} its direction leaves {leaves}, not {label}")
        label = reaches
        edges = graph_edges(g, rel).select(*(F.col(c).alias(n) for c, n in zip(("src", "dst") if along else ("dst", "src"),
                                                                             ("at", "next"))))
        if found is None:
            found = edges.select(F.col("at").alias("start_id"), F.col("next").alias("at"), F.lit(1).cast("bigint").alias("paths"))
        else:
            found = (found.join(edges, "at").groupBy("start_id", F.col("next").alias("at"))
                     .agg(F.sum("paths").alias("paths")))
    return found.select("start_id", F.col("at").alias("end_id"), "paths")


def where_exists(m: DataFrame, on: str | Sequence[str] | Column, other: DataFrame) -> DataFrame:
    """Rows of ``m`` with at least one match in ``other``, each kept once (a semi join)."""
    return m.join(other, on, "left_semi")


def where_not_exists(m: DataFrame, on: str | Sequence[str] | Column, other: DataFrame) -> DataFrame:
    """Rows of ``m`` with no match in ``other`` (an anti join)."""
    return m.join(other, on, "left_anti")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   value_columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple per key.

    A ``max_by`` aggregate: it combines on the map side, so a key holding a large share of
    the rows never gathers into one task.
    """
    cols = [c for c in (value_columns or df.columns) if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_latest")).select(*keys, "_latest.*")
