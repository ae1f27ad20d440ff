"""Quality classifier: a sparse ensemble of readable rules.

The paths of small boosted trees are conjunctions over document statistics.  A lasso logistic
regression keeps the few that matter, and the result is one Spark column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgraph.llm.labelled import labelled_sample
from fleetgraph.llm.text_statistics import RATIOS, with_statistics
from fleetgraph.llm.trees import Forest, fit_forest

#: (statistic, whether above, threshold)
Condition = tuple[str, bool, float]


@dataclass
class RuleEnsemble:
    """Weighted conjunctions; the bias is the log odds of a text that meets none."""

    bias: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def probability(self) -> Column:
        """The ensemble as an expression over statistics columns."""
        def holds(conditions: tuple[Condition, ...]) -> Column:
            return reduce(Column.__and__, (F.col(s) > t if above else F.col(s) <= t for s, above, t in conditions))

        terms = [F.when(holds(c), F.lit(w)).otherwise(F.lit(0.0)) for w, c in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.bias))))


def tree_rules(forest: Forest, names: tuple[str, ...] = RATIOS) -> list[tuple[Condition, ...]]:
    """Every distinct path from a root to a node below it, with repeated bounds merged."""
    found: dict[tuple[Condition, ...], None] = {}
    for feature, threshold in zip(forest.feature, forest.threshold):
        paths: dict[int, dict[tuple[int, bool], float]] = {0: {}}
        for i, j in enumerate(feature):
            if i not in paths or j < 0:
                continue
            for above in (False, True):
                path = dict(paths[i])
                tighter = max if above else min
                path[j, above] = tighter(path.get((j, above), threshold[i]), threshold[i])
                paths[2 * i + 1 + above] = path
                found[tuple((names[k], up, float(t)) for (k, up), t in sorted(path.items()))] = None
    return list(found)


def fit_lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression with an absolute penalty, by accelerated proximal gradient steps."""
    scale = 4 * len(y) / max(np.linalg.norm(np.column_stack([np.ones(len(y)), x]), 2) ** 2, 1e-9)
    w = ahead = np.zeros(x.shape[1] + 1)
    w[0] = ahead[0] = math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    t = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(ahead[0] + x @ ahead[1:], -40, 40))) - y
        new = ahead - scale * np.append(error.mean(), x.T @ error / len(y))
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - scale * penalty, 0)
        t_next = (1 + math.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / t_next * (new - w), new, t_next
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, names: tuple[str, ...] = RATIOS, penalty: float = 5e-4) -> RuleEnsemble:
    """Grow trees, take their paths as rules, and keep those with a weight."""
    bias = math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    rules = tree_rules(fit_forest(x, y, trees=25, depth=3, rate=0.3), names)
    if not rules:
        return RuleEnsemble(bias, [])
    columns = {name: x[:, i] for i, name in enumerate(names)}
    met = np.stack([np.logical_and.reduce([columns[s] > t if above else columns[s] <= t for s, above, t in rule])
                    for rule in rules], 1).astype(float)
    bias, weights = fit_lasso(met, y, penalty)
    return RuleEnsemble(bias, [(float(w), r) for w, r in zip(weights, rules) if w])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000) -> RuleEnsemble:
    """Fit on at most ``sample_rows`` labelled documents (label 1 is good quality)."""
    found = with_statistics(labelled_sample(docs, labels, label, sample_rows), keep_text=False).toPandas()
    found = found.sort_values([*RATIOS, "label"])
    return fit_rules(found[list(RATIOS)].to_numpy(float), found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: RuleEnsemble, score: str = "score", keep_text: bool = True) -> DataFrame:
    """Add the statistics of each text and its probability of good quality.

    NULL and empty texts are scored like any other, from statistics that are all 0.
    """
    return with_statistics(docs.drop(score), keep_text=keep_text).withColumn(score, model.probability())
