"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked ``node`` with ``component_id``, the smallest id it is connected to.

    ``links`` has ``a`` and ``b``.  Each round hangs every root under the smallest root next to it
    and then halves the paths, so the number of rounds follows the logarithm of a component's
    diameter.  Nothing but whether a round changed anything reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component_id")).checkpoint()
    while True:
        of_a = labels.select(F.col("node").alias("a"), F.col("component_id").alias("root_a"))
        of_b = labels.select(F.col("node").alias("b"), F.col("component_id").alias("root_b"))
        hung = (links.join(of_a, "a").join(of_b, "b").filter("root_a <> root_b")
                .groupBy(F.greatest("root_a", "root_b").alias("component_id"))
                .agg(F.min(F.least("root_a", "root_b")).alias("lower"))).checkpoint()
        if hung.isEmpty():
            return labels
        labels = labels.join(hung, "component_id", "left").select(
            "node", F.coalesce("lower", "component_id").alias("component_id"))
        roots = labels.select(F.col("node").alias("component_id"), F.col("component_id").alias("next"))
        labels = labels.join(roots, "component_id").select("node", F.col("next").alias("component_id")).checkpoint()
