"""Access to the fleet's entity tables stored as Parquet under one folder.

``Fleet`` is the property graph ``g`` the jobs take: a set of keyed entity tables.  Tables are
read lazily; nothing is cached or collected.  Entity tables may hold exact repeated rows: a key
repeats only with identical values.  :meth:`Fleet.unique` relies on that: it projects the
columns a job needs and takes distinct rows, a hash aggregate that combines on the map side.
(De-duplicating on the key alone would have to pick one row per key with ``first``, which
Spark plans as a sort-based aggregate.)  ``check_graph`` reports keys that break the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgraph.ontology import ENTITY_KEYS


class Fleet:
    """Entity tables of one fleet, read from ``<base>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, base: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base.rstrip("/") if base else base
        self._frames: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> "Fleet":
        """A fleet over DataFrames already in hand (tests, streams, derived tables)."""
        return cls(spark, "", tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.base}/{name}.parquet")
        return self._frames[name]

    def unique(self, name: str, *columns: str) -> DataFrame:
        """One row per key of an entity table, projected to the key and ``columns``.

        Projecting before de-duplicating keeps the shuffle narrow.
        """
        key = ENTITY_KEYS[name]
        df = self.table(name)
        cols = [key] + [c for c in (columns or df.columns) if c != key]
        return df.select(*cols).distinct()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
