"""Neighbouring rows in time order, without gathering a whole key into one task.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key into one task, and one truck
may send a large share of all events.  Here the window is partitioned by the key and a time
bucket (a day by default), so a busy key spreads over many tasks.  The first row of each
bucket takes its neighbour from the last row of the nearest earlier bucket (or the first row
of the nearest later one), found with a ``max_by`` / ``min_by`` aggregate per bucket and a
window over the one-row-per-bucket summary, which is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(ts: str) -> Column:
    return F.date_trunc("day", F.col(ts))


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                   direction: str = "previous", bucket: Column | None = None,
                   prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><v>`` for each value: the previous (or next) row's value per key.

    Rows are ordered by ``order``, which must be a total order within a key.  ``bucket`` must
    be monotone in that order (a truncation of its first column); it defaults to the day of
    the first order column.  Also adds ``<prefix>exists``: whether such a row exists.
    """
    if direction not in ("previous", "next"):
        raise ValueError(direction)
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    keys, order, values = list(keys), list(order), list(values)
    b = bucket if bucket is not None else day_bucket(order[0])
    d = df.withColumn("_bucket", b)
    packed = F.struct(F.lit(True).alias("exists"), *[F.col(v) for v in values])
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    near = F.lag(packed) if direction == "previous" else F.lead(packed)
    d = d.withColumn("_near", near.over(w))

    pick = F.max_by if direction == "previous" else F.min_by
    edge = (d.groupBy(*keys, "_bucket")
            .agg(pick(packed, F.struct(*[F.col(c) for c in order])).alias("_edge")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry = F.lag("_edge") if direction == "previous" else F.lead("_edge")
    edge = edge.withColumn("_carry", carry.over(wb)).select(*keys, "_bucket", "_carry")

    out = d.join(edge, [*keys, "_bucket"], "left").withColumn("_n", F.coalesce("_near", "_carry"))
    added = [F.coalesce(F.col("_n.exists"), F.lit(False)).alias(f"{prefix}exists")]
    added += [F.col(f"_n.{v}").alias(f"{prefix}{v}") for v in values]
    return out.select(*df.columns, *added)


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``name``: the cumulative sum of ``value`` per key in ``order`` (current row included).

    A running sum within each (key, day) plus the total of all earlier days of the key, which
    comes from a per-day aggregate and a window over the small per-day summary.  NULL adds 0.
    """
    keys, order = list(keys), list(order)
    b = bucket if bucket is not None else day_bucket(order[0])
    d = df.withColumn("_bucket", b).withColumn("_v", F.coalesce(value, F.lit(0)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    d = d.withColumn("_in", F.sum("_v").over(w))
    days = d.groupBy(*keys, "_bucket").agg(F.sum("_v").alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0))).select(*keys, "_bucket", "_off")
    return (d.join(days, [*keys, "_bucket"], "left")
            .withColumn(name, F.col("_in") + F.col("_off"))
            .select(*df.columns, name))
