"""Running totals and maxima over ordered groups, however large a group is.

A window function alone sorts each group in one task. Here the rows are dealt to parts by ranges of
(group, order), so a large group spans many parts. Each part is aggregated by itself, and what all
earlier parts of the group amount to is added afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalake.functions.columns import named
from catalake.sources.tables import stored

# How values are aggregated, and how two parts' results are put together (NULL stands for no rows).
_KINDS = {
    "max": (F.max, lambda a, b: F.greatest(a, b)),
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
}


def running(df: DataFrame, group: str, order: Sequence[str], value: str, kind: str, alias: str, below: bool = False) -> DataFrame:
    """Add ``alias``: the ``kind`` (``sum`` or ``max``) of ``value`` over the earlier rows of the group.

    Earlier are the rows before this one in ``order`` or, with ``below``, those whose single integer
    order column is lower, so that rows with equal values don't count for each other. NULL is a
    group. NULL values are passed over; without any value before it, a row gets 0 for a sum and NULL
    for a maximum.
    """
    aggregate, combined = _KINDS[kind]
    keys = [named(group), *map(named, order)]
    # Stored, because the parts must stay the same for both uses below, also after a lost executor.
    parts = stored(df.repartitionByRange(*keys).withColumn("__part", F.spark_partition_id()), "running")
    inside = Window.partitionBy("__part", named(group)).orderBy(*keys[1:])
    inside = inside.rangeBetween(Window.unboundedPreceding, -1) if below else inside.rowsBetween(Window.unboundedPreceding, -1)

    totals = parts.groupBy(named(group).alias("__group"), F.col("__part").alias("__of_part")).agg(aggregate(named(value)).alias("__total"))
    of_group = Window.partitionBy("__group")
    earlier = aggregate("__total").over(of_group.orderBy("__of_part").rowsBetween(Window.unboundedPreceding, -1))
    spread = totals.select("*", earlier.alias("__earlier"), F.count("*").over(of_group).alias("__parts")).where("__parts > 1")
    # A part holds the end of one such group and the start of another at most: few rows to broadcast.
    spread = F.broadcast(spread.select("__group", "__of_part", "__earlier"))

    within = parts.withColumn("__within", aggregate(named(value)).over(inside))
    joined = within.join(spread, (F.col("__part") == F.col("__of_part")) & named(group).eqNullSafe(F.col("__group")), "left")
    return joined.select(*map(named, df.columns), combined(F.col("__within"), F.col("__earlier")).alias(alias))
