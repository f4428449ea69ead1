"""Connected components of a graph of any size by alternating stars.

Every round hangs a node's larger neighbours, then its smaller ones, onto the smallest of them. All
components end as stars around their smallest node, after a number of rounds that grows with the
logarithm of their size. A round is two aggregations joined back; it writes its links to the shared
scratch folder, so a lost executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.llm.scratch import Scratch


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) with ``least``, the node's smallest neighbour or itself.

    The node is inverted for the join: its smallest neighbours then get a shuffle of their own, which
    lets Spark split a node that has a large share of all links.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.bitwise_not("node").alias("key"), F.least("node", "least").alias("least"))
    return links.join(least, F.bitwise_not(links.node) == least.key).select("node", "other", "least")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (columns a and b, both integers and not null).

    The component is its smallest node. Direction, repeats and links to oneself don't matter; nodes
    without any link to another are not returned.
    """
    scratch = Scratch(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    links = scratch.stored(links.distinct(), "0")
    before, turn = None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before, turn = state, turn + 1
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        larger = _with_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = _with_smallest(larger)
        smaller = smaller.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        links = scratch.stored(smaller, f"{turn}")
