"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b`` (bigint); direction, repeats and
    self-links don't matter.  Returns ``node`` and ``root``, one row for each node
    that is linked with another and isn't the smallest of its component.

    Each turn hangs larger neighbours on the smallest one, first seen from every
    node and then from the larger end of each link.  Turns grow with the logarithm
    of the longest chain.  Only minima and joins are used, so the hub of a large
    component is never gathered in one task.
    """
    edges = keep(_down(links), "links")
    before, now = None, _digest(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        spread = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        spread = _down(spread)
        least = spread.groupBy("a").agg(F.min("b").alias("least"))
        hung = spread.join(least, "a")
        edges = keep(_down(hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.withColumnRenamed("least", "b"))), "links")
        before, now = now, _digest(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("a", "b"))).first())
