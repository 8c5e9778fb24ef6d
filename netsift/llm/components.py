"""Connected components of a link table, as repeated shuffles.

Each pass replaces a link by links to the smallest neighbour (first of the
larger ends, then of the smaller ones), until every node points straight at
the smallest node of its component. No component is ever gathered into one
row, task or the driver: a node's neighbours only meet as a minimum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) of both directions to (other end, smallest end), for the other ends above `a`."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a and b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _to_smaller(links: DataFrame) -> DataFrame:
    """Links (a, b) with b < a: each end below `a`, and `a` itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    ends = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return ends.union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Rows (node, component) of every node in `links` (columns a, b), component
    being its smallest reachable node. Nodes without links are not listed.

    Links may repeat, run in either direction or join a node to itself; an
    empty table gives an empty one.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stage(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        links = stage(_to_smaller(_to_smallest(links).distinct()).distinct(), "links")
