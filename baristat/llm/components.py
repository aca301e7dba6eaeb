"""Connected components of a graph that is given as a table of links.

Each pass contracts stars: every node points to the smallest node it is linked
to, and links are then redrawn between the nodes pointed to. The number of
links never grows and the passes needed grow with the logarithm of the longest
path. Aggregates combine before the shuffle, and joins on a node with many links
can be split, so one huge component is no problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from baristat.session import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a node that has none of its own."""
    ends = links.selectExpr("stack(2, a, 1, 0, b, 0, 1) as (node, up, down)")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``): ``node`` and ``component``.

    A component is named by its smallest node, which gets a row as well. Links
    from a node to itself and repeated links have no effect; links with a null
    end are left out. No link gives an empty table.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = checkpointed(links)
    while not _all_stars(links):
        links = checkpointed(_small_star(_large_star(links)))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
