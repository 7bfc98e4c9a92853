"""Connected components of a link table, by alternating large-star and small-star steps.

Each step re-links every node to the smallest neighbour it knows, with one
aggregate and one join, so no node's neighbours are ever gathered in one
place. The number of steps grows with the logarithm of the longest chain, and
links that already lead straight to the smallest node need none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.storage import release, stored


def _star(directed: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the smallest of them all."""
    least = directed.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return directed.join(least, "u")


def _relinked(edges: DataFrame) -> DataFrame:
    """A large-star and a small-star step over links from ``a`` down to ``b``."""
    both = edges.selectExpr("stack(2, a, b, b, a) as (u, v)")
    down = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _star(down).selectExpr("stack(2, v, m, u, m) as (a, b)").where("a <> b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether each node either has one link down or is only linked to."""
    ends = edges.selectExpr("stack(2, a, 1, b, 0) as (id, down)")
    return ends.groupBy("id").agg(F.max("down").alias("down"), F.count("*").alias("links")).where("down = 1 and links > 1").isEmpty()


def links_to_smallest(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every node of ``links`` that isn't the smallest of its component.

    The result can be passed in again with further links, which costs less than to start anew.
    """
    edges = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges, "links")
    while not _settled(edges):
        before, edges = edges, stored(_relinked(edges), "links")
        release(before)
    return edges.toDF("id", "component_id")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component_id`` is the smallest id that the node reaches. Links in either
    direction, repeated links and loops are allowed; rows with a null end are
    ignored; a node that has only a loop is left out.
    """
    found = links_to_smallest(links.select("a", "b"))
    return found.union(found.select("component_id", "component_id").distinct())
