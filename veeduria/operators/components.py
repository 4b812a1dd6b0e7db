"""Connected components of a graph given as an edge table.

Edges are rewired in alternating passes until every node points at the smallest node it
can reach: first each node hands its larger neighbours to its smallest neighbour, then
each node hands its smaller neighbours (and itself) to the smallest of them. Path
lengths shrink geometrically, so long chains settle in a few passes; there is no limit on
their number. A pass is one map-side combined minimum per node and one join; both inputs
of the join are stored tables, so adaptive execution can split a hub that holds a large
share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veeduria.session import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links ``(at, other)``: each ``other`` is linked to the smallest node around ``at``."""
    lowest = stored(links.groupBy("at").agg(F.min("other").alias("low"))
                    .select(F.col("at").alias("node"), F.least("at", "low").alias("low")), "components")
    moved = links.join(lowest, links["at"] == lowest["node"]).select("at", "other", "low")
    return moved


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent."""
    roles = (edges.select(F.col("a").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent"))
             .unionAll(edges.select("b", F.lit(0), F.lit(1)))
             .groupBy("n").agg(F.sum("child").alias("child"), F.max("parent").alias("parent")))
    return roles.where((F.col("child") > 1) | (F.col("child") > 0) & (F.col("parent") > 0)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph whose edges are the first two columns of ``edges``.

    Returns ``node, component`` for every node that has a link to another one, the
    smallest node of its component excepted; ``component`` is that smallest node. Links
    of a node to itself, repeated links and null ends are ignored; an empty edge table
    gives an empty result.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                   "components")
    while not _settled(edges):
        both = edges.select(F.col("a").alias("at"), F.col("b").alias("other")).unionAll(edges.select("b", "a"))
        larger = _to_smallest(both).where(F.col("other") > F.col("at"))
        edges = stored(larger.select(F.col("other").alias("a"), F.col("low").alias("b")).distinct(), "components")
        smaller = _to_smallest(edges.select(F.col("a").alias("at"), F.col("b").alias("other")))
        pairs = smaller.select(F.explode(F.array("at", "other")).alias("a"), F.col("low").alias("b"))
        edges = stored(pairs.where(F.col("a") != F.col("b")).distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
