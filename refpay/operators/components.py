"""Connected components of a graph given as edges, for chains of any length and hubs of any size.

Every vertex is linked ever closer to the smallest vertex it can see. One step
links each vertex's larger neighbours to its smallest neighbour, the next links
its smaller neighbours to it; in turn they shorten all paths at once, so the
number of rounds grows with the logarithm of the longest path. Minima are
aggregated before the shuffle, so a hub costs one row per partition there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refpay.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, label) for every vertex of the undirected edges (src, dst): label is the smallest vertex of its component.

    Edges with a null end are ignored. Vertices that only have an edge to
    themselves, or none, are not listed.
    """
    checkpoint_root(edges.sparkSession)
    # Each edge points from the larger vertex to the smaller one.
    links = edges.select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("to"))
    links = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("v") != F.col("to"))).distinct().checkpoint()
    seen = None
    while (now := _digest(links)) != seen:
        seen = now
        links = _link_smaller(_link_larger(links)).checkpoint()
    roots = links.select(F.col("to").alias("v"), F.col("to").alias("label")).distinct()
    return links.select("v", F.col("to").alias("label")).unionByName(roots)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("v", "to").cast("decimal(38,0)"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest among its neighbours and itself."""
    least = links.groupBy("v").agg(F.min("to").alias("least"))
    # Seen from ``to``, v is a larger neighbour; ``to`` itself is its least neighbour if it has no smaller one.
    larger = links.join(least.withColumnRenamed("v", "to"), "to", "left")
    return larger.select("v", F.coalesce("least", "to").alias("to")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    least = links.groupBy("v").agg(F.min("to").alias("least"))
    smaller = links.join(least, "v").select(F.col("to").alias("v"), F.col("least").alias("to")).where(F.col("v") != F.col("to"))
    return smaller.unionByName(least.select("v", F.col("least").alias("to"))).distinct()
