"""Connected components of an undirected graph as DataFrame operations.

Alternates the *large-star* and *small-star* steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014) until the edge set stops
changing; the graph then consists of stars centred on the smallest node of each
component. Each step is one aggregation (min neighbour per node, with map-side
partial aggregation) and one join back to the edges, so a node with a huge
neighbourhood is never collected into one task or onto the driver. The number
of rounds grows with log² of the component size, not with its diameter.

Node ids are 64-bit integers. Every round's edges and smallest neighbours are
written to the shared folder. That cuts the lineage, so a lost executor
recomputes at most one round, and it makes both sides of each join plain scans,
which lets Spark split the partition of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.sources.staging import staged


def _undirected(edges: DataFrame) -> DataFrame:
    """Both orientations of every edge, as (u, v), without self loops."""
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(F.col("u") != F.col("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's closed neighbourhood."""
    adj = _undirected(edges)
    m = staged(adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest")
    return adj.where(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("src"), F.col("m").alias("dst")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them.

    The output is canonical already: every edge points from a larger node to a
    smaller one, without repeats.
    """
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    m = staged(oriented.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    linked = oriented.join(m, "u")
    spokes = linked.select(F.col("v").alias("src"), F.col("m").alias("dst")).where(F.col("src") != F.col("dst"))
    centre = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return spokes.unionByName(centre).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to a centre: no node is both, and no leaf has two centres.

    Canonical edges point from the larger node to the smaller, so each star's
    centre is then the smallest node of its component.
    """
    two_centres = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        F.col("src").alias("node")
    )
    both = edges.select(F.col("dst").alias("node")).join(
        edges.select(F.col("src").alias("node")), "node", "left_semi"
    )
    return two_centres.unionByName(both).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge; ``component`` is the smallest node id.

    ``edges`` has long columns ``src`` and ``dst``; direction and repeats do not
    matter. Isolated nodes are not in the input and so not in the output.
    """
    current = staged(_canonical(edges.select(F.col("src").cast("long"), F.col("dst").cast("long"))), "edges")
    while not _is_star_forest(current):
        current = staged(_small_star(staged(_large_star(current), "edges")), "edges")
    # Every edge now joins a node to its component's smallest node.
    leaves = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = current.select(F.col("dst").alias("node")).distinct()
    return leaves.unionByName(centres.select("node", F.col("node").alias("component")))
