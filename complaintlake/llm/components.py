"""Connected components of a graph given as edges, with work in proportion to the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.frames import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach, as ``node``, ``root``.

    Each round replaces the edges at a node by edges to its smallest neighbour, from larger nodes in
    one step and from smaller ones in the next, until every node points at the smallest of its
    component. A component of any shape takes a number of rounds logarithmic in its size. A node
    with very many neighbours is only ever grouped to find a minimum, which is summed before the
    shuffle, and joined, which Spark can split. Nodes without edges do not appear.
    """
    both = lambda e: e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = settled(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := pairs.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        # Larger neighbours of a node are linked to the smallest node around it, or to the node.
        around = both(pairs)
        lowest = around.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
        raised = around.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        large = settled(raised.distinct())
        # Smaller neighbours of a node are linked to the smallest of them, and so is the node.
        lowest = large.groupBy("a").agg(F.min("b").alias("_low"))
        lowered = large.join(lowest, "a").filter("b <> _low").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        pairs = settled(lowered.union(lowest).distinct())
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
