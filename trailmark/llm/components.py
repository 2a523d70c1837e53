"""Connected components of a large graph, by alternating star contractions.

Every round links the neighbours of each node to the smallest of them, first the
larger neighbours, then the smaller ones. The number of rounds grows with the
logarithm of the longest chain, and no step gathers a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trailmark.session import shared_root

LINKS_A_TASK = 500_000


def _star(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the smallest ``other`` of each node as ``low``."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("low")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (columns a and b, longs): root is the smallest node of the component."""
    shared_root(links.sparkSession)

    def settled(found: DataFrame) -> tuple[DataFrame, tuple]:
        """The links, written and spread over as many tasks as they need, with their number and a checksum."""
        seen = Observation()
        kept = found.distinct().observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")).alias("sum")).checkpoint()
        n, total = seen.get["n"], seen.get["sum"]
        return kept.coalesce(n // LINKS_A_TASK + 1), (n, total)

    down, state = settled(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")))
    before = None
    while state != before:
        both = down.unionAll(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both).filter("other > node").select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct()
        joined = _star(large).select(F.explode(F.array("other", "node")).alias("node"), F.col("low").alias("other")).filter("node > other")
        before, (down, state) = state, settled(joined)
    roots = down.select("other").distinct()
    return down.select("node", F.col("other").alias("root")).unionAll(roots.select(F.col("other").alias("node"), F.col("other").alias("root")))
