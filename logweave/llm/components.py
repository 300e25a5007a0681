"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node reachable, for every node with a link.

    ``links`` has two columns ``a`` and ``b`` of one type without nulls; links count
    in both directions, and repeated links or links to oneself do no harm.

    Every pass hangs the larger neighbours of each node on its smallest neighbour
    and then the smaller ones, which at least halves long chains, so passes grow
    with the logarithm of the longest path. All steps are joins and partial
    minimums, so a node linked to a large share of the graph is spread over tasks.
    No pass returns more links than it got, apart from one per node.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        check = F.xxhash64("a", "b").cast("decimal(38,0)")
        now = edges.agg(F.count("a"), F.sum(check)).first()
        if now == state:
            break
        state = now
    tips = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return reduce(DataFrame.union, [tips, roots])
