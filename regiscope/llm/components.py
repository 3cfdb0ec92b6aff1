"""Connected components of a graph given as a DataFrame of links.

Alternating star contractions: every node hangs its larger neighbours on the
smallest node it knows, until nothing moves. Each round is two aggregations and
joins over the links, written to the session's checkpoint folder, so neither
links nor components pass through Spark's driver, and a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.sources.sinks import materialise


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each neighbour of a node to the smallest node in that node's neighbourhood.

    ``links`` has rows (a, b) with a > b. With ``larger_only``, all neighbours
    are looked at and the larger ones move; else the smaller ones are looked at
    and they and the node itself move.
    """
    if larger_only:
        seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = links.select(F.col("b").alias("a"), F.col("a").alias("c")).join(least, "a")
        out = moved.select(F.col("c").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        out = moved.union(least.select("a", F.col("least").alias("b")))
    return out.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that ``links`` (two columns of one type) connects to a smaller one.

    ``component`` is the smallest node reachable. A node missing from the
    result is the smallest of its own component. Null ends are ignored.
    """
    left, right = links.columns
    now = materialise(
        links.dropna()
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .filter("a > b")
        .distinct()
    )
    mark = None
    while True:
        total = now.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s"))
        row = total.first()
        if (row.n, row.s) == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = (row.n, row.s)
        now = materialise(_hang(_hang(now, larger_only=True), larger_only=False))
