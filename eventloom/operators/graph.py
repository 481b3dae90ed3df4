"""Connected groups in a graph given by its edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) of every node that ``edges`` (a, b bigint) link; the root is the smallest node in reach.

    Each round, every node links its larger neighbours, and then its smaller
    ones, to the smallest node that it sees.  That shortens chains by more than
    half, until each node is linked to its root alone.  Links are rows, so no
    task holds a group, and a node with very many neighbours is spread over
    tasks by adaptive execution.
    """
    links, before = _ordered(edges), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = _ordered(both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b"))
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        joined = links.join(least, "b")
        moved = joined.select(F.col("least").alias("a"), F.col("a").alias("b"))
        links = stored(_ordered(joined.select(F.col("least").alias("a"), "b").unionByName(moved)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(roots)
        before = state


def _ordered(edges: DataFrame) -> DataFrame:
    """Each pair of different nodes once, the smaller one as ``a``."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
