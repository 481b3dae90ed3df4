"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b long); the root is its component's smallest node.

    In turn, each node hands its larger and then its smaller neighbours to the
    smallest node it sees, until only stars are left.  The number of rounds
    grows with the logarithm of a component's width, and no step gathers a
    component in one place.
    """
    edges = _pairs(edges)
    before = None
    while True:
        # large star: larger neighbours go to the smallest one in sight
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # small star: smaller neighbours and the node itself go to the smallest one
        edges = _pairs(edges)
        least = edges.groupBy(F.col("b").alias("a")).agg(F.min("a").alias("m"))
        edges = stored(
            _pairs(
                edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
                .join(least, "a")
                .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
                .select("e.*")
            )
        )
        # stars that no longer change: every larger end belongs to one smaller end, which has none itself
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )


def _pairs(edges: DataFrame) -> DataFrame:
    """Each pair of different nodes once, the smaller one first."""
    return (
        edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
