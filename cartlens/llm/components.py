"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import discard, saved


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _smallest(both).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = _smallest(edges)
    others = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows of (id, component) for every node with an edge; the component is its smallest node.

    ``edges`` has long columns a and b and is read twice, so pass a saved table; direction, repeats and
    loops do not matter. Large-star and
    small-star steps alternate until nothing changes, which takes about as many rounds as the
    logarithm of the longest path. Only a count and a checksum of the edges reach the driver.
    """
    loops = edges.where("a = b").select("a", "b")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = before = None
    while True:
        edges = saved(_small_star(_large_star(edges)), "component-edges")
        if before is not None:
            discard(before)
        before = edges
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("a"), "b")
    return (edges.select("a", "b").unionAll(roots).unionAll(loops)
            .groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")))
