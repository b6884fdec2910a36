"""Connected components of an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskloom.session import materialize


def _to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to its least neighbour.

    ``upward``: only neighbours above the node move; else those below it, and itself.
    """
    both = edges if not upward else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    moved = joined.where("b > a" if upward else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not upward:
        moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is the component's least node.

    Large-star and small-star steps in turn: each writes its edges to the
    shared folder, and the number of turns grows with the logarithm of a
    component's size.
    """
    down = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = materialize(down(edges), "edges"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
        edges = materialize(_to_least(down(_to_least(edges, upward=True)), upward=False), "edges")
