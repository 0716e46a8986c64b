"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a long, b long) with the smallest node it reaches.

    Returns (node, component).  Edges with a null end are ignored; an empty
    table gives an empty result.  Each pass hangs all larger neighbours of a
    node, then all smaller ones, on its smallest neighbour, which halves long
    chains; passes end when every node hangs directly on its component's
    smallest node.  Every pass is a Spark job over the edges, which never grow
    in number beyond one per node and neighbour.
    """
    edges = saved(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
                  .filter("a <> b").distinct(), "component-edges")
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.filter("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a")
                   .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                   .select("e.a", "e.b").filter("a <> b").distinct())
        edges = saved(smaller, "component-edges")
        # A star forest: no node has two parents and no parent hangs on another node.
        parents = edges.groupBy("a").count().agg(F.max("count")).first()[0] or 0
        if parents <= 1 and not edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").take(1):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
