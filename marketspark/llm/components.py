"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each node of ``edges`` (a, b) can reach.

    Alternates two steps until the graph is a set of stars. The large-star step
    hangs every larger neighbour of a node on the node's smallest neighbour, the
    small-star step does so with the smaller ones. Minima are aggregated before the
    shuffle and joined back, so a node with very many neighbours is no single
    task. Edges with a null end and loops are ignored.
    """
    graph = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "graph")
    before = None
    while True:
        state = graph.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return graph.select(F.col("u").alias("id"), F.col("v").alias("component")) \
                .unionByName(graph.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()
        before = state
        both = graph.unionByName(graph.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        roots = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(roots, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        graph = saved(small.unionByName(roots.withColumnRenamed("low", "v")).distinct(), "graph")
