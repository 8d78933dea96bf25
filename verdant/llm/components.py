"""Connected components of large graphs, as joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.settings import checkpointed


def connected(edges: DataFrame) -> DataFrame:
    """(``id``, ``root``): every linked node with the smallest node it can reach.

    ``edges`` has the columns ``a`` and ``b``.  Each round links the larger
    neighbours of every node, then the smaller ones, to the smallest
    neighbour, until every edge leads to a root.  A node with very many edges
    is a partially aggregated minimum joined back, which adaptive execution
    splits; no neighbourhood is gathered.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges, before = checkpointed(ordered.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both = edges.unionAll(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = checkpointed(small.unionAll(least).distinct())
