"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.llm.storage import Scratch


def connected_components(spark: SparkSession, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of ``edges(a, b)``, where root is its component's smallest node.

    Each step points the neighbours of a node at the smallest of them: first the larger
    neighbours, then the smaller ones. Minima are aggregated before the edges are joined to them,
    so a node with very many edges never gathers in one task. Every step is written to the shared
    folder, which cuts the lineage. Null ends and loops are ignored; an empty table gives no rows.
    """
    current = scratch.keep(
        edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # a node that is no larger neighbour of any other still keeps its own minimum
        starred = larger.unionByName(lowest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        lowest = starred.groupBy("a").agg(F.min("b").alias("m"))
        smaller = starred.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = scratch.keep(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
