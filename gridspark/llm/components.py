"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns a and b); equal roots mean one component.

    Each round gives every node the one that comes first, in a random order of that round, among all
    nodes up to two edges away, and merges nodes into what they got.  Stars and dense groups, which
    near copies mostly form, are done after one round; any other graph shrinks by a constant factor
    on average.  It is written to the shared folder in between.  Hub nodes are safe: their minimum is
    pre-aggregated, and adaptive execution splits their joins.
    """
    spark = edges.sparkSession
    edges = staged(edges.select("a", "b").where("a <> b").distinct(), "edges")
    maps = []
    while not edges.isEmpty():
        order = F.lit(len(maps))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The first neighbour of each node; the first of those around a node lies within two edges.
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", order).alias("h"), F.col("b").alias("node"))).alias("first"))
        own = F.struct(F.xxhash64("a", order).alias("h"), F.col("a").alias("node"))
        first = first.select(F.col("a").alias("b"), F.least("first", own).alias("first"))
        chosen = both.join(first, "b").groupBy("a").agg(F.min("first")["node"].alias("root"))
        chosen = staged(chosen.withColumnRenamed("a", "node"), "roots")
        maps.append(chosen)
        left = chosen.toDF("a", "p")
        right = chosen.toDF("b", "q")
        edges = staged(edges.join(left, "a").join(right, "b").where("p <> q").select(
            F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct(), "edges")
    if not maps:
        return spark.createDataFrame([], edges.select(F.col("a").alias("node"), F.col("b").alias("root")).schema)
    found = maps.pop()
    while maps:
        earlier = maps.pop().toDF("node", "middle")
        found = earlier.join(found.toDF("middle", "top"), "middle", "left").select("node", F.coalesce("top", "middle").alias("root"))
    return found
