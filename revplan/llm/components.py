"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revplan.llm.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node.

    ``links`` has two long columns, ``a`` and ``b``, in any order; repeated
    links and links of a node to itself are allowed. Each round hangs a node's
    larger neighbours, then its smaller ones, under its smallest neighbour,
    until every component is a star around its smallest node. A round only
    takes minima, which add up inside each task first, and joins them back.
    They are stored before, so that a join can deal the links of a node with
    very many to several tasks.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = stored(up.where("a <> b").distinct())
        least = stored(up.groupBy("a").agg(F.min("b").alias("low")))
        down = up.join(least, "a")
        moved = down.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(moved.union(least.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
