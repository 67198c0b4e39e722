"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.store import stored


def connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b): rows (node, root), root the smallest node; roots have no row.

    Alternates two steps until every link leads to a root: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones.  Each
    step is a minimum per node, combined before the shuffle, and a join that
    splits a node of very many links; the number of rounds grows with the
    logarithm of a component's diameter.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(least)
        links = stored(spark, small.where("u <> v").distinct(), "links")
        ends = links.select(F.col("u").alias("node"), F.lit(1).alias("out")).union(links.select("v", F.lit(0)).distinct())
        if ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least")).where("out > 1 OR out = 1 AND least = 0").isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def merged(spark: SparkSession, roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``roots`` (node, root) after ``links`` (a, b) joined some of them."""
    of = lambda x: roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}"))
    named = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    moved = connected(spark, named.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    to = moved.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return stored(spark, roots.join(to, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")).union(moved), "roots")
