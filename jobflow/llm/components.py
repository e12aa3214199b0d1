"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), two long columns; the
    component is its smallest node.

    Alternates two steps (Kiveris et al. 2014): larger neighbours of a node, then
    smaller ones, are tied to the smallest node around it. The number of rounds
    grows with the logarithm of the longest path. Each round is checkpointed, as
    lost executors must not restart the whole loop.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        large = both.where("b > a").join(least, "a").selectExpr("b a", "m b").where("a != b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = edges.select("e.*").where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.selectExpr("a node", "b component").unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now


def follow_to_root(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b) that lead from each a to one smaller b: the
    end of its chain. Each round halves the chains."""
    shared_dir(links.sparkSession)
    links = links.checkpoint()
    while True:
        onward = links.selectExpr("a b", "b onward")
        links = links.join(onward, "b", "left").selectExpr("a", "coalesce(onward, b) b", "onward is not null moved").checkpoint()
        if links.where("moved").isEmpty():
            return links.selectExpr("a node", "b component")
        links = links.select("a", "b")
