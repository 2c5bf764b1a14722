"""Connected components of a graph given as links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import written


def is_stars(edges: DataFrame) -> bool:
    """Whether every node that points somewhere points to one node only, and that one nowhere."""
    pointing = edges.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("met"))
    roles = pointing.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("points").alias("points"), F.max("met").alias("met"))
    return roles.where("points > 1 or points = 1 and met = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link in ``links`` (a, b); the component is its smallest node.

    Alternates two steps until only stars are left: every node points its larger neighbours, then its
    smaller ones, to the smallest node it knows. The rounds grow with the logarithm of the longest
    chain. Each round is a written table, so a lost executor repeats no earlier one.
    """
    nearest = F.least("a", "b")
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), nearest.alias("b")).distinct(), "links")
    while not is_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def merged(part: DataFrame, links: DataFrame) -> DataFrame:
    """``part`` (node, component) after further ``links`` (a, b) between components.

    A node that ``part`` lacks is a component of its own. Only components are followed, not their nodes.
    """
    whole = components(links)
    renamed = part.join(whole.toDF("component", "whole"), "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
    return renamed.unionByName(whole.join(part, "node", "left_anti"))


def ordered(pairs: DataFrame) -> DataFrame:
    """(a, b, part_a, part_b) of ``pairs`` (node, part, other, other_part), the smaller node first: a pair found from both sides is one."""
    first = F.col("node") < F.col("other")
    return pairs.select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"),
        F.when(first, F.col("part")).otherwise(F.col("other_part")).alias("part_a"),
        F.when(first, F.col("other_part")).otherwise(F.col("part")).alias("part_b"),
    )
