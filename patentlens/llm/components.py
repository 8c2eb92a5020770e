"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from patentlens.llm.worktables import WorkTables


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself where that is smaller."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def smallest_members(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, label.

    ``links`` holds pairs of longs in columns a and b; repeated pairs, both
    directions and self links do no harm.  Large-star and small-star steps
    take turns until the links no longer change, which takes a number of steps
    that grows with the logarithm of the component size.  Each step is a
    grouped minimum and a join; no step gathers the links of a node.
    """
    work = WorkTables(links.sparkSession, "components")
    edges = work.write("links-0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a <> b").distinct())
    before, step = None, 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_towards_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = large.join(_towards_smallest(large), "a")
        small = small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), "low")).where("a <> b").distinct()
        step += 1
        edges = work.write(f"links-{step}", small)
        work.drop(f"links-{step - 1}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = now
