"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``(u, m)``: for every ``u`` the smallest of itself and its neighbours ``v``."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(a, b)``; a component is named by its smallest node.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until
    the links no longer change.  Each step keeps one minimum per node and
    re-hangs that node's neighbours on it, so no task gathers a node's whole
    neighbourhood, and the links never outnumber the first ones.  Every round is
    checkpointed.  Links with a NULL end and links of a node to itself are ignored.
    """
    edges = checkpointed(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_smallest_neighbour(both), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        joined = large.join(_smallest_neighbour(large), "u")
        edges = checkpointed(
            joined.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where(F.col("u") != F.col("v")).distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
