"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has bigint columns ``a`` and ``b``; the result has ``node`` and ``root``,
    roots included.  Each pass links every node's larger neighbours, then its smaller
    ones, to the smallest neighbour, until only stars are left; the number of passes
    grows with the logarithm of the longest chain.  A hub's links are joined to one
    row per hub.  These rows are stored first, so that Spark can split a hub with very
    many links over many tasks.
    """
    spark = links.sparkSession
    edges = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct().checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(spark, both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "nearest")
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a > b").distinct()
        nearest = stored(spark, larger.groupBy("a").agg(F.min("b").alias("root")), "nearest_smaller")
        smaller = larger.join(nearest, "a")
        edges = (
            smaller.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(nearest.select("a", F.col("root").alias("b")))
            .where("a > b").distinct().checkpoint()
        )
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
