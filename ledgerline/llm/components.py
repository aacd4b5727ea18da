"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every node of ``links``.

    ``links`` has the numbers ``a`` and ``b``. Each round hangs the larger
    neighbours of every node on its smallest one, and then the smaller ones, so
    the number of rounds grows with the logarithm of a chain's length. Rounds are
    tables below ``folder``. A root itself is not listed.
    """
    spark = links.sparkSession

    def hang(edges: DataFrame) -> DataFrame:
        """Every node's neighbours in ``v`` get its smallest neighbour instead."""
        least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return edges.join(least, "u")

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before, number = None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smaller = hang(larger)
        smaller = smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smaller.select("u", F.col("m").alias("v")))
        path = f"{folder}/round-{number}"
        smaller.where("u <> v").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        # xxhash64 sums identify the set of edges; a repeated state is the end.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, number = state, number + 1
