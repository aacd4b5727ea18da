"""Pairs of items bought by the same customers.

Customers are first reduced to their distinct set of items, and identical
sets are counted together. Pairs are then formed once per distinct set,
weighted by how many customers hold it, so a customer with many orders (or
many customers with the same basket) adds no extra work. The work is bounded
by the number of distinct baskets times the pairs in a basket, which the item
catalogue bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(df: DataFrame, who: str, item: str) -> DataFrame:
    """Per item pair ``(item_a < item_b)``: customers holding both, and each alone.

    Returns ``item_a, item_b, both, customers_a, customers_b``. NULL items are
    ignored.
    """
    held = df.where(F.col(item).isNotNull()).select(who, item).distinct()
    per_item = held.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    baskets = held.groupBy(who).agg(F.array_sort(F.collect_list(item)).alias("_set"))
    weighted = baskets.groupBy("_set").agg(F.count(F.lit(1)).alias("_w"))
    a = weighted.select("_set", "_w", F.posexplode("_set").alias("_i", "item_a"))
    pairs = a.select("_w", "item_a", F.posexplode(F.slice("_set", F.col("_i") + 2, F.size("_set"))).alias("_j", "item_b"))
    both = pairs.groupBy("item_a", "item_b").agg(F.sum("_w").cast("bigint").alias("both"))
    na = per_item.select(F.col(item).alias("item_a"), F.col("_n").alias("customers_a"))
    nb = per_item.select(F.col(item).alias("item_b"), F.col("_n").alias("customers_b"))
    return both.join(na, "item_a").join(nb, "item_b").select("item_a", "item_b", "both", "customers_a", "customers_b")
