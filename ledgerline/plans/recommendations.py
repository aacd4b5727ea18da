"""Products that customers have not bought yet, ranked by what buyers of their products also bought.

How many customers share two products is counted once per pair of products, from
distinct baskets, so the account that has bought nearly everything adds its
pairs once. Each customer's basket then adds up the rows of its products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cooccurrence import pair_counts
from ..session import audit_time, fresh_run_dir
from . import ecommerce as ec
from .ecommerce_jobs import SILVER_SQL, read_shop

PER_CUSTOMER = 5
#: Pairs of products, 16 bytes each, that are sent to every executor. More of them are joined instead.
SENT_PAIRS = 4_000_000
#: What is added before cutting to 6 decimals, so that halves round up although doubles can't hold them exactly.
HALF_UP = 0.5 + 1e-7


def also_bought(held: DataFrame, products: DataFrame) -> DataFrame:
    """``bought``, ``ProductID`` (one of ``products``) and ``share``: how many of the buyers of the first also have the second."""
    pairs = pair_counts(held, "CustomerID", "ProductID")
    one = pairs.select(F.col("item_a").alias("bought"), F.col("item_b").alias("ProductID"), (F.col("both") / F.col("customers_a")).alias("share"))
    other = pairs.select(F.col("item_b").alias("bought"), F.col("item_a").alias("ProductID"), (F.col("both") / F.col("customers_b")).alias("share"))
    return one.union(other).join(products.select("ProductID"), "ProductID", "left_semi").select("bought", "ProductID", "share")


def _score_in_tasks(baskets: DataFrame, shares: DataFrame, number: int) -> DataFrame:
    """The best products of every basket, with the few enough ``shares`` held by every task."""
    table = shares.orderBy("bought", "ProductID").toArrow()
    bought, first = np.unique(table["bought"].to_numpy(), return_index=True)
    products, column = np.unique(table["ProductID"].to_numpy(), return_inverse=True)
    rows = {q: slice(a, b) for q, a, b in zip(bought.tolist(), first.tolist(), [*first[1:].tolist(), len(column)])}
    sent = baskets.sparkSession.sparkContext.broadcast((rows, products, column.astype(np.int32), table["share"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, products, column, share = sent.value
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]
            for customer, basket in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = np.zeros(len(products))
                for row in filter(None, map(rows.get, basket)):
                    total[column[row]] += share[row]
                at = np.searchsorted(products, basket)
                own = [i for i, product in zip(at.tolist(), basket) if i < len(products) and products[i] == product]
                total[own] = 0
                candidates = np.flatnonzero(total)
                scores = np.floor(total[candidates] * 1e6 + HALF_UP) / 1e6
                best = np.lexsort((candidates, -scores))[:number]
                found.append((np.full(len(best), customer), np.arange(1, len(best) + 1, dtype=np.int32), products[candidates[best]], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["CustomerID", "rank", "ProductID", "score"])

    return baskets.mapInArrow(score, "CustomerID long, rank int, ProductID long, score double")


def _score_by_join(held: DataFrame, shares: DataFrame, number: int) -> DataFrame:
    """The same for any number of products."""
    sums = held.withColumnRenamed("ProductID", "bought").join(shares, "bought").groupBy("CustomerID", "ProductID").agg(F.sum("share").alias("score"))
    rounded = sums.join(held, ["CustomerID", "ProductID"], "left_anti").withColumn("score", F.floor(F.col("score") * 1e6 + HALF_UP) / 1e6)
    best = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "ProductID")
    return rounded.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= number).select("CustomerID", "rank", "ProductID", "score")


def recommend_products(orders: DataFrame, products: DataFrame, number: int = PER_CUSTOMER, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Up to ``number`` of ``products`` for each customer of ``orders``, best first.

    A product's score is the sum, over what the customer has bought, of the share of those products' buyers who also bought
    it. Equal scores, rounded to 6 decimals, go to the smaller ProductID. Customers without a candidate have no row.
    """
    spark, folder = orders.sparkSession, fresh_run_dir(orders.sparkSession, "recommendations")
    orders.select("CustomerID", "ProductID").distinct().write.parquet(f"{folder}/held")
    held = spark.read.parquet(f"{folder}/held")
    also_bought(held, products).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    if shares.count() <= sent_pairs:
        # A basket is bounded by the number of products.
        baskets = held.groupBy("CustomerID").agg(F.array_sort(F.collect_list("ProductID")).alias("basket"))
        scored = _score_in_tasks(baskets, shares, number)
    else:
        scored = _score_by_join(held, shares, number)
    return scored.join(products.select("ProductID", "ProductName"), "ProductID").select("CustomerID", "rank", "ProductID", "ProductName", "score")


def customer_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    shop, at = read_shop(spark, source_dir), audit_time()
    return recommend_products(ec.clean_orders(shop.orders, at), ec.clean_products(shop.products, at))


# The same result stated as DuckDB SQL.
CUSTOMER_PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {SILVER_SQL},
held AS MATERIALIZED (SELECT DISTINCT CustomerID, ProductID FROM clean_orders),
buyers AS (SELECT ProductID, count(*) AS n FROM held GROUP BY 1),
shares AS MATERIALIZED (
  SELECT a.ProductID AS q, b.ProductID AS p, count(*) / any_value(n) AS share
  FROM held a JOIN held b ON a.CustomerID = b.CustomerID AND a.ProductID <> b.ProductID JOIN buyers ON buyers.ProductID = a.ProductID
  WHERE b.ProductID IN (SELECT ProductID FROM clean_products) GROUP BY 1, 2),
sums AS (SELECT CustomerID, p AS ProductID, floor(sum(share) * 1e6 + {HALF_UP}) / 1e6 AS score FROM held JOIN shares ON q = ProductID GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, ProductID) AS INTEGER) AS rank
  FROM sums ANTI JOIN held USING (CustomerID, ProductID))
SELECT CustomerID, rank, ProductID, ProductName, score FROM ranked JOIN clean_products USING (ProductID) WHERE rank <= {PER_CUSTOMER}
"""
