"""Unusual orders, and sales that stay long in a status: reports built on exact medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import micros_between, month_of, year_of
from ..functions.money import exact_sum, ratio
from ..operators.medians import join_groups, middle_sums
from ..session import audit_time
from ..sources.tables import read_table
from . import ecommerce as ec
from .ecommerce_jobs import SILVER_SQL
from .incremental import distinct_versions

#: An order is an outlier when its amount is more than this many times its product's median.
OUTLIER_FACTOR = 50
HOUR = 3_600_000_000


def amount_outliers(orders: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Clean orders far above their product's median amount, with their share of the month's revenue.

    The comparison is exact, and an order at the limit is none. Products with a median of zero or less have no outliers.
    """
    medians = middle_sums(orders, ["ProductID"], "NetAmount", width=10).where("middle_sum > 0").select("ProductID", "middle_sum")
    months = orders.groupBy(year_of("OrderDate").alias("Year"), month_of("OrderDate").alias("Month")).agg(exact_sum("NetAmount").alias("revenue"))
    far = orders.join(medians, "ProductID").where(F.col("NetAmount") * 2 > F.col("middle_sum") * factor)
    far = far.withColumns({"Year": year_of("OrderDate"), "Month": month_of("OrderDate")}).join(months, ["Year", "Month"])
    median = (F.col("middle_sum").cast("double") / 2).alias("product_median")
    return far.select("OrderID", "ProductID", "OrderDate", "NetAmount", median, ratio("NetAmount", "revenue").alias("month_share"))


def status_durations(versions: DataFrame) -> DataFrame:
    """How long sales keep a status before the next, per store: how often, the median and the longest time in hours.

    A stay is a run of a sale's versions with one status, compared as stored, from its first commit to that of the version
    which ends it; the store is that version's. The last stay of a sale has no end yet and does not count. The windows
    run per sale, which has few versions.
    """
    sale = Window.partitionBy("SaleID").orderBy("ChangeID")
    rows = distinct_versions(versions).select("SaleID", "ChangeID", "StoreCode", "Status", "CommittedAt")
    rows = rows.withColumns({"number": F.row_number().over(sale), "before": F.lag("Status").over(sale)})
    starts = rows.where((F.col("number") == 1) | ~F.col("Status").eqNullSafe(F.col("before")))
    changes = starts.select(
        "SaleID",
        "StoreCode",
        "number",
        "before",
        F.col("Status").alias("to_status"),
        F.col("CommittedAt").alias("ended"),
        F.lag("CommittedAt").over(sale).alias("began"),
    ).where("number > 1")
    stays = changes.select("StoreCode", F.col("before").alias("from_status"), "to_status", micros_between("began", "ended").alias("micros"))
    keys = ["StoreCode", "from_status", "to_status"]
    medians, longest = middle_sums(stays, keys, "micros", HOUR), stays.groupBy(*keys).agg(F.max("micros").alias("longest"))
    return join_groups(medians, longest, keys).select(
        *keys,
        F.col("n").cast("long").alias("changes"),
        (F.col("middle_sum") / 2 / HOUR).alias("median_hours"),
        (F.col("longest") / HOUR).alias("max_hours"),
    )


def order_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_outliers(ec.clean_orders(read_table(spark, source_dir, "shop_orders"), audit_time()))


def sale_status_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_durations(read_table(spark, source_dir, "sales_versions"))


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL.

ORDER_AMOUNT_OUTLIERS_SQL = f"""
WITH {SILVER_SQL},
numbered AS (
  SELECT ProductID, NetAmount, row_number() OVER (PARTITION BY ProductID ORDER BY NetAmount) AS i, count(*) OVER (PARTITION BY ProductID) AS n
  FROM clean_orders),
medians AS (
  SELECT ProductID, max(NetAmount) + min(NetAmount) AS middle_sum FROM numbered WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY ProductID),
months AS (SELECT date_trunc('month', OrderDate) AS month, sum(NetAmount) AS revenue FROM clean_orders GROUP BY 1)
SELECT o.OrderID, o.ProductID, o.OrderDate, o.NetAmount, CAST(m.middle_sum AS DOUBLE) / 2 AS product_median,
       CASE WHEN t.revenue <> 0 THEN CAST(o.NetAmount AS DOUBLE) / CAST(t.revenue AS DOUBLE) END AS month_share
FROM clean_orders o JOIN medians m ON m.ProductID = o.ProductID JOIN months t ON t.month = date_trunc('month', o.OrderDate)
WHERE m.middle_sum > 0 AND 2 * o.NetAmount > {OUTLIER_FACTOR} * m.middle_sum
"""

SALE_STATUS_DURATIONS_SQL = """
WITH v AS (SELECT * FROM sales_versions QUALIFY row_number() OVER (PARTITION BY ChangeID) = 1),
l AS (SELECT *, lag(Status) OVER w AS before, row_number() OVER w AS i FROM v WINDOW w AS (PARTITION BY SaleID ORDER BY ChangeID)),
s AS (SELECT *, lag(CommittedAt) OVER (PARTITION BY SaleID ORDER BY ChangeID) AS began FROM l WHERE i = 1 OR Status IS DISTINCT FROM before)
SELECT StoreCode, before AS from_status, Status AS to_status, count(*) AS changes,
       quantile_cont(epoch_us(CommittedAt) - epoch_us(began), 0.5) / 3600000000 AS median_hours,
       max(epoch_us(CommittedAt) - epoch_us(began)) / 3600000000 AS max_hours
FROM s WHERE i > 1 GROUP BY ALL
"""
