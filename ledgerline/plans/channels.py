"""Both sales channels in one table, and monthly revenue per category and channel.

Web-shop orders and retail sales are cleaned by the rules of their own jobs and
then brought into one set of columns. Each channel keeps its own calendar: shop
months are those of the order date, retail months the stored ones, so the
revenue of a month agrees with the channel's own monthly report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..functions.money import MONEY, exact_sum
from ..functions.text import upper_trim
from ..session import audit_time
from ..sources.sinks import read_back, table_overwrite
from ..sources.tables import as_catalog_table, table_scan
from . import retail
from .ecommerce_jobs import SILVER_SQL, ShopInputs, build_silver, read_shop

SALES_TABLE = "all_channels_sales"
REVENUE_TABLE = "all_channels_monthly_revenue"
SHOP, RETAIL = "shop", "retail"
REVENUE_COLUMNS = ["Year", "Month", "Category", "shop_orders", "retail_orders", "shop_revenue", "retail_revenue", "total_revenue"]


def all_sales(master: DataFrame, retail_sales: DataFrame) -> DataFrame:
    """One row per master order and clean retail sale.

    ``SaleID`` is unique within a ``Channel``. ``Region`` is the shipping state
    of shop orders. Category is upper-cased and trimmed, as the channels spell it
    differently.
    """
    shop = master.select(
        F.lit(SHOP).alias("Channel"), F.col("OrderID").alias("SaleID"), F.col("OrderDate").alias("SaleDate"),
        year_of("OrderDate").alias("Year"), month_of("OrderDate").alias("Month"), "ProductName", upper_trim("Category").alias("Category"),
        F.col("ShippingState").alias("Region"), "CustomerSegment", "Quantity", "NetAmount",
    )
    stores = retail_sales.select(F.lit(RETAIL).alias("Channel"), *shop.columns[1:]).withColumn("Category", upper_trim("Category"))
    return shop.unionByName(stores)


def monthly_revenue_by_channel(sales: DataFrame) -> DataFrame:
    """Sales and exact revenue of each channel per month and category; NULLs are groups of their own."""
    def revenue(channel: str):
        return F.coalesce(exact_sum(F.when(F.col("Channel") == channel, F.col("NetAmount"))), F.lit(0).cast(MONEY))

    groups = sales.groupBy("Year", "Month", "Category").agg(
        F.count_if(F.col("Channel") == SHOP).alias("shop_orders"), F.count_if(F.col("Channel") == RETAIL).alias("retail_orders"),
        revenue(SHOP).alias("shop_revenue"), revenue(RETAIL).alias("retail_revenue"),
    )
    return groups.withColumn("total_revenue", (F.col("shop_revenue") + F.col("retail_revenue")).cast(MONEY))


def run_all_channels(
    spark: SparkSession, shop: ShopInputs, retail_table: str, namespace: str | None = None, at: datetime | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Clean both channels, replace the combined sales table and its report, and return the report.

    ``retail_table`` is the catalog table with the raw retail sales.
    """
    at = at or audit_time()
    sales = all_sales(build_silver(shop, at).master, retail.clean_sales(table_scan(spark, retail_table), at))
    stored = table_overwrite(sales, SALES_TABLE, namespace, fmt)
    report = table_overwrite(monthly_revenue_by_channel(table_scan(spark, stored)), REVENUE_TABLE, namespace, fmt)
    return read_back(spark, report, REVENUE_COLUMNS).orderBy("Year", "Month", "Category")


def all_channels_sales_run(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Run the job for both channels over a source folder; the retail sales are read through the catalog."""
    return run_all_channels(spark, read_shop(spark, source_dir), as_catalog_table(spark, source_dir, "retail_sales"), namespace)


# ---------------------------------------------------------------------------
# The report stated as DuckDB SQL.

ALL_CHANNELS_REVENUE_SQL = f"""
WITH {SILVER_SQL}, {retail.CLEAN_SQL},
sales AS (
  SELECT 'shop' AS channel, CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
         trim(upper(Category), ' ') AS Category, NetAmount FROM master
  UNION ALL
  SELECT 'retail', Year, Month, trim(upper(Category), ' '), NetAmount FROM clean)
SELECT Year, Month, Category, count(*) FILTER (channel = 'shop') AS shop_orders, count(*) FILTER (channel = 'retail') AS retail_orders,
       CAST(coalesce(sum(NetAmount) FILTER (channel = 'shop'), 0) AS DECIMAL(38,2)) AS shop_revenue,
       CAST(coalesce(sum(NetAmount) FILTER (channel = 'retail'), 0) AS DECIMAL(38,2)) AS retail_revenue,
       CAST(sum(NetAmount) AS DECIMAL(38,2)) AS total_revenue
FROM sales GROUP BY ALL
"""
