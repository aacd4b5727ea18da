"""Data-quality audits of the raw inputs and of what cleaning removes.

They make the cleaning rules reviewable: which keys repeat and whether their
copies agree, which rows each rule removes, which orders lost their customer
or product, which registration dates do not parse, and how raw status
spellings map to what cleaning keeps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_of, parse_iso_date, year_of
from ..functions.money import exact_sum
from ..functions.text import digit_shape
from ..operators.quarantine import split_clean_and_quarantine
from ..session import audit_time
from ..sources.sinks import table_overwrite
from ..sources.tables import read_table, read_table_with_row_id
from . import ecommerce as ec
from . import retail
from .ecommerce_jobs import SILVER_SQL, build_silver, read_shop

KEYED_TABLES = [
    ("shop_orders", "OrderID"),
    ("shop_customers", "CustomerID"),
    ("shop_products", "ProductID"),
    ("retail_sales", "SaleID"),
    ("sales_versions", "ChangeID"),
]


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys occurring in two or more rows, with their copy and version counts.

    Rows are first counted per distinct whole row (NULL equals NULL), then per
    key; both steps aggregate map-side, so a key with many copies stays cheap.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_key.where(F.col("copies") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "copies",
        "distinct_versions", (F.col("distinct_versions") > 1).alias("conflicting"),
    )


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [duplicate_keys(read_table(spark, source_dir, t), k, t) for t, k in KEYED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_orders(orders: DataFrame, parents: list[tuple[str, str, DataFrame, DataFrame]]) -> DataFrame:
    """Clean orders without a clean parent row, per kind of parent and month.

    ``parents`` lists (kind, key, clean rows, raw rows). ``dangling_orders`` are
    those whose key does not occur in the raw table at all, as opposed to keys that
    cleaning removed. Orders are reduced to one row per key and month before the joins.
    """
    months = [year_of("OrderDate").alias("Year"), month_of("OrderDate").alias("Month")]
    parts = []
    for kind, key, clean, raw in parents:
        totals = orders.groupBy(key, *months).agg(F.count(F.lit(1)).alias("orders"), exact_sum("NetAmount").alias("revenue"))
        # Spark would move an anti join before the grouping, where a busy account has all its orders.
        lost = totals.join(clean.select(key, F.lit(True).alias("_clean")), key, "left").where(F.col("_clean").isNull())
        known = raw.select(key).distinct().withColumn("_in_raw", F.lit(True))
        parts.append(lost.join(known, key, "left").select(F.lit(kind).alias("kind"), "Year", "Month", "orders", "revenue", "_in_raw"))
    return reduce(DataFrame.unionByName, parts).groupBy("kind", "Year", "Month").agg(
        F.sum("orders").alias("orders"),
        exact_sum("revenue").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("_in_raw").isNull(), F.col("orders"))), F.lit(0)).cast("bigint").alias("dangling_orders"),
    )


def orphan_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_shop(spark, source_dir)
    silver = build_silver(raw, audit_time())
    return orphan_orders(silver.orders, [
        ("customer", "CustomerID", silver.customers, raw.customers), ("product", "ProductID", silver.products, raw.products),
    ])


def bad_registration_dates(customers: DataFrame) -> DataFrame:
    bad = customers.where(F.col("RegistrationDate").isNotNull() & parse_iso_date("RegistrationDate").isNull())
    return bad.groupBy(digit_shape("RegistrationDate").alias("shape")).agg(
        F.count(F.lit(1)).alias("bad_rows"), F.min("RegistrationDate").alias("example")
    )


def registration_date_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return bad_registration_dates(read_table(spark, source_dir, "shop_customers"))


def status_profile(orders: DataFrame) -> DataFrame:
    upper = F.upper(F.col("Status"))
    folded = F.lower(F.btrim(F.col("Status"), F.lit(" \t")))
    return orders.groupBy("Status").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("NetAmount").alias("revenue")
    ).select(
        "Status", "rows", "revenue",
        (upper.isNotNull() & (upper != "CANCELLED")).alias("kept_by_cleaning"),
        F.coalesce(folded.isin("cancelled", "canceled"), F.lit(False)).alias("looks_cancelled"),
    )


def order_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_profile(read_table(spark, source_dir, "shop_orders"))


def _quarantine(spark, source_dir, table, key, rules_for, stored_as) -> DataFrame:
    raw = read_table_with_row_id(spark, source_dir, table)
    _, quarantined = split_clean_and_quarantine(raw, [key], rules_for(raw.schema))
    name = table_overwrite(quarantined, stored_as)
    return spark.read.table(name)


def orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows cleaning removes, stored in their own table and returned."""
    return _quarantine(spark, source_dir, "shop_orders", "OrderID", ec.order_rules, "orders_quarantine")


def customers_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return _quarantine(spark, source_dir, "shop_customers", "CustomerID", ec.customer_rules, "customers_quarantine")


def retail_sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return _quarantine(spark, source_dir, "retail_sales", "SaleID", retail.sale_rules, "retail_sales_quarantine")


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL.


DUPLICATE_KEY_REPORT_SQL = """
WITH d AS (
  SELECT 'shop_orders' AS table_name, OrderID AS k, count(*) AS c FROM shop_orders
    GROUP BY OrderID, CustomerID, ProductID, OrderDate, Quantity, NetAmount, Status, ShippingState, PaymentMethod
  UNION ALL
  SELECT 'shop_customers' AS table_name, CustomerID AS k, count(*) AS c FROM shop_customers
    GROUP BY CustomerID, FirstName, LastName, Email, Gender, Age, City, State, CustomerSegment, RegistrationDate, IsActive
  UNION ALL
  SELECT 'shop_products' AS table_name, ProductID AS k, count(*) AS c FROM shop_products
    GROUP BY ProductID, ProductName, Category, Brand, Status, UnitPrice
  UNION ALL
  SELECT 'retail_sales' AS table_name, SaleID AS k, count(*) AS c FROM retail_sales
    GROUP BY SaleID, SaleDate, Year, Month, ProductName, Category, Region, SalesRep, CustomerSegment, Status, Quantity, NetAmount, Discount_Pct
  UNION ALL
  SELECT 'sales_versions' AS table_name, ChangeID AS k, count(*) AS c FROM sales_versions
    GROUP BY ChangeID, SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt, CommittedAt)
SELECT table_name, CAST(k AS BIGINT) AS key_value, CAST(sum(c) AS BIGINT) AS copies, count(*) AS distinct_versions,
       count(*) > 1 AS conflicting
FROM d GROUP BY table_name, k HAVING sum(c) >= 2
"""

ORPHAN_ORDER_REPORT_SQL = f"""
WITH {SILVER_SQL},
o AS (
  SELECT 'customer' AS kind, OrderDate, NetAmount,
         CustomerID NOT IN (SELECT CustomerID FROM shop_customers WHERE CustomerID IS NOT NULL) AS dangling
  FROM master WHERE NOT has_customer
  UNION ALL
  SELECT 'product', OrderDate, NetAmount,
         ProductID NOT IN (SELECT ProductID FROM shop_products WHERE ProductID IS NOT NULL)
  FROM master WHERE NOT has_product)
SELECT kind, CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
       count(*) AS orders, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS revenue,
       count(CASE WHEN dangling THEN 1 END) AS dangling_orders
FROM o GROUP BY 1, 2, 3
"""

REGISTRATION_DATE_AUDIT_SQL = """
SELECT regexp_replace(RegistrationDate, '[0-9]', '9', 'g') AS shape, count(*) AS bad_rows,
       min(RegistrationDate) AS example
FROM shop_customers
WHERE RegistrationDate IS NOT NULL
  AND NOT (regexp_matches(RegistrationDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           AND try_strptime(RegistrationDate, '%Y-%m-%d') IS NOT NULL)
GROUP BY 1
"""

ORDER_STATUS_PROFILE_SQL = """
SELECT Status, count(*) AS rows, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS revenue,
       coalesce(upper(Status) <> 'CANCELLED', false) AS kept_by_cleaning,
       coalesce(lower(trim(Status, ' 	')) IN ('cancelled', 'canceled'), false) AS looks_cancelled
FROM shop_orders GROUP BY Status
"""

ORDERS_QUARANTINE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY
    CustomerID NULLS LAST, ProductID NULLS LAST, OrderDate NULLS LAST, Quantity NULLS LAST,
    NetAmount NULLS LAST, Status NULLS LAST, ShippingState NULLS LAST, PaymentMethod NULLS LAST) AS rn
  FROM shop_orders)
SELECT OrderID, CustomerID, ProductID, OrderDate, Quantity, NetAmount, Status, ShippingState, PaymentMethod,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN OrderID IS NULL OR CustomerID IS NULL OR ProductID IS NULL OR NetAmount IS NULL
                 OR OrderDate IS NULL THEN 'missing_required'
            ELSE 'cancelled' END AS reason
FROM ranked
WHERE rn > 1 OR OrderID IS NULL OR CustomerID IS NULL OR ProductID IS NULL OR NetAmount IS NULL
   OR OrderDate IS NULL OR Status IS NULL OR upper(Status) = 'CANCELLED'
"""

CUSTOMERS_QUARANTINE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY
    FirstName NULLS LAST, LastName NULLS LAST, Email NULLS LAST, Gender NULLS LAST, Age NULLS LAST,
    City NULLS LAST, State NULLS LAST, CustomerSegment NULLS LAST, RegistrationDate NULLS LAST,
    IsActive NULLS LAST) AS rn
  FROM shop_customers)
SELECT CustomerID, FirstName, LastName, Email, Gender, Age, City, State, CustomerSegment, RegistrationDate, IsActive,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN CustomerID IS NULL OR FirstName IS NULL OR LastName IS NULL THEN 'missing_required'
            WHEN IsActive IS NULL OR upper(trim(IsActive, ' ')) = 'NO' THEN 'inactive'
            ELSE 'age_out_of_range' END AS reason
FROM ranked
WHERE rn > 1 OR CustomerID IS NULL OR FirstName IS NULL OR LastName IS NULL OR IsActive IS NULL
   OR upper(trim(IsActive, ' ')) = 'NO' OR Age IS NULL OR Age NOT BETWEEN 18 AND 80
"""
