"""E-commerce jobs over a source folder holding ``shop_orders``,
``shop_customers`` and ``shop_products``.

Each ``*_table`` function takes ``(spark, source_dir)``, runs one step of the
job over the whole input and returns its result. Steps that the job stores
write their table (replacing any earlier version) and return it read back.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the raw tables; the tests compare both.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import audit_time, run_together
from ..sources.sinks import partitioned_overwrite, read_back, store_layer_counts, table_overwrite, table_row_counts
from ..sources.tables import read_declared_table, read_table
from . import ecommerce as ec

MASTER_TABLE = "salesdata"
MONTHLY_TABLE = "monthlyrevenue_salesdata"
SEGMENT_TABLE = "customersegmentation_salesdata"
PRODUCT_TABLE = "product_performance_salesdata"
REGION_TABLE = "region_sales_salesdata"
LAYERS_TABLE = "layer_counts_salesdata"

MONTHLY_COLUMNS = ["Year", "Month", "TotalRevenue", "TotalOrders", "AvgOrderValue"]
SEGMENT_COLUMNS = ["CustomerSegment", "TotalCustomers", "TotalOrders", "TotalRevenue", "AvgOrderValue", "RevenueRank"]
PRODUCT_COLUMNS = [
    "ProductName", "Category", "TotalCustomers", "TotalOrders", "TotalRevenue", "AvgOrderValue", "CategoryRevenueRank",
]
REGION_COLUMNS = [
    "ShippingState", "Year", "Month", "TotalCustomers", "TotalOrders", "TotalRevenue", "AvgOrderValue",
    "revenuebyState",
]


@dataclass
class ShopInputs:
    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def read_shop(spark: SparkSession, source_dir: str) -> ShopInputs:
    return ShopInputs(
        read_declared_table(spark, source_dir, "shop_orders"),
        read_declared_table(spark, source_dir, "shop_customers"),
        read_declared_table(spark, source_dir, "shop_products"),
    )


@dataclass
class Silver:
    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    master: DataFrame


def build_silver(raw: ShopInputs, at: datetime) -> Silver:
    """Clean the three inputs and join the master, with one audit time."""
    orders = ec.clean_orders(raw.orders, at)
    customers = ec.clean_customers(raw.customers, at)
    products = ec.clean_products(raw.products, at)
    master = ec.sales_master(orders, customers, products)
    return Silver(orders, customers, products, master)


def master_frame(spark: SparkSession, source_dir: str, at: datetime | None = None) -> DataFrame:
    """The master table as a plan (not written)."""
    return build_silver(read_shop(spark, source_dir), at or audit_time()).master


def clean_orders_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return ec.clean_orders(read_table(spark, source_dir, "shop_orders"), audit_time())


def clean_customers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return ec.clean_customers(read_table(spark, source_dir, "shop_customers"), audit_time())


def clean_products_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return ec.clean_products(read_table(spark, source_dir, "shop_products"), audit_time())


def sales_master_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Write the master table ``salesdata`` and return it read back."""
    name = table_overwrite(master_frame(spark, source_dir), MASTER_TABLE, namespace)
    return read_back(spark, name, ec.MASTER_COLUMNS)


def _write_report(df: DataFrame, table: str, columns: list[str], namespace: str | None, order: list) -> DataFrame:
    name = table_overwrite(df, table, namespace)
    return read_back(df.sparkSession, name, columns).orderBy(*order)


def monthly_revenue_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    report = ec.monthly_revenue(master_frame(spark, source_dir))
    return _write_report(report, MONTHLY_TABLE, MONTHLY_COLUMNS, namespace, ["Year", "Month"])


def segment_ranking_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    raw, at = read_shop(spark, source_dir), audit_time()
    report = ec.segment_ranking_by_customer(ec.clean_orders(raw.orders, at), ec.clean_customers(raw.customers, at))
    return _write_report(report, SEGMENT_TABLE, SEGMENT_COLUMNS, namespace, ["RevenueRank", "CustomerSegment"])


def product_performance_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    report = ec.product_performance(master_frame(spark, source_dir))
    order = [F.col("TotalRevenue").desc(), "ProductName", "Category"]
    return _write_report(report, PRODUCT_TABLE, PRODUCT_COLUMNS, namespace, order)


def write_regional(report: DataFrame, namespace: str | None, fmt: str = "parquet") -> str:
    """Store the regional report laid out by ShippingState, replacing it whole."""
    return partitioned_overwrite(report, REGION_TABLE, ["ShippingState"], namespace, fmt)


def regional_sales_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    report = ec.regional_sales(master_frame(spark, source_dir))
    name = write_regional(report, namespace)
    return read_back(spark, name, REGION_COLUMNS).orderBy("Year", "Month", "ShippingState")


def layer_counts(raw: ShopInputs, silver: Silver) -> DataFrame:
    """Row counts of the raw, clean and master layers, as a seven-row table."""
    parts = [
        ("raw_orders", raw.orders),
        ("raw_customers", raw.customers),
        ("raw_products", raw.products),
        ("clean_orders", silver.orders),
        ("clean_customers", silver.customers),
        ("clean_products", silver.products),
        ("master", silver.master),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("layer"), "row_count") for n, df in parts]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def ecommerce_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_shop(spark, source_dir)
    return layer_counts(raw, build_silver(raw, audit_time()))


def _observed_rows(observation: Observation, rows: DataFrame) -> int:
    """The row count that a finished write observed.

    Spark leaves steps out of a plan when an input turns out to be empty, and
    then has no metrics of them; such a layer is counted by itself.
    """
    try:
        return int(observation.get.get("rows", 0))
    except Py4JJavaError:
        return rows.count()


@dataclass
class PipelineRun:
    """What one pipeline run wrote: table row counts and layer row counts."""

    tables: DataFrame
    layers: dict[str, int]


def run_ecommerce_pipeline(
    spark: SparkSession, raw: ShopInputs, namespace: str | None = None, at: datetime | None = None, fmt: str = "parquet"
) -> PipelineRun:
    """Clean, join and write the master, then build the four reports from it.

    The master is written once and the reports read it back, so the cleaning
    and joins run once per run. Layer row counts are gathered as metrics of
    the master write itself, with no extra pass over the inputs, and stored as
    table ``layer_counts_salesdata``. Every table is replaced, never appended, and stored in the format ``fmt``.
    """
    at = at or audit_time()
    observations = {n: Observation(n) for n in
                    ["raw_orders", "raw_customers", "raw_products", "clean_orders", "clean_customers",
                     "clean_products", "master"]}

    def counted(df: DataFrame, layer: str) -> DataFrame:
        return df.observe(observations[layer], F.count(F.lit(1)).alias("rows"))

    observed = ShopInputs(
        counted(raw.orders, "raw_orders"), counted(raw.customers, "raw_customers"), counted(raw.products, "raw_products")
    )
    orders = counted(ec.clean_orders(observed.orders, at), "clean_orders")
    customers = counted(ec.clean_customers(observed.customers, at), "clean_customers")
    products = counted(ec.clean_products(observed.products, at), "clean_products")
    master = counted(ec.sales_master(orders, customers, products), "master")

    master_name = table_overwrite(master, MASTER_TABLE, namespace, fmt)
    plain = build_silver(raw, at)
    frames = [raw.orders, raw.customers, raw.products, plain.orders, plain.customers, plain.products, plain.master]
    layers = {n: _observed_rows(o, df) for (n, o), df in zip(observations.items(), frames)}

    stored = spark.read.table(master_name)
    # The four reports only read the stored master and are independent, so
    # their jobs are submitted together and share the cluster.
    writes = [
        lambda: table_overwrite(ec.monthly_revenue(stored), MONTHLY_TABLE, namespace, fmt),
        lambda: table_overwrite(ec.segment_ranking(stored), SEGMENT_TABLE, namespace, fmt),
        lambda: table_overwrite(ec.product_performance(stored), PRODUCT_TABLE, namespace, fmt),
        lambda: write_regional(ec.regional_sales(stored), namespace, fmt),
    ]
    written = [master_name, *run_together(writes)]
    store_layer_counts(spark, layers, LAYERS_TABLE, namespace, fmt)
    return PipelineRun(table_row_counts(spark, written), layers)


def ecommerce_medallion_run(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Run the whole e-commerce job once; return the written tables' row counts."""
    return run_ecommerce_pipeline(spark, read_shop(spark, source_dir), namespace).tables


# ---------------------------------------------------------------------------
# The e-commerce results stated as DuckDB SQL.


def _title_sql(expr: str) -> str:
    return (
        f"trim(array_to_string(list_transform(string_split({expr}, ' '), "
        f"lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ')"
    )


def _mean_sql(s: str, n: str) -> str:
    return (
        f"CAST(CAST(sign({s}) * ((2 * abs(CAST({s} * 100 AS HUGEINT)) + {n}) // (2 * {n})) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"
    )


_SILVER_SQL = f"""
orders_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY
    CustomerID NULLS LAST, ProductID NULLS LAST, OrderDate NULLS LAST, Quantity NULLS LAST,
    NetAmount NULLS LAST, Status NULLS LAST, ShippingState NULLS LAST, PaymentMethod NULLS LAST) AS rn
  FROM shop_orders),
clean_orders AS (
  SELECT OrderID, CustomerID, ProductID, OrderDate, Quantity, NetAmount, upper(Status) AS Status,
         ShippingState, PaymentMethod
  FROM orders_ranked
  WHERE rn = 1 AND OrderID IS NOT NULL AND CustomerID IS NOT NULL AND ProductID IS NOT NULL
    AND NetAmount IS NOT NULL AND OrderDate IS NOT NULL AND upper(Status) <> 'CANCELLED'),
customers_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY
    FirstName NULLS LAST, LastName NULLS LAST, Email NULLS LAST, Gender NULLS LAST, Age NULLS LAST,
    City NULLS LAST, State NULLS LAST, CustomerSegment NULLS LAST, RegistrationDate NULLS LAST,
    IsActive NULLS LAST) AS rn
  FROM shop_customers),
clean_customers AS (
  SELECT CustomerID, {_title_sql('FirstName')} AS FirstName, {_title_sql('LastName')} AS LastName,
         trim(Email, ' ') AS Email, {_title_sql('Gender')} AS Gender, Age,
         {_title_sql("coalesce(City, 'Unknown')")} AS City, {_title_sql('State')} AS State,
         {_title_sql("coalesce(CustomerSegment, 'Unknown')")} AS CustomerSegment,
         CASE WHEN regexp_matches(RegistrationDate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN CAST(try_strptime(RegistrationDate, '%Y-%m-%d') AS DATE) END AS RegistrationDate,
         upper(trim(IsActive, ' ')) AS IsActive
  FROM customers_ranked
  WHERE rn = 1 AND CustomerID IS NOT NULL AND FirstName IS NOT NULL AND LastName IS NOT NULL
    AND upper(trim(IsActive, ' ')) <> 'NO' AND Age BETWEEN 18 AND 80),
products_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY
    ProductName NULLS LAST, Category NULLS LAST, Brand NULLS LAST, Status NULLS LAST,
    UnitPrice NULLS LAST) AS rn
  FROM shop_products),
clean_products AS (
  SELECT ProductID, ProductName, {_title_sql('Category')} AS Category, {_title_sql('Brand')} AS Brand,
         upper(trim(Status, ' ')) AS ProductStatus, UnitPrice
  FROM products_ranked
  WHERE rn = 1 AND ProductID IS NOT NULL AND ProductName IS NOT NULL AND Category IS NOT NULL
    AND upper(trim(Status, ' ')) <> 'INACTIVE'),
master AS (
  SELECT o.ProductID, o.CustomerID, o.OrderID, o.OrderDate, o.Quantity, o.NetAmount, o.Status,
         o.ShippingState, o.PaymentMethod, c.FirstName, c.LastName, c.Email, c.Gender, c.Age, c.City,
         c.State, c.CustomerSegment, c.RegistrationDate, c.IsActive, p.ProductName, p.Category, p.Brand,
         p.ProductStatus, p.UnitPrice, c.CustomerID IS NOT NULL AS has_customer,
         p.ProductID IS NOT NULL AS has_product
  FROM clean_orders o
  LEFT JOIN clean_customers c ON o.CustomerID = c.CustomerID
  LEFT JOIN clean_products p ON o.ProductID = p.ProductID)
"""

MONTHLY_REVENUE_SQL = f"""
WITH {_SILVER_SQL},
g AS (
  SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
         CAST(sum(NetAmount) AS DECIMAL(38,2)) AS s, count(OrderID) AS TotalOrders, count(*) AS n
  FROM master GROUP BY 1, 2)
SELECT Year, Month, s AS TotalRevenue, TotalOrders, {_mean_sql('s', 'n')} AS AvgOrderValue
FROM g ORDER BY Year, Month
"""

SEGMENT_RANKING_SQL = f"""
WITH {_SILVER_SQL},
g AS (
  SELECT CustomerSegment, count(DISTINCT CustomerID) AS TotalCustomers, count(OrderID) AS TotalOrders,
         CAST(sum(NetAmount) AS DECIMAL(38,2)) AS s, count(*) AS n
  FROM master GROUP BY 1)
SELECT CustomerSegment, TotalCustomers, TotalOrders, s AS TotalRevenue, {_mean_sql('s', 'n')} AS AvgOrderValue,
       CAST(dense_rank() OVER (ORDER BY s DESC) AS INTEGER) AS RevenueRank
FROM g WHERE CustomerSegment IS NOT NULL AND CustomerSegment <> 'Unknown'
ORDER BY RevenueRank, CustomerSegment
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {_SILVER_SQL},
g AS (
  SELECT ProductName, Category, count(DISTINCT CustomerID) AS TotalCustomers, count(OrderID) AS TotalOrders,
         CAST(sum(NetAmount) AS DECIMAL(38,2)) AS s, count(*) AS n
  FROM master GROUP BY 1, 2)
SELECT ProductName, Category, TotalCustomers, TotalOrders, s AS TotalRevenue,
       {_mean_sql('s', 'n')} AS AvgOrderValue,
       CAST(dense_rank() OVER (PARTITION BY Category ORDER BY s DESC) AS INTEGER) AS CategoryRevenueRank
FROM g WHERE ProductName IS NOT NULL AND ProductName <> 'Unknown'
ORDER BY TotalRevenue DESC, ProductName, Category
"""

REGIONAL_SALES_SQL = f"""
WITH {_SILVER_SQL},
g AS (
  SELECT ShippingState, CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
         count(DISTINCT CustomerID) AS TotalCustomers, count(OrderID) AS TotalOrders,
         CAST(sum(NetAmount) AS DECIMAL(38,2)) AS s, count(*) AS n
  FROM master WHERE ShippingState IS NOT NULL AND ShippingState <> 'Unknown' GROUP BY 1, 2, 3)
SELECT ShippingState, Year, Month, TotalCustomers, TotalOrders, s AS TotalRevenue,
       {_mean_sql('s', 'n')} AS AvgOrderValue,
       CAST(sum(s) OVER (PARTITION BY ShippingState ORDER BY Year, Month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS revenuebyState
FROM g ORDER BY Year, Month, ShippingState
"""

ECOMMERCE_LAYER_COUNTS_SQL = f"""
WITH {_SILVER_SQL}
SELECT 'raw_orders' AS layer, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'raw_customers', count(*) FROM shop_customers
UNION ALL SELECT 'raw_products', count(*) FROM shop_products
UNION ALL SELECT 'clean_orders', count(*) FROM clean_orders
UNION ALL SELECT 'clean_customers', count(*) FROM clean_customers
UNION ALL SELECT 'clean_products', count(*) FROM clean_products
UNION ALL SELECT 'master', count(*) FROM master
"""

ECOMMERCE_MEDALLION_RUN_SQL = f"""
WITH {_SILVER_SQL}
SELECT 'salesdata' AS table_name, count(*) AS row_count FROM master
UNION ALL SELECT 'monthlyrevenue_salesdata', count(*) FROM
  (SELECT DISTINCT year(OrderDate), month(OrderDate) FROM master)
UNION ALL SELECT 'customersegmentation_salesdata', count(*) FROM
  (SELECT DISTINCT CustomerSegment FROM master WHERE CustomerSegment IS NOT NULL AND CustomerSegment <> 'Unknown')
UNION ALL SELECT 'product_performance_salesdata', count(*) FROM
  (SELECT DISTINCT ProductName, Category FROM master WHERE ProductName IS NOT NULL AND ProductName <> 'Unknown')
UNION ALL SELECT 'region_sales_salesdata', count(*) FROM
  (SELECT DISTINCT ShippingState, year(OrderDate), month(OrderDate) FROM master
   WHERE ShippingState IS NOT NULL AND ShippingState <> 'Unknown')
"""

# The silver CTEs, for SQL of reports built over the master table.
SILVER_SQL = _SILVER_SQL
