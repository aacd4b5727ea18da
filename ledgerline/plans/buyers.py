"""Who buys: revenue classes of customers, active customers per day, and an export without personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..functions.money import MONEY, exact_sum, ratio
from ..operators.running import number_and_sum
from ..session import audit_time
from ..sources.sinks import read_back, table_overwrite
from . import ecommerce as ec
from .analytics import age_band
from .ecommerce_jobs import SILVER_SQL, read_shop

#: Customers ranked before the one in question hold less than this percentage of all revenue.
CLASS_LIMITS = {"A": 80, "B": 95}
LAST_CLASS = "C"
#: Days that a customer counts as active after an order, its own day included.
ACTIVE_DAYS = 30
PROFILE = ["State", "Gender", "CustomerSegment", "age_band"]
#: The least number of buyers who share a profile that is shown.
MIN_BUYERS = 10
HIDDEN = "*"
EXPORT_COLUMNS = ["Year", "Month", "Category", "Brand", "Quantity", "NetAmount", *PROFILE]


def revenue_classes(orders: DataFrame) -> DataFrame:
    """Every customer's rank by revenue, cumulative share and class.

    Classes are decided on exact sums. Customers without positive revenue are not
    ranked and belong to the last class.
    """
    totals = orders.groupBy("CustomerID").agg(exact_sum("NetAmount").alias("revenue"))
    ranked = number_and_sum(
        totals.where("revenue > 0"), [F.desc("revenue"), F.asc("CustomerID")], "revenue", "revenue_rank", "cumulative_revenue"
    )
    everything = F.lit(ranked.agg(F.max("cumulative_revenue")).first()[0]).cast(MONEY)
    before = (F.col("cumulative_revenue") - F.col("revenue")) * 100
    revenue_class = F.lit(LAST_CLASS)
    for name, percent in reversed(CLASS_LIMITS.items()):
        revenue_class = F.when(before < everything * percent, name).otherwise(revenue_class)
    columns = ["CustomerID", "revenue", "revenue_rank", "cumulative_revenue", "cumulative_share", "revenue_class"]
    classes = ranked.withColumns({"cumulative_share": ratio("cumulative_revenue", everything), "revenue_class": revenue_class})
    others = totals.where("revenue <= 0").withColumn("revenue_class", F.lit(LAST_CLASS))
    return classes.select(columns).unionByName(others, allowMissingColumns=True)


def trailing_active(orders: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Distinct customers per order date, and over the ``days`` that end with it.

    A customer's order keeps them active until the next one or for ``days``. So
    each order date adds one active customer and its end takes one away, and a running
    sum over calendar days gives exact counts without collecting any set of customers.
    """
    dates = orders.select("CustomerID", "OrderDate").distinct()
    following = F.lead("OrderDate").over(Window.partitionBy("CustomerID").orderBy("OrderDate"))
    ended = dates.select("OrderDate", F.least(following, F.date_add("OrderDate", days)).alias("ends"))
    steps = ended.select(
        F.inline(
            F.array(
                F.struct(F.col("OrderDate"), F.lit(1).alias("customers"), F.lit(1).alias("step")),
                F.struct(F.col("ends").alias("OrderDate"), F.lit(0).alias("customers"), F.lit(-1).alias("step")),
            )
        )
    )
    per_day = steps.groupBy("OrderDate").agg(F.sum("customers").alias("customers"), F.sum("step").alias("step"))
    # One row per calendar day.
    active = F.sum("step").over(Window.orderBy("OrderDate").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.withColumn("active_customers", active).where("customers > 0").select("OrderDate", "customers", "active_customers")


def shown_profiles(buyers: DataFrame, least: int = MIN_BUYERS) -> DataFrame:
    """How each profile of ``buyers`` is shown, as columns ``shown_<name>``, so that it fits ``least`` buyers.

    A rarer profile loses its state. If the buyers who lose it and agree in the
    rest are still fewer, the rest is hidden too.
    """
    profiles = buyers.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("n"))
    rare = F.col("n") < least
    # One row per profile.
    alike = F.sum(F.when(rare, F.col("n"))).over(Window.partitionBy(*PROFILE[1:]))
    found = profiles.withColumns({"rare": rare, "alone": rare & (alike < least)})
    shown = [F.when(F.col("rare" if name == "State" else "alone"), HIDDEN).otherwise(F.col(name)).alias(f"shown_{name}") for name in PROFILE]
    return found.select(*PROFILE, *shown)


def anonymised_sales(orders: DataFrame, customers: DataFrame, products: DataFrame, least: int = MIN_BUYERS) -> DataFrame:
    """One row per clean order with its product's category and its buyer's profile, as far as ``least`` buyers share it."""
    known = customers.select("CustomerID", *PROFILE[:3], age_band().alias("age_band"))
    buyers = orders.select("CustomerID").distinct().join(known, "CustomerID", "left")
    shown = shown_profiles(buyers, least)
    same = [buyers[name].eqNullSafe(shown[name]) for name in PROFILE]
    profiles = buyers.join(shown, same).select("CustomerID", *(F.col(f"shown_{name}").alias(name) for name in PROFILE))
    # Rebalanced like the customers of the master table, so that a very large account can be split.
    rows = orders.join(profiles.hint("rebalance"), "CustomerID").join(products.select("ProductID", "Category", "Brand"), "ProductID", "left")
    return rows.withColumns({"Year": year_of("OrderDate"), "Month": month_of("OrderDate")}).select(EXPORT_COLUMNS)


def _clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return ec.clean_orders(read_shop(spark, source_dir).orders, audit_time())


def customer_revenue_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_classes(_clean_orders(spark, source_dir))


def trailing_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return trailing_active(_clean_orders(spark, source_dir))


def anonymised_sales_export(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Write the sales for outside analysts as table ``anonymised_sales``, replacing any earlier version."""
    shop, at = read_shop(spark, source_dir), audit_time()
    sales = anonymised_sales(ec.clean_orders(shop.orders, at), ec.clean_customers(shop.customers, at), ec.clean_products(shop.products, at))
    return read_back(spark, table_overwrite(sales, "anonymised_sales", namespace), EXPORT_COLUMNS)


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL.

CUSTOMER_REVENUE_CLASSES_SQL = f"""
WITH {SILVER_SQL},
totals AS (SELECT CustomerID, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS revenue FROM clean_orders GROUP BY CustomerID),
ranked AS (
  SELECT *, row_number() OVER best AS revenue_rank, CAST(sum(revenue) OVER best AS DECIMAL(38,2)) AS cumulative, sum(revenue) OVER () AS everything
  FROM totals WHERE revenue > 0 WINDOW best AS (ORDER BY revenue DESC, CustomerID ROWS UNBOUNDED PRECEDING))
SELECT CustomerID, revenue, revenue_rank, cumulative, CAST(cumulative AS DOUBLE) / CAST(everything AS DOUBLE),
  CASE WHEN 100 * (cumulative - revenue) < 80 * everything THEN 'A' WHEN 100 * (cumulative - revenue) < 95 * everything THEN 'B' ELSE 'C' END
FROM ranked
UNION ALL SELECT CustomerID, revenue, NULL, NULL, NULL, 'C' FROM totals WHERE revenue <= 0
"""

TRAILING_ACTIVE_CUSTOMERS_SQL = f"""
WITH {SILVER_SQL},
pairs AS (SELECT DISTINCT CustomerID, CAST(OrderDate AS DATE) AS OrderDate FROM clean_orders),
days AS (SELECT OrderDate, count(*) AS customers FROM pairs GROUP BY OrderDate)
SELECT d.OrderDate, d.customers, count(DISTINCT p.CustomerID)
FROM days d JOIN pairs p ON p.OrderDate BETWEEN d.OrderDate - 29 AND d.OrderDate
GROUP BY d.OrderDate, d.customers
"""

ANONYMISED_SALES_EXPORT_SQL = f"""
WITH {SILVER_SQL},
sales AS (
  SELECT *, CASE WHEN Age <= 24 THEN '18-24' WHEN Age <= 34 THEN '25-34' WHEN Age <= 44 THEN '35-44'
                 WHEN Age <= 54 THEN '45-54' WHEN Age <= 64 THEN '55-64' WHEN Age <= 80 THEN '65-80' END AS age_band
  FROM master),
buyers AS (SELECT DISTINCT CustomerID, State, Gender, CustomerSegment, age_band FROM sales),
first_step AS (SELECT *, count(*) OVER (PARTITION BY State, Gender, CustomerSegment, age_band) < 10 AS rare FROM buyers),
second_step AS (SELECT *, rare AND count(*) OVER (PARTITION BY rare, Gender, CustomerSegment, age_band) < 10 AS alone FROM first_step)
SELECT year(s.OrderDate), month(s.OrderDate), s.Category, s.Brand, s.Quantity, s.NetAmount, CASE WHEN rare THEN '*' ELSE b.State END,
  CASE WHEN alone THEN '*' ELSE b.Gender END, CASE WHEN alone THEN '*' ELSE b.CustomerSegment END, CASE WHEN alone THEN '*' ELSE b.age_band END
FROM sales s JOIN second_step b USING (CustomerID)
"""
