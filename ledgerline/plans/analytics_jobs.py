"""Analytics jobs over a source folder holding the three e-commerce inputs.

Each function takes ``(spark, source_dir)``, builds the master table plan
from the raw inputs and returns one analysis over all of it. ``*_SQL``
constants state the exact results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import audit_time, ensure_checkpoint_dir
from . import analytics as an
from . import ecommerce as ec
from .ecommerce_jobs import SILVER_SQL, master_frame, read_shop


def _master(spark: SparkSession, source_dir: str) -> DataFrame:
    return master_frame(spark, source_dir)


def _clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return ec.clean_orders(read_shop(spark, source_dir).orders, audit_time())


def _customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = ec.clean_customers(read_shop(spark, source_dir).customers, audit_time())
    return an.customer_totals(_clean_orders(spark, source_dir), customers)


def customer_lifetime_value(spark, source_dir):
    return an.customer_lifetime_value(_customer_totals(spark, source_dir))


def monthly_revenue_by_category(spark, source_dir):
    return an.monthly_revenue_by_category(_master(spark, source_dir))


def monthly_revenue_growth(spark, source_dir):
    return an.monthly_revenue_growth(ec.monthly_revenue(_master(spark, source_dir)))


def top_products_per_category(spark, source_dir):
    return an.top_products_per_category(ec.product_performance(_master(spark, source_dir)))


def segment_revenue_by_state(spark, source_dir):
    return an.segment_revenue_by_state(_customer_totals(spark, source_dir))


def brand_performance(spark, source_dir):
    return an.brand_performance(_master(spark, source_dir))


def new_vs_returning_monthly(spark, source_dir):
    return an.new_vs_returning_monthly(_master(spark, source_dir))


def cohort_retention(spark, source_dir):
    return an.cohort_retention(_master(spark, source_dir))


def repeat_purchase_rate(spark, source_dir):
    return an.repeat_purchase_rate(_customer_totals(spark, source_dir))


def age_band_revenue(spark, source_dir):
    return an.age_band_revenue(_customer_totals(spark, source_dir))


def customer_registration_lag(spark, source_dir):
    return an.customer_registration_lag(_customer_totals(spark, source_dir))


def category_co_purchase(spark, source_dir):
    return an.category_co_purchase(_master(spark, source_dir))


def category_return_rate(spark, source_dir):
    return an.category_return_rate(_master(spark, source_dir))


def payment_method_revenue(spark, source_dir):
    return an.payment_method_revenue(_clean_orders(spark, source_dir))


def state_revenue_rollup(spark, source_dir):
    return an.state_revenue_rollup(_master(spark, source_dir))


def state_revenue_trend(spark, source_dir):
    return an.state_revenue_trend(ec.regional_sales(_master(spark, source_dir)))


def approx_customers_by_state_month(spark, source_dir):
    return an.approx_customers_by_state_month(_master(spark, source_dir))


def approx_order_value_quantiles(spark, source_dir):
    return an.approx_order_value_quantiles(_master(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least 1% of clean orders.

    Orders are counted per product in one pass; the total is the sum of those counts.
    """
    ensure_checkpoint_dir(spark)
    return an.heavy_products(an.orders_per_product(_clean_orders(spark, source_dir)).checkpoint())


def rfm_customer_scores(spark, source_dir):
    return an.rfm_scores(_clean_orders(spark, source_dir))


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL.


def _mean_sql(s: str, n: str) -> str:
    return (
        f"CAST(CAST(sign({s}) * ((2 * abs(CAST({s} * 100 AS HUGEINT)) + {n}) // (2 * {n})) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"
    )


def _ratio_sql(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END"


_YM = "CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month"
_SUM = "CAST(sum(NetAmount) AS DECIMAL(38,2))"

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {SILVER_SQL},
g AS (SELECT CustomerID, count(*) AS orders, {_SUM} AS revenue, min(OrderDate) AS f, max(OrderDate) AS l,
             bool_or(has_customer) AS hp FROM master GROUP BY CustomerID)
SELECT CustomerID, orders, revenue, {_mean_sql('revenue', 'orders')} AS avg_order_value,
       f AS first_order_date, l AS last_order_date, hp AS has_profile FROM g
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
WITH {SILVER_SQL},
g AS (SELECT {_YM}, Category, count(*) AS orders, {_SUM} AS revenue FROM master GROUP BY 1, 2, 3)
SELECT Year, Month, Category, orders, revenue,
       {_ratio_sql('revenue', 'sum(revenue) OVER (PARTITION BY Year, Month)')} AS share
FROM g
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH {SILVER_SQL},
g AS (SELECT {_YM}, {_SUM} AS TotalRevenue FROM master GROUP BY 1, 2),
i AS (SELECT *, Year * 12 + Month - 1 AS idx FROM g)
SELECT a.Year, a.Month, a.TotalRevenue, m.TotalRevenue AS prev_month_revenue, y.TotalRevenue AS prev_year_revenue,
       CASE WHEN m.TotalRevenue <> 0 THEN CAST(a.TotalRevenue AS DOUBLE) / CAST(m.TotalRevenue AS DOUBLE) - 1 END
         AS mom_growth,
       CASE WHEN y.TotalRevenue <> 0 THEN CAST(a.TotalRevenue AS DOUBLE) / CAST(y.TotalRevenue AS DOUBLE) - 1 END
         AS yoy_growth
FROM i a LEFT JOIN i m ON m.idx = a.idx - 1 LEFT JOIN i y ON y.idx = a.idx - 12
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {SILVER_SQL},
g AS (SELECT ProductName, Category, count(OrderID) AS TotalOrders, {_SUM} AS TotalRevenue
      FROM master GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY Category ORDER BY TotalRevenue DESC) AS INTEGER) AS rk
      FROM g WHERE ProductName IS NOT NULL AND ProductName <> 'Unknown')
SELECT Category, ProductName, TotalRevenue, TotalOrders, rk AS CategoryRevenueRank FROM r WHERE rk <= 3
"""

SEGMENT_REVENUE_BY_STATE_SQL = f"""
WITH {SILVER_SQL}
SELECT State, CustomerSegment, count(DISTINCT CustomerID) AS customers, count(*) AS orders, {_SUM} AS revenue
FROM master WHERE has_customer GROUP BY State, CustomerSegment
"""

BRAND_PERFORMANCE_SQL = f"""
WITH {SILVER_SQL},
g AS (SELECT Brand, count(*) AS orders, count(DISTINCT ProductID) AS products, {_SUM} AS revenue
      FROM master WHERE has_product GROUP BY Brand)
SELECT Brand, orders, products, revenue,
       CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM g
"""

_CUSTOMER_MONTHS_SQL = f"""
cm AS (SELECT CustomerID, {_YM}, {_SUM} AS revenue FROM master GROUP BY 1, 2, 3),
cf AS (SELECT *, Year * 12 + Month - 1 AS m, min(Year * 12 + Month - 1) OVER (PARTITION BY CustomerID) AS f FROM cm)
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH {SILVER_SQL}, {_CUSTOMER_MONTHS_SQL}
SELECT Year, Month, count(CASE WHEN m = f THEN 1 END) AS new_customers,
       count(CASE WHEN m > f THEN 1 END) AS returning_customers,
       CAST(coalesce(sum(CASE WHEN m = f THEN revenue END), 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(sum(CASE WHEN m > f THEN revenue END), 0) AS DECIMAL(38,2)) AS returning_revenue
FROM cf GROUP BY Year, Month
"""

COHORT_RETENTION_SQL = f"""
WITH {SILVER_SQL}, {_CUSTOMER_MONTHS_SQL},
a AS (SELECT f, CAST(m - f AS INTEGER) AS months_since, count(*) AS active_customers FROM cf GROUP BY 1, 2),
s AS (SELECT f, active_customers AS cohort_size FROM a WHERE months_since = 0)
SELECT CAST(a.f // 12 AS INTEGER) AS cohort_year, CAST(a.f % 12 + 1 AS INTEGER) AS cohort_month, a.months_since,
       a.active_customers, s.cohort_size, {_ratio_sql('a.active_customers', 's.cohort_size')} AS retention
FROM a JOIN s ON a.f = s.f
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {SILVER_SQL},
pc AS (SELECT CustomerSegment, CustomerID, count(DISTINCT OrderID) AS n FROM master WHERE has_customer
       GROUP BY 1, 2),
g AS (SELECT CustomerSegment, count(*) AS customers, count(CASE WHEN n >= 2 THEN 1 END) AS repeat_customers
      FROM pc GROUP BY 1)
SELECT CustomerSegment, customers, repeat_customers, {_ratio_sql('repeat_customers', 'customers')} AS repeat_rate
FROM g
"""

AGE_BAND_REVENUE_SQL = f"""
WITH {SILVER_SQL},
b AS (SELECT *, CASE WHEN Age BETWEEN 18 AND 24 THEN '18-24' WHEN Age BETWEEN 25 AND 34 THEN '25-34'
                     WHEN Age BETWEEN 35 AND 44 THEN '35-44' WHEN Age BETWEEN 45 AND 54 THEN '45-54'
                     WHEN Age BETWEEN 55 AND 64 THEN '55-64' WHEN Age BETWEEN 65 AND 80 THEN '65-80' END AS age_band
      FROM master WHERE has_customer),
g AS (SELECT age_band, count(DISTINCT CustomerID) AS customers, count(*) AS orders, {_SUM} AS revenue
      FROM b GROUP BY 1)
SELECT age_band, customers, orders, revenue, {_mean_sql('revenue', 'orders')} AS avg_order_value FROM g
"""

CUSTOMER_REGISTRATION_LAG_SQL = f"""
WITH {SILVER_SQL}
SELECT CustomerID, max(RegistrationDate) AS RegistrationDate, min(OrderDate) AS first_order_date,
       CAST(datediff('day', max(RegistrationDate), min(OrderDate)) AS INTEGER) AS lag_days, count(*) AS orders
FROM master WHERE has_customer AND RegistrationDate IS NOT NULL GROUP BY CustomerID
"""

CATEGORY_CO_PURCHASE_SQL = f"""
WITH {SILVER_SQL},
h AS (SELECT DISTINCT CustomerID, Category FROM master WHERE has_product),
n AS (SELECT Category, count(*) AS c FROM h GROUP BY 1),
p AS (SELECT a.Category AS category_a, b.Category AS category_b, count(*) AS both
      FROM h a JOIN h b ON a.CustomerID IS NOT DISTINCT FROM b.CustomerID AND a.Category < b.Category
      GROUP BY 1, 2)
SELECT p.category_a, p.category_b, p.both, na.c AS customers_a, nb.c AS customers_b,
       {_ratio_sql('p.both', 'na.c')} AS confidence_a_to_b
FROM p JOIN n na ON na.Category = p.category_a JOIN n nb ON nb.Category = p.category_b
"""

PAYMENT_METHOD_REVENUE_SQL = f"""
WITH {SILVER_SQL},
g AS (SELECT PaymentMethod, CAST(year(OrderDate) AS INTEGER) AS Year, count(*) AS orders, {_SUM} AS revenue
      FROM clean_orders GROUP BY 1, 2)
SELECT PaymentMethod, Year, orders, revenue, {_mean_sql('revenue', 'orders')} AS avg_order_value FROM g
"""

STATE_REVENUE_ROLLUP_SQL = f"""
WITH {SILVER_SQL},
r AS (SELECT ShippingState, {_YM}, CustomerID, NetAmount FROM master
      WHERE ShippingState IS NOT NULL AND ShippingState <> 'Unknown')
SELECT 'month' AS level, ShippingState, Year, Month, count(*) AS orders, count(DISTINCT CustomerID) AS customers,
       {_SUM} AS revenue FROM r GROUP BY 2, 3, 4
UNION ALL
SELECT 'year', ShippingState, Year, CAST(NULL AS INTEGER), count(*), count(DISTINCT CustomerID), {_SUM}
FROM r GROUP BY 2, 3
UNION ALL
SELECT 'state', ShippingState, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), count(*), count(DISTINCT CustomerID),
       {_SUM} FROM r GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), count(DISTINCT CustomerID), {_SUM} FROM r
"""

RFM_CUSTOMER_SCORES_SQL = f"""
WITH {SILVER_SQL},
per AS (SELECT CustomerID, CAST(datediff('day', max(OrderDate), DATE '2025-01-01') AS INTEGER) AS recency_days,
               count(DISTINCT OrderID) AS frequency, {_SUM} AS monetary FROM clean_orders GROUP BY CustomerID),
b AS (SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS rb, rank() OVER (ORDER BY frequency) - 1 AS fb,
             rank() OVER (ORDER BY monetary) - 1 AS mb, count(*) OVER () AS n FROM per),
s AS (SELECT CustomerID, recency_days, frequency, monetary,
             CAST(1 + floor(5 * rb / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * fb / n) AS INTEGER) AS f_score,
             CAST(1 + floor(5 * mb / n) AS INTEGER) AS m_score FROM b)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s
"""

STATE_REVENUE_TREND_SQL = f"""
WITH {SILVER_SQL},
g AS (SELECT ShippingState, {_YM}, {_SUM} AS rev FROM master
      WHERE ShippingState IS NOT NULL AND ShippingState <> 'Unknown' GROUP BY 1, 2, 3),
p AS (SELECT ShippingState, CAST(12 * (Year - 2021) + Month - 1 AS DOUBLE) AS t, CAST(rev AS DOUBLE) AS y
      FROM g WHERE Year BETWEEN 2021 AND 2024)
SELECT ShippingState, count(*) AS points,
       CASE WHEN count(DISTINCT t) >= 2 THEN regr_slope(y, t) END AS slope,
       CASE WHEN count(DISTINCT t) >= 2 THEN regr_intercept(y, t) END AS intercept
FROM p GROUP BY ShippingState
"""

CATEGORY_RETURN_RATE_SQL = f"""
WITH {SILVER_SQL},
g AS (SELECT Category, count(*) AS orders, count(CASE WHEN Status = 'RETURNED' THEN 1 END) AS returned_orders,
             CAST(coalesce(sum(CASE WHEN Status = 'RETURNED' THEN NetAmount END), 0) AS DECIMAL(38,2))
               AS returned_revenue
      FROM master WHERE has_product GROUP BY Category)
SELECT Category, orders, returned_orders, returned_revenue,
       {_ratio_sql('returned_orders', 'orders')} AS return_rate
FROM g
"""
