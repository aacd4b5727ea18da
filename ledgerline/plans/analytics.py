"""Customer, product and geography analytics over the sales master table.

All of them read the master table of the e-commerce job (every clean order
with its clean customer's and product's attributes). Per-customer work is
first reduced to one row per customer and month, so the guest-checkout
account or any other heavy buyer is pre-aggregated before any window or join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_index, year_of, month_of
from ..functions.money import AMOUNT, exact_sum, ratio, rounded_mean, growth
from ..operators.cooccurrence import pair_counts
from ..operators.filters import known_only
from ..operators.ranking import count_strictly_below
from ..session import ensure_checkpoint_dir
from . import ecommerce as ec

AGE_BANDS = [("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54), ("55-64", 55, 64),
             ("65-80", 65, 80)]
RFM_AS_OF_DATE = date(2025, 1, 1)
TREND_FIRST_YEAR = 2021
TREND_LAST_YEAR = 2024


def _with_customer(master: DataFrame) -> DataFrame:
    return master.where(F.col("Customers_ProcessedAt").isNotNull())


def _with_product(master: DataFrame) -> DataFrame:
    return master.where(F.col("Products_ProcessedAt").isNotNull())


def _ym(master: DataFrame) -> DataFrame:
    return master.withColumns({"Year": year_of("OrderDate"), "Month": month_of("OrderDate")})


def customer_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per CustomerID of the clean orders, with the clean customer's attributes.

    Orders are reduced before the join, inside each task first, so an account
    that places a large share of all orders joins as a single row. Attributes
    are NULL for ids without a clean profile.
    """
    totals = orders.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("NetAmount").alias("revenue"),
        F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"),
    )
    return totals.join(customers, "CustomerID", "left")


def customer_lifetime_value(totals: DataFrame) -> DataFrame:
    """Per CustomerID value: orders, exact revenue, mean order value, first and last
    order date, and whether the customer has a clean profile. Dangling ids
    and -1 are ordinary rows."""
    return totals.select(
        "CustomerID", "orders", "revenue", rounded_mean("revenue", "orders").alias("avg_order_value"),
        "first_order_date", "last_order_date", F.col("Customers_ProcessedAt").isNotNull().alias("has_profile"),
    )


def monthly_revenue_by_category(master: DataFrame) -> DataFrame:
    """Orders and revenue per month and product category (NULL for orders
    without a clean product), with the category's share of the month."""
    agg = _ym(master).groupBy("Year", "Month", "Category").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("NetAmount").alias("revenue")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("Year", "Month"))
    return agg.withColumn("share", ratio(F.col("revenue"), month_total))


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year growth of the monthly revenue rows.

    A range frame over the month number finds exactly the month one (or
    twelve) before, or nothing, so missing months are neither filled nor
    skipped. The monthly table has one row per month, so it is small.
    """
    idx = month_index("Year", "Month")
    by_month = Window.orderBy(idx)
    prev_m = F.first("TotalRevenue").over(by_month.rangeBetween(-1, -1))
    prev_y = F.first("TotalRevenue").over(by_month.rangeBetween(-12, -12))
    out = monthly.select("Year", "Month", "TotalRevenue").withColumns(
        {"prev_month_revenue": prev_m, "prev_year_revenue": prev_y}
    )
    return out.withColumns(
        {"mom_growth": growth("TotalRevenue", "prev_month_revenue"),
         "yoy_growth": growth("TotalRevenue", "prev_year_revenue")}
    )


def top_products_per_category(performance: DataFrame, k: int = 3) -> DataFrame:
    """Products ranked 1..k by revenue in their category, every tied row kept."""
    return performance.where(F.col("CategoryRevenueRank") <= k).select(
        "Category", "ProductName", "TotalRevenue", "TotalOrders", "CategoryRevenueRank"
    )


def _of_customers(totals: DataFrame, *keys) -> DataFrame:
    """Customers, orders and revenue per group of customers with a clean profile."""
    return _with_customer(totals).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), exact_sum("revenue").alias("revenue")
    )


def segment_revenue_by_state(totals: DataFrame) -> DataFrame:
    """Customers, orders and revenue per customer home state and segment, over
    orders whose customer has a clean profile."""
    return _of_customers(totals, "State", "CustomerSegment")


def brand_performance(master: DataFrame) -> DataFrame:
    """Orders, distinct products and revenue per brand of clean products,
    with a dense revenue rank."""
    agg = _with_product(master).groupBy("Brand").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("ProductID").alias("products"),
        exact_sum("NetAmount").alias("revenue"),
    )
    # Brands come from the product catalogue, so the ranked table is small.
    return agg.withColumn("revenue_rank", F.dense_rank().over(Window.orderBy(F.col("revenue").desc())).cast("int"))


def customer_months(master: DataFrame) -> DataFrame:
    """One row per (customer, month) with revenue, and the customer's first month.

    The window runs per customer over at most one row per calendar month.
    """
    cm = _ym(master).groupBy("CustomerID", "Year", "Month").agg(exact_sum("NetAmount").alias("revenue"))
    cm = cm.withColumn("_m", month_index("Year", "Month"))
    return cm.withColumn("_first", F.min("_m").over(Window.partitionBy("CustomerID")))


def new_vs_returning_monthly(master: DataFrame) -> DataFrame:
    """Per month: customers ordering for the first time versus returning
    customers, with the revenue of each group."""
    cm = customer_months(master)
    is_new = F.col("_m") == F.col("_first")
    return cm.groupBy("Year", "Month").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias(
            "returning_revenue"),
    )


def cohort_retention(master: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again N months later."""
    cm = customer_months(master).withColumn("months_since", (F.col("_m") - F.col("_first")).cast("int"))
    active = cm.groupBy("_first", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_first"))
    out = active.withColumn("cohort_size", size)
    return out.select(
        (F.floor(F.col("_first") / 12)).cast("int").alias("cohort_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since", "active_customers", "cohort_size",
        ratio("active_customers", "cohort_size").alias("retention"),
    )


def repeat_purchase_rate(totals: DataFrame) -> DataFrame:
    """Per segment of clean customers: customers, those with two or more
    orders, and the share."""
    agg = _with_customer(totals).groupBy("CustomerSegment").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_customers")
    )
    return agg.withColumn("repeat_rate", ratio("repeat_customers", "customers"))


def age_band(col: str = "Age"):
    """The age band label of ``col`` (NULL outside 18 to 80)."""
    expr = F.lit(None).cast("string")
    for label, lo, hi in reversed(AGE_BANDS):
        expr = F.when(F.col(col).between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def age_band_revenue(totals: DataFrame) -> DataFrame:
    """Customers, orders, revenue and mean order value per age band."""
    agg = _of_customers(totals, age_band().alias("age_band"))
    return agg.withColumn("avg_order_value", rounded_mean("revenue", "orders"))


def customer_registration_lag(totals: DataFrame) -> DataFrame:
    """Days from registration to first clean order, per customer with a
    parsed registration date (negative if the order came first)."""
    return _with_customer(totals).where(F.col("RegistrationDate").isNotNull()).select(
        "CustomerID", "RegistrationDate", "first_order_date",
        F.datediff("first_order_date", "RegistrationDate").cast("int").alias("lag_days"), "orders",
    )


def category_co_purchase(master: DataFrame) -> DataFrame:
    """Customers buying from both categories of each pair, with each
    category's buyers and the confidence of A implying B."""
    pairs = pair_counts(_with_product(master), "CustomerID", "Category")
    return pairs.select(
        F.col("item_a").alias("category_a"), F.col("item_b").alias("category_b"), "both", "customers_a",
        "customers_b", ratio("both", "customers_a").alias("confidence_a_to_b"),
    )


def category_return_rate(master: DataFrame) -> DataFrame:
    """Per category of clean products: orders, returned orders (status
    ``RETURNED`` after upper-casing, untrimmed), their share and the revenue
    they carried."""
    returned = F.col("Status") == F.lit("RETURNED")
    agg = _with_product(master).groupBy("Category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(returned, 1)).alias("returned_orders"),
        F.coalesce(F.sum(F.when(returned, F.col("NetAmount"))), F.lit(0)).cast("decimal(38,2)").alias(
            "returned_revenue"),
    )
    return agg.withColumn("return_rate", ratio("returned_orders", "orders"))


def payment_method_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per payment method and year,
    spellings kept apart."""
    agg = orders.groupBy("PaymentMethod", year_of("OrderDate").alias("Year")).agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("NetAmount").alias("revenue")
    )
    return agg.withColumn("avg_order_value", rounded_mean("revenue", "orders"))


def state_revenue_rollup(master: DataFrame) -> DataFrame:
    """Shipping-state revenue at month, year, state and overall level in one pass."""
    rows = _ym(known_only(master, "ShippingState", ec.UNKNOWN))
    agg = rows.rollup("ShippingState", "Year", "Month").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("CustomerID").alias("customers"),
        exact_sum("NetAmount").alias("revenue"),
    )
    level = (
        F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "year").when(F.col("_g") == 3, "state")
        .otherwise("all")
    )
    return agg.select(level.alias("level"), "ShippingState", "Year", "Month", "orders", "customers", "revenue")


def state_revenue_trend(regional: DataFrame) -> DataFrame:
    """Least-squares line through each state's monthly revenue, 2021 to 2024."""
    rows = regional.where(F.col("Year").between(TREND_FIRST_YEAR, TREND_LAST_YEAR))
    t = (F.lit(12) * (F.col("Year") - F.lit(TREND_FIRST_YEAR)) + F.col("Month") - F.lit(1)).cast("double")
    y = F.col("TotalRevenue").cast("double")
    pts = rows.select("ShippingState", t.alias("t"), y.alias("y"))
    agg = pts.groupBy("ShippingState").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.countDistinct("t").alias("_dt"),
    )
    n = F.col("points").cast("double")
    den = n * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(F.col("_dt") >= 2, (n * F.col("sty") - F.col("st") * F.col("sy")) / den)
    intercept = F.when(F.col("_dt") >= 2, (F.col("sy") - slope * F.col("st")) / n)
    return agg.select("ShippingState", "points", slope.alias("slope"), intercept.alias("intercept"))


def approx_customers_by_state_month(master: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct customers per state and month from mergeable HLL sketches.

    Sketches keep exact coupon lists for small groups and have about 0.8%
    relative error at ``lg_k=14`` for large ones; per-month sketches can be
    merged into larger periods without rereading orders.
    """
    rows = _ym(known_only(master, "ShippingState", ec.UNKNOWN))
    agg = rows.groupBy("ShippingState", "Year", "Month").agg(
        F.hll_sketch_agg("CustomerID", lg_k).alias("_sketch"),
        F.count(F.lit(1)).alias("orders"),
    )
    return agg.select(
        "ShippingState", "Year", "Month", F.hll_sketch_estimate("_sketch").alias("approx_customers"), "orders"
    )


def approx_order_value_quantiles(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of order value per
    category (rank error about 1/accuracy), with exact row counts."""
    q = F.percentile_approx("NetAmount", [0.5, 0.9, 0.99], accuracy)
    agg = _with_product(master).groupBy("Category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "Category", "n", *[F.col("_q")[i].cast(AMOUNT).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def orders_per_product(orders: DataFrame) -> DataFrame:
    return orders.groupBy("ProductID").agg(F.count(F.lit(1)).alias("approx_orders"))


def heavy_products(counts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all order rows, from the rows per product."""
    total = counts.agg(F.sum("approx_orders")).first()[0] or 0
    return counts.where(F.col("approx_orders") >= F.lit(min_share * total)).withColumn(
        "share_estimate", F.col("approx_orders").cast("double") / F.lit(float(total))
    )


def rfm_scores(orders: DataFrame, as_of: date = RFM_AS_OF_DATE, customers: int | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every ordering customer.

    A score is ``1 + floor(5 b / N)`` with ``b`` the customers strictly worse
    on that measure; ties share a score. ``b`` comes from an exact distributed
    rank (:func:`count_strictly_below`), never a global window.
    """
    per = orders.groupBy("CustomerID").agg(
        F.datediff(F.lit(as_of), F.max("OrderDate")).cast("int").alias("recency_days"),
        F.countDistinct("OrderID").alias("frequency"),
        exact_sum("NetAmount").alias("monetary"),
    )
    # Cut the lineage so the ranks below reuse the per-customer table.
    ensure_checkpoint_dir(orders.sparkSession)
    per = per.checkpoint()
    n = customers if customers is not None else per.count()
    per = per.withColumn("_neg_recency", -F.col("recency_days"))
    per = count_strictly_below(per, "_neg_recency", "_rb")
    per = count_strictly_below(per, "frequency", "_fb")
    per = count_strictly_below(per, "monetary", "_mb")

    def score(b: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(b) / F.lit(max(n, 1)))).cast("int")

    out = per.select(
        "CustomerID", "recency_days", "frequency", "monetary",
        score("_rb").alias("r_score"), score("_fb").alias("f_score"), score("_mb").alias("m_score"),
    )
    return out.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))
