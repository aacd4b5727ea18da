"""E-commerce job: clean orders, customers and products, join a master table,
and build the monthly, segment, product and regional reports.

Every step is a ``DataFrame -> DataFrame`` function usable with
``DataFrame.transform``. Cleaning first keeps one row per business key (the
copy that sorts first by all other columns, NULLs last), and only then checks
the survivor, so an invalid survivor removes its key. Money is summed exactly
as decimals.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.dates import month_of, parse_iso_date, year_of
from ..functions.money import exact_sum, rounded_mean
from ..functions.text import title_trim, trim_spaces, upper_trim
from ..operators.dedupe import keep_first_by_key
from ..operators.enrich import left_enrich
from ..operators.filters import first_failed_rule, known_only, missing_any
from ..operators.metrics import dense_rank_global, dense_rank_within, order_metrics, running_total
from ..sources.tables import ROW_ID

UNKNOWN = "Unknown"

ORDER_REQUIRED = ["OrderID", "CustomerID", "ProductID", "NetAmount", "OrderDate"]
CUSTOMER_REQUIRED = ["CustomerID", "FirstName", "LastName"]
PRODUCT_REQUIRED = ["ProductID", "ProductName", "Category"]


def order_rules(schema: StructType | None = None) -> list[tuple[str, Column]]:
    """Why a surviving order row is removed, in the order the checks apply."""
    status = F.upper(F.col("Status"))
    return [
        ("missing_required", missing_any(ORDER_REQUIRED, schema)),
        ("cancelled", status.isNull() | (status == "CANCELLED")),
    ]


def customer_rules(schema: StructType | None = None) -> list[tuple[str, Column]]:
    active = upper_trim("IsActive")
    return [
        ("missing_required", missing_any(CUSTOMER_REQUIRED, schema)),
        ("inactive", active.isNull() | (active == "NO")),
        ("age_out_of_range", F.col("Age").isNull() | ~F.col("Age").between(18, 80)),
    ]


def product_rules(schema: StructType | None = None) -> list[tuple[str, Column]]:
    status = upper_trim("Status")
    return [
        ("missing_required", missing_any(PRODUCT_REQUIRED, schema)),
        ("inactive", status.isNull() | (status == "INACTIVE")),
    ]


def _passing_survivors(raw: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    tiebreak = [ROW_ID] if ROW_ID in raw.columns else []
    survivors = keep_first_by_key(raw, [key], tiebreak=tiebreak)
    kept = survivors.where(first_failed_rule(rules).isNull())
    return kept.drop(ROW_ID) if tiebreak else kept


def clean_orders(orders: DataFrame, at: datetime) -> DataFrame:
    """Silver orders: one valid, non-cancelled row per OrderID.

    ``Status`` is upper-cased without trimming, so only the exact value
    ``CANCELLED`` (or NULL) is removed; ``' CANCELLED '`` and ``CANCELED``
    stay. ``Orders_ProcessedAt`` is ``at`` on every row.
    """
    kept = _passing_survivors(orders, "OrderID", order_rules(orders.schema))
    return kept.withColumn("Status", F.upper("Status")).withColumn(
        "Orders_ProcessedAt", F.lit(at).cast("timestamp")
    )


def clean_customers(customers: DataFrame, at: datetime) -> DataFrame:
    """Silver customers: one active adult row per CustomerID, text tidied.

    NULL ``City`` and ``CustomerSegment`` become ``Unknown``; names, places,
    segment and gender are title-cased then trimmed; ``Email`` is trimmed;
    ``RegistrationDate`` is parsed strictly as ``yyyy-MM-dd`` (else NULL);
    ``IsActive`` is trimmed and upper-cased, and only ``NO`` means inactive.
    """
    kept = _passing_survivors(customers, "CustomerID", customer_rules(customers.schema))
    kept = kept.fillna({"City": UNKNOWN, "CustomerSegment": UNKNOWN})
    tidy = {c: title_trim(c) for c in ["FirstName", "LastName", "City", "State", "CustomerSegment", "Gender"]}
    tidy.update(
        {
            "Email": trim_spaces("Email"),
            "RegistrationDate": parse_iso_date("RegistrationDate"),
            "IsActive": upper_trim("IsActive"),
        }
    )
    return kept.withColumns(tidy).withColumn("Customers_ProcessedAt", F.lit(at).cast("timestamp"))


def clean_products(products: DataFrame, at: datetime) -> DataFrame:
    """Silver products: one active row per ProductID with name and category.

    ``Category`` and ``Brand`` are title-cased then trimmed; ``Status`` is
    renamed ``ProductStatus`` (so it cannot clash with the order status),
    trimmed and upper-cased. ``ProductName`` is left as it is.
    """
    kept = _passing_survivors(products, "ProductID", product_rules(products.schema))
    return (
        kept.withColumns({"Category": title_trim("Category"), "Brand": title_trim("Brand")})
        .withColumnRenamed("Status", "ProductStatus")
        .withColumn("ProductStatus", upper_trim("ProductStatus"))
        .withColumn("Products_ProcessedAt", F.lit(at).cast("timestamp"))
    )


def sales_master(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every clean order with its clean customer's and clean product's attributes.

    Left joins keep orders whose customer or product is missing (those
    attributes are NULL), so the row count equals the clean orders'. Spark picks
    each join by the sizes it sees. The customers are first rebalanced, away from
    the layout of their deduplication: then the join shuffles both sides itself,
    and adaptive execution can split the orders of one very large account.
    Raises on clashing column names.
    """
    return left_enrich(orders, [(customers.hint("rebalance"), "CustomerID"), (products, "ProductID")])


def _year_month(c: str = "OrderDate") -> list[Column]:
    return [year_of(c).alias("Year"), month_of(c).alias("Month")]


def monthly_revenue(master: DataFrame) -> DataFrame:
    """Revenue, orders and average order value per calendar month of OrderDate."""
    return order_metrics(master, _year_month(), customers=None).select(
        "Year", "Month", "TotalRevenue", "TotalOrders", "AvgOrderValue"
    ).orderBy("Year", "Month")


def segment_ranking(master: DataFrame) -> DataFrame:
    """Order metrics per customer segment, ranked by revenue (dense, highest first).

    The NULL segment (orders without a clean customer) and ``Unknown`` are
    dropped after aggregating and before ranking.
    """
    agg = order_metrics(master, ["CustomerSegment"])
    agg = known_only(agg, "CustomerSegment", UNKNOWN)
    return dense_rank_global(agg, "TotalRevenue", "RevenueRank").orderBy("RevenueRank", "CustomerSegment")


def segment_ranking_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`segment_ranking` from clean orders and customers, without the master table.

    Orders are reduced to one row per customer before the join, so an account with
    very many orders joins as a single row.
    """
    totals = orders.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("orders"), exact_sum("NetAmount").alias("revenue"))
    known = known_only(customers.select("CustomerID", "CustomerSegment"), "CustomerSegment", UNKNOWN)
    groups = totals.join(known, "CustomerID").groupBy("CustomerSegment").agg(
        F.count(F.lit(1)).alias("TotalCustomers"), F.sum("orders").alias("TotalOrders"), exact_sum("revenue").alias("TotalRevenue")
    )
    report = groups.withColumn("AvgOrderValue", rounded_mean("TotalRevenue", "TotalOrders"))
    return dense_rank_global(report, "TotalRevenue", "RevenueRank").orderBy("RevenueRank", "CustomerSegment")


def product_performance(master: DataFrame) -> DataFrame:
    """Order metrics per (ProductName, Category), ranked by revenue within category.

    Names are grouped as they stand, so padded or re-cased names are separate
    rows and ids sharing a name and category merge. NULL and ``Unknown`` names
    are dropped.
    """
    agg = order_metrics(master, ["ProductName", "Category"])
    agg = known_only(agg, "ProductName", UNKNOWN)
    ranked = dense_rank_within(agg, ["Category"], "TotalRevenue", "CategoryRevenueRank")
    return ranked.orderBy(F.col("TotalRevenue").desc(), "ProductName", "Category")


def regional_sales(master: DataFrame) -> DataFrame:
    """Monthly order metrics per shipping state with a running revenue total.

    NULL and ``Unknown`` states are dropped before grouping; other spellings
    are their own states. ``revenuebyState`` accumulates the rounded monthly
    revenue in calendar order and does not reset at year start.
    """
    rows = known_only(master, "ShippingState", UNKNOWN)
    agg = order_metrics(rows, ["ShippingState", *_year_month()])
    return running_total(agg, ["ShippingState"], ["Year", "Month"], "TotalRevenue", "revenuebyState").orderBy(
        "Year", "Month", "ShippingState"
    )


MASTER_COLUMNS = [
    "ProductID", "CustomerID", "OrderID", "OrderDate", "Quantity", "NetAmount", "Status",
    "ShippingState", "PaymentMethod", "Orders_ProcessedAt", "FirstName", "LastName", "Email",
    "Gender", "Age", "City", "State", "CustomerSegment", "RegistrationDate", "IsActive",
    "Customers_ProcessedAt", "ProductName", "Category", "Brand", "ProductStatus", "UnitPrice",
    "Products_ProcessedAt",
]
