"""Sales measures, rankings, running totals and top-k.

Aggregates are partial-then-final hash aggregates. Windows run over
aggregated results (groups, not order rows), whose size is bounded by the
number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY, exact_sum, rounded_mean

_N = "_rows"
_SUM = "_sum"


def order_count(c: str = "OrderID") -> Column:
    """Count of non-NULL order ids."""
    return F.count(F.col(c))


def distinct_count(c: str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.countDistinct(F.col(c))


def order_metrics(
    df: DataFrame,
    keys: list[Column | str],
    id_col: str = "OrderID",
    amount: str = "NetAmount",
    customers: str | None = "CustomerID",
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Customers, orders, revenue and average order value per group.

    Revenue is the exact amount sum; the average is that sum over the row
    count, rounded half away from zero. NULL keys form their own group.
    ``names`` renames the output measures.
    """
    n = {
        "customers": "TotalCustomers",
        "orders": "TotalOrders",
        "revenue": "TotalRevenue",
        "avg": "AvgOrderValue",
    }
    n.update(names or {})
    aggs = []
    if customers:
        aggs.append(distinct_count(customers).alias(n["customers"]))
    aggs += [
        order_count(id_col).alias(n["orders"]),
        exact_sum(amount).alias(_SUM),
        F.count(F.lit(1)).alias(_N),
    ]
    grouped = df.groupBy(*keys).agg(*aggs)
    out_keys = grouped.columns[: len(keys)]
    measures = []
    if customers:
        measures.append(F.col(n["customers"]))
    measures += [
        F.col(n["orders"]),
        F.col(_SUM).alias(n["revenue"]),
        rounded_mean(F.col(_SUM), F.col(_N)).alias(n["avg"]),
    ]
    return grouped.select(*[F.col(c) for c in out_keys], *measures)


def dense_rank_global(df: DataFrame, by: str, name: str) -> DataFrame:
    """Dense rank by ``by`` descending over the whole (aggregated) table."""
    w = Window.orderBy(F.col(by).desc())
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def dense_rank_within(df: DataFrame, within: list[str], by: str, name: str) -> DataFrame:
    """Dense rank by ``by`` descending inside each ``within`` group."""
    w = Window.partitionBy(*within).orderBy(F.col(by).desc())
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def running_total(df: DataFrame, within: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Cumulative sum of ``value`` per ``within`` group in ``order``, never reset."""
    w = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.round(F.sum(F.col(value)).over(w), 2).cast(MONEY))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a bounded top-k, no full sort)."""
    return df.orderBy(*order).limit(k)
