"""Retail job: clean the wide sales table and build its sales reports.

Cleaning keeps one row per SaleID (the copy first by all other columns,
NULLs last), drops survivors missing required fields, keeps only the exact
status ``Completed``, and only then upper-cases and trims status, product
name and region. Reports aggregate the clean rows; money is exact.

``*_table`` functions take ``(spark, source_dir)`` and read ``retail_sales``
there; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..functions.money import MONEY, exact_sum, ratio, rounded_mean, growth
from ..functions.text import upper_trim
from ..operators.dedupe import keep_first_by_key
from ..operators.filters import first_failed_rule, missing_any
from ..operators.metrics import dense_rank_within, running_total, top_k
from ..operators.quarantine import split_clean_and_quarantine
from ..session import audit_time, job_dir, run_together
from ..sources.sinks import store_layer_counts, table_overwrite, table_row_counts
from ..sources.tables import ROW_ID, as_catalog_table, read_table, read_table_with_row_id, table_scan

REQUIRED = ["SaleID", "SaleDate", "ProductName", "Region", "NetAmount"]
COMPLETED = "Completed"

MONTHLY_TABLE = "sales_monthly_revenue"
TOP_TABLE = "sales_top_10_products_byrevenue"
REP_TABLE = "sales_salesrep_scorecard"
SEGMENT_TABLE = "sales_customer_segment"
LAYERS_TABLE = "sales_layer_counts"


def sale_rules(schema=None) -> list[tuple[str, Column]]:
    """Why a surviving sale is removed, in the order the checks apply."""
    return [
        ("missing_required", missing_any(REQUIRED, schema)),
        ("not_completed", F.col("Status").isNull() | (F.col("Status") != COMPLETED)),
    ]


def _standardise(kept: DataFrame, at: datetime) -> DataFrame:
    return kept.withColumns(
        {"Status": upper_trim("Status"), "ProductName": upper_trim("ProductName"), "Region": upper_trim("Region")}
    ).withColumn("ProcessedAt", F.lit(at).cast("timestamp"))


def clean_sales(sales: DataFrame, at: datetime) -> DataFrame:
    """Silver retail sales: one completed, complete sale per SaleID."""
    tiebreak = [ROW_ID] if ROW_ID in sales.columns else []
    survivors = keep_first_by_key(sales, ["SaleID"], tiebreak=tiebreak)
    kept = survivors.where(first_failed_rule(sale_rules(sales.schema)).isNull())
    if tiebreak:
        kept = kept.drop(ROW_ID)
    return _standardise(kept, at)


def monthly_revenue_by_region(clean: DataFrame) -> DataFrame:
    """Orders and revenue per (Region, stored Year, stored Month)."""
    return (
        clean.groupBy("Region", "Year", "Month")
        .agg(F.count("SaleID").alias("TotalOrders"), exact_sum("NetAmount").alias("TotalRevenue"))
        .orderBy("Year", "Month", "Region")
    )


def top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (ProductName, Category) groups with the highest revenue.

    Ties on revenue are broken by name, then category, ascending with NULLs
    last, so the cut at ``k`` is deterministic.
    """
    agg = clean.groupBy("ProductName", "Category").agg(
        exact_sum("NetAmount").alias("TotalRevenue"), F.count("SaleID").alias("TotalOrders")
    )
    order = [F.col("TotalRevenue").desc(), F.col("ProductName").asc_nulls_last(), F.col("Category").asc_nulls_last()]
    return top_k(agg, order, k)


def rep_scorecard(clean: DataFrame) -> DataFrame:
    """Revenue, sales and unrounded average discount per sales rep (NULL rep kept)."""
    return (
        clean.groupBy("SalesRep")
        .agg(
            exact_sum("NetAmount").alias("TotalRevenue"),
            F.count("SaleID").alias("TotalOrders"),
            F.avg(F.col("Discount_Pct").cast("double")).alias("AvgDiscount"),
        )
        .orderBy(F.col("TotalRevenue").desc(), F.col("SalesRep").asc_nulls_last())
    )


def segment_summary(clean: DataFrame) -> DataFrame:
    """Sales, revenue, average sale value and rounded average discount per segment."""
    agg = clean.groupBy("CustomerSegment").agg(
        F.count("SaleID").alias("TotalOrders"),
        exact_sum("NetAmount").alias("TotalRevenue"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("Discount_Pct").alias("_dsum"),
        F.count("Discount_Pct").alias("_dn"),
    )
    # Exact mean of the integer discounts, rounded half away from zero.
    avg_discount = rounded_mean(F.col("_dsum").cast("decimal(38,2)"), F.col("_dn")).cast("double")
    return agg.select(
        "CustomerSegment",
        "TotalOrders",
        "TotalRevenue",
        rounded_mean(F.col("TotalRevenue"), F.col("_n")).alias("AvgOrderValue"),
        avg_discount.alias("AvgDiscount"),
    ).orderBy(F.col("TotalRevenue").desc(), F.col("CustomerSegment").asc_nulls_last())


def region_running_total(monthly: DataFrame) -> DataFrame:
    """Monthly regional revenue with a running total that never resets."""
    rows = monthly.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    out = running_total(rows, ["Region"], ["Year", "Month"], "TotalRevenue", "running_revenue")
    return out.select("Region", "Year", "Month", "TotalRevenue", "running_revenue")


def rep_rank_within_region(clean: DataFrame) -> DataFrame:
    """Sales reps ranked by revenue (dense) inside each region, NULL rep kept."""
    agg = clean.groupBy("Region", "SalesRep").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("NetAmount").alias("revenue")
    )
    return dense_rank_within(agg, ["Region"], "revenue", "region_rank")


def category_discount(clean: DataFrame) -> DataFrame:
    """Per category: sales, revenue, mean discount and the share of sales
    with a discount above zero."""
    agg = clean.groupBy("Category").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("NetAmount").alias("revenue"),
        F.avg(F.col("Discount_Pct").cast("double")).alias("avg_discount"),
        F.count("Discount_Pct").alias("_dn"),
        F.count(F.when(F.col("Discount_Pct") > 0, 1)).alias("_dpos"),
    )
    return agg.select("Category", "orders", "revenue", "avg_discount",
                      ratio("_dpos", "_dn").alias("discounted_share"))


def year_over_year_by_region(clean: DataFrame) -> DataFrame:
    """Yearly revenue per region with the previous calendar year's revenue.

    The previous row of the region counts only if it is exactly one year
    earlier, so a missing year gives NULL rather than an older year.
    """
    yearly = clean.where(F.col("Year").isNotNull()).groupBy("Region", "Year").agg(
        exact_sum("NetAmount").alias("revenue")
    )
    w = Window.partitionBy("Region").orderBy("Year")
    prev = F.when(F.lag("Year").over(w) == F.col("Year") - 1, F.lag("revenue").over(w))
    return yearly.withColumn("prev_year_revenue", prev).withColumn(
        "growth", growth("revenue", "prev_year_revenue")
    )


def rep_monthly_trend(clean: DataFrame) -> DataFrame:
    """Per sales rep and stored month: sales, revenue and growth on the month before.

    The previous month counts only if the rep has a row for exactly that
    calendar month; the window runs per rep over at most one row per month.
    """
    rows = clean.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    agg = rows.groupBy("SalesRep", "Year", "Month").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("NetAmount").alias("revenue")
    )
    idx = F.col("Year") * 12 + F.col("Month")
    w = Window.partitionBy("SalesRep").orderBy(idx).rangeBetween(-1, -1)
    return agg.withColumn("prev_month_revenue", F.first("revenue").over(w)).withColumn(
        "mom_growth", growth("revenue", "prev_month_revenue")
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Daily revenue with a trailing seven-calendar-day total."""
    daily = clean.groupBy("SaleDate").agg(F.count(F.lit(1)).alias("orders"), exact_sum("NetAmount").alias("revenue"))
    # A range frame over day numbers counts calendar days, so gaps are not skipped.
    day = F.datediff(F.col("SaleDate"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("revenue_7d", F.sum("revenue").over(w).cast(MONEY))


def segment_region_mix(clean: DataFrame) -> DataFrame:
    """Revenue per (Region, CustomerSegment) with its share of the region."""
    agg = clean.groupBy("Region", "CustomerSegment").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("NetAmount").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("Region"))
    return agg.withColumn("region_share", ratio(F.col("revenue"), total))


def stored_period_mismatch(clean: DataFrame) -> DataFrame:
    """Clean sales whose stored Year or Month is NULL or disagrees with SaleDate."""
    dy, dm = year_of("SaleDate"), month_of("SaleDate")
    bad = F.col("Year").isNull() | F.col("Month").isNull() | (F.col("Year") != dy) | (F.col("Month") != dm)
    return clean.where(bad).select(
        "SaleID", "SaleDate", "Year", "Month", dy.alias("date_year"), dm.alias("date_month"), "NetAmount"
    )


# ---------------------------------------------------------------------------
# Jobs over a source folder.


def read_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "retail_sales")


def clean_sales_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales(read_sales(spark, source_dir), audit_time())


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales(read_sales(spark, source_dir), audit_time())


def _write(df: DataFrame, table: str, namespace: str | None, order: list) -> DataFrame:
    name = table_overwrite(df, table, namespace)
    return df.sparkSession.read.table(name).select(*df.columns).orderBy(*order)


def monthly_revenue_by_region_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    return _write(monthly_revenue_by_region(_clean(spark, source_dir)), MONTHLY_TABLE, namespace,
                  ["Year", "Month", "Region"])


def top_products_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    order = [F.col("TotalRevenue").desc(), F.col("ProductName").asc_nulls_last(), F.col("Category").asc_nulls_last()]
    return _write(top_products(_clean(spark, source_dir)), TOP_TABLE, namespace, order)


def rep_scorecard_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    order = [F.col("TotalRevenue").desc(), F.col("SalesRep").asc_nulls_last()]
    return _write(rep_scorecard(_clean(spark, source_dir)), REP_TABLE, namespace, order)


def segment_summary_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    order = [F.col("TotalRevenue").desc(), F.col("CustomerSegment").asc_nulls_last()]
    return _write(segment_summary(_clean(spark, source_dir)), SEGMENT_TABLE, namespace, order)


def layer_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    one = F.count(F.lit(1)).alias("row_count")
    return raw.agg(one).select(F.lit("raw").alias("layer"), "row_count").unionByName(
        clean.agg(one).select(F.lit("clean").alias("layer"), "row_count")
    )


def retail_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_sales(spark, source_dir)
    return layer_counts(raw, clean_sales(raw, audit_time()))


def run_retail_pipeline(
    spark: SparkSession, raw: DataFrame, namespace: str | None = None, at: datetime | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Clean once, store the clean rows, and build the four reports from them.

    The clean rows are written once to the shared job folder and every report
    reads that copy, so deduplication runs once per run. Returns the written
    tables' row counts and the raw and clean layer counts, which are also stored
    as table ``sales_layer_counts``.
    """
    at = at or audit_time()
    raw_obs, clean_obs = Observation("raw"), Observation("clean")
    clean = clean_sales(raw.observe(raw_obs, F.count(F.lit(1)).alias("rows")), at)
    silver_path = job_dir(spark, "retail", namespace or "default", "clean_sales")
    clean.observe(clean_obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(silver_path)
    layers = {"raw": int(raw_obs.get.get("rows", 0)), "clean": int(clean_obs.get.get("rows", 0))}
    silver = spark.read.parquet(silver_path)
    names = run_together([
        lambda: table_overwrite(monthly_revenue_by_region(silver), MONTHLY_TABLE, namespace),
        lambda: table_overwrite(top_products(silver), TOP_TABLE, namespace),
        lambda: table_overwrite(rep_scorecard(silver), REP_TABLE, namespace),
        lambda: table_overwrite(segment_summary(silver), SEGMENT_TABLE, namespace),
    ])
    store_layer_counts(spark, layers, LAYERS_TABLE, namespace)
    return table_row_counts(spark, names), layers


def retail_medallion_run(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Run the whole retail job once; return the written tables' row counts."""
    sales = table_scan(spark, as_catalog_table(spark, source_dir, "retail_sales"))
    tables, _ = run_retail_pipeline(spark, sales, namespace)
    return tables


def retail_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Input rows the cleaning removes, with the first rule that removed each."""
    raw = read_table_with_row_id(spark, source_dir, "retail_sales")
    _, quarantined = split_clean_and_quarantine(raw, ["SaleID"], sale_rules(raw.schema))
    return quarantined


def region_running_total_table(spark, source_dir):
    return region_running_total(monthly_revenue_by_region(_clean(spark, source_dir)))


def rep_rank_within_region_table(spark, source_dir):
    return rep_rank_within_region(_clean(spark, source_dir))


def category_discount_table(spark, source_dir):
    return category_discount(_clean(spark, source_dir))


def year_over_year_by_region_table(spark, source_dir):
    return year_over_year_by_region(_clean(spark, source_dir))


def rep_monthly_trend_table(spark, source_dir):
    return rep_monthly_trend(_clean(spark, source_dir))


def daily_revenue_table(spark, source_dir):
    return daily_revenue(_clean(spark, source_dir))


def segment_region_mix_table(spark, source_dir):
    return segment_region_mix(_clean(spark, source_dir))


def stored_period_mismatch_table(spark, source_dir):
    return stored_period_mismatch(_clean(spark, source_dir))


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL.


def _mean_sql(s: str, n: str) -> str:
    return (
        f"CAST(CAST(sign({s}) * ((2 * abs(CAST({s} * 100 AS HUGEINT)) + {n}) // (2 * {n})) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"
    )


# The clean sales as CTEs, also for reports of other modules.
CLEAN_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SaleID ORDER BY
    SaleDate NULLS LAST, Year NULLS LAST, Month NULLS LAST, ProductName NULLS LAST, Category NULLS LAST,
    Region NULLS LAST, SalesRep NULLS LAST, CustomerSegment NULLS LAST, Status NULLS LAST,
    Quantity NULLS LAST, NetAmount NULLS LAST, Discount_Pct NULLS LAST) AS rn
  FROM retail_sales),
clean AS (
  SELECT SaleID, SaleDate, Year, Month, trim(upper(ProductName), ' ') AS ProductName, Category,
         trim(upper(Region), ' ') AS Region, SalesRep, CustomerSegment, trim(upper(Status), ' ') AS Status,
         Quantity, NetAmount, Discount_Pct
  FROM ranked
  WHERE rn = 1 AND SaleID IS NOT NULL AND SaleDate IS NOT NULL AND ProductName IS NOT NULL
    AND Region IS NOT NULL AND NetAmount IS NOT NULL AND Status = 'Completed')
"""

RETAIL_MONTHLY_REVENUE_BY_REGION_SQL = f"""
WITH {CLEAN_SQL}
SELECT Region, Year, Month, count(SaleID) AS TotalOrders, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS TotalRevenue
FROM clean GROUP BY Region, Year, Month ORDER BY Year, Month, Region
"""

RETAIL_TOP_PRODUCTS_SQL = f"""
WITH {CLEAN_SQL}
SELECT ProductName, Category, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS TotalRevenue, count(SaleID) AS TotalOrders
FROM clean GROUP BY ProductName, Category
ORDER BY TotalRevenue DESC, ProductName ASC NULLS LAST, Category ASC NULLS LAST LIMIT 10
"""

REP_SCORECARD_SQL = f"""
WITH {CLEAN_SQL}
SELECT SalesRep, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS TotalRevenue, count(SaleID) AS TotalOrders,
       avg(CAST(Discount_Pct AS DOUBLE)) AS AvgDiscount
FROM clean GROUP BY SalesRep ORDER BY TotalRevenue DESC, SalesRep NULLS LAST
"""

RETAIL_SEGMENT_SUMMARY_SQL = f"""
WITH {CLEAN_SQL},
g AS (SELECT CustomerSegment, count(SaleID) AS TotalOrders, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS s,
             count(*) AS n, CAST(sum(Discount_Pct) AS DECIMAL(38,2)) AS ds, count(Discount_Pct) AS dn
      FROM clean GROUP BY CustomerSegment)
SELECT CustomerSegment, TotalOrders, s AS TotalRevenue, {_mean_sql('s', 'n')} AS AvgOrderValue,
       CASE WHEN dn > 0 THEN CAST({_mean_sql('ds', 'dn')} AS DOUBLE) END AS AvgDiscount
FROM g ORDER BY TotalRevenue DESC
"""

RETAIL_LAYER_COUNTS_SQL = f"""
WITH {CLEAN_SQL}
SELECT 'raw' AS layer, count(*) AS row_count FROM retail_sales
UNION ALL SELECT 'clean', count(*) FROM clean
"""

RETAIL_MEDALLION_RUN_SQL = f"""
WITH {CLEAN_SQL}
SELECT 'sales_monthly_revenue' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT Region, Year, Month FROM clean)
UNION ALL SELECT 'sales_top_10_products_byrevenue', least(10, count(*))
  FROM (SELECT DISTINCT ProductName, Category FROM clean)
UNION ALL SELECT 'sales_salesrep_scorecard', count(*) FROM (SELECT DISTINCT SalesRep FROM clean)
UNION ALL SELECT 'sales_customer_segment', count(*) FROM (SELECT DISTINCT CustomerSegment FROM clean)
"""

RETAIL_REGION_RUNNING_TOTAL_SQL = f"""
WITH {CLEAN_SQL},
m AS (SELECT Region, Year, Month, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS TotalRevenue
      FROM clean WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY Region, Year, Month)
SELECT Region, Year, Month, TotalRevenue,
       CAST(sum(TotalRevenue) OVER (PARTITION BY Region ORDER BY Year, Month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM m
"""

REP_RANK_WITHIN_REGION_SQL = f"""
WITH {CLEAN_SQL},
g AS (SELECT Region, SalesRep, count(*) AS orders, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS revenue
      FROM clean GROUP BY Region, SalesRep)
SELECT Region, SalesRep, orders, revenue,
       CAST(dense_rank() OVER (PARTITION BY Region ORDER BY revenue DESC) AS INTEGER) AS region_rank
FROM g
"""

RETAIL_CATEGORY_DISCOUNT_SQL = f"""
WITH {CLEAN_SQL}
SELECT Category, count(*) AS orders, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS revenue,
       avg(CAST(Discount_Pct AS DOUBLE)) AS avg_discount,
       CASE WHEN count(Discount_Pct) > 0
            THEN CAST(count(CASE WHEN Discount_Pct > 0 THEN 1 END) AS DOUBLE) / CAST(count(Discount_Pct) AS DOUBLE)
       END AS discounted_share
FROM clean GROUP BY Category
"""

RETAIL_YEAR_OVER_YEAR_BY_REGION_SQL = f"""
WITH {CLEAN_SQL},
y AS (SELECT Region, Year, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS revenue
      FROM clean WHERE Year IS NOT NULL GROUP BY Region, Year)
SELECT a.Region, a.Year, a.revenue, b.revenue AS prev_year_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
            THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON a.Region IS NOT DISTINCT FROM b.Region AND b.Year = a.Year - 1
"""

RETAIL_DAILY_REVENUE_SQL = f"""
WITH {CLEAN_SQL},
d AS (SELECT SaleDate, count(*) AS orders, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS revenue
      FROM clean GROUP BY SaleDate)
SELECT a.SaleDate, a.orders, a.revenue, CAST(sum(b.revenue) AS DECIMAL(38,2)) AS revenue_7d
FROM d a JOIN d b ON b.SaleDate BETWEEN a.SaleDate - INTERVAL 6 DAY AND a.SaleDate
GROUP BY a.SaleDate, a.orders, a.revenue
"""

RETAIL_SEGMENT_REGION_MIX_SQL = f"""
WITH {CLEAN_SQL},
g AS (SELECT Region, CustomerSegment, count(*) AS orders, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS revenue
      FROM clean GROUP BY Region, CustomerSegment)
SELECT Region, CustomerSegment, orders, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY Region) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY Region) AS DOUBLE) END AS region_share
FROM g
"""

STORED_PERIOD_MISMATCH_SQL = f"""
WITH {CLEAN_SQL}
SELECT SaleID, SaleDate, Year, Month, CAST(year(SaleDate) AS INTEGER) AS date_year,
       CAST(month(SaleDate) AS INTEGER) AS date_month, NetAmount
FROM clean
WHERE Year IS NULL OR Month IS NULL OR Year <> year(SaleDate) OR Month <> month(SaleDate)
"""

RETAIL_SALES_QUARANTINE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SaleID ORDER BY
    SaleDate NULLS LAST, Year NULLS LAST, Month NULLS LAST, ProductName NULLS LAST, Category NULLS LAST,
    Region NULLS LAST, SalesRep NULLS LAST, CustomerSegment NULLS LAST, Status NULLS LAST,
    Quantity NULLS LAST, NetAmount NULLS LAST, Discount_Pct NULLS LAST) AS rn
  FROM retail_sales)
SELECT SaleID, SaleDate, Year, Month, ProductName, Category, Region, SalesRep, CustomerSegment, Status,
       Quantity, NetAmount, Discount_Pct,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN SaleID IS NULL OR SaleDate IS NULL OR ProductName IS NULL OR Region IS NULL
                 OR NetAmount IS NULL THEN 'missing_required'
            ELSE 'not_completed' END AS reason
FROM ranked
WHERE rn > 1 OR SaleID IS NULL OR SaleDate IS NULL OR ProductName IS NULL OR Region IS NULL
   OR NetAmount IS NULL OR Status IS NULL OR Status <> 'Completed'
"""

RETAIL_REP_MONTHLY_TREND_SQL = f"""
WITH {CLEAN_SQL},
g AS (SELECT SalesRep, Year, Month, count(*) AS orders, CAST(sum(NetAmount) AS DECIMAL(38,2)) AS revenue
      FROM clean WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY SalesRep, Year, Month)
SELECT a.SalesRep, a.Year, a.Month, a.orders, a.revenue, b.revenue AS prev_month_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS mom_growth
FROM g a LEFT JOIN g b ON a.SalesRep IS NOT DISTINCT FROM b.SalesRep
  AND b.Year * 12 + b.Month = a.Year * 12 + a.Month - 1
"""
