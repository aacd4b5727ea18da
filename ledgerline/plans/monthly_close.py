"""Month-end close of the sales source: what each month added, changed and removed per store.

A sale's state at a month's end depends on nothing later, so months that are closed
stay as they were reported.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import exact_sum
from ..session import fresh_run_dir
from ..sources.bucketed import NOTHING_WRITTEN
from ..sources.tables import read_table

CLOSE_SCHEMA = (
    "Year int, Month int, StoreCode string, opening decimal(38,2), added decimal(38,2), "
    "changed decimal(38,2), removed decimal(38,2), closing decimal(38,2)"
)
COLUMNS = ["Year", "Month", "StoreCode", "opening", "added", "changed", "removed", "closing"]


def month_ends(versions: DataFrame, deletions: DataFrame) -> DataFrame:
    """Per sale and month with a change or deletion: whether the source holds it at the month's end, and its store and amount.

    Each month is reduced to its newest version and last deletion before anything
    else, so replays change nothing. Windows run over the months of one sale.
    """
    month = lambda time: F.trunc(F.col(time).cast("date"), "month").alias("month")
    version = F.struct("ChangeID", "CommittedAt", "StoreCode", F.coalesce("Amount", F.lit(0)).cast("decimal(18,2)").alias("Amount"))
    newest = versions.groupBy("SaleID", month("CommittedAt")).agg(F.max(version).alias("version"))
    deleted = deletions.groupBy("SaleID", month("DeletedAt")).agg(F.max("DeletedAt").alias("deleted"))
    events = newest.unionByName(deleted, allowMissingColumns=True).groupBy("SaleID", "month").agg(F.max("version").alias("version"), F.max("deleted").alias("deleted"))
    so_far = Window.partitionBy("SaleID").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    states = events.withColumns({"version": F.max("version").over(so_far), "deleted": F.max("deleted").over(so_far)})
    held = F.col("version").isNotNull() & ~F.coalesce(F.col("deleted") >= F.col("version.CommittedAt"), F.lit(False))
    return states.select("SaleID", "month", F.when(held, F.struct("version.StoreCode", "version.Amount")).alias("held"))


def close_months(versions: DataFrame, deletions: DataFrame) -> DataFrame:
    """One row per month and store with a sale added, removed or changed in amount.

    A sale that moved to another store is removed there and added here. A missing
    amount counts as 0, and a missing store is a store.
    """
    sale = Window.partitionBy("SaleID").orderBy("month")
    steps = month_ends(versions, deletions).withColumn("before", F.lag("held").over(sale))
    zero = F.lit(0).cast("decimal(18,2)")
    entry = lambda store, added, changed, removed: F.struct(
        F.col(store).alias("StoreCode"), added.alias("added"), changed.alias("changed"), removed.alias("removed")
    )
    stays = F.col("held").isNotNull() & F.col("before").isNotNull() & F.col("held.StoreCode").eqNullSafe(F.col("before.StoreCode"))
    difference = F.col("held.Amount") - F.col("before.Amount")
    entries = F.when(stays, F.array(F.when(difference != 0, entry("held.StoreCode", zero, difference, zero)))).otherwise(
        F.array(
            F.when(F.col("held").isNotNull(), entry("held.StoreCode", F.col("held.Amount"), zero.cast("decimal(19,2)"), zero)),
            F.when(F.col("before").isNotNull(), entry("before.StoreCode", zero, zero.cast("decimal(19,2)"), F.col("before.Amount"))),
        )
    )
    booked = steps.select("month", F.inline(F.filter(entries, lambda e: e.isNotNull())))
    months = booked.groupBy("month", "StoreCode").agg(*(exact_sum(name).alias(name) for name in ("added", "changed", "removed")))
    net = F.col("added") + F.col("changed") - F.col("removed")
    # One row per store and month.
    closing = F.sum(net).over(Window.partitionBy("StoreCode").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return months.withColumns({"closing": closing.cast("decimal(38,2)"), "Year": F.year("month"), "Month_": F.month("month")}).select(
        "Year", F.col("Month_").alias("Month"), "StoreCode", (F.col("closing") - net).cast("decimal(38,2)").alias("opening"), "added", "changed", "removed", "closing"
    )


def monthly_close_run(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Book every month up to the last change, and return all that is booked.

    With a ``state_dir`` the book is kept between calls. A call writes the last
    booked month again, which may have been open, and later ones; files of
    earlier months are not touched.
    """
    book = os.path.join(state_dir or fresh_run_dir(spark, "monthly_close"), "close")
    closed = close_months(read_table(spark, source_dir, "sales_versions"), read_table(spark, source_dir, "sales_deletions"))
    number = F.col("Year") * 12 + F.col("Month")
    try:
        last = spark.read.schema(CLOSE_SCHEMA).parquet(book).agg(F.max(number)).first()[0]
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        last = None
    due = closed if last is None else closed.where(number >= last)
    due.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Year", "Month").parquet(book)
    return spark.read.schema(CLOSE_SCHEMA).parquet(book).select(COLUMNS)


# ---------------------------------------------------------------------------
# The same result stated as DuckDB SQL.

MONTHLY_CLOSE_RUN_SQL = """
WITH times AS (
  SELECT date_trunc('month', CommittedAt) AS month FROM sales_versions
  UNION SELECT date_trunc('month', DeletedAt) FROM sales_deletions),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM times),
newest AS (
  SELECT m.month, v.SaleID, v.StoreCode, coalesce(v.Amount, 0) AS Amount, v.CommittedAt
  FROM months m JOIN sales_versions v ON v.CommittedAt < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, v.SaleID ORDER BY v.ChangeID DESC) = 1),
held AS (
  SELECT * FROM newest n WHERE NOT EXISTS (
    SELECT 1 FROM sales_deletions d WHERE d.SaleID = n.SaleID AND d.DeletedAt >= n.CommittedAt AND d.DeletedAt < n.month + INTERVAL 1 MONTH)),
pairs AS (
  SELECT coalesce(h.month, b.month + INTERVAL 1 MONTH) AS month, h.SaleID AS now, b.SaleID AS before,
         h.StoreCode AS store, b.StoreCode AS old_store, h.Amount AS amount, b.Amount AS old_amount
  FROM held h FULL JOIN held b ON b.SaleID = h.SaleID AND b.month + INTERVAL 1 MONTH = h.month),
entries AS (
  SELECT month, store, 0 AS added, amount - old_amount AS changed, 0 AS removed FROM pairs
  WHERE now IS NOT NULL AND before IS NOT NULL AND store IS NOT DISTINCT FROM old_store AND amount <> old_amount
  UNION ALL SELECT month, store, amount, 0, 0 FROM pairs WHERE now IS NOT NULL AND (before IS NULL OR store IS DISTINCT FROM old_store)
  UNION ALL SELECT month, old_store, 0, 0, old_amount FROM pairs WHERE before IS NOT NULL AND (now IS NULL OR store IS DISTINCT FROM old_store)),
booked AS (
  SELECT month, store, sum(added) AS added, sum(changed) AS changed, sum(removed) AS removed
  FROM entries WHERE month <= (SELECT max(month) FROM months) GROUP BY month, store),
ends AS (SELECT month, StoreCode, sum(Amount) AS total FROM held GROUP BY month, StoreCode)
SELECT year(b.month), month(b.month), b.store, coalesce(o.total, 0), b.added, b.changed, b.removed, coalesce(c.total, 0)
FROM booked b
LEFT JOIN ends c ON c.month = b.month AND c.StoreCode IS NOT DISTINCT FROM b.store
LEFT JOIN ends o ON o.month + INTERVAL 1 MONTH = b.month AND o.StoreCode IS NOT DISTINCT FROM b.store
"""
