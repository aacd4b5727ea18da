"""Streaming jobs over a source folder: each reads its raw table as a stream,
processes everything available, and returns the maintained result.

``state_dir`` keeps a stream's checkpoint and outputs between calls, so that a
later call processes only rows that are new. Without it, each call starts anew in a
folder of its own under the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..plans import ecommerce as ec
from ..plans.ecommerce_jobs import MONTHLY_COLUMNS, REGION_COLUMNS
from ..session import audit_time, fresh_run_dir
from ..sources import schemas
from ..sources.tables import read_table
from . import feed
from . import orders as ost
from .quarantine import OrdersQuarantine


def _orders_run(spark: SparkSession, source_dir: str, label: str, reports: tuple[str, ...], state_dir: str | None):
    stream = ost.OrdersStream(state_dir or fresh_run_dir(spark, label))
    at = audit_time()
    ost.run_orders_stream(spark, feed.stream_table(spark, source_dir, "shop_orders"), stream, reports=reports, at=at)
    raw_like = spark.createDataFrame([], read_table(spark, source_dir, "shop_orders").schema)
    return stream, raw_like, at


def stream_orders_cleaning(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    stream, raw_like, at = _orders_run(spark, source_dir, "stream_orders", (), state_dir)
    return ost.silver_orders(spark, stream, raw_like, at)


def stream_monthly_revenue(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    stream, raw_like, at = _orders_run(spark, source_dir, "stream_monthly", ("monthly",), state_dir)
    like = spark.createDataFrame([], ost.MONTH_STATE_SCHEMA)
    return ost.monthly_report(ost.latest_snapshot(spark, stream.monthly, like)).select(*MONTHLY_COLUMNS)


def stream_regional_sales(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    stream, raw_like, at = _orders_run(spark, source_dir, "stream_regional", ("regional",), state_dir)
    like = ec.regional_sales(ec.clean_orders(raw_like, at)).limit(0)
    return ost.regional_snapshot(spark, stream, like).select(*REGION_COLUMNS)


def stream_orders_quarantine(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Order rows that cleaning removes, each with the first rule that removed it."""
    orders = feed.stream_table(spark, source_dir, "shop_orders")
    quarantine = OrdersQuarantine(spark, state_dir or fresh_run_dir(spark, "orders_quarantine"), orders.schema)
    quarantine.run(orders)
    return quarantine.read()


def _versions_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.stream_table(spark, source_dir, "sales_versions")


def stream_sales_feed_apply(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or fresh_run_dir(spark, "feed_apply")
    feed.apply_feed(spark, _versions_stream(spark, source_dir), root)
    return feed.replica(spark, root)


def stream_feed_replay_dedupe(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or fresh_run_dir(spark, "feed_dedupe")
    feed.dedupe_feed(_versions_stream(spark, source_dir), root)
    return spark.read.schema(schemas.SALES_VERSIONS).parquet(os.path.join(root, "log"))


def stream_late_change_alerts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or fresh_run_dir(spark, "late_alerts")
    feed.late_change_alerts(_versions_stream(spark, source_dir), root)
    return spark.read.schema(feed.ALERT_SCHEMA).parquet(os.path.join(root, "alerts"))


def stream_store_hourly_totals(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or fresh_run_dir(spark, "store_hourly")
    feed.store_hourly_totals(_versions_stream(spark, source_dir), root)
    return spark.read.schema(feed.HOURLY_SCHEMA).parquet(os.path.join(root, "totals"))


# ---------------------------------------------------------------------------
# The final state of the feed streams stated as DuckDB SQL.

SALES_FEED_REPLICA_SQL = """
SELECT SaleID, ChangeID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY SaleID ORDER BY ChangeID DESC) AS rn FROM sales_versions)
WHERE rn = 1
"""

FEED_DISTINCT_VERSIONS_SQL = """
SELECT DISTINCT ChangeID, SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt, CommittedAt
FROM sales_versions
"""

LATE_CHANGE_ALERTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM sales_versions WHERE UpdatedAt IS NOT NULL),
l AS (SELECT *, epoch_us(CommittedAt) - epoch_us(UpdatedAt) AS lag FROM v)
SELECT ChangeID, SaleID, UpdatedAt, CommittedAt, CAST(lag AS DOUBLE) / 3600000000.0 AS lag_hours
FROM l WHERE lag > 86400000000
"""
