"""Order cleaning and its reports, maintained continuously as order rows arrive.

The survivor of every OrderID is kept by Spark's state store: a streaming
aggregation takes the minimum of the ordering struct per key (the same rule
as batch cleaning), and in update mode each micro-batch emits the keys whose
survivor changed. A ``foreachBatch`` sink writes those survivors to a log
partitioned by batch id with dynamic partition overwrite, so a batch replayed
after a restart replaces its own output and nothing is applied twice. The
silver table is the latest logged survivor per key, cleaned.

The monthly report is kept as exact per-month sums and counts. Each batch
looks up the previous survivors of only the keys it changed, and applies
signed changes: a previous valid survivor comes out and the new one goes in.
The regional report keeps per (state, month) sums and counts the same way,
plus a batch-keyed log of signed per-customer order counts: distinct
customers are recounted only for the groups a batch touched, from those
groups' history, and running totals are recomputed over the small group
table. Every snapshot and log entry is a batch-id partition, so a replayed
batch replaces its own.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..functions.money import rounded_mean
from ..operators.dedupe import keep_first_by_key, keep_last_by_key
from ..operators.filters import known_only
from ..operators.metrics import running_total
from ..plans import ecommerce as ec
from ..session import audit_time

BATCH = "_batch"


@dataclass
class OrdersStream:
    """Folders of one continuously maintained order pipeline."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    @property
    def survivors(self) -> str:
        return self.path("survivors")

    @property
    def monthly(self) -> str:
        return self.path("monthly_revenue")

    @property
    def regional(self) -> str:
        return self.path("regional_sales")

    @property
    def regional_groups(self) -> str:
        return self.path("regional_groups")

    @property
    def regional_customers(self) -> str:
        return self.path("regional_customers")

    @property
    def compactions(self) -> str:
        return self.path("compactions")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _read_log(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    schema = like.limit(0).withColumn(BATCH, F.lit(None).cast("bigint")).schema
    return spark.read.schema(schema).parquet(path)


def _start_empty(like: DataFrame, path: str) -> None:
    like.limit(0).withColumn(BATCH, F.lit(None).cast("bigint")).write.mode("ignore").partitionBy(BATCH).parquet(path)


def latest_snapshot(spark: SparkSession, path: str, like: DataFrame, before: int | None = None) -> DataFrame:
    """The newest complete snapshot, optionally the newest before a batch id."""
    snaps = _read_log(spark, path, like)
    if before is not None:
        snaps = snaps.where(F.col(BATCH) < before)
    last = snaps.agg(F.max(BATCH)).first()[0]
    if last is None:
        return like.limit(0)
    return snaps.where(F.col(BATCH) == last).drop(BATCH)


def regional_snapshot(spark: SparkSession, stream: OrdersStream, like: DataFrame, before: int | None = None) -> DataFrame:
    """The regional report as of the newest batch, optionally the newest before a batch id.

    The batch is found from the group sums, which always have rows: the report
    itself has none when a batch took away the last valid order.
    """
    groups = _read_log(spark, stream.regional_groups, spark.createDataFrame([], GROUP_STATE_SCHEMA))
    if before is not None:
        groups = groups.where(F.col(BATCH) < before)
    last = groups.agg(F.max(BATCH)).first()[0]
    return _read_log(spark, stream.regional, like).where(F.col(BATCH) == F.lit(last)).drop(BATCH)


COMPACTION_SCHEMA = "upto bigint, survivors string, customers string"


def last_compaction(spark: SparkSession, stream: OrdersStream, before: int | None = None):
    """The newest compaction (``upto`` batch and base folders), or None.

    ``before`` limits it to compactions of batches before that id, so a
    replayed batch reads the same inputs as its first attempt.
    """
    log = spark.read.schema(COMPACTION_SCHEMA).parquet(stream.compactions)
    if before is not None:
        log = log.where(F.col("upto") < before)
    return log.orderBy(F.col("upto").desc()).first()


def _log_with_base(spark, path: str, base: str | None, upto_base: int | None, like: DataFrame) -> DataFrame:
    log = _read_log(spark, path, like)
    if base is None:
        return log
    # Partitions up to the compacted batch are pruned; the base stands in for them.
    stored = spark.read.schema(like.limit(0).withColumn(BATCH, F.lit(None).cast("bigint")).schema).parquet(base)
    return stored.unionByName(log.where(F.col(BATCH) > upto_base))


def survivor_log(spark: SparkSession, stream: OrdersStream, raw_like: DataFrame, before: int | None = None):
    last = last_compaction(spark, stream, before)
    if last is None:
        return _read_log(spark, stream.survivors, raw_like)
    return _log_with_base(spark, stream.survivors, last["survivors"], last["upto"], raw_like)


def survivor_view(spark: SparkSession, stream: OrdersStream, raw_like: DataFrame, upto: int | None = None) -> DataFrame:
    """Current survivor per OrderID in raw form (before validity rules)."""
    log = survivor_log(spark, stream, raw_like, None if upto is None else upto + 1)
    if upto is not None:
        log = log.where(F.col(BATCH) <= upto)
    return keep_last_by_key(log, ["OrderID"], by=[BATCH]).select(*raw_like.columns)


def compact(spark: SparkSession, stream: OrdersStream, raw_like: DataFrame, upto: int,
            with_customers: bool = False) -> None:
    """Store the survivors (and per-customer counts) as of batch ``upto`` as a base.

    Each compaction writes new folders and is recorded last, in an
    append-only table; nothing earlier is removed. Later reads take the
    newest base plus only the log partitions after it.
    """
    tag = f"upto-{upto}-{uuid.uuid4().hex[:8]}"
    survivors_base = stream.path(os.path.join("bases", tag, "survivors"))
    survivor_view(spark, stream, raw_like, upto).withColumn(BATCH, F.lit(upto).cast("bigint")).write.parquet(
        survivors_base)
    customers_base = ""
    if with_customers:
        customers_base = stream.path(os.path.join("bases", tag, "customers"))
        history = customer_log(spark, stream, upto + 1).where(F.col(BATCH) <= upto)
        (
            history.groupBy(*_GROUP, "CustomerID").agg(F.sum("n").cast("bigint").alias("n")).where(F.col("n") != 0)
            .withColumn(BATCH, F.lit(upto).cast("bigint")).write.parquet(customers_base)
        )
    record = spark.range(1).select(
        F.lit(upto).cast("bigint").alias("upto"), F.lit(survivors_base).alias("survivors"),
        F.lit(customers_base).alias("customers"),
    )
    record.write.mode("append").parquet(stream.compactions)


def customer_log(spark: SparkSession, stream: OrdersStream, before: int | None = None) -> DataFrame:
    like = spark.createDataFrame([], CUSTOMER_COUNT_SCHEMA)
    last = last_compaction(spark, stream, before)
    if last is None or not last["customers"]:
        return _read_log(spark, stream.regional_customers, like)
    return _log_with_base(spark, stream.regional_customers, last["customers"], last["upto"], like)


def survivors_of(spark: SparkSession, stream: OrdersStream, raw_like: DataFrame, keys: DataFrame,
                 upto: int) -> DataFrame:
    """Survivors, as of batch ``upto``, of the OrderIDs in ``keys`` only.

    The log is narrowed to those keys before the latest-batch pick, so only
    their rows are shuffled.
    """
    log = survivor_log(spark, stream, raw_like, upto + 1).where(F.col(BATCH) <= upto)
    mine = log.join(keys.select("OrderID").where(F.col("OrderID").isNotNull()), "OrderID", "left_semi")
    return keep_last_by_key(mine, ["OrderID"], by=[BATCH]).select(*raw_like.columns)


MONTH_STATE_SCHEMA = "Year int, Month int, revenue decimal(38,2), orders bigint"


def month_state_deltas(previous: DataFrame, current: DataFrame, at: datetime) -> DataFrame:
    """Signed per-month changes: previous valid survivors out, current ones in."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        clean = ec.clean_orders(rows, at)
        return clean.select(
            year_of("OrderDate").alias("Year"), month_of("OrderDate").alias("Month"),
            (F.col("NetAmount") * F.lit(sign)).cast("decimal(38,2)").alias("revenue"),
            F.lit(sign).cast("bigint").alias("orders"),
        )
    both = signed(previous, -1).unionByName(signed(current, 1))
    return both.groupBy("Year", "Month").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )


def monthly_report(state: DataFrame) -> DataFrame:
    """The monthly revenue report from per-month exact sums and counts."""
    return state.where(F.col("orders") > 0).select(
        "Year", "Month", F.col("revenue").alias("TotalRevenue"), F.col("orders").alias("TotalOrders"),
        rounded_mean("revenue", "orders").alias("AvgOrderValue"),
    )


GROUP_STATE_SCHEMA = "ShippingState string, Year int, Month int, revenue decimal(38,2), orders bigint"
CUSTOMER_COUNT_SCHEMA = "ShippingState string, Year int, Month int, CustomerID bigint, n bigint"
_GROUP = ["ShippingState", "Year", "Month"]


def regional_deltas(previous: DataFrame, current: DataFrame, at: datetime) -> DataFrame:
    """Signed order rows of the regional report: previous valid survivors out,
    current ones in (NULL and ``Unknown`` states excluded)."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        clean = known_only(ec.clean_orders(rows, at), "ShippingState", ec.UNKNOWN)
        return clean.select(
            "ShippingState", year_of("OrderDate").alias("Year"), month_of("OrderDate").alias("Month"),
            "CustomerID", (F.col("NetAmount") * F.lit(sign)).cast("decimal(38,2)").alias("revenue"),
            F.lit(sign).cast("bigint").alias("orders"),
        )
    return signed(previous, -1).unionByName(signed(current, 1))


def regional_report(groups: DataFrame, customers: DataFrame) -> DataFrame:
    """The regional report from per-group sums and distinct-customer counts."""
    joined = groups.where(F.col("orders") > 0).join(customers, _GROUP, "left")
    report = joined.select(
        *_GROUP, F.coalesce("TotalCustomers", F.lit(0)).cast("bigint").alias("TotalCustomers"),
        F.col("orders").alias("TotalOrders"), F.col("revenue").alias("TotalRevenue"),
        rounded_mean("revenue", "orders").alias("AvgOrderValue"),
    )
    return running_total(report, ["ShippingState"], ["Year", "Month"], "TotalRevenue", "revenuebyState")


def silver_orders(spark: SparkSession, stream: OrdersStream, raw_like: DataFrame, at: datetime,
                  upto: int | None = None) -> DataFrame:
    return ec.clean_orders(survivor_view(spark, stream, raw_like, upto), at)


def run_orders_stream(
    spark: SparkSession,
    orders: DataFrame,
    stream: OrdersStream,
    reports: tuple[str, ...] = (),
    at: datetime | None = None,
    available_now: bool = True,
    compact_every: int | None = None,
):
    """Start (or resume) the stream over ``orders``, a streaming DataFrame.

    ``reports`` may name ``monthly`` and ``regional`` (both read only order
    columns, so no customer or product join is needed). With
    ``available_now`` the call processes everything available and returns;
    otherwise it returns the running query. With ``compact_every`` the
    survivor and customer-count logs are compacted after every that many
    batches, so later batches scan only a base and recent partitions.
    """
    at = at or audit_time()
    raw_like = spark.createDataFrame([], orders.schema)
    survivors = keep_first_by_key(orders, ["OrderID"])
    month_like = spark.createDataFrame([], MONTH_STATE_SCHEMA)
    regional_like = ec.regional_sales(ec.clean_orders(raw_like, at))
    group_like = spark.createDataFrame([], GROUP_STATE_SCHEMA)
    customer_like = spark.createDataFrame([], CUSTOMER_COUNT_SCHEMA)
    _start_empty(raw_like, stream.survivors)
    spark.createDataFrame([], COMPACTION_SCHEMA).write.mode("ignore").parquet(stream.compactions)
    if "monthly" in reports:
        _start_empty(month_like, stream.monthly)
    if "regional" in reports:
        _start_empty(regional_like, stream.regional)
        _start_empty(group_like, stream.regional_groups)
        _start_empty(customer_like, stream.regional_customers)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*raw_like.columns)
        _write_batch(changed, stream.survivors, batch_id)
        if "monthly" in reports:
            previous = survivors_of(spark, stream, raw_like, changed, upto=batch_id - 1)
            deltas = month_state_deltas(previous, changed, at)
            state = latest_snapshot(spark, stream.monthly, month_like, before=batch_id)
            merged = state.unionByName(deltas).groupBy("Year", "Month").agg(
                F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
            )
            # Months left without orders stay as rows of zeros, so a snapshot is never missing.
            _write_batch(merged, stream.monthly, batch_id)
        if "regional" in reports:
            previous = survivors_of(spark, stream, raw_like, changed, upto=batch_id - 1)
            deltas = regional_deltas(previous, changed, at)
            per_customer = deltas.groupBy(*_GROUP, "CustomerID").agg(F.sum("orders").cast("bigint").alias("n"))
            _write_batch(per_customer.where(F.col("n") != 0), stream.regional_customers, batch_id)
            group_delta = deltas.groupBy(*_GROUP).agg(
                F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
            )
            groups = latest_snapshot(spark, stream.regional_groups, group_like, before=batch_id).unionByName(
                group_delta).groupBy(*_GROUP).agg(
                F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))
            _write_batch(groups, stream.regional_groups, batch_id)
            # Distinct customers change only in touched groups; count them from
            # those groups' customer history alone.
            touched = group_delta.select(*_GROUP).distinct()
            history = customer_log(spark, stream, batch_id).where(F.col(BATCH) <= batch_id)
            recounted = (
                history.join(touched, _GROUP, "left_semi").groupBy(*_GROUP, "CustomerID")
                .agg(F.sum("n").alias("n")).where(F.col("n") > 0)
                .groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("TotalCustomers"))
            )
            before = regional_snapshot(spark, stream, regional_like, before=batch_id).select(
                *_GROUP, "TotalCustomers")
            customers = before.join(touched, _GROUP, "left_anti").unionByName(recounted)
            current_groups = latest_snapshot(spark, stream.regional_groups, group_like)
            report = regional_report(current_groups, customers)
            _write_batch(report, stream.regional, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, stream, raw_like, batch_id, with_customers="regional" in reports)

    writer = (
        survivors.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", stream.checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()
