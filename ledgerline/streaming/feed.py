"""The sales change feed processed as a stream.

* A replica of the source table: Spark's state store keeps, per SaleID, the
  version with the greatest ChangeID; update-mode batches are logged by batch
  id (a replayed batch replaces itself), and the replica is the latest logged
  version per SaleID.
* An append-only log of distinct versions: ``dropDuplicates`` on ChangeID
  remembers every id in the checkpointed state, so replays are dropped
  however late they come, across restarts too.
* Late-change alerts over the deduplicated feed.
* Hourly amount totals per store with a lateness limit on the change time.

File sinks with a checkpoint are exactly-once, so restarts neither lose nor
repeat rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import micros_between
from ..operators.dedupe import keep_last_by_key
from ..sources import schemas

BATCH = "_batch"
REPLICA_COLUMNS = ["SaleID", "ChangeID", "StoreCode", "Quantity", "Amount", "Status", "Note", "UpdatedAt"]
LATE_AFTER_US = 86_400_000_000
ALERT_SCHEMA = "ChangeID bigint, SaleID bigint, UpdatedAt timestamp_ntz, CommittedAt timestamp_ntz, lag_hours double"
HOURLY_SCHEMA = "StoreCode string, hour_start timestamp, amount decimal(38,2), versions bigint"


def stream_files(spark: SparkSession, folder: str, schema: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files landing in ``folder`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table stored as ``<name>.parquet`` in ``source_dir``, which may be one file or a folder of files."""
    # As a pattern, the path may name a file as well; a plain path of a stream must be a folder.
    path = os.path.join(source_dir, f"{{{name}.parquet}}")
    return stream_files(spark, path, schemas.BY_NAME[name], max_files_per_trigger=max_files_per_trigger)


def _run(writer, available_now: bool):
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def apply_feed(spark: SparkSession, versions: DataFrame, root: str, available_now: bool = True):
    """Maintain a replica keyed by SaleID from the streaming feed ``versions``."""
    latest = keep_last_by_key(versions, ["SaleID"], by=["ChangeID"]).select(*REPLICA_COLUMNS)
    log = os.path.join(root, "replica_log")
    like = spark.createDataFrame([], latest.schema)
    like.withColumn(BATCH, F.lit(None).cast("bigint")).write.mode("ignore").partitionBy(BATCH).parquet(log)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(log)
        )

    writer = latest.writeStream.outputMode("update").foreachBatch(apply_batch).option(
        "checkpointLocation", os.path.join(root, "checkpoint"))
    return _run(writer, available_now)


def replica(spark: SparkSession, root: str) -> DataFrame:
    """The replica as of the last completed batch."""
    schema = "SaleID bigint, ChangeID bigint, StoreCode string, Quantity int, Amount decimal(18,2), " \
             "Status string, Note string, UpdatedAt timestamp_ntz, _batch bigint"
    log = spark.read.schema(schema).parquet(os.path.join(root, "replica_log"))
    return keep_last_by_key(log, ["SaleID"], by=["ChangeID", BATCH]).select(*REPLICA_COLUMNS)


def dedupe_feed(versions: DataFrame, root: str, available_now: bool = True):
    """Append each distinct ChangeID once to a Parquet log under ``root``."""
    distinct = versions.dropDuplicates(["ChangeID"])
    writer = (
        distinct.writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(root, "log"))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )
    return _run(writer, available_now)


def late_change_alerts(versions: DataFrame, root: str, available_now: bool = True):
    """Alert once per version visible more than a day after its change time."""
    lag = micros_between("UpdatedAt", "CommittedAt")
    alerts = (
        versions.dropDuplicates(["ChangeID"])
        .where(F.col("UpdatedAt").isNotNull())
        .withColumn("_lag", lag)
        .where(F.col("_lag") > F.lit(LATE_AFTER_US))
        .select("ChangeID", "SaleID", "UpdatedAt", "CommittedAt",
                (F.col("_lag").cast("double") / F.lit(3_600_000_000.0)).alias("lag_hours"))
    )
    writer = (
        alerts.writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(root, "alerts"))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )
    return _run(writer, available_now)


def store_hourly_totals(versions: DataFrame, root: str, lateness: str = "1 day", available_now: bool = True):
    """Amount totals per store and hour of change time, final once the hour is closed.

    Event time is the change time. Versions arriving more than ``lateness``
    behind the latest change time seen are past the watermark and not
    counted; replays within it are dropped. Versions without a change time
    cannot be placed in an hour and are skipped.
    """
    # Event time must be a zoned timestamp: take the change time's microseconds
    # since the epoch as an instant, so no session time zone shifts any hour.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    event_time = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("UpdatedAt")))
    timed = versions.where(F.col("UpdatedAt").isNotNull()).withColumn("_et", event_time)
    totals = (
        timed.withWatermark("_et", lateness)
        .dropDuplicatesWithinWatermark(["ChangeID"])
        .groupBy("StoreCode", F.window("_et", "1 hour"), F.date_trunc("hour", "UpdatedAt").alias("hour_start"))
        .agg(F.sum("Amount").cast("decimal(38,2)").alias("amount"), F.count(F.lit(1)).alias("versions"))
        .select("StoreCode", "hour_start", "amount", "versions")
    )
    writer = (
        totals.writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(root, "totals"))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
    )
    return _run(writer, available_now)
