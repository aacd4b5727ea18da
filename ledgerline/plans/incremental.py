"""Timestamp-mark incremental loads of the sales source, safe to rerun.

The source table is rebuilt from its change feed: per SaleID, the committed
version with the greatest ChangeID (replayed copies count once). A load copies
source rows whose change time lies in ``(old mark, new mark]``, where ``old``
is the stored mark of the source and ``new`` the source's latest change time,
fixed before copying. Only these two timestamps reach the Spark driver; rows stay on
executors.

Safe reruns without transactions:

* The control table is append-only. A source's mark is its largest stored
  ``LastLoadedAt``, so it never moves backwards and never touches another
  source's mark.
* Each batch is written to a destination partition named after the **old**
  mark with dynamic partition overwrite. A retry after a failure between the
  copy and the mark update has the same old mark, so it replaces the
  unfinished batch instead of appending a second copy.
* The new mark is appended only after the batch write succeeded.
* The destination's current content is the row of the latest batch per key,
  so later batches upsert earlier ones.

This assumes one writer per source.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import micros_between
from ..operators.dedupe import keep_last_by_key
from ..operators.filters import keep_interval
from ..sources.bucketed import BucketedTable

SOURCE_NAME = "SalesData"
CHANGE_COL = "UpdatedAt"
SOURCE_COLUMNS = ["SaleID", "StoreCode", "Quantity", "Amount", "Status", "Note", "UpdatedAt"]
VERSION_COLUMNS = ["ChangeID", "SaleID", "StoreCode", "Quantity", "Amount", "Status", "Note", "UpdatedAt",
                   "CommittedAt"]
BATCH = "_batch"
NO_MARK_BATCH = -1
_EPOCH = datetime(1970, 1, 1)


def ntz(ts: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, exact to the microsecond, with no zone shift."""
    text = ts if isinstance(ts, str) else ts.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def batch_id(old_mark: datetime | None) -> int:
    """Destination partition of a batch: the old mark in microseconds, or -1."""
    if old_mark is None:
        return NO_MARK_BATCH
    return (old_mark - _EPOCH) // timedelta(microseconds=1)


# ---------------------------------------------------------------------------
# Views of the change feed.


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Each ChangeID once (replayed rows are exact copies)."""
    return versions.dropDuplicates(["ChangeID"])


def source_as_of(versions: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """The source table at ``as_of``: per SaleID its greatest committed ChangeID.

    With ``as_of`` None every version counts. Keeps all version columns.
    """
    rows = versions if as_of is None else versions.where(F.col("CommittedAt") <= ntz(as_of))
    return keep_last_by_key(rows, ["SaleID"], by=["ChangeID"])


def source_table(versions: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """The source table with its own columns only."""
    return source_as_of(versions, as_of).select(*SOURCE_COLUMNS)


def version_history(versions: DataFrame) -> DataFrame:
    """Every version with the commit-time range in which it was the current row.

    Windows run per SaleID, whose versions are few.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("SaleID").orderBy("ChangeID")
    hist = distinct_versions(versions).withColumn("valid_to", F.lead("CommittedAt").over(w))
    return hist.select(
        "ChangeID", "SaleID", "StoreCode", "Quantity", "Amount", "Status", "Note", "UpdatedAt",
        F.col("CommittedAt").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


MERGED_COLUMNS = ["SaleID", "ChangeID", "StoreCode", "Quantity", "Amount", "Status", "Note", "UpdatedAt"]


def latest_change_merge(changes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge changes into a table keyed by SaleID: the latest change time wins.

    Versions without a change time never win; equal times go to the greater
    ChangeID. The result is a max over all versions, so applying changes in
    any order or in several batches gives the same table.
    """
    rows = changes.select(*MERGED_COLUMNS).where(F.col(CHANGE_COL).isNotNull())
    if existing is not None:
        rows = existing.select(*MERGED_COLUMNS).unionByName(rows)
    return keep_last_by_key(rows, ["SaleID"], by=[CHANGE_COL, "ChangeID"])


def merge_new_changes(versions: DataFrame, table: BucketedTable) -> None:
    """Bring the reporting table up to date with the changes committed since its last merge.

    Changes of the last merged commit time are taken again, since others may have
    been committed at that moment; merging a change twice does no harm. Only buckets
    with changed sales are rewritten.
    """
    merged_to = table.latest().get("merged_to")
    changes = versions if merged_to is None else versions.where(F.col("CommittedAt") >= ntz(datetime.fromisoformat(merged_to)))
    latest = changes.agg(F.max("CommittedAt")).first()[0]
    if latest is not None:
        buckets = table.buckets_of(changes.where(F.col(CHANGE_COL).isNotNull()))
        table.replace(latest_change_merge(changes, table.read(buckets)), buckets, merged_to=latest.isoformat())


# ---------------------------------------------------------------------------
# Marks.


def read_mark(control: DataFrame, source: str) -> DataFrame:
    """One row: ``source`` and its largest stored mark (NULL if none)."""
    return (
        control.where(F.col("TableName") == F.lit(source))
        .agg(F.max("LastLoadedAt").alias("LastLoadedAt"))
        .select(F.lit(source).alias("TableName"), "LastLoadedAt")
    )


def next_mark(source: DataFrame, col: str = CHANGE_COL) -> DataFrame:
    """One row: the latest non-NULL change time of the source, or NULL."""
    return source.agg(F.max(col).alias("newwatermark"))


def current_marks(control: DataFrame) -> DataFrame:
    """Each source's mark: its largest stored value (NULL marks kept)."""
    return control.groupBy("TableName").agg(F.max("LastLoadedAt").alias("LastLoadedAt"))


def copy_changes(source: DataFrame, old: datetime | None, new: datetime | None, col: str = CHANGE_COL) -> DataFrame:
    """Rows with ``old < col <= new``; a missing ``old`` is no lower bound."""
    return keep_interval(
        source, col, None if old is None else ntz(old), None if new is None else ntz(new)
    )


# ---------------------------------------------------------------------------
# The stateful load.


class InterruptedLoad(RuntimeError):
    """Raised on purpose after the batch write and before the mark update."""


@dataclass
class LoadState:
    """Where one source's load keeps its control table, batches and run log."""

    root: str

    @property
    def control(self) -> str:
        return os.path.join(self.root, "control")

    @property
    def destination(self) -> str:
        return os.path.join(self.root, "destination")

    @property
    def runs(self) -> str:
        return os.path.join(self.root, "runs")


@dataclass
class LoadResult:
    source: str
    old_mark: datetime | None
    new_mark: datetime | None
    copied_rows: int
    batch: int | None


def prepare_state(state: LoadState, marks: DataFrame, source: DataFrame) -> None:
    """Start a load: an empty destination, then the control table from existing marks."""
    empty = source.limit(0).withColumn(BATCH, F.lit(None).cast("bigint"))
    empty.write.mode("overwrite").partitionBy(BATCH).parquet(state.destination)
    marks.select("TableName", F.col("LastLoadedAt").cast("timestamp_ntz")).write.mode("overwrite").parquet(
        state.control
    )


def is_prepared(spark: SparkSession, state: LoadState) -> bool:
    """Whether ``prepare_state`` has finished for this state before."""
    try:
        control_table(spark, state)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def control_table(spark: SparkSession, state: LoadState) -> DataFrame:
    return spark.read.parquet(state.control)


def stored_mark(spark: SparkSession, state: LoadState, source: str) -> datetime | None:
    return read_mark(control_table(spark, state), source).first()["LastLoadedAt"]


def destination_table(
    spark: SparkSession, state: LoadState, source: DataFrame, keys: list[str] | None = ("SaleID",)
) -> DataFrame:
    """Current destination: per key the row of the latest batch (an upsert view).

    ``source`` gives the row schema; batches carry the same columns.
    """
    schema = source.limit(0).withColumn(BATCH, F.lit(None).cast("bigint")).schema
    dest = spark.read.schema(schema).parquet(state.destination)
    if keys:
        dest = keep_last_by_key(dest, list(keys), by=[BATCH])
    return dest.select(*source.columns)


def incremental_load(
    spark: SparkSession,
    source: DataFrame,
    state: LoadState,
    source_name: str = SOURCE_NAME,
    col: str = CHANGE_COL,
    fail_before_mark: bool = False,
    run_time: datetime | None = None,
) -> LoadResult:
    """One incremental run: read the mark, copy what changed since, then store the new mark.

    The source is read once: the new mark is the latest change time among the
    copied rows, so no change can fall between the mark and the copy. Copies
    nothing when the source has no change time or none after the mark.
    The batch replaces any earlier attempt with the same old mark. With
    ``fail_before_mark`` the run stops after writing its batch, as a crash
    before the mark update would.
    """
    old = stored_mark(spark, state, source_name)
    bid = batch_id(old)
    seen = Observation(f"copied_{bid}")
    changed = source.where(F.col(col).isNotNull()) if old is None else copy_changes(source, old, None, col)
    (
        changed.withColumn(BATCH, F.lit(bid).cast("bigint"))
        .observe(seen, F.count(F.lit(1)).alias("rows"), F.max(col).cast("string").alias("latest"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(state.destination)
    )
    copied, latest = seen.get.get("rows", 0), seen.get.get("latest")
    if not copied:
        _log_run(spark, state, source_name, old, old, 0, run_time)
        return LoadResult(source_name, old, old, 0, None)
    new = datetime.fromisoformat(latest)
    if fail_before_mark:
        raise InterruptedLoad(f"stopped after writing batch {bid} of {source_name}")
    _store_mark(spark, state, source_name, new)
    _log_run(spark, state, source_name, old, new, copied, run_time)
    return LoadResult(source_name, old, new, copied, bid)


def _store_mark(spark: SparkSession, state: LoadState, source_name: str, new: datetime) -> None:
    row = spark.range(1).select(F.lit(source_name).alias("TableName"), ntz(new).alias("LastLoadedAt"))
    row.write.mode("append").parquet(state.control)


def _log_run(spark, state, source_name, old, new, copied, run_time) -> None:
    row = spark.range(1).select(
        F.lit(source_name).alias("TableName"),
        (ntz(run_time) if run_time else F.lit(None).cast("timestamp_ntz")).alias("run_time"),
        (ntz(old) if old else F.lit(None).cast("timestamp_ntz")).alias("old_mark"),
        (ntz(new) if new else F.lit(None).cast("timestamp_ntz")).alias("new_mark"),
        F.lit(copied).cast("bigint").alias("copied_rows"),
        F.current_timestamp().alias("finished_at"),
    )
    row.write.mode("append").parquet(state.runs)


def compact_destination(spark: SparkSession, state: LoadState, source: DataFrame, target: str,
                        keys: list[str] | None = ("SaleID",)) -> str:
    """Write the destination's current view (latest batch per key) to a new location.

    The batch history stays where it is; readers can switch to the compact
    copy, and later batches keep landing in the original destination.
    """
    destination_table(spark, state, source, keys).write.mode("errorifexists").parquet(target)
    return target


def run_log(spark: SparkSession, state: LoadState) -> DataFrame:
    """Each finished run's bounds and copied row count."""
    return spark.read.parquet(state.runs)


# ---------------------------------------------------------------------------
# Series of runs.

INITIAL_MARK_TIME = datetime(2024, 3, 1)


def series_run_times(last_commit: datetime) -> list[datetime]:
    """Run schedule: mid-January, the first of each month Feb to Sep, then after the last commit."""
    times = [datetime(2024, 1, 15)] + [datetime(2024, m, 1) for m in range(2, 10)]
    return times + [max(last_commit, times[-1])]


def load_series(
    spark: SparkSession, versions: DataFrame, marks: DataFrame, state: LoadState, run_times: list[datetime]
) -> list[LoadResult]:
    """Run the load at each time in ``run_times`` against the source as it stood then."""
    prepare_state(state, marks, source_table(versions))
    results = []
    for t in run_times:
        results.append(incremental_load(spark, source_table(versions, t), state, run_time=t))
    return results


def marks_in_force(results: list[LoadResult], run_times: list[datetime], initial: tuple[datetime, datetime]) -> list:
    """``(run_time, mark after the run)`` pairs in run order, initial load first.

    The load that stored the initial mark ran before any series run at the
    same instant, since that run read the mark.
    """
    ordered = [(initial[0], 0, initial[1])] + [(t, 1, r.new_mark) for t, r in zip(run_times, results)]
    return [(t, m) for t, _, m in sorted(ordered, key=lambda p: (p[0], p[1]))]


def mark_at(col: str, pairs: list[tuple[datetime, datetime | None]]) -> Column:
    """The mark in force at the instant in ``col``: that of the last run strictly before it.

    ``pairs`` are ``(run time, mark after it)`` in run order.

    The schedule is short (one entry per run), so it becomes one CASE
    expression evaluated on executors instead of a join.
    """
    expr = F.lit(None).cast("timestamp_ntz")
    for t, mark in pairs:
        value = ntz(mark) if mark is not None else F.lit(None).cast("timestamp_ntz")
        expr = F.when(F.col(col) > ntz(t), value).otherwise(expr)
    return expr


def missed_versions(versions: DataFrame, pairs: list[tuple[datetime, datetime | None]]) -> DataFrame:
    """Versions a mark-based series never copies, with the reason."""
    v = distinct_versions(versions).withColumn("mark_at_commit", mark_at("CommittedAt", pairs))
    reason = (
        F.when(F.col("UpdatedAt").isNull(), F.lit("null_updated_at"))
        .when(F.col("mark_at_commit").isNotNull() & (F.col("UpdatedAt") <= F.col("mark_at_commit")),
              F.lit("late_commit"))
    )
    return v.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "ChangeID", "SaleID", "UpdatedAt", "CommittedAt", "mark_at_commit", "reason"
    )


def reconcile(destination: DataFrame, source: DataFrame, since: datetime) -> DataFrame:
    """Sales where the loaded destination differs from the source table.

    Compared: sales in the destination, and source sales changed after
    ``since`` or without a change time. ``missing`` if absent from the
    destination, ``stale`` if any column differs (NULL equals NULL).
    """
    d = destination.select(*[F.col(c).alias(f"d_{c}") for c in SOURCE_COLUMNS])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in SOURCE_COLUMNS])
    joined = s.join(d, F.col("s_SaleID") == F.col("d_SaleID"), "full_outer")
    in_scope = F.col("d_SaleID").isNotNull() | F.col("s_UpdatedAt").isNull() | (F.col("s_UpdatedAt") > ntz(since))
    differs = F.lit(False)
    for c in SOURCE_COLUMNS[1:]:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"d_{c}"))
    status = F.when(F.col("d_SaleID").isNull(), F.lit("missing")).when(
        F.col("s_SaleID").isNull() | differs, F.lit("stale")
    )
    return joined.where(in_scope).withColumn("status", status).where(F.col("status").isNotNull()).select(
        F.coalesce("s_SaleID", "d_SaleID").alias("SaleID"), "status",
        F.col("d_UpdatedAt").alias("dest_UpdatedAt"), F.col("s_UpdatedAt").alias("source_UpdatedAt"),
    )


def commit_lag_profile(versions: DataFrame) -> DataFrame:
    """Per day of change time: versions, those visible over a day late, and the largest lag."""
    v = distinct_versions(versions).where(F.col("UpdatedAt").isNotNull())
    lag = micros_between("UpdatedAt", "CommittedAt")
    return (
        v.withColumn("_lag", lag)
        .groupBy(F.to_date("UpdatedAt").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(F.col("_lag") > F.lit(86_400_000_000), 1)).alias("late_versions"),
            F.max("_lag").alias("max_lag_us"),
        )
    )
