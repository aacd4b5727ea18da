"""Incremental-load jobs over a source folder holding ``sales_versions`` and
``load_marks``.

Stateful jobs (loads, series, restarts) keep their control table, batches
and run log in a new folder under the session's shared folder for each run,
starting from the marks in ``load_marks``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_run_dir
from ..sources.bucketed import BucketedTable
from ..sources.tables import read_table
from . import incremental as inc

COPY_AFTER = datetime(2024, 3, 1)
COPY_UNTIL = datetime(2024, 4, 15)
SNAPSHOT_AT = datetime(2024, 4, 1)


def _versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_versions")


def _marks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "load_marks")


def _state(spark: SparkSession, label: str) -> inc.LoadState:
    return inc.LoadState(fresh_run_dir(spark, label))


def read_load_mark(spark: SparkSession, source_dir: str, source: str = inc.SOURCE_NAME) -> DataFrame:
    return inc.read_mark(_marks(spark, source_dir), source)


def next_load_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest change time of the source; only the columns that decide it are read."""
    return inc.next_mark(inc.source_as_of(_versions(spark, source_dir).select("SaleID", "ChangeID", inc.CHANGE_COL)))


def copy_changed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.copy_changes(inc.source_table(_versions(spark, source_dir)), COPY_AFTER, COPY_UNTIL)


def source_snapshot_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.source_as_of(_versions(spark, source_dir), SNAPSHOT_AT).select(*inc.VERSION_COLUMNS)


def sale_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.version_history(_versions(spark, source_dir))


def sales_upsert_merge(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert the changes into a stored reporting table, by SaleID, and return it.

    ``state_dir`` keeps the table between calls; a later call merges only changes
    committed since. Without it every call starts from an empty table.
    """
    versions = _versions(spark, source_dir)
    root = state_dir or fresh_run_dir(spark, "upsert_merge")
    table = BucketedTable(spark, root, versions.select(*inc.MERGED_COLUMNS).schema, "SaleID")
    inc.merge_new_changes(versions, table)
    return table.read()


def _load_once(spark, source_dir, label, marks=None, fail_first=False, state_dir=None):
    versions = _versions(spark, source_dir)
    source = inc.source_table(versions)
    state = inc.LoadState(state_dir) if state_dir else _state(spark, label)
    if not (state_dir and inc.is_prepared(spark, state)):
        inc.prepare_state(state, marks if marks is not None else _marks(spark, source_dir), source)
    if fail_first:
        try:
            inc.incremental_load(spark, source, state, fail_before_mark=True)
        except inc.InterruptedLoad:
            pass
    inc.incremental_load(spark, source, state)
    return state, source


def incremental_sales_load(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """One run from the stored SalesData mark; returns the destination after it.

    ``state_dir`` keeps the marks and the destination between calls: the first
    call starts there from the source's ``load_marks``, later ones copy only
    what changed since. Without it every call starts anew.
    """
    state, source = _load_once(spark, source_dir, "sales_load", state_dir=state_dir)
    return inc.destination_table(spark, state, source)


def incremental_restart_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run that stops before storing its mark, then the restart; returns the destination."""
    state, source = _load_once(spark, source_dir, "sales_restart", fail_first=True)
    return inc.destination_table(spark, state, source)


def incremental_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SalesData load as if it had no stored mark; returns the destination."""
    marks = _marks(spark, source_dir)
    no_mark = marks.withColumn(
        "LastLoadedAt",
        F.when(F.col("TableName") == inc.SOURCE_NAME, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("LastLoadedAt")),
    )
    state, source = _load_once(spark, source_dir, "first_load", marks=no_mark)
    return inc.destination_table(spark, state, source)


def advance_load_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the changed rows, store the new mark, and return every source's mark."""
    state, _ = _load_once(spark, source_dir, "advance_mark")
    return inc.current_marks(inc.control_table(spark, state))


def _series(spark: SparkSession, source_dir: str):
    versions = _versions(spark, source_dir)
    last_commit = versions.agg(F.max("CommittedAt")).first()[0]
    times = inc.series_run_times(last_commit)
    state = _state(spark, "series")
    results = inc.load_series(spark, versions, _marks(spark, source_dir), state, times)
    return versions, state, times, results


def series_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """The destination after a series of loads that copy changes alone."""
    versions, state, _, _ = _series(spark, source_dir)
    return inc.destination_table(spark, state, inc.source_table(versions))


def incremental_load_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_destination(spark, source_dir)


def incremental_series_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record each series run leaves: run time, bounds and rows copied."""
    _, state, _, _ = _series(spark, source_dir)
    return inc.run_log(spark, state).select("run_time", "old_mark", "new_mark", "copied_rows")


def missed_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    versions, _, times, results = _series(spark, source_dir)
    initial = inc.read_mark(_marks(spark, source_dir), inc.SOURCE_NAME).first()["LastLoadedAt"]
    pairs = inc.marks_in_force(results, times, (initial, initial)) if initial else [
        (t, r.new_mark) for t, r in zip(times, results)
    ]
    return inc.missed_versions(versions, pairs)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    versions, state, _, _ = _series(spark, source_dir)
    source = inc.source_table(versions)
    dest = inc.destination_table(spark, state, source)
    initial = inc.read_mark(_marks(spark, source_dir), inc.SOURCE_NAME).first()["LastLoadedAt"]
    return inc.reconcile(dest, source, initial or inc.INITIAL_MARK_TIME)


def feed_commit_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.commit_lag_profile(_versions(spark, source_dir))


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL.

SOURCE_SQL = """
src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SaleID ORDER BY ChangeID DESC) AS rn FROM sales_versions)
  WHERE rn = 1)
"""

_BATCH_SQL = f"""
WITH {SOURCE_SQL},
old AS (SELECT max(LastLoadedAt) AS m FROM load_marks WHERE TableName = 'SalesData'),
new AS (SELECT max(UpdatedAt) AS m FROM src)
SELECT SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt
FROM src, old, new
WHERE new.m IS NOT NULL AND (old.m IS NULL OR new.m > old.m)
  AND UpdatedAt IS NOT NULL AND (old.m IS NULL OR UpdatedAt > old.m) AND UpdatedAt <= new.m
"""

INCREMENTAL_SALES_LOAD_SQL = _BATCH_SQL
INCREMENTAL_RESTART_AFTER_FAILURE_SQL = _BATCH_SQL

INCREMENTAL_FIRST_LOAD_SQL = f"""
WITH {SOURCE_SQL}
SELECT SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt FROM src WHERE UpdatedAt IS NOT NULL
"""

READ_LOAD_MARK_SQL = """
SELECT 'SalesData' AS TableName, max(LastLoadedAt) AS LastLoadedAt FROM load_marks WHERE TableName = 'SalesData'
"""

NEXT_LOAD_MARK_SQL = f"""
WITH {SOURCE_SQL}
SELECT max(UpdatedAt) AS newwatermark FROM src
"""

COPY_CHANGED_ROWS_SQL = f"""
WITH {SOURCE_SQL}
SELECT SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt FROM src
WHERE UpdatedAt > TIMESTAMP '2024-03-01 00:00:00' AND UpdatedAt <= TIMESTAMP '2024-04-15 00:00:00'
"""

ADVANCE_LOAD_MARK_SQL = f"""
WITH {SOURCE_SQL},
new AS (SELECT max(UpdatedAt) AS m FROM src),
old AS (SELECT max(LastLoadedAt) AS m FROM load_marks WHERE TableName = 'SalesData'),
marks AS (
  SELECT TableName, LastLoadedAt FROM load_marks WHERE TableName <> 'SalesData'
  UNION ALL
  SELECT 'SalesData',
         CASE WHEN new.m IS NOT NULL AND (old.m IS NULL OR old.m < new.m) THEN new.m ELSE old.m END
  FROM new, old
  WHERE EXISTS (SELECT 1 FROM load_marks WHERE TableName = 'SalesData') OR new.m IS NOT NULL)
SELECT TableName, LastLoadedAt FROM marks
"""

SOURCE_SNAPSHOT_AS_OF_SQL = """
SELECT ChangeID, SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt, CommittedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY SaleID ORDER BY ChangeID DESC) AS rn
  FROM sales_versions WHERE CommittedAt <= TIMESTAMP '2024-04-01 00:00:00')
WHERE rn = 1
"""

SALE_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM sales_versions)
SELECT ChangeID, SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt, CommittedAt AS valid_from,
       lead(CommittedAt) OVER (PARTITION BY SaleID ORDER BY ChangeID) AS valid_to,
       lead(CommittedAt) OVER (PARTITION BY SaleID ORDER BY ChangeID) IS NULL AS is_current
FROM v
"""

SALES_UPSERT_MERGE_SQL = """
SELECT SaleID, ChangeID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY SaleID ORDER BY UpdatedAt DESC, ChangeID DESC) AS rn
  FROM sales_versions WHERE UpdatedAt IS NOT NULL)
WHERE rn = 1
"""

FEED_COMMIT_LAG_SQL = """
WITH v AS (SELECT DISTINCT * FROM sales_versions WHERE UpdatedAt IS NOT NULL),
l AS (SELECT CAST(UpdatedAt AS DATE) AS day, epoch_us(CommittedAt) - epoch_us(UpdatedAt) AS lag FROM v)
SELECT day, count(*) AS versions, count(CASE WHEN lag > 86400000000 THEN 1 END) AS late_versions,
       max(lag) AS max_lag_us
FROM l GROUP BY day
"""

SERIES_SQL = """
runs AS (
  SELECT t, row_number() OVER (ORDER BY t) AS k FROM (
    SELECT unnest([TIMESTAMP '2024-01-15', TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-01',
                   TIMESTAMP '2024-04-01', TIMESTAMP '2024-05-01', TIMESTAMP '2024-06-01',
                   TIMESTAMP '2024-07-01', TIMESTAMP '2024-08-01', TIMESTAMP '2024-09-01']) AS t
    UNION ALL
    SELECT greatest(max(CommittedAt), TIMESTAMP '2024-09-01') FROM sales_versions)),
snap AS (
  SELECT r.k, v.SaleID, v.StoreCode, v.Quantity, v.Amount, v.Status, v.Note, v.UpdatedAt
  FROM runs r JOIN sales_versions v ON v.CommittedAt <= r.t
  QUALIFY row_number() OVER (PARTITION BY r.k, v.SaleID ORDER BY v.ChangeID DESC) = 1),
news AS (SELECT r.k, r.t, (SELECT max(UpdatedAt) FROM snap s WHERE s.k = r.k) AS new FROM runs r),
init AS (SELECT max(LastLoadedAt) AS m FROM load_marks WHERE TableName = 'SalesData'),
bounds AS (
  SELECT k, t, new,
         max(new) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_new,
         max(new) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto_new
  FROM news),
marks AS (
  SELECT b.k, b.t, b.new,
         CASE WHEN init.m IS NULL THEN b.prev_new
              WHEN b.prev_new IS NULL OR b.prev_new < init.m THEN init.m ELSE b.prev_new END AS old,
         CASE WHEN init.m IS NULL THEN b.upto_new
              WHEN b.upto_new IS NULL OR b.upto_new < init.m THEN init.m ELSE b.upto_new END AS after
  FROM bounds b, init),
copies AS (
  SELECT s.*, m.k AS run FROM snap s JOIN marks m ON s.k = m.k
  WHERE s.UpdatedAt IS NOT NULL AND (m.old IS NULL OR s.UpdatedAt > m.old) AND s.UpdatedAt <= m.new),
dest AS (
  SELECT SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt FROM copies
  QUALIFY row_number() OVER (PARTITION BY SaleID ORDER BY run DESC) = 1)
"""

INCREMENTAL_LOAD_SERIES_SQL = f"""
WITH {SERIES_SQL}
SELECT * FROM dest
"""

MISSED_LATE_CHANGES_SQL = f"""
WITH {SERIES_SQL},
pairs AS (
  SELECT t, 1 AS seq, after AS mark FROM marks
  UNION ALL SELECT TIMESTAMP '2024-03-01', 0, m FROM init),
v AS (SELECT DISTINCT * FROM sales_versions),
at_commit AS (
  SELECT v.ChangeID, v.SaleID, v.UpdatedAt, v.CommittedAt,
         (SELECT p.mark FROM pairs p WHERE p.t < v.CommittedAt ORDER BY p.t DESC, p.seq DESC LIMIT 1)
           AS mark_at_commit
  FROM v)
SELECT ChangeID, SaleID, UpdatedAt, CommittedAt, mark_at_commit,
       CASE WHEN UpdatedAt IS NULL THEN 'null_updated_at' ELSE 'late_commit' END AS reason
FROM at_commit
WHERE UpdatedAt IS NULL OR (mark_at_commit IS NOT NULL AND UpdatedAt <= mark_at_commit)
"""

LOAD_RECONCILIATION_SQL = f"""
WITH {SERIES_SQL},
{SOURCE_SQL.strip()}
SELECT coalesce(s.SaleID, d.SaleID) AS SaleID,
       CASE WHEN d.SaleID IS NULL THEN 'missing' ELSE 'stale' END AS status,
       d.UpdatedAt AS dest_UpdatedAt, s.UpdatedAt AS source_UpdatedAt
FROM src s FULL OUTER JOIN dest d ON s.SaleID = d.SaleID
WHERE (d.SaleID IS NOT NULL OR s.UpdatedAt IS NULL OR s.UpdatedAt > TIMESTAMP '2024-03-01 00:00:00')
  AND (d.SaleID IS NULL OR s.SaleID IS NULL
       OR s.StoreCode IS DISTINCT FROM d.StoreCode OR s.Quantity IS DISTINCT FROM d.Quantity
       OR s.Amount IS DISTINCT FROM d.Amount OR s.Status IS DISTINCT FROM d.Status
       OR s.Note IS DISTINCT FROM d.Note OR s.UpdatedAt IS DISTINCT FROM d.UpdatedAt)
"""

INCREMENTAL_SERIES_RUN_LOG_SQL = f"""
WITH {SERIES_SQL},
n AS (SELECT m.k, count(c.SaleID) AS copied FROM marks m LEFT JOIN copies c ON c.run = m.k GROUP BY m.k)
SELECT m.t AS run_time, m.old AS old_mark,
       CASE WHEN m.new IS NOT NULL AND (m.old IS NULL OR m.new > m.old) THEN m.new ELSE m.old END AS new_mark,
       n.copied AS copied_rows
FROM marks m JOIN n ON n.k = m.k
"""

DELETED_SALES_STILL_LOADED_SQL = f"""
WITH {SERIES_SQL},
{SOURCE_SQL.strip()},
last AS (SELECT * FROM sales_deletions QUALIFY row_number() OVER (PARTITION BY SaleID ORDER BY DeletedAt DESC, DeletionID DESC) = 1)
SELECT d.SaleID, d.StoreCode, d.Amount, d.UpdatedAt, l.DeletedAt, l.Reason
FROM dest d JOIN last l ON l.SaleID = d.SaleID JOIN src s ON s.SaleID = d.SaleID WHERE l.DeletedAt >= s.CommittedAt
"""
