"""Loads that follow deletions at the sales source.

The change feed carries no deletions; a log of its own lists them. A deletion
removes the versions of its sale committed up to its time, and a version
committed later brings the sale back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import keep_last_by_key
from ..session import fresh_run_dir
from ..sources.bucketed import BucketedTable
from ..sources.tables import read_table
from . import incremental as inc
from .incremental_jobs import series_destination

RUN_COLUMNS = "run_time timestamp_ntz, old_mark timestamp_ntz, new_mark timestamp_ntz, copied_rows long, removed_rows long"


def deleted_sales(versions: DataFrame, deletions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Sales that the source has deleted by ``as_of`` (None: by now), with their last deletion.

    Replayed versions and deletions count once, and deletions of unknown sales
    not at all. Only versions of sales with a deletion are compared.
    """
    if as_of is not None:
        deletions = deletions.where(F.col("DeletedAt") <= inc.ntz(as_of))
    last = keep_last_by_key(deletions.select("SaleID", "DeletedAt", "DeletionID", "Reason"), ["SaleID"], by=["DeletedAt", "DeletionID"])
    concerned = versions.select("SaleID", "ChangeID", "CommittedAt").join(last.select("SaleID"), "SaleID", "left_semi")
    newest = inc.source_as_of(concerned, as_of)
    return last.join(newest, "SaleID").where("DeletedAt >= CommittedAt").select("SaleID", "DeletedAt", "Reason")


def load_with_deletions(versions: DataFrame, deletions: DataFrame, destination: BucketedTable, first_mark: datetime | None, run_time: datetime) -> None:
    """One incremental run against the source as of ``run_time``, which also removes deleted sales from ``destination``.

    The mark is kept with the destination: both change in one step, so a run
    that fails changes nothing and can be repeated. ``first_mark`` is the mark
    before the first run. Only buckets with copied or removed sales are rewritten.
    """
    state = destination.latest()
    old = datetime.fromisoformat(state["mark"]) if state.get("mark") else None if state["version"] else first_mark
    deleted = deleted_sales(versions, deletions, run_time).select("SaleID")
    source = inc.source_table(versions, run_time)
    changed = source.where(F.col(inc.CHANGE_COL).isNotNull()) if old is None else inc.copy_changes(source, old, None)
    changed = changed.join(deleted, "SaleID", "left_anti")
    removed = destination.read().select("SaleID").join(deleted, "SaleID", "left_semi")

    copied, latest = changed.agg(F.count("*"), F.max(inc.CHANGE_COL)).first()
    gone = removed.count()
    buckets = destination.buckets_of(*([changed] if copied else []), *([removed] if gone else []))
    replaced = changed.select("SaleID").union(deleted)
    rows = destination.read(buckets).join(replaced, "SaleID", "left_anti").unionByName(changed)
    new = latest or old
    text = lambda time: time.isoformat() if time else None
    destination.replace(rows, buckets, mark=text(new), run_time=text(run_time), old_mark=text(old), new_mark=text(new), copied_rows=copied, removed_rows=gone)


def run_log(destination: BucketedTable) -> DataFrame:
    """The bounds, copied rows and removed rows of every run."""
    return destination.records().select("version", F.from_json("record", RUN_COLUMNS).alias("run")).select("version", "run.*")


def sales_destination(spark: SparkSession, root: str, versions: DataFrame) -> BucketedTable:
    return BucketedTable(spark, root, versions.select(*inc.SOURCE_COLUMNS).schema, "SaleID")


def incremental_load_with_deletes(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Loads at a series of times that carry changes and deletions; returns the destination after the last.

    ``state_dir`` keeps the destination and its mark between calls. A later call
    then makes only the runs of the series that are after the last one stored.
    """
    versions, deletions = (read_table(spark, source_dir, name) for name in ("sales_versions", "sales_deletions"))
    destination = sales_destination(spark, state_dir or fresh_run_dir(spark, "load_with_deletes"), versions)
    first = inc.read_mark(read_table(spark, source_dir, "load_marks"), inc.SOURCE_NAME).first()["LastLoadedAt"]
    ends = [versions.agg(F.max("CommittedAt")).first()[0], deletions.agg(F.max("DeletedAt")).first()[0]]
    done = destination.latest().get("run_time")
    for run_time in inc.series_run_times(max(filter(None, ends), default=datetime.min)):
        if done is None or run_time > datetime.fromisoformat(done):
            load_with_deletions(versions, deletions, destination, first, run_time)
    return destination.read()


def deleted_sales_still_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales that the source has deleted but a series of loads that copies only changes still holds."""
    deleted = deleted_sales(read_table(spark, source_dir, "sales_versions"), read_table(spark, source_dir, "sales_deletions"))
    held = series_destination(spark, source_dir).select("SaleID", "StoreCode", "Amount", "UpdatedAt")
    return held.join(deleted, "SaleID").select("SaleID", "StoreCode", "Amount", "UpdatedAt", "DeletedAt", "Reason")


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL.

INCREMENTAL_LOAD_WITH_DELETES_SQL = """
WITH RECURSIVE times AS (
  SELECT t, row_number() OVER (ORDER BY t) AS k FROM (
    SELECT unnest([TIMESTAMP '2024-01-15', TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-01', TIMESTAMP '2024-05-01',
                   TIMESTAMP '2024-06-01', TIMESTAMP '2024-07-01', TIMESTAMP '2024-08-01', TIMESTAMP '2024-09-01']) AS t
    UNION ALL
    SELECT greatest((SELECT max(CommittedAt) FROM sales_versions), (SELECT max(DeletedAt) FROM sales_deletions), TIMESTAMP '2024-09-01'))),
newest AS (
  SELECT k, t, v.* FROM times JOIN sales_versions v ON v.CommittedAt <= t
  QUALIFY row_number() OVER (PARTITION BY k, SaleID ORDER BY ChangeID DESC) = 1),
gone AS (
  SELECT DISTINCT n.k, n.SaleID FROM newest n JOIN sales_deletions d
  ON d.SaleID = n.SaleID AND d.DeletedAt <= n.t AND d.DeletedAt >= n.CommittedAt),
present AS (SELECT * FROM newest ANTI JOIN gone USING (k, SaleID)),
marks AS (
  SELECT CAST(0 AS BIGINT) AS k, CAST(NULL AS TIMESTAMP) AS old, (SELECT max(LastLoadedAt) FROM load_marks WHERE TableName = 'SalesData') AS new
  UNION ALL
  SELECT m.k + 1, m.new, CASE WHEN m.new IS NULL OR s.latest > m.new THEN s.latest ELSE m.new END
  FROM marks m JOIN (SELECT t.k, max(UpdatedAt) AS latest FROM times t LEFT JOIN present p ON p.k = t.k GROUP BY t.k) s ON s.k = m.k + 1),
copies AS (
  SELECT p.* FROM present p JOIN marks m ON m.k = p.k WHERE p.UpdatedAt > m.old OR (m.old IS NULL AND p.UpdatedAt IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY SaleID ORDER BY p.k DESC) = 1)
SELECT SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt FROM copies c
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.SaleID = c.SaleID AND g.k > c.k)
"""
