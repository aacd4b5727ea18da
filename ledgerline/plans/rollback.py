"""Taking back incremental loads: the destination and its mark return to an earlier run, and one run then catches up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_run_dir
from ..sources.bucketed import BucketedTable
from ..sources.tables import read_table
from . import incremental as inc
from .deletions import load_with_deletions, run_log, sales_destination
from .incremental_jobs import SERIES_SQL, SOURCE_SQL

#: Runs from this time on are taken back.
BAD_SINCE = datetime(2024, 6, 1)


def roll_back(destination: BucketedTable, since: datetime, first_mark: datetime | None) -> None:
    """Undo every run from ``since`` on.

    Each run left a version of the destination with its mark, and readers are
    switched to that of the last run before ``since`` in one step. Without such
    a run the destination is empty and its mark ``first_mark``.
    """
    version = run_log(destination).where(F.col("run_time") < inc.ntz(since)).agg(F.max("version")).first()[0]
    destination.restore(version or 0, **({} if version else {"mark": first_mark and first_mark.isoformat()}))


def load_rollback_and_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """A series of loads of which the last are taken back, and one run that catches up; returns the destination."""
    versions = read_table(spark, source_dir, "sales_versions")
    no_deletions = spark.createDataFrame([], "DeletionID long, SaleID long, DeletedAt timestamp_ntz, Reason string")
    destination = sales_destination(spark, fresh_run_dir(spark, "rolled_back_load"), versions)
    first = inc.read_mark(read_table(spark, source_dir, "load_marks"), inc.SOURCE_NAME).first()["LastLoadedAt"]
    run_times = inc.series_run_times(versions.agg(F.max("CommittedAt")).first()[0] or datetime.min)
    for run_time in run_times:
        load_with_deletions(versions, no_deletions, destination, first, run_time)
    roll_back(destination, BAD_SINCE, first)
    load_with_deletions(versions, no_deletions, destination, first, run_times[-1])
    return destination.read()


# ---------------------------------------------------------------------------
# The same result stated as DuckDB SQL.

LOAD_ROLLBACK_AND_CATCH_UP_SQL = f"""
WITH {SERIES_SQL},
{SOURCE_SQL.strip()},
restored AS (SELECT max(after) AS mark FROM marks WHERE t < TIMESTAMP '2024-06-01'),
kept AS (
  SELECT c.SaleID, c.StoreCode, c.Quantity, c.Amount, c.Status, c.Note, c.UpdatedAt, c.run
  FROM copies c JOIN marks m ON m.k = c.run WHERE m.t < TIMESTAMP '2024-06-01'
  UNION ALL
  SELECT SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt, 1000 FROM src, restored
  WHERE UpdatedAt > mark OR (mark IS NULL AND UpdatedAt IS NOT NULL))
SELECT SaleID, StoreCode, Quantity, Amount, Status, Note, UpdatedAt FROM kept
QUALIFY row_number() OVER (PARTITION BY SaleID ORDER BY run DESC) = 1
"""
