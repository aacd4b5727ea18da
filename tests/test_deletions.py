"""Loads that follow deletions, and the stored table they write to."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerline.plans import deletions as jobs
from ledgerline.plans.incremental_jobs import DELETED_SALES_STILL_LOADED_SQL
from ledgerline.sources.bucketed import BucketedTable

from .oracle import assert_same

DAY = lambda n: dt.datetime(2024, 5, n)
VERSIONS = (
    "ChangeID long, SaleID long, StoreCode string, Quantity int, Amount decimal(18,2), Status string, Note string, "
    "UpdatedAt timestamp_ntz, CommittedAt timestamp_ntz"
)
DELETIONS = "DeletionID long, SaleID long, DeletedAt timestamp_ntz, Reason string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(jobs.incremental_load_with_deletes(spark, source), source, jobs.INCREMENTAL_LOAD_WITH_DELETES_SQL)
    assert_same(jobs.deleted_sales_still_loaded(spark, source), source, DELETED_SALES_STILL_LOADED_SQL)


def test_a_later_call_continues(spark, odd, scratch):
    state = os.path.join(scratch, "continued_deletes")
    first = sorted(jobs.incremental_load_with_deletes(spark, odd, state).collect(), key=str)
    runs = spark.read.parquet(f"{state}/records").count()
    assert sorted(jobs.incremental_load_with_deletes(spark, odd, state).collect(), key=str) == first
    assert spark.read.parquet(f"{state}/records").count() == runs == 10


def test_deletions_returns_and_repeated_runs(spark, scratch):
    version = lambda change, sale, updated, committed: (change, sale, "ST-1", 1, Decimal(change), "Open", None, DAY(updated), DAY(committed))
    rows = [version(1, 1, 2, 2), version(2, 2, 2, 2), version(3, 3, 3, 3), version(4, 1, 8, 8), version(5, 2, 1, 8)]
    versions = spark.createDataFrame([*rows, rows[0]], VERSIONS)
    # Sale 1 comes back with a new change, sale 2 with one that is too old to be copied, and sale 9 is unknown.
    deletions = spark.createDataFrame([(i, sale, DAY(5), None) for i, sale in enumerate((1, 2, 9, 9))], DELETIONS)
    table = jobs.sales_destination(spark, os.path.join(scratch, "returns"), versions)
    held = lambda: sorted((row.SaleID, int(row.Amount)) for row in table.read().collect())
    for run_time, expected in ((4, [(1, 1), (2, 2), (3, 3)]), (6, [(3, 3)]), (6, [(3, 3)]), (9, [(1, 4), (3, 3)]), (9, [(1, 4), (3, 3)])):
        jobs.load_with_deletions(versions, deletions, table, None, DAY(run_time))
        assert held() == expected
    log = [(row.old_mark, row.new_mark, row.copied_rows, row.removed_rows) for row in jobs.run_log(table).orderBy("version").collect()]
    assert log == [(None, DAY(3), 3, 0), (DAY(3), DAY(3), 0, 2), (DAY(3), DAY(3), 0, 0), (DAY(3), DAY(8), 1, 0), (DAY(8), DAY(8), 0, 0)]


def test_a_change_rewrites_only_its_buckets(spark, scratch):
    rows = spark.range(200).selectExpr("id", "id AS n")
    table = BucketedTable(spark, os.path.join(scratch, "buckets"), rows.schema, "id", buckets=16)
    assert table.read().count() == 0
    table.replace(rows, list(range(16)))
    changed = spark.createDataFrame([(7, -1)], rows.schema)
    (bucket,) = table.buckets_of(changed)
    written = table.read([bucket]).where("id <> 7").union(changed)
    # Rows written without a record, as a crash would leave them, are never seen.
    written.write.parquet(f"{table.root}/version-000002-crashed")
    assert table.read().agg({"n": "sum"}).first()[0] == 19900
    table.replace(written, [bucket])
    assert table.read().agg({"n": "sum"}).first()[0] == 19900 - 8
    sizes = sorted(len(held) for held in table.latest()["folders"].values())
    assert sizes == [1, 15]
    assert all("version-000002" in file for file in table.read([bucket]).inputFiles())
