"""Incremental loads: marks, copy bounds, reruns, restarts and the series."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import incremental as inc
from ledgerline.plans import incremental_jobs as jobs

from .oracle import assert_same, rows_of

CASES = [
    (jobs.incremental_sales_load, jobs.INCREMENTAL_SALES_LOAD_SQL),
    (jobs.incremental_restart_after_failure, jobs.INCREMENTAL_RESTART_AFTER_FAILURE_SQL),
    (jobs.incremental_first_load, jobs.INCREMENTAL_FIRST_LOAD_SQL),
    (jobs.read_load_mark, jobs.READ_LOAD_MARK_SQL),
    (jobs.next_load_mark, jobs.NEXT_LOAD_MARK_SQL),
    (jobs.copy_changed_rows, jobs.COPY_CHANGED_ROWS_SQL),
    (jobs.advance_load_mark, jobs.ADVANCE_LOAD_MARK_SQL),
    (jobs.source_snapshot_as_of, jobs.SOURCE_SNAPSHOT_AS_OF_SQL),
    (jobs.sale_version_history, jobs.SALE_VERSION_HISTORY_SQL),
    (jobs.sales_upsert_merge, jobs.SALES_UPSERT_MERGE_SQL),
    (jobs.feed_commit_lag, jobs.FEED_COMMIT_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


SCHEMA = "SaleID long, StoreCode string, Quantity int, Amount decimal(18,2), Status string, Note string, UpdatedAt timestamp_ntz"
MARKS = "TableName string, LastLoadedAt timestamp_ntz"


def _row(sid, ts):
    return (sid, "ST-1", 1, Decimal("1.00"), "Open", None, ts)


def test_bounds_rerun_and_other_marks(spark, scratch):
    old, new = dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 20)
    source = spark.createDataFrame(
        [_row(1, old), _row(2, new), _row(3, None), _row(4, dt.datetime(2024, 1, 15))], SCHEMA
    )
    marks = spark.createDataFrame([("SalesData", old), ("Other", dt.datetime(2024, 1, 5))], MARKS)
    state = inc.LoadState(os.path.join(scratch, "bounds"))
    inc.prepare_state(state, marks, source)
    result = inc.incremental_load(spark, source, state)
    assert (result.old_mark, result.new_mark, result.copied_rows) == (old, new, 2)
    assert sorted(r.SaleID for r in inc.destination_table(spark, state, source).collect()) == [2, 4]
    again = inc.incremental_load(spark, source, state)
    assert again.copied_rows == 0 and again.new_mark == new
    marks_now = {r.TableName: r.LastLoadedAt for r in inc.current_marks(inc.control_table(spark, state)).collect()}
    assert marks_now == {"SalesData": new, "Other": dt.datetime(2024, 1, 5)}
    assert inc.destination_table(spark, state, source).count() == 2


def test_empty_source_keeps_mark(spark, scratch):
    source = spark.createDataFrame([], SCHEMA)
    marks = spark.createDataFrame([("SalesData", dt.datetime(2024, 1, 10))], MARKS)
    state = inc.LoadState(os.path.join(scratch, "empty"))
    inc.prepare_state(state, marks, source)
    assert inc.incremental_load(spark, source, state).copied_rows == 0
    assert inc.stored_mark(spark, state, "SalesData") == dt.datetime(2024, 1, 10)


def test_failure_then_restart_does_not_duplicate(spark, scratch):
    source = spark.createDataFrame([_row(i, dt.datetime(2024, 2, i)) for i in range(1, 6)], SCHEMA)
    marks = spark.createDataFrame([("SalesData", None)], MARKS)
    state = inc.LoadState(os.path.join(scratch, "restart"))
    inc.prepare_state(state, marks, source)
    with pytest.raises(inc.InterruptedLoad):
        inc.incremental_load(spark, source, state, fail_before_mark=True)
    assert inc.stored_mark(spark, state, "SalesData") is None
    inc.incremental_load(spark, source, state)
    raw = spark.read.parquet(state.destination)
    assert raw.count() == 5
    assert inc.incremental_load(spark, source, state).copied_rows == 0


def test_series_equals_full_load_when_nothing_is_late(spark, scratch):
    versions = spark.createDataFrame(
        [(10 + i, i % 3, "ST-1", 1, Decimal(i), "Open", None, dt.datetime(2024, 3, 2 + i),
          dt.datetime(2024, 3, 2 + i, 0, 0, 5)) for i in range(12)],
        "ChangeID long, SaleID long, StoreCode string, Quantity int, Amount decimal(18,2), Status string, "
        "Note string, UpdatedAt timestamp_ntz, CommittedAt timestamp_ntz",
    )
    marks = spark.createDataFrame([("SalesData", None)], MARKS)
    state = inc.LoadState(os.path.join(scratch, "series"))
    times = [dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 9), dt.datetime(2024, 3, 30)]
    inc.load_series(spark, versions, marks, state, times)
    got = rows_of(inc.destination_table(spark, state, inc.source_table(versions)))
    assert got == rows_of(inc.source_table(versions))
    assert [r.copied_rows for r in inc.run_log(spark, state).orderBy("run_time").collect()] == [3, 3, 3]


def test_merge_is_order_insensitive(spark, sf0001):
    versions = spark.read.parquet(os.path.join(sf0001, "sales_versions.parquet"))
    a, b = versions.randomSplit([0.5, 0.5], seed=3)
    in_batches = inc.latest_change_merge(b, inc.latest_change_merge(a))
    assert rows_of(in_batches) == rows_of(inc.latest_change_merge(versions))


def test_history_has_one_current_row_per_sale(spark, sf0001):
    hist = jobs.sale_version_history(spark, sf0001)
    per_sale = hist.groupBy("SaleID").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert per_sale.where("c != 1").count() == 0


SERIES = [
    (jobs.incremental_load_series, jobs.INCREMENTAL_LOAD_SERIES_SQL),
    (jobs.missed_late_changes, jobs.MISSED_LATE_CHANGES_SQL),
    (jobs.load_reconciliation, jobs.LOAD_RECONCILIATION_SQL),
    (jobs.incremental_series_run_log, jobs.INCREMENTAL_SERIES_RUN_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", SERIES, ids=[c[0].__name__ for c in SERIES])
def test_series_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_compaction_keeps_the_current_view(spark, scratch):
    source = spark.createDataFrame([_row(i, dt.datetime(2024, 2, i)) for i in range(1, 4)], SCHEMA)
    marks = spark.createDataFrame([("SalesData", None)], MARKS)
    state = inc.LoadState(os.path.join(scratch, "compact"))
    inc.prepare_state(state, marks, source)
    inc.incremental_load(spark, source, state)
    changed = source.withColumn("UpdatedAt", F.col("UpdatedAt") + F.expr("INTERVAL 30 DAYS"))
    inc.incremental_load(spark, changed, state)
    target = inc.compact_destination(spark, state, source, os.path.join(scratch, "compact-out"))
    assert rows_of(spark.read.parquet(target)) == rows_of(inc.destination_table(spark, state, source))
    assert rows_of(spark.read.parquet(target)) == rows_of(changed)


def test_lag_ignores_the_session_time_zone(spark):
    from ledgerline.functions.dates import micros_between

    times = spark.sql("SELECT timestamp_ntz'2024-03-09 12:00:00' AS a, timestamp_ntz'2024-03-10 12:00:01.000002' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks change in between
    try:
        assert times.select(micros_between("a", "b"), micros_between("b", "a")).first()[:] == (86_401_000_002, -86_401_000_002)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_kept_state_copies_only_new_changes(spark, scratch):
    """A second call on the same folder copies nothing; later rows are copied alone."""
    folder, state_dir = os.path.join(scratch, "kept_source"), os.path.join(scratch, "kept_state")
    versions = "ChangeID long, " + SCHEMA + ", CommittedAt timestamp_ntz"

    def commit(change, sale, day):
        at = dt.datetime(2024, 2, day)
        row = spark.createDataFrame([(change, *_row(sale, at), at)], versions)
        row.write.mode("append").parquet(os.path.join(folder, "sales_versions.parquet"))

    spark.createDataFrame([("SalesData", dt.datetime(2024, 2, 1))], MARKS).write.parquet(os.path.join(folder, "load_marks.parquet"))
    commit(1, 1, 1), commit(2, 2, 3)
    loaded = lambda: sorted(r.SaleID for r in jobs.incremental_sales_load(spark, folder, state_dir).collect())
    assert loaded() == [2] and loaded() == [2]
    commit(3, 3, 5)
    assert loaded() == [2, 3]
    log = inc.run_log(spark, inc.LoadState(state_dir)).orderBy("finished_at").collect()
    assert [r.copied_rows for r in log] == [1, 0, 1]


def test_upsert_merge_continues_from_its_stored_table(spark, odd, tmp_path):
    versions = spark.read.parquet(os.path.join(odd, "sales_versions.parquet"))
    middle = sorted(row[0] for row in versions.select("CommittedAt").collect())[versions.count() // 2]
    state = str(tmp_path / "state")
    for name, rows in {"first": versions.where(F.col("CommittedAt") <= middle), "all": versions}.items():
        rows.write.parquet(str(tmp_path / name / "sales_versions.parquet"))
        merged = jobs.sales_upsert_merge(spark, str(tmp_path / name), state_dir=state)
        assert rows_of(merged) == rows_of(inc.latest_change_merge(rows))
